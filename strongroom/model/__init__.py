"""Schema definitions for the source tables and the Data Vault loaded from them."""
