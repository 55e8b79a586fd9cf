"""A Data Vault warehouse for an online shop, built on Spark DataFrames and streams."""

__version__ = "0.2.0"
