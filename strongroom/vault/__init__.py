"""The Data Vault history layer: loading and reading hubs, links and satellites."""
