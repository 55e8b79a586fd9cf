"""Data quality checks for constraints that the source systems declare but files cannot enforce."""
