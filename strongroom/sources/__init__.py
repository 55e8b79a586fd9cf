"""Readers for exports, the change log and CSV files, plus a synthetic order generator."""
