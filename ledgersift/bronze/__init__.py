"""Ingestion of landed CSV files into string-typed Bronze tables."""
