"""Spark jobs for data quality, quarantine and analytics on card-payment feeds."""
