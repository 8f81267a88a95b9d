"""Validation checks that report on each layer and can fail the pipeline."""
