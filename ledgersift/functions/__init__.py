"""Scalar expression builders that return Spark SQL strings.

Strings let DataFrame jobs, SQL functions and the rule and lineage registries share one definition.
"""
