"""Declarative metrics over the data mart, for investigators and individual customers."""
