"""Data profiling, record linkage and alert triage."""
