"""Structured Streaming jobs that process all available input, stop, and resume from their checkpoints."""
