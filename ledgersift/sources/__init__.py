"""Feed definitions, data sources and sinks."""
