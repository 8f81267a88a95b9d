"""Silver layer: typed, clean tables where dropping a parent row cascades to its child rows."""
