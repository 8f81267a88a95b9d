"""Record versioning and change detection across snapshots."""
