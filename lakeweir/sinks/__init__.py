"""Data sinks: silver folders, catalog tables and committed state tables."""
