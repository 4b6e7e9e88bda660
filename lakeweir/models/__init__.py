"""SQL models, data tests, snapshots and the bundled sales project."""
