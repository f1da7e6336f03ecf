"""Raw table scans, typed loaders and the catalog of typed tables."""
