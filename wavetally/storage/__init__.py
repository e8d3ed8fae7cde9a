"""Storage layer: the store of linked tables and the shared scratch directory."""
