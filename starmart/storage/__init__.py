"""Storage layer: the persisted warehouse, quarantine tables, and shared scratch space."""
