"""Storage I/O: source folders, atomic table stores, the database and scratch space."""
