"""Reading and writing tables: the archive, CSV, scratch space and versioned tables."""
