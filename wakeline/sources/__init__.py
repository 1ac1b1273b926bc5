"""Data I/O: schemas, files, scratch space and updatable tables."""
