"""Data I/O: schema definitions, table readers, output tables, the model registry and the run log."""
