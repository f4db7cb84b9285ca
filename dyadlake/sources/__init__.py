"""I/O for input tables, batch tables, scratch storage and model servers."""
