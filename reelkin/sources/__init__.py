"""I/O for input tables, source files, versioned tables and scratch storage."""
