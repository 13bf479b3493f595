"""I/O for stored tables, source files, versioned tables and shared storage."""
