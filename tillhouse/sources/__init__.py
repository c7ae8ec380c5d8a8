"""I/O for CSV exports, stored tables and shared scratch space."""
