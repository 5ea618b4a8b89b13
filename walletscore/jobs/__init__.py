"""End-to-end jobs that take paths, write their outputs and return the main result."""
