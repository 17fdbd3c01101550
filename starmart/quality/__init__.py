"""Read-only profiling, auditing and validation of source tables."""
