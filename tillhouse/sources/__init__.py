"""Readers and writers for source files, versioned tables, the run log and exports."""
