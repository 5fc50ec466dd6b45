"""Batch jobs that read persisted inputs, chain operators and write the outputs."""
