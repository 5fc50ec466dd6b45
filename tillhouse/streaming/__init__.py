"""Structured Streaming jobs that incrementally update the same datasets as the batch jobs when files arrive."""
