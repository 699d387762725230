"""Structured Streaming jobs that incrementally update a stored result as files arrive."""
