"""Expressions over field paths, type labels and nested values. Nothing here starts a job."""
