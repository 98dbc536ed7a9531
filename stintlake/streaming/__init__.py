"""Structured Streaming jobs that incrementally update stored tables.

Each job stores its checkpoint next to its output and resumes from it without losing or duplicating rows.
Late data is never dropped, so results don't depend on arrival order or batch size.
"""
