"""Structured Streaming jobs that incrementally update stored tables.

The jobs use no watermarks, because late data must always be included. Each job stores its
checkpoint and tables in one folder; when restarted on that folder, it resumes without losing or
duplicating rows.
"""
