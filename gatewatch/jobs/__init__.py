"""Scheduler entry points: jobs that read an input directory and write their results."""
