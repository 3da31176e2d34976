"""Structured Streaming jobs. Each resumes after a restart without losing or duplicating data.

A job stores its checkpoint in its output folder. By default it processes the available data and stops; if ``every``
is set, it keeps running with that trigger interval.
"""
