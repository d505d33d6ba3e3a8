"""Structured Streaming jobs that update tables incrementally.

Each job takes streams of raw rows and returns its running query. By default it processes the available data and
stops; given a trigger interval as ``every``, it keeps running. Checkpoints are stored alongside the tables, and a
restarted job neither loses nor duplicates rows. There are no watermarks: corrections are applied however late
they arrive.
"""
