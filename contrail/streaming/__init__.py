"""Incremental jobs on Structured Streaming.

Landed files are read as file streams with declared schemas; progress lives
in a checkpoint folder, so a stopped job resumes with only the files it has
not processed.  Jobs run with ``trigger(availableNow=True)``: each run
processes what has landed, all at once so that every core has files to read,
or a limited number of files at a time, and stops.
"""
