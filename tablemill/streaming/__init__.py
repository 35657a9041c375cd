"""Structured Streaming jobs that incrementally update stored tables from files in an input directory.

Each job returns a started ``StreamingQuery``, which stops after processing all available files unless its
``Pace`` sets an interval. Rerunning a job with the same paths resumes it with exactly-once semantics.
"""
