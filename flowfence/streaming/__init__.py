"""Structured Streaming jobs that update tables as files of readings or messages arrive.

Each job stores its checkpoint and tables under one output directory. When restarted with the same
directory, it resumes from the checkpoint, and a replayed batch overwrites its earlier attempt.
"""
