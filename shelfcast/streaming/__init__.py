"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the available files and returns its table. When rerun with the same ``output_dir``, it
resumes from its checkpoint and ingests only new files.
"""
