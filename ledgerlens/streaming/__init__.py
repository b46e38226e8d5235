"""Structured Streaming jobs over export files as they land in a folder.

Each job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off, and writes to a sink that tolerates a replayed micro-batch
(the file sink's own log, or keyed partition overwrites in ``foreachBatch``).
"""
