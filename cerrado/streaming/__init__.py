"""Structured Streaming and incremental jobs.

Raw exports land as files in a folder over time. Each job reads the folder
as a file stream, keeps its progress and state in a checkpoint folder, and
writes results whose every micro-batch commits atomically under an
``epoch=<id>`` folder: when a stopped job restarts, Spark replays the
unfinished micro-batch and the writer skips epochs already committed, so no
line is lost or counted twice.
"""
