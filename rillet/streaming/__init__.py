"""Continuous (Structured Streaming) forms of the jobs.

Every continuous job reads files as they land, keeps its progress and state
in a checkpoint folder, and writes each micro-batch idempotently under its
batch id, so a restart from the checkpoint neither loses nor repeats output.
"""
