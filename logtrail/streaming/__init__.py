"""Incremental versions of the jobs on Structured Streaming.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch so that replaying it after a failure gives the same files:
per-batch outputs go to a folder named after the batch id and are
overwritten, and keyed tables are merged by rules that give the same result
when a batch is applied twice.
"""
