"""Structured Streaming jobs that keep results current as input arrives.

Every job reads a streaming DataFrame, keeps its progress under a checkpoint
folder and what it must remember in tables of earlier batches, and writes each
micro-batch to ``<output>/batch_id=<n>`` with overwrite.  A batch that is replayed after a
restart carries the same id and the same rows, so it replaces its own earlier
attempt: nothing is lost and nothing is counted twice.
"""
