"""Structured Streaming jobs that keep results current as rows arrive.

Each job keeps its running state in Spark's state store (checkpointed, so a
restart resumes after the last committed batch), or in a table that every batch
replaces, and writes what changed in
each micro-batch to a change-log table partitioned by batch id.  A replayed
batch overwrites its own partition, so nothing is applied twice, and the
current result is the newest change-log row per key.
"""
