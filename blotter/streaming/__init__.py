"""Structured Streaming jobs over the incident topic.

Each job reads a message stream (Kafka in production, or a file source with
the same columns), applies the same transforms as the batch jobs and writes
through a checkpointed sink, so a restart resumes from the committed offsets
with its state.
"""
