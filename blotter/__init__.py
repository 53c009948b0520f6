"""Incident analytics on Spark.

Batch jobs clean a raw incident history and build period, district,
station-distance and per-capita reports; Structured Streaming jobs decode
an incident topic and keep live district counts, windowed counts and a
point feed.  Every job is a chain of DataFrame transforms built from
Spark's own column expressions, so Catalyst plans and Tungsten runs them.
"""

__version__ = "0.1.0"
