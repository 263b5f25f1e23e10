"""Spark-native analytics for a live vehicle-position feed.

The package turns a message topic of nested JSON envelopes (and the raw
event-stream lines they are framed from) into typed vehicle reports, keeps
the latest state of every vehicle, counts reports by status over sliding
windows, publishes a status board, and derives the datasets behind a live
map and chart. Every transform is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, usable in batch and, where Spark allows,
in Structured Streaming.

Modules:

* ``sources``   readers and writers: tables, topic folders, upsert tables
* ``functions`` reusable column expressions and skew-safe ordered scans
* ``operators`` the data work: decoding, framing, windows, state, views
* ``streaming`` the long-running Structured Streaming jobs
* ``plans``     jobs that bind stored tables to operators, one per query
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
