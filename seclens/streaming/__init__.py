"""Structured Streaming jobs over a stream of delivered event lines.

Every job records its progress in a checkpoint folder, so stopping and restarting it
neither loses nor repeats input. Outputs are written either by Spark's file sink
(exactly-once through its commit log) or per micro-batch into a partition named by
the batch id with dynamic overwrite, so a batch replayed after a failure replaces
its own earlier output instead of adding to it.
"""
