"""Structured Streaming jobs over the change feed, the request log and judgments.

Each job reads a folder of Parquet files as a stream, keeps its progress in a checkpoint
folder and writes each micro-batch with ``foreachBatch`` into a folder named for the
batch id, overwriting it, so a batch replayed after a failure replaces its own output
instead of adding to it.
"""
