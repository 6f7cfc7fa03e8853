"""Structured Streaming forms of the incremental jobs.

Each job reads the captured feed as a file stream and is restartable: Spark's
checkpoint records committed micro-batches, and every stored state is written
as a new table version named after the micro-batch (epoch) id, so a retried
micro-batch finds its version committed and changes nothing.
"""
