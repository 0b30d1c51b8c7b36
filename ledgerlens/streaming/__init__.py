"""The invoice and question jobs over tables read as streams.

Each job reads its table with Structured Streaming and records progress in
a checkpoint folder, so it may be stopped after any micro-batch and
restarted without losing or repeating input. Outputs are either Spark's
file sink, which commits each batch exactly once, or per-batch folders
written by ``foreachBatch`` that a replayed batch overwrites.
"""
