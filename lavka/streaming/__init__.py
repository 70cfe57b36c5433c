"""Structured Streaming jobs that keep the store current from its feeds.

Every job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder, and writes each micro-batch into its own ``batch_id=N`` folder once,
so a batch replayed after a failure finds its committed output and nothing is applied
twice. Current tables are read as the newest batch row per key.
"""
