"""Reading and writing the store: Parquet snapshots, feeds and relational databases."""

from lavka.sources.store import load_store, read_feed, read_table, write_snapshot

__all__ = ["load_store", "read_feed", "read_table", "write_snapshot"]
