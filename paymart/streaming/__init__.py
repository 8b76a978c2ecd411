"""Streaming versions of the batch loads, and real-time monitors.

Payment events can arrive days late and must still be counted, so no stream sets a watermark or
evicts state. State is stored in tables partitioned by event date, and each micro-batch reads only
the affected partitions. Only the deadline monitor, which has no date to partition by, keeps one row
per operation in Spark's RocksDB state store.
"""
