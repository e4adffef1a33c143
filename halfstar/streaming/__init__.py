"""Structured Streaming jobs. By default, each run processes the data that arrived since the last run, then stops.

Rerun a job with the same ``out_dir`` to resume from its checkpoint. No job sets a watermark because ratings count
however late they arrive, so deduplication state is retained indefinitely, in RocksDB rather than on the heap.
"""
