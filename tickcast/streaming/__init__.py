"""Structured Streaming jobs over landing folders of parquet files.

Every job uses ``foreachBatch`` with writes keyed by the micro-batch id
(dynamic partition overwrite), so a batch replayed after a restart from the
checkpoint replaces its own output instead of adding to it.
"""
