"""Structured Streaming jobs that keep the warehouse current as inputs arrive.

Every job reads its input as a file stream with a declared schema, saves its
progress in a checkpoint, and applies each micro-batch with `foreachBatch`:
the batch's raw rows are first recorded under the batch id (overwritten on a
replay, so recording is idempotent), then only the keys, stations or airports
the batch touched are recomputed from the recorded history and upserted.
Replaying a micro-batch after a restart therefore changes nothing.
"""
