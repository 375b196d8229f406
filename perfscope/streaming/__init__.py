"""Structured Streaming jobs: continuous ingest, live rollups and dictionary.

Each stream uses ``foreachBatch`` with a checkpoint. A micro-batch writes its
output under its own ``batch_id`` and a committed batch is never written
again, so a restart or a replayed batch stores nothing twice. Time is arrival
time and a late row simply adds one more partial row to its bucket: there is
no watermark and nothing is dropped for lateness.
"""
