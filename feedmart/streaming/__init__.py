"""Structured Streaming jobs: bronze and landed lines read as streams.

Every stream is checkpointed in the shared folder and triggered with
`availableNow`, so a run consumes what has arrived and stops, and a later
run (or a restart after a crash) continues from the checkpoint. Sinks are
`foreachBatch` writers that overwrite folders named after the batch id, so
a replayed batch rewrites exactly what it wrote before.
"""
