"""Structured Streaming jobs over the event bus and the snapshot export.

Streams read files as they land (a folder, or a single file), keep progress
in a checkpoint folder, and write one output folder per micro-batch
(``batch_id=N``), overwritten when a batch is retried, so a replayed batch
changes nothing. Current views are folds over those batch folders.
"""
