"""Structured Streaming jobs.

Backfills deliver years-old bars alongside current ones, so no job uses a watermark. State that grows
with history is stored in Parquet tables rather than in the state store, and all micro-batch writes
are idempotent.
"""
