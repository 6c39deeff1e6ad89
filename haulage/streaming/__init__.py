"""The fleet jobs kept current as export files land in a folder.

Each job reads a landing folder with Structured Streaming, all new files or a
given number in a micro-batch, and applies the batch to stored tables in ``foreachBatch``.
Progress is checkpointed, and every batch's writes are keyed by its batch
id or are idempotent merges, so a restart after a stop neither loses nor
doubles rows.
"""

__all__ = [
]
