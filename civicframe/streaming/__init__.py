"""Structured Streaming versions of the landing jobs.

Each job reads landed rows as a file stream, keeps what it needs in
checkpointed streaming state, and adds every micro-batch to a
table through ``foreachBatch``. The checkpoint records which files were
consumed, and a micro-batch that is replayed after a crash adds the same rows
again, of which reading keeps one; so a restart neither skips nor repeats pages.
"""
