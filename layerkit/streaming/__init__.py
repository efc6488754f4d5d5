"""Structured Streaming versions of the ingestion and directory jobs.

Each job reads a table folder as a file stream, keeps its progress (and, for
stateful jobs, its per-key state) in a checkpoint, and writes every
micro-batch to its own ``batch_id=N`` folder. A batch that is replayed after
a failure overwrites its own folder, so restarts neither lose nor repeat
output; readers take each key's newest entry.
"""
