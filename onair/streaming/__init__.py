"""Structured Streaming jobs over the play log.

The play log is read as a file stream with its declared schema.  Each
micro-batch is handled in ``foreachBatch`` against tables in a store whose
partitions are keyed by the batch id: a micro-batch only looks at what
*earlier* batch ids wrote, and overwrites its own partitions, so a replayed
batch after a failure or a restart replaces its output instead of adding to
it.  The stream's checkpoint records which files each batch id covered and
holds the play ids met so far, as keyed state.
"""
