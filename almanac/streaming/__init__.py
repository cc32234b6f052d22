"""Structured Streaming jobs over the landed logs.

Each job reads a log as a file stream and writes through ``foreachBatch``
into a delta log: every micro-batch writes its own folder, committed by a
marker written last.  A replayed batch (after a failure) writes a second
attempt that readers ignore, so restarts never double count; the current
table is folded from the committed deltas.
"""
