"""Structured Streaming versions of the loaders and monitors.

Every stream uses ``foreachBatch`` with outputs keyed so that a replayed
micro-batch rewrites exactly what it wrote before: raw arrivals are stored
under their batch id, and derived outputs are overwritten per affected run,
day or table.  Progress lives in the query's checkpoint folder, so a restart
reprocesses nothing.
"""
