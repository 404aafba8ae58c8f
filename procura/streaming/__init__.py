"""Structured Streaming jobs over the order feed, stock counts and quotations.

Feeds are append-only folders of Parquet files read with declared schemas.
Each micro-batch is added to a keyed table of each order's newest version; comparing a batch with the stored versions gives signed changes
(retract the old version, add the new one), so aggregates stay exact when newer
versions, repeated rows or late stale rows arrive, and restarts neither lose
nor double count. All of it is built-in DataFrame operations.
"""
