"""Turns of conversations: (conv_id, turn, role, text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def turn_digest() -> Column:
    """SHA-256 of a turn's role and text; null counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)


def turn_order(digest: str) -> list[Column]:
    """Order of the turns of a conversation: without a number first; turns that share one by their digests."""
    return [F.col("turn").asc_nulls_first(), F.col(digest)]
