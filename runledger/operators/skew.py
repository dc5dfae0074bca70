"""Joins with one row per key that spread keys owning a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = 16


def join_one_per_key(rows: DataFrame, per_key: DataFrame, key: str, by: Column, how: str = "inner", shares: int = SHARES) -> DataFrame:
    """``rows`` joined to ``per_key`` (one row per ``key``, or the few that each row shall meet).

    Rows of one key are dealt into ``shares`` by the hash of ``by``, and the
    other side comes once for each share, so no task gets a whole large key.
    Summaries are small beside the rows they come from, so repeating them is cheap.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(by), F.lit(shares)))
    repeated = per_key.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)).cast("array<bigint>")))
    return dealt.join(repeated, [key, "_share"], how).drop("_share")
