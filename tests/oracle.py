"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["bus_events", "run_snapshots", "job_runs"]
LIBRARY = Path(__file__).resolve().parents[1] / "runledger"


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(LIBRARY.rglob("*.sql"))}


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return Approx(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


class Approx(float):
    """A double compared with a relative tolerance: sums of doubles differ in
    the last bits when added in another order."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(spark_df, folder: str, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    got = as_bag(spark_df.collect())
    want = as_bag(expected)
    missing = want - got
    extra = got - want
    if missing or extra:
        # Counter matching relies on hashing; pair leftover rows by equality.
        leftover = list(extra.elements())
        unmatched = []
        for row in missing.elements():
            hit = next((i for i, other in enumerate(leftover) if other == row), None)
            if hit is None:
                unmatched.append(row)
            else:
                leftover.pop(hit)
        missing, extra = Counter(unmatched), Counter(leftover)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    )
