"""Decoding bus deliveries into typed state-change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import coerce as C
from runledger.functions import json as J
from runledger.sources.tables import fence, spread

EVENT_COLUMNS = [
    "delivery_id",
    "received_at",
    "malformed",
    "source",
    "detail_type",
    "job_name",
    "job_run_id",
    "state",
    "event_time",
]


def read_events(deliveries: DataFrame) -> DataFrame:
    """One typed row per delivery (repeats kept).

    ``malformed`` is true when ``body`` is not a JSON object; its decoded
    columns are then NULL. Text values are kept exactly as written; absent,
    null or non-text values give NULL, as does a ``detail`` that is not an
    object. ``event_time`` is the envelope time as a UTC instant.
    """
    paths = {
        "source": "$.source",
        "detail_type": "$['detail-type']",
        "job_name": "$.detail.jobName",
        "job_run_id": "$.detail.jobRunId",
        "state": "$.detail.state",
        "time": "$.time",
    }
    parsed = spread(deliveries).select("delivery_id", "received_at", J.parse_object(F.col("body")).alias("_doc"))
    members = parsed.select(
        "delivery_id", "received_at", "_doc", *[J.member(F.col("_doc"), p).alias(f"_{n}_v") for n, p in paths.items()]
    ).select("*", *[c for n in paths for c in J.describe(f"_{n}")])
    members = fence(members.drop(*[f"_{n}_v" for n in paths if n != "time"]))
    text = {n: J.text_only(J.JsonValue.columns(f"_{n}")) for n in paths}
    return members.select(
        "delivery_id",
        "received_at",
        F.col("_doc").isNull().alias("malformed"),
        text["source"].alias("source"),
        text["detail_type"].alias("detail_type"),
        text["job_name"].alias("job_name"),
        text["job_run_id"].alias("job_run_id"),
        text["state"].alias("state"),
        C.parse_utc_timestamp(text["time"]).alias("event_time"),
    )
