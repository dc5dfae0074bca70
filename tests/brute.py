"""Plain-Python versions of the ingest rules, row by row, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?$")
PLAIN = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+$")
INFINITY = {"inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"}
ABSENT = object()

# (payload key, column, kind, precision, scale, required, max length, violation code)
FIELDS = [
    ("JobName", "job_name", "text", None, None, True, 255, None),
    ("Id", "job_run_id", "text", None, None, True, 255, None),
    ("JobRunState", "job_state", "text", None, None, True, 50, None),
    ("StartedOn", "started_on", "ts", None, None, False, None, "started_on_invalid"),
    ("CompletedOn", "completed_on", "ts", None, None, False, None, "completed_on_invalid"),
    ("ExecutionTime", "execution_time_seconds", "dec", 12, 2, False, None, "execution_time_out_of_range"),
    ("ErrorMessage", "error_message", "text", None, None, False, None, None),
    ("MaxCapacity", "max_capacity", "dec", 8, 2, False, None, "max_capacity_out_of_range"),
    ("AllocatedCapacity", "allocated_capacity", "int", None, None, False, None, "allocated_capacity_out_of_range"),
    ("DPUSeconds", "dpu_seconds", "dec", 14, 4, False, None, "dpu_seconds_out_of_range"),
]


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_object(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def coerce_text(v):
    if v is ABSENT or v is None:
        return None, False
    if isinstance(v, str):
        return v, False
    return json.dumps(v, separators=(",", ":")), False


def coerce_ts(v):
    if v is ABSENT or v is None:
        return None, False
    if isinstance(v, str):
        m = ISO.match(v)
        if m:
            zone = m.group(5) or "+00:00"
            zone = "+00:00" if zone == "Z" else zone
            if len(zone) == 3:
                zone += ":00"
            elif ":" not in zone:
                zone = zone[:3] + ":" + zone[3:]
            time_part = m.group(2)
            if m.group(3) is None:
                time_part += ":00"
            if m.group(4) and len(m.group(4)) > 7:
                time_part = time_part[: len(time_part) - len(m.group(4)) + 7]
            try:
                t = dt.datetime.fromisoformat(f"{m.group(1)}T{time_part}{zone}")
                return t.astimezone(dt.timezone.utc).replace(tzinfo=None), False
            except ValueError:
                pass
    return None, True


def coerce_dec(v, precision, scale):
    if v is ABSENT or v is None:
        return None, False
    if is_number(v):
        if isinstance(v, float) and math.isinf(v):
            return None, True
        text = repr(v) if isinstance(v, float) else str(v)
    elif isinstance(v, str):
        text = v.strip()
        if text.lower() in INFINITY:
            return None, True
        if not PLAIN.match(text):
            return None, False
    else:
        return None, False
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None, False
    if abs(d) >= Decimal(10) ** (precision - scale):
        return None, True
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** (precision - scale):
        return None, True
    return q, False


def coerce_int(v):
    if v is ABSENT or v is None:
        return None, False
    if is_number(v):
        if isinstance(v, float) and (math.isinf(v) or math.isnan(v)):
            return None, True
        n = math.trunc(Decimal(repr(v)) if isinstance(v, float) else v)
    elif isinstance(v, str) and INTEGER.match(v.strip()):
        n = int(v.strip())
    else:
        return None, False
    if -(2**31) <= n <= 2**31 - 1:
        return n, False
    return None, True


def coerce(payload: dict) -> tuple[dict, list[str]]:
    row, codes = {}, []
    for key, col, kind, p, s, required, max_len, code in FIELDS:
        v = payload.get(key, ABSENT)
        if kind == "text":
            value, bad = coerce_text(v)
        elif kind == "ts":
            value, bad = coerce_ts(v)
        elif kind == "dec":
            value, bad = coerce_dec(v, p, s)
        else:
            value, bad = coerce_int(v)
        row[col] = value
        if bad:
            codes.append(code)
        if required and value is None:
            codes.append(f"{col}_null")
        if max_len is not None and value is not None and len(value.rstrip(" ")) > max_len:
            codes.append(f"{col}_too_long")
    return row, sorted(codes)
