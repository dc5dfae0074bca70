"""The field mapping: one list from which projection, schema and checks derive.

Each :class:`Field` names a payload key, the run-table column it fills, the
coercion that turns the loosely typed JSON value into the column type, and
the checks the stored table enforces (required, maximum text length). Adding
or removing a field changes the normalised projection, the output schema and
the constraint check together.

A coercion is a callable ``JsonValue -> (value, violated)``; see
:mod:`runledger.functions.coerce`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.functions import coerce as C
from runledger.functions import json as J

Coercion = Callable[[J.JsonValue], tuple[Column, Column]]


@dataclass(frozen=True)
class Field:
    key: str
    column: str
    dtype: T.DataType
    coerce: Coercion
    required: bool = False
    max_length: int | None = None
    # Code reported when ``coerce`` flags a value; defaults by type.
    violation: str | None = None

    def violation_code(self) -> str:
        if self.violation:
            return self.violation
        if isinstance(self.dtype, T.TimestampType):
            return f"{self.column}_invalid"
        return f"{self.column}_out_of_range"


def text_field(key: str, column: str, required: bool = False, max_length: int | None = None) -> Field:
    return Field(key, column, T.StringType(), C.coerce_text, required, max_length)


def timestamp_field(key: str, column: str) -> Field:
    return Field(key, column, T.TimestampType(), C.coerce_timestamp)


def decimal_field(key: str, column: str, precision: int, scale: int, violation: str | None = None) -> Field:
    return Field(
        key,
        column,
        T.DecimalType(precision, scale),
        lambda v: C.coerce_decimal(v, precision, scale),
        violation=violation,
    )


def int_field(key: str, column: str) -> Field:
    return Field(key, column, T.IntegerType(), C.coerce_int)


def lenient(field: Field) -> Field:
    """The same field, but a value that does not fit is NULL and refuses no run."""
    return replace(field, coerce=lambda value: (field.coerce(value)[0], F.lit(False)))


# The ten payload keys a run snapshot contributes to the run table, with the
# column, type and limits each one is stored under.
RUN_FIELDS: tuple[Field, ...] = (
    text_field("JobName", "job_name", required=True, max_length=255),
    text_field("Id", "job_run_id", required=True, max_length=255),
    text_field("JobRunState", "job_state", required=True, max_length=50),
    timestamp_field("StartedOn", "started_on"),
    timestamp_field("CompletedOn", "completed_on"),
    decimal_field("ExecutionTime", "execution_time_seconds", 12, 2, violation="execution_time_out_of_range"),
    text_field("ErrorMessage", "error_message"),
    decimal_field("MaxCapacity", "max_capacity", 8, 2),
    int_field("AllocatedCapacity", "allocated_capacity"),
    decimal_field("DPUSeconds", "dpu_seconds", 14, 4),
)

MAPPED_KEYS = [f.key for f in RUN_FIELDS]


def field_columns(fields: Sequence[Field]) -> list[str]:
    return [f.column for f in fields]


def payload_members(payload: Column, fields: Sequence[Field] = RUN_FIELDS) -> tuple[list[Column], list[Column]]:
    """Two projection steps that materialise each field's JSON member, then
    its kind and text, as ``_f<i>_v/_k/_r`` columns."""
    first = [J.member(payload, f"$.{_path_key(f.key)}").alias(f"_f{i}_v") for i, f in enumerate(fields)]
    second = [c for i in range(len(fields)) for c in J.describe(f"_f{i}")]
    return first, second


def coerce_members(fields: Sequence[Field] = RUN_FIELDS) -> tuple[list[Column], Column]:
    """Typed columns for every field, and the sorted array of violation
    codes, from members materialised by :func:`payload_members`.

    Absent and JSON-null keys give NULL; keys not in ``fields`` are ignored.
    """
    values: list[Column] = []
    checks: list[Column] = []
    for i, f in enumerate(fields):
        value, violated = f.coerce(J.JsonValue.columns(f"_f{i}"))
        value = value.cast(f.dtype)
        values.append(value.alias(f.column))
        checks.append(F.when(violated, F.lit(f.violation_code())))
        if f.required:
            checks.append(F.when(value.isNull(), F.lit(f"{f.column}_null")))
        if f.max_length is not None:
            # Text may exceed the limit only by trailing blanks, which a
            # VARCHAR(n) column cuts off instead of refusing.
            checks.append(
                F.when(F.length(F.rtrim(value)) > F.lit(f.max_length), F.lit(f"{f.column}_too_long"))
            )
    violations = F.array_sort(F.array_compact(F.array(*checks)))
    return values, violations


def _path_key(key: str) -> str:
    if key.isidentifier():
        return key
    return "['" + key.replace("'", "\\'") + "']"


def python_field(
    key: str,
    column: str,
    dtype: T.DataType,
    convert: Callable[[object], object],
    required: bool = False,
    max_length: int | None = None,
) -> Field:
    """A field coerced by any one-argument Python callable.

    The JSON value reaches ``convert`` as the Python value ``json.loads``
    gives (str, int, float, bool, list, dict); a ``ValueError`` or
    ``TypeError`` from it gives NULL, as does an absent or null value. The
    callable runs in a pandas UDF, one Arrow batch at a time, so prefer the
    built-in coercions for hot fields.
    """
    import json

    import pandas as pd

    def one(text):
        if text is None:
            return None
        value = json.loads(text)
        if value is None:
            return None
        try:
            return convert(value)
        except (ValueError, TypeError):
            return None

    def convert_batch(texts):
        return texts.map(one)

    # Series -> Series marks a scalar pandas UDF (annotations are resolved
    # here because this module postpones annotation evaluation).
    convert_batch.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    apply = F.pandas_udf(convert_batch, dtype)

    def coerce(value: J.JsonValue) -> tuple[Column, Column]:
        return apply(F.to_json(value.value)), F.lit(False)

    return Field(key, column, dtype, coerce, required, max_length)
