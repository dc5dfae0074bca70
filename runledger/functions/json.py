"""Typed access to JSON text held in string columns.

JSON is parsed once into a ``VARIANT`` with ``try_parse_json``; values are
then read by path. A variant keeps JSON types apart, so the number ``3.7``
and the text ``"3.7"`` can be coerced by different rules.

A :class:`JsonValue` bundles a member's variant with its JSON type name and
its text form. Jobs materialise those in one projection, so every later
expression reads plain columns instead of walking the variant again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "end of the parsed object"
#: How the type names of numbers begin; short texts compare faster than a pattern matches.
_NUMBER_KINDS = ["BIG", "INT", "SMA", "TIN", "DOU", "FLO", "DEC"]


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is one JSON object and nothing else, else NULL.

    The parser accepts text after a value. So the object is parsed as the first
    of two array items: the second is found in its place only if nothing stood
    between them.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = lambda v: text.rlike(r"^\s*\{") & (F.try_variant_get(v, "$[1]", "string") == _END)
    # A one-item array holds the parsed value, which is used twice.
    return F.get(F.transform(F.array(items), lambda v: F.when(whole(v), F.try_variant_get(v, "$[0]", "variant"))), F.lit(0))


def member(obj: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); NULL when absent or not reachable."""
    return F.try_variant_get(obj, path, "variant")


@dataclass(frozen=True)
class JsonValue:
    """A JSON member: its variant, JSON type name and text form.

    ``kind`` is STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID (JSON
    null), OBJECT<...> or ARRAY<...>, and NULL when the member is absent.
    ``raw`` is the value cast to text (numbers in decimal form).
    """

    value: Column
    kind: Column
    raw: Column

    @staticmethod
    def of(value: Column) -> JsonValue:
        return JsonValue(value, F.schema_of_variant(value), F.try_variant_get(value, "$", "string"))

    @staticmethod
    def columns(prefix: str) -> JsonValue:
        """Refer to a member materialised as ``<prefix>_v`` and described by
        :func:`describe`."""
        return JsonValue(F.col(f"{prefix}_v"), F.col(f"{prefix}_k"), F.col(f"{prefix}_r"))


def describe(prefix: str) -> list[Column]:
    """Kind and text of the materialised member ``<prefix>_v``, as
    ``<prefix>_k`` and ``<prefix>_r``."""
    v = F.col(f"{prefix}_v")
    return [F.schema_of_variant(v).alias(f"{prefix}_k"), F.try_variant_get(v, "$", "string").alias(f"{prefix}_r")]


def is_text(j: JsonValue) -> Column:
    return F.coalesce(j.kind == F.lit("STRING"), F.lit(False))


def is_number(j: JsonValue) -> Column:
    return F.coalesce(F.substring(j.kind, 1, 3).isin(_NUMBER_KINDS), F.lit(False))


def is_present(j: JsonValue) -> Column:
    """True when the key exists and is not JSON null."""
    return j.kind.isNotNull() & (j.kind != F.lit("VOID"))


def text_only(value: Column | JsonValue) -> Column:
    """The JSON text value exactly as written; NULL for any other JSON type."""
    j = value if isinstance(value, JsonValue) else JsonValue.of(value)
    return F.when(is_text(j), j.raw)


def text_or_json(value: Column | JsonValue) -> Column:
    """Text values unchanged; other JSON values (numbers, objects, ...) as
    their JSON text; NULL when absent or JSON null."""
    j = value if isinstance(value, JsonValue) else JsonValue.of(value)
    return F.when(is_text(j), j.raw).when(is_present(j), F.to_json(j.value))


def number_text(j: JsonValue) -> Column:
    """Decimal text of a JSON number, or the JSON text value with its outer
    blanks removed; NULL for other JSON types."""
    return F.when(is_number(j), j.raw).when(is_text(j), F.regexp_replace(j.raw, r"^\s+|\s+$", ""))
