"""Typed reads from JSON text through Spark's variant type.

`try_parse_json` rejects malformed text without failing the job, and variant
numbers keep their exact decimal digits, so prices convert to decimals without a
detour through doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def parse_json(col: Column | str) -> Column:
    """Variant of the JSON text, or null when it is null or malformed."""
    return F.try_parse_json(F.col(col) if isinstance(col, str) else col)


def is_object(v: Column, text: Column) -> Column:
    """True when `text` parsed (`v` is its variant) and is a JSON object: valid JSON whose
    first non-blank character is '{'. Cheaper than describing the whole parsed value."""
    return F.coalesce(v.isNotNull() & text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def number_at(v: Column, path: str, type_: str) -> Column:
    """The number at `path` cast to `type_`; null when missing, null, not a number or out of range."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node).rlike(_NUMERIC), F.try_variant_get(node, "$", type_))
