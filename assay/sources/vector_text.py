"""Parsing of pretrained word-vector text files (`word v1 ... vd` per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MAX_WORD = 60


def parse_vector_lines(lines: DataFrame, dim: int = 50) -> DataFrame:
    """(line_no, word, vector): lines with exactly `dim` numbers after the word."""
    fields = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+")
    parsed = lines.select("line_no", fields.alias("f"))
    values = F.slice("f", 2, dim)
    ok = (F.size("f") == dim + 1) & F.forall(values, lambda x: x.rlike(NUMBER))
    return parsed.where(ok).select(
        "line_no", F.substring(F.col("f")[0], 1, MAX_WORD).alias("word"),
        F.transform(values, lambda x: x.cast("float")).alias("vector"))


def first_vectors(parsed: DataFrame) -> DataFrame:
    """One vector per word (smallest line_no), zero vectors removed."""
    first = parsed.groupBy("word").agg(F.min_by(F.struct("line_no", "vector"), "line_no").alias("x"))
    out = first.select("word", "x.line_no", "x.vector")
    return out.where(F.exists("vector", lambda v: v != 0))
