"""Strict parsing of integers and of ``id,ts,vc`` reading lines.

A number is an optional ``+`` or ``-`` followed by ASCII digits, with nothing
trimmed, and must fit its type.  Spark's cast alone would accept surrounding
spaces, so the text is matched against a pattern first; ``\\z`` rather than
``$`` keeps a trailing carriage return from matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(text: Column | str, type_name: str = "int") -> Column:
    """The integer that ``text`` spells, or null when it is not a plain integer of that type."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def reading_fields(line: Column | str) -> Column:
    """The ','-separated fields of a reading line; all fields are kept, empty ones too."""
    return F.split(_col(line), ",", -1)


def parse_reading(line: Column | str) -> Column:
    """A struct ``(id, ts, vc, reason)`` for a reading line.

    ``id`` is field 1 as is, ``ts`` field 2 as bigint and ``vc`` field 3 as int;
    extra fields are ignored.  ``reason`` is null for a valid line, otherwise a
    short text naming the first problem, and the other fields are then null.
    """
    line = _col(line)
    fields = reading_fields(line)
    n = F.size(fields)
    id_text = F.get(fields, 0)
    ts_text = F.get(fields, 1)
    vc_text = F.get(fields, 2)
    ts = parse_int_text(ts_text, "bigint")
    vc = parse_int_text(vc_text, "int")
    reason = (
        F.when(line.isNull(), F.lit("null line"))
        .when(n < 3, F.lit("fewer than three fields"))
        .when(ts.isNull(), F.lit("ts is not a bigint"))
        .when(vc.isNull(), F.lit("vc is not an int"))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, id_text).alias("id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, vc).alias("vc"),
        reason.alias("reason"),
    )


def with_parsed_reading(df: DataFrame, line: str = "value") -> DataFrame:
    """``df`` with ``id, ts, vc`` parsed from reading lines in ``line`` and ``reason``
    (null when valid, otherwise the first problem; the fields are then null).

    The same rule as ``parse_reading``, computed in stages so that the split
    and the pattern tests run once per field instead of once per use.
    """
    fields = df.withColumn("_fields", reading_fields(line))
    texts = (
        fields.withColumn("_n", F.size("_fields"))
        .withColumn("_id_text", F.get(F.col("_fields"), 0))
        .withColumn("_ts_text", F.get(F.col("_fields"), 1))
        .withColumn("_vc_text", F.get(F.col("_fields"), 2))
    )
    numbers = texts.withColumn("_ts", parse_int_text("_ts_text", "bigint")).withColumn(
        "_vc", parse_int_text("_vc_text", "int")
    )
    reason = (
        F.when(F.col(line).isNull(), F.lit("null line"))
        .when(F.col("_n") < 3, F.lit("fewer than three fields"))
        .when(F.col("_ts").isNull(), F.lit("ts is not a bigint"))
        .when(F.col("_vc").isNull(), F.lit("vc is not an int"))
    )
    checked = numbers.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return checked.select(
        *df.columns,
        F.when(ok, F.col("_id_text")).alias("id"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.col("_vc")).alias("vc"),
        "reason",
    )
