"""Running folds with the caller's own merge function, safe for hot keys.

``running_aggregates`` covers the aggregates that Spark has built in.  Here the
caller says how two neighbouring stretches of a key's rows merge into one.
The rows are cut into chunks of the order, each chunk is folded on its own, and
the fold of all earlier chunks is merged in afterwards, so no task ever holds a
whole key.  That needs a merge function that is associative:
``merge(merge(a, b), c) == merge(a, merge(b, c))``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK, ROWS_PER_CHUNK_CONF, order_cuts, with_chunk
from keyflow.session import checkpointed, int_conf

Merge = Callable[[dict, dict], dict]

_KEY, _CHUNK = "_fold_key", "_scan_chunk"


def _walk(rows: DataFrame, parts: list[str], order: list[str], merge: Merge) -> DataFrame:
    """Per group of ``parts`` in ``order``: ``after`` becomes the fold up to each row, ``before`` that of earlier rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            at, kind = batch.schema.get_field_index("after"), batch.schema.field("after").type
            before, after = [], []
            for *key, element in zip(*[batch.column(c).to_pylist() for c in [*parts, "after"]]):
                if key != group:
                    group, state = key, None
                before.append(state)
                state = element if state is None else merge(state, element)
                after.append(state)
            yield batch.set_column(at, "after", pa.array(after, kind)).append_column("before", pa.array(before, kind))

    schema = StructType([*rows.schema.fields, StructField("before", rows.schema["after"].dataType)])
    return rows.sortWithinPartitions(*parts, *order).mapInArrow(run, schema)


def running_fold(
    df: DataFrame, keys: list[str], order: list[str], element: Column, merge: Merge,
    dedup: bool = False, rows_per_chunk: int | None = None,
) -> DataFrame:
    """``df`` with ``before`` and ``after``: the fold of the key's rows before, and up to, each row.

    ``element`` is a struct made from one row, and ``merge`` joins two such
    structs, given as dicts, the earlier one first.  ``before`` is null at a key's first
    row.  ``order`` must be unique within a key, its first column a number; with
    ``dedup``, rows equal in ``order`` are copies and count once.
    """
    if rows_per_chunk is None:
        rows_per_chunk = int_conf(df.sparkSession, ROWS_PER_CHUNK_CONF, DEFAULT_ROWS_PER_CHUNK)
    parts = [_KEY, _CHUNK]
    chunked = with_chunk(df, order[0], order_cuts(df, order[0], rows_per_chunk))
    rows = chunked.withColumn(_KEY, F.struct(*keys)).withColumn("after", element).repartition(*parts)
    if dedup:
        rows = rows.dropDuplicates([*parts, *order])
    local = checkpointed(_walk(rows, parts, order, merge))
    ends = local.groupBy(*parts).agg(F.max_by("after", F.struct(*order)).alias("after"))
    carry = _walk(ends.repartition(_KEY), [_KEY], [_CHUNK], merge).select(*parts, F.col("before").alias("_carry"))

    def add_carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            carried = batch.column("_carry").to_pylist()
            for name in ("before", "after"):
                at = batch.schema.get_field_index(name)
                merged = [x if c is None else c if x is None else merge(c, x) for c, x in zip(carried, batch.column(at).to_pylist())]
                batch = batch.set_column(at, name, pa.array(merged, batch.schema.field(name).type))
            yield batch

    joined = local.join(carry, parts, "left").select(*df.columns, "before", "after", "_carry")
    return joined.mapInArrow(add_carry, joined.schema).drop("_carry")
