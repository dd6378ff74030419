"""Slowly changing history (type 2) of a keyed source.

Each run compares the source, one row per key, with the open version of each
key, null-safely on the checked columns:

* a changed key: the open version is closed (``valid_to`` = run time) and a
  new version opens;
* an unchanged key, or one missing from the source: its open version stays;
* a new key: a first version opens.

Columns outside the checked set never make a version.  Every version carries
``scd_id`` (MD5 of key and validity start), ``updated_at`` and ``valid_from``
(the run time) and ``valid_to`` (NULL while open).  The source and the open
versions meet in one full outer join on the key; each joined row emits its
zero to two output rows, so the history is rewritten with a single shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.text import scd_id

HISTORY_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def snapshot(history: DataFrame | None, source: DataFrame, key: str, check_cols: list[str],
             as_of: str) -> DataFrame:
    """The history after one snapshot run at ``as_of`` (``yyyy-MM-dd HH:mm:ss``)."""
    run_at = F.lit(as_of).cast("timestamp_ntz")
    cols = source.columns

    def version(prefix: str, valid_to: Column | None = None, fresh: bool = False) -> Column:
        values = [F.col(f"{prefix}.{c}").alias(c) for c in cols]
        if fresh:
            meta = [scd_id(F.col(f"s.{key}"), run_at).alias("scd_id"), run_at.alias("updated_at"),
                    run_at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")]
        else:
            meta = [F.col(f"h.{c}").alias(c) for c in HISTORY_COLUMNS[:3]]
            meta.append((valid_to if valid_to is not None else F.col("h.valid_to")).alias("valid_to"))
        return F.struct(*values, *meta)

    if history is None:
        return source.select(*cols, scd_id(F.col(key), run_at).alias("scd_id"),
                             run_at.alias("updated_at"), run_at.alias("valid_from"),
                             F.lit(None).cast("timestamp_ntz").alias("valid_to"))

    closed_before = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    j = source.alias("s").join(open_rows.alias("h"), F.col(f"s.{key}") == F.col(f"h.{key}"), "full_outer")
    in_source = F.col(f"s.{key}").isNotNull()
    in_history = F.col(f"h.{key}").isNotNull()
    unchanged = reduce(lambda a, b: a & b, [_same(F.col(f"s.{c}"), F.col(f"h.{c}")) for c in check_cols])
    changed = in_source & in_history & ~unchanged

    emitted = F.array(
        F.when(in_history & ~changed, version("h")),                # stays open
        F.when(changed, version("h", valid_to=run_at)),             # closed by this run
        F.when(in_source & (changed | ~in_history), version("s", fresh=True)),  # opens
    )
    rewritten = j.select(F.inline(F.filter(emitted, lambda v: v.isNotNull())))
    return closed_before.select(*rewritten.columns).unionByName(rewritten)


def update_rows(df: DataFrame, column: str, value, where: Column) -> DataFrame:
    """A corrected copy of ``df``: ``column`` set to ``value`` where ``where``
    holds.  The original table is never changed."""
    return df.withColumn(column, F.when(where, F.lit(value).cast(df.schema[column].dataType))
                         .otherwise(F.col(column)))


def versions(history: DataFrame, key: str, *columns: str) -> DataFrame:
    """Every version of every key with its number from 1, ``columns`` and validity, oldest first."""
    by_age = Window.partitionBy(key).orderBy("valid_from")
    return (history.select(key, F.row_number().over(by_age).alias("version"), *columns, "valid_from", "valid_to")
            .orderBy("valid_from", key))
