"""Incremental loads: what is newer than a table's high-water mark.

A load keeps only rows strictly newer than the newest row already in the
target; rows at or before the mark are skipped even if they differ.  An empty
or missing target takes the whole load.  The high-water mark is the one value collected to the driver; it
becomes a literal filter that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame | None, column: str) -> str | None:
    """The largest value as text: unlike a Python datetime, it has no zone of the driver's."""
    if target is None:
        return None
    return target.agg(F.max(column).cast("string")).first()[0]


def rows_after_high_water(target: DataFrame | None, load: DataFrame, column: str) -> DataFrame:
    """Rows of ``load`` strictly newer than the target's newest ``column``."""
    mark = high_water_mark(target, column)
    return load if mark is None else load.where(F.col(column) > F.lit(mark).cast(target.schema[column].dataType))
