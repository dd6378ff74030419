"""Loads of CSV exports into typed tables, and summary exports back out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.schemas import MARKETPLACE_RAW
from cartwright.sources import csvio


def load_marketplace_csv(spark: SparkSession, csv_dir: str, out_dir: str,
                         tables=tuple(MARKETPLACE_RAW)) -> dict[str, DataFrame]:
    """Load each ``<csv_dir>/<table>`` CSV export with its declared types
    (any malformed value fails the load), write it as Parquet under
    ``out_dir`` and return the written tables."""
    loaded = {}
    for name in tables:
        df = csvio.load_csv(spark, f"{csv_dir}/{name}", MARKETPLACE_RAW[name])
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        loaded[name] = spark.read.parquet(f"{out_dir}/{name}")
    return loaded


def load_tolerant(spark: SparkSession, csv_path: str, table: str, out_dir: str) -> DataFrame:
    """Load one export skipping rows that do not parse: loaded rows go to
    ``<out_dir>/<table>``, each rejected line's raw text to
    ``<out_dir>/<table>_rejected``.  Returns the two counts."""
    loaded, rejected = csvio.load_csv_tolerant(spark, csv_path, MARKETPLACE_RAW[table])
    loaded.write.mode("errorifexists").parquet(f"{out_dir}/{table}")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/{table}_rejected")
    ok = spark.read.parquet(f"{out_dir}/{table}")
    bad = spark.read.parquet(f"{out_dir}/{table}_rejected")
    return (ok.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("loaded").alias("outcome"), "rows")
            .unionByName(bad.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("rejected").alias("outcome"), "rows")))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same rows as multisets."""
    key = [F.col(c) for c in a.columns]
    ca = a.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    cb = b.select(*a.columns).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return ca.exceptAll(cb).isEmpty() and cb.exceptAll(ca).isEmpty()
