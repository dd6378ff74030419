"""Declared data tests: not-null and unique, and their report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.text import pipe_joined
from cartwright.operators.fraud import check_unique


def check_not_null(relation: DataFrame, model: str, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, as ``model, column, row_text``."""
    return relation.where(F.col(column).isNull()).select(
        F.lit(model).alias("model"), F.lit(column).alias("column"),
        pipe_joined(*[F.col(c) for c in relation.columns]).alias("row_text"))


def not_null_failures(tests: list[tuple[str, str, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [check_not_null(df, model, column) for model, column, df in tests])


def quality_report(not_null_tests: list[tuple[str, str, DataFrame]],
                   unique_tests: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per test: failing rows for not-null, repeated values for
    unique; warn and error flags are set exactly when there are failures."""
    parts = [df.select(F.lit(f"not_null_{model}_{column}").alias("test"),
                       F.count_if(F.col(column).isNull()).alias("failures"))
             for model, column, df in not_null_tests]
    parts += [check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
              .select(F.lit(f"unique_{model}_{column}").alias("test"), "failures")
              for model, column, df in unique_tests]
    report = reduce(DataFrame.unionByName, parts)
    failing = F.col("failures") != 0
    return report.select("test", F.col("failures").cast("bigint"), failing.alias("should_warn"),
                         failing.alias("should_error"))
