"""Erase users from stored tables, wherever a row mentions them.

A row mentions a user if any of its text or binary columns holds the id, with no
ASCII letter or digit directly before or after it; ids inside session ids, keys and
messages that cannot be decoded count too.

Rows are grouped by the set of users they mention before the requests are looked
up, so a user with a large share of all rows is one entry there, and the requests
can be of any number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.session import work_folder
from cartwright.sources.versioned import DatedTable, VersionedTable

USER_ID = "user-[0-9]+"


def mentioned_users(table: DataFrame, pattern: str = USER_ID) -> Column:
    """The distinct ids that a row mentions, in order and comma-joined; empty for none."""
    texts = [F.decode(F.col(f"`{field.name}`"), "ISO-8859-1") if field.dataType.typeName() == "binary" else F.col(f"`{field.name}`")
             for field in table.schema if field.dataType.typeName() in ("binary", "string")]
    found = F.regexp_extract_all(F.concat_ws("\n", *texts), F.lit(f"(?<![A-Za-z0-9])({pattern})(?![A-Za-z0-9])"), F.lit(1))
    return F.array_join(F.array_sort(F.array_distinct(found)), ",")


def erase_users(spark: SparkSession, stores: dict[str, VersionedTable | DatedTable], requests: DataFrame,
                pattern: str = USER_ID) -> DataFrame:
    """Erase all rows that mention a user of ``requests`` (user_id, each matching ``pattern``) from the stores.

    Each store is replaced in one step, and only if it mentions such a user, so a run can be repeated after
    a crash.  Returns per store: rows_before, erased, and users, the requested users found there.

    Readers no longer see the erased rows, but the files of a store's earlier versions still hold them:
    the owner of the storage has to remove those."""
    folder, report = work_folder(spark, "erase-users"), []
    requests.select("user_id").distinct().write.parquet(f"{folder}/requests")
    requested = spark.read.parquet(f"{folder}/requests")
    for name, store in stores.items():
        rows = store.read()
        marked = rows.withColumn("_users", mentioned_users(rows, pattern))
        marked.groupBy("_users").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/{name}/sets")
        sets = spark.read.parquet(f"{folder}/{name}/sets")
        (sets.select("_users", "rows", F.explode(F.split("_users", ",")).alias("user_id")).join(requested, "user_id")
         .groupBy("_users", "rows").agg(F.collect_list("user_id").alias("found")).write.parquet(f"{folder}/{name}/hit"))
        hit = spark.read.parquet(f"{folder}/{name}/hit")  # written, so that Spark knows its size when it joins
        before = sets.agg(F.sum("rows")).first()[0] or 0
        erased = hit.agg(F.sum("rows")).first()[0] or 0
        users = hit.select(F.explode("found")).distinct().count()
        if erased:
            store.replace(marked.join(hit, "_users", "left_anti").drop("_users"))
        report.append((name, before, erased, users))
    return spark.createDataFrame(report, "store string, rows_before long, erased long, users long")
