"""Shuffle documents into shards in two passes, with memory for one bucket at a time.

The first pass scatters the rows: a seeded hash picks the shard, another one a
bucket of that shard, and the number of buckets follows from the size of the
data so that each fits in memory.  The second pass puts the rows of each bucket
in a fixed order, shuffles them with a generator seeded by shard and bucket, and
writes them.  Shard and order depend only on the rows and the seed, so a retried
task writes the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 8_000_000


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard of a key: the one for which the key's hash is largest.

    Key and number of shards decide alone.  One more shard takes its keys from
    all the others and moves no key between them.  A null key has a shard too.
    """
    draws = F.array(*[F.xxhash64(F.lit(seed), F.lit(shard), key) for shard in range(shards)])
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def text_bytes(text: Column) -> Column:
    """Size of a text in a shard: its UTF-8 bytes (null: none) and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, shards: int, path: str, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Shuffle ``docs`` (doc_id, text) into ``shards`` folders ``shard=<n>`` of Parquet files at ``path``.

    Columns: doc_id, text, bucket, place (in the bucket, from 0); the order of a
    shard is by bucket and place.  Null texts and repeated rows are kept.  Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(text_bytes(F.col("text")))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    scattered = docs.withColumns({
        "shard": shard_of(F.col("doc_id"), shards, seed),
        "bucket": F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(buckets))})

    def shuffled(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
        order = np.arange(len(rows))
        np.random.default_rng([seed, *map(int, key)]).shuffle(order)  # Fisher-Yates, in place
        return rows.iloc[order].assign(place=np.arange(len(rows)))

    (scattered.groupBy("shard", "bucket")
     .applyInPandas(shuffled, "doc_id long, text string, shard int, bucket long, place long")
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows written at ``path`` with ``slot``, their place in the shard from 0 without gaps."""
    rows = spark.read.schema("doc_id long, text string, bucket long, place long, shard int").parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "bucket").count()
              .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("bucket_start")))
    return (rows.join(starts, ["shard", "bucket"])
            .select("doc_id", "text", "shard", (F.col("bucket_start") + F.col("place")).alias("slot")))
