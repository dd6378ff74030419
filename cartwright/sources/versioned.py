"""Tables that are replaced atomically by writing whole new versions.

Plain Parquet cannot be updated in place, and a job must not overwrite the
files it is reading.  A table here is a folder of numbered versions
(``v=00000001``...).  A merge computes the complete new state, writes it as
the next version and only then is it visible: readers take the newest
version whose write finished (Spark's ``_SUCCESS`` marker).  Older versions
stay readable for jobs that started before, and for audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self, unfinished: bool = False) -> list[int]:
        """The versions present, oldest first; those a crash left half written only on request."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and (unfinished or fs.exists(jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS"))):
                done.append(int(name[2:]))
        return sorted(done)

    def current_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def read(self, schema=None) -> DataFrame | None:
        """The newest complete version, or None for a table never written."""
        version = self.current_version()
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(version))

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it read back."""
        version = max(self.versions(unfinished=True), default=0) + 1
        df.write.mode("errorifexists").parquet(self.path(version))
        return self.spark.read.parquet(self.path(version))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible one)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class DatedTable:
    """A table stored by day, of which a load writes only the days that it changes.

    Every load writes its days into a folder of its own.  A small manifest then tells for each
    day which load wrote it last; readers follow the newest complete manifest, so they see a load
    whole or not at all, also after a crash.  ``time_column`` gives the day of a row and is never null.
    """

    def __init__(self, spark: SparkSession, root: str, time_column: str):
        self.spark, self.time_column = spark, time_column
        self.manifest, self.loads = VersionedTable(spark, f"{root}/manifest"), VersionedTable(spark, f"{root}/loads")
        self.empty = VersionedTable(spark, f"{root}/empty")

    def days(self) -> DataFrame | None:
        """Each day with the number of the load that wrote it, and its rows; None for a table never written."""
        return self.manifest.read()

    def read(self) -> DataFrame | None:
        days = self.days()
        return None if days is None else self._rows(days).drop("day")

    def _rows(self, days: DataFrame) -> DataFrame:
        """The rows of some days, which are few enough for a list, with their ``day``."""
        empty = self.empty.read().withColumn("day", F.lit(None).cast("date"))
        paths = [f"{self.loads.path(row['load'])}/day={row['day']}" for row in days.collect()]
        if not paths:
            return empty
        rows = self.spark.read.schema(empty.schema).option("basePath", self.loads.root).parquet(*paths)
        return rows.select(*empty.columns)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write all days anew."""
        self.empty.replace(rows.limit(0))
        return self._commit(rows.withColumn("day", F.to_date(self.time_column)), [])

    def merge(self, delta: DataFrame, key: str) -> DataFrame:
        """Replace the rows whose ``key`` is in ``delta`` (one row a key) and insert the others."""
        days = self.days()
        if days is None:
            return self.replace(delta)
        delta = delta.select(*self.empty.read().columns).withColumn("day", F.to_date(self.time_column))
        replaced = self._rows(days).select(key, "day").join(delta.select(key), key, "left_semi")
        changed = [row["day"] for row in delta.select("day").union(replaced.select("day")).distinct().collect()]
        if not changed:
            return self.read()
        kept = self._rows(days.where(F.col("day").isin(changed))).join(delta.select(key), key, "left_anti")
        return self._commit(kept.unionByName(delta), days.where(~F.col("day").isin(changed)).collect())

    def _commit(self, rows: DataFrame, unchanged: list) -> DataFrame:
        load = max(self.loads.versions(unfinished=True), default=0) + 1
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(self.loads.path(load))
        entries = "day date, load int, rows long"
        written = self.spark.createDataFrame([], entries)
        if any_day(self.spark, self.loads.path(load)):
            written = (self.spark.read.parquet(self.loads.path(load)).groupBy(F.col("day").cast("date").alias("day"))
                       .agg(F.lit(load).alias("load"), F.count(F.lit(1)).alias("rows")))
        self.manifest.replace(written.unionByName(self.spark.createDataFrame(unchanged, entries)).coalesce(1))
        return self.read()


def any_day(spark: SparkSession, path: str) -> bool:
    """Whether a table partitioned by day has any rows; Spark writes no folder for a day without."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return any(status.getPath().getName().startswith("day=") for status in files)
