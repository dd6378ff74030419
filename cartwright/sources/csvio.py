"""CSV exports and loads: summaries, raw warehouse tables and seeds.

CSV text is UTF-8, comma separated, quoted with ``"`` and inner quotes
doubled, with line breaks kept inside quoted fields (``multiLine``) and an
empty unquoted field for NULL.  Loads always declare their schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartwright.sources.versioned import path_exists

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "nullValue": "", "encoding": "UTF-8",
               # Keep padding: values such as ' books ' must survive a round trip.
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows as CSV with a header and the frame's column order: NULL is
    an empty unquoted field, an empty string is quoted."""
    (df.write.mode(mode).options(**CSV_OPTIONS)
     .option("timestampNTZFormat", WRITE_TIME_FORMAT).option("timestampFormat", WRITE_TIME_FORMAT)
     .option("escapeQuotes", "true").csv(path))


def _reader(spark: SparkSession, schema: StructType, mode: str):
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", mode)
            .option("timestampNTZFormat", READ_TIME_FORMAT).option("timestampFormat", READ_TIME_FORMAT))


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Strict load: any value that does not fit its declared type fails it."""
    return _reader(spark, schema, "FAILFAST").csv(path)


def load_csv_tolerant(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Tolerant load: rows that parse, and the raw text of those that do not.

    The full-width parse (with a corrupt-record column) is materialised once
    as a reliable checkpoint: a malformed value is only noticed when its
    column is parsed, so splitting a pruned read would miss it."""
    with_corrupt = StructType(list(schema.fields) + [StructField("_corrupt_record", schema.fields[0].dataType)])
    parsed = (_reader(spark, with_corrupt, "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "_corrupt_record").csv(path).checkpoint(eager=True))
    loaded = parsed.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    rejected = parsed.where(F.col("_corrupt_record").isNotNull()).select(
        F.col("_corrupt_record").alias("raw_line"))
    return loaded, rejected


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A small lookup CSV; a leading byte-order mark is stripped by the reader."""
    return _reader(spark, schema, "FAILFAST").csv(path)


def read_summary(spark: SparkSession, path: str, schema: StructType, newest_first: bool = False) -> DataFrame:
    """An exported summary for the dashboard, sorted by time; a path that
    does not exist gives an empty frame with the same columns."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = _reader(spark, schema, "FAILFAST").csv(path)
    return df.orderBy(F.desc("timestamp") if newest_first else F.asc("timestamp"))
