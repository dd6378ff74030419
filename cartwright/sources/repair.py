"""Repair rejected log messages whose numbers were sent as text.

The message is written anew from its fields: those to repair lose their quotation
marks, all others stay as they are.  Whole numbers keep every digit; of fractions
written with more digits than a double holds, Spark keeps the nearest double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.sources.eventlog import FIELD_KINDS, INTEGER, NUMBER, SUBSCRIBED, lands, parse_log

NUMERIC_FIELDS = [name for name, kind in FIELD_KINDS.items() if kind in (NUMBER, INTEGER)]
# A JSON number between white space of any kind.
NUMBER_TEXT = r"(?U)^\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"


def _quoted(text: Column) -> Column:
    """A text as JSON writes it."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def repaired_letters(log: DataFrame) -> DataFrame:
    """The messages that landing rejects, with ``recovered``: whether numbers as text were their only fault.

    Columns: topic, partition, offset, key and timestamp as in the log; event_id (null if it is no text);
    ``repaired``, the changed fields in order, comma-joined; ``value``, the repaired message; and
    ``received``, the value as it came.  Only recovered rows have a meaningful repair."""
    rejected = parse_log(log.where(F.col("topic").isin(*SUBSCRIBED))).where(~lands())
    # an exploded array keeps Spark from parsing once for every field
    written = F.array(F.when(F.col("_object"), F.from_json(F.col("value").cast("string"), "map<string,string>")))
    kinds = F.transform_values(F.when(F.col("_object"), F.col("_json")).cast("map<string,variant>"),
                               lambda _, value: F.schema_of_variant(value))
    parts = rejected.withColumns({"_written": F.explode_outer(written), "_kinds": kinds})

    def field(entry: Column) -> Column:
        name, is_text = entry["key"], entry["value"] == "STRING"
        same_name = F.filter(F.map_entries("_written"), lambda other: other["key"] == name)
        text = F.try_element_at(same_name, F.lit(-1))["value"]  # the last of repeated names counts
        number = F.when(is_text & name.isin(*NUMERIC_FIELDS), F.regexp_extract(text, NUMBER_TEXT, 1))
        changed = F.coalesce(number != "", F.lit(False))
        kept = F.when(is_text, _quoted(text)).otherwise(F.coalesce(text, F.lit("null")))
        return F.struct(name.alias("name"), changed.alias("changed"),
                        F.concat(_quoted(name), F.lit(":"), F.when(changed, number).otherwise(kept)).alias("json"))

    fields = parts.withColumn("_fields", F.explode_outer(F.array(F.transform(F.map_entries("_kinds"), field))))
    names = F.transform(F.filter("_fields", lambda f: f["changed"]), lambda f: f["name"])
    message = F.concat(F.lit("{"), F.array_join(F.transform("_fields", lambda f: f["json"]), ","), F.lit("}"))
    repaired = fields.select(
        "topic", "partition", "offset", "key", "timestamp",
        F.try_variant_get(F.when(F.col("_ok_event_id"), F.col("_json")), "$.event_id", "string").alias("event_id"),
        F.array_join(F.array_sort(names), ",").alias("repaired"),
        message.cast("binary").alias("value"), F.col("value").alias("received"))
    return parse_log(repaired).select(*repaired.columns, lands().alias("recovered"))
