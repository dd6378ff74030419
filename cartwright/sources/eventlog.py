"""The message log: decoding, validation, dead letters and traffic figures.

A log row is ``key, value, topic, partition, offset, timestamp`` as Spark's
Kafka source produces it; a batch DataFrame of that shape is a replay.  The
value is parsed once into Spark's VARIANT type, which keeps JSON's own types,
so a number sent as text, a JSON ``null`` and an absent field are told apart
without any Python code.

A message is classified as a *deserialization error* when its value has zero
bytes, is not valid UTF-8 or is not JSON, and as a *processing error* when
the value is NULL, is JSON but not an object, or lacks a field the consumer
needs (absent, JSON null or of the wrong type).  Rejected messages are kept,
with the payload decoded with U+FFFD for invalid bytes, in a dead-letter
table and count in no summary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.schemas import MONEY

BEHAVIOR_TOPIC = "shop.user.behavior"
ORDERS_TOPIC = "shop.orders"
PAYMENTS_TOPIC = "shop.payments"
ALERTS_TOPIC = "shop.fraud.alerts"
SUBSCRIBED = (BEHAVIOR_TOPIC, ORDERS_TOPIC, PAYMENTS_TOPIC)

DESERIALIZATION_ERROR = "Deserialization error"
PROCESSING_ERROR = "Processing error"

# An array of the message and this mark parses only if the message is one whole JSON value.
END_OF_VALUE = "end of value"
EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z$"

# JSON type each field must have on the wire.
TEXT, NUMBER, INTEGER, TIME = "text", "number", "integer", "time"
FIELD_KINDS = {
    "event_id": TEXT, "user_id": TEXT, "timestamp": TIME, "action": TEXT, "product_id": TEXT,
    "category": TEXT, "price": NUMBER, "device": TEXT, "country": TEXT, "session_id": TEXT,
    "order_id": TEXT, "quantity": INTEGER, "unit_price": NUMBER, "order_total": NUMBER,
    "status": TEXT, "warehouse_id": TEXT, "payment_id": TEXT, "amount": NUMBER, "currency": TEXT,
    "payment_method": TEXT, "account_age_days": INTEGER,
}

# Decoded event columns per topic, in output order.
TOPIC_COLUMNS = {
    BEHAVIOR_TOPIC: ["event_id", "user_id", "timestamp", "action", "product_id", "category", "price",
                     "device", "country", "session_id"],
    ORDERS_TOPIC: ["event_id", "timestamp", "order_id", "user_id", "product_id", "category",
                   "quantity", "unit_price", "order_total", "status", "warehouse_id"],
    PAYMENTS_TOPIC: ["event_id", "timestamp", "payment_id", "order_id", "user_id", "amount",
                     "currency", "payment_method", "status", "account_age_days"],
}

CHECKED_STATUSES = ("initiated", "success")
PAYMENT_CHECKED_FIELDS = ("amount", "account_age_days", "user_id", "payment_id", "order_id")


class Need:
    """Fields a reader needs from one topic: always ``fields``; when the
    status is initiated or success, also ``checked_fields``."""

    def __init__(self, fields, checked_fields=()):
        self.fields = ("timestamp",) + tuple(fields)
        self.checked_fields = tuple(checked_fields)


# What landing (ingest) requires per topic.
INGEST_NEEDS = {
    BEHAVIOR_TOPIC: Need(("action", "product_id", "category", "device", "country")),
    ORDERS_TOPIC: Need(("status", "order_total", "quantity", "product_id", "category", "warehouse_id")),
    PAYMENTS_TOPIC: Need(("status",), PAYMENT_CHECKED_FIELDS),
}

# Consumer groups, the topics they read and what each needs.
CONSUMER_NEEDS = {
    "analytics": {BEHAVIOR_TOPIC: Need(("action", "product_id", "category", "device", "country")),
                  ORDERS_TOPIC: Need(("status", "order_total"))},
    "inventory": {ORDERS_TOPIC: Need(("status", "quantity", "product_id", "category", "warehouse_id"))},
    "fraud": {PAYMENTS_TOPIC: Need(("status",), PAYMENT_CHECKED_FIELDS),
              ORDERS_TOPIC: Need(("status",))},
}


def _field(name: str) -> Column:
    return F.variant_get(F.col("_json"), f"$.{name}", "variant")


def _kind_ok(name: str) -> Column:
    kind = FIELD_KINDS[name]
    t = F.schema_of_variant(_field(name))
    if kind == TEXT:
        return F.coalesce(t == "STRING", F.lit(False))
    if kind == INTEGER:
        return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))
    if kind == NUMBER:
        number = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.coalesce(number & _typed(name).isNotNull(), F.lit(False))
    return F.coalesce((t == "STRING") & _typed(name).isNotNull(), F.lit(False))


def _typed(name: str) -> Column:
    kind = FIELD_KINDS[name]
    if kind == TEXT:
        return F.try_variant_get(F.col("_json"), f"$.{name}", "string")
    if kind == INTEGER:
        return F.try_variant_get(F.col("_json"), f"$.{name}", "bigint")
    if kind == NUMBER:
        exact = F.try_variant_get(F.col("_json"), f"$.{name}", "decimal(38,10)")
        return F.bround(exact, 2).try_cast(MONEY)
    text = F.try_variant_get(F.col("_json"), f"$.{name}", "string")
    return F.when(text.rlike(EVENT_TIME), text.try_cast("timestamp"))


def parse_log(log: DataFrame) -> DataFrame:
    """Add the parse state of each message: ``_bytes`` (NULL for a NULL
    value), ``_utf8``, ``_json`` (VARIANT or NULL), ``_object`` and
    ``_ok_<field>`` flags.

    An amount too large for money is not of its type.  The parse is the
    element of an exploded array: Spark copies neither filters nor expressions
    through that, so each message is parsed once."""
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last of repeated keys counts
    text = F.col("value").cast("string")
    parses = F.array(F.when(F.is_valid_utf8(text) & (F.length("value") > 0), F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f', "{END_OF_VALUE}"]')))))
    whole = F.transform(parses, lambda both: F.when(
        F.try_variant_get(both, "$[1]", "string") == END_OF_VALUE, F.variant_get(both, "$[0]", "variant")))
    parsed = (log.select("*", F.explode_outer(whole).alias("_json"))
              .withColumns({"_bytes": F.length("value"), "_utf8": F.is_valid_utf8(text)}))
    parsed = parsed.withColumn("_object", F.coalesce(
        F.schema_of_variant("_json").startswith("OBJECT"), F.lit(False)))
    return parsed.select("*", *[_kind_ok(f).alias(f"_ok_{f}") for f in FIELD_KINDS])


def _accepts(need: Need) -> Column:
    ok = reduce(lambda a, b: a & b, [F.col(f"_ok_{f}") for f in need.fields])
    if need.checked_fields:
        checked = reduce(lambda a, b: a & b, [F.col(f"_ok_{f}") for f in need.checked_fields])
        gate = _typed("status").isin(*CHECKED_STATUSES)
        ok = ok & (~gate | checked)
    return F.col("_object") & ok


def lands() -> Column:
    """Whether a parsed message of any subscribed topic is accepted for landing."""
    return F.coalesce(*[F.when(F.col("topic") == topic, _accepts(need)) for topic, need in INGEST_NEEDS.items()], F.lit(False))


def _error(need: Need) -> Column:
    """Reason class of a rejected message, NULL when it is accepted."""
    not_json = (F.col("_bytes") == 0) | ~F.col("_utf8") | F.col("_json").isNull()
    return (F.when(F.col("value").isNull(), F.lit(PROCESSING_ERROR))
            .when(not_json, F.lit(DESERIALIZATION_ERROR))
            .when(~_accepts(need), F.lit(PROCESSING_ERROR)))


def _payload() -> Column:
    return F.when(F.col("value").isNull() | (F.col("_bytes") == 0), F.lit("empty")).otherwise(
        F.make_valid_utf8(F.col("value").cast("string")))


def _accepted(log: DataFrame, topic: str) -> DataFrame:
    parsed = parse_log(log.where(F.col("topic") == topic))
    return parsed.where(_accepts(INGEST_NEEDS[topic])).select(
        *[F.when(F.col(f"_ok_{c}"), _typed(c)).alias(c) for c in TOPIC_COLUMNS[topic]],
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("arrived_at"))


def decode_events(log: DataFrame, topic: str) -> DataFrame:
    """Accepted messages of one subscribed topic as typed event rows, with
    their log position.  Replays at other offsets stay separate rows."""
    return _accepted(log, topic).drop("arrived_at")


def arrived_events(log: DataFrame, topic: str) -> DataFrame:
    """The distinct events of one topic, as their first message holds them, with ``arrived_at``.

    An event without an id is one of its own, named after its log position."""
    position = F.concat_ws("-", F.lit("message"), "source_partition", "source_offset")
    events = _accepted(log, topic).withColumn("event_id", F.coalesce("event_id", position))
    first = F.min_by(F.struct(*[c for c in events.columns if c != "event_id"]),
                     F.struct("arrived_at", "source_partition", "source_offset"))
    return (events.groupBy("event_id").agg(first.alias("_first")).select("event_id", "_first.*")
            .drop("source_partition", "source_offset"))


def schema_profile(log: DataFrame) -> DataFrame:
    """Fields and JSON types that the messages of each topic carry, how often and since when.

    Only messages that are one JSON object count.  A number is an integer if it is
    written with digits only, however many."""
    kind = F.schema_of_variant("value")
    # the last of repeated names counts, as in the parse; other numbers are written with a point or an exponent
    written = F.try_element_at(F.filter(F.map_entries("_written"), lambda entry: entry["key"] == F.col("key")), F.lit(-1))["value"]
    json_type = (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
                 .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
                 .when(written.rlike("^-?[0-9]+$"), "integer").otherwise("number"))
    objects = parse_log(log).where("_object").select(
        "topic", F.col("timestamp").alias("arrived_at"), "_json",
        F.from_json(F.col("value").cast("string"), "map<string,string>").alias("_written"))
    fields = objects.lateralJoin(log.sparkSession.tvf.variant_explode_outer(F.col("_json").outer()))
    counted = fields.groupBy("topic", F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("objects"),
        F.min("arrived_at").alias("first_seen"), F.max("arrived_at").alias("last_seen"))
    share = F.col("messages") / F.sum("objects").over(Window.partitionBy("topic"))
    return (counted.withColumn("share", share).where(F.col("field").isNotNull())
            .select("topic", "field", "json_type", "messages", "share", "first_seen", "last_seen"))


def dead_letters(log: DataFrame, needs: dict[str, dict[str, Need]] | None = None) -> DataFrame:
    """One row per consumer group and message it rejects (by default the
    three consumer groups; ``{"ingest": INGEST_NEEDS}`` for landing)."""
    needs = CONSUMER_NEEDS if needs is None else needs
    parsed = parse_log(log.where(F.col("topic").isin(*SUBSCRIBED)))
    rejections = F.array(*[
        F.when((F.col("topic") == topic) & _error(need).isNotNull(),
               F.struct(F.lit(group).alias("consumer_group"), _error(need).alias("error")))
        for group, topics in needs.items() for topic, need in topics.items()])
    rows = parsed.withColumn("_rejection", F.explode(F.array_compact(rejections)))
    return rows.select(
        "_rejection.consumer_group", F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("failed_at"), "_rejection.error", _payload().alias("original_message"))


def consumer_health(log: DataFrame) -> DataFrame:
    """Messages processed and rejected per consumer group; healthy exactly
    when nothing was rejected.  One pass over the parsed log."""
    parsed = parse_log(log.where(F.col("topic").isin(*SUBSCRIBED)))
    entries = []
    for group, topics in CONSUMER_NEEDS.items():
        for topic, need in topics.items():
            entries.append(F.when(F.col("topic") == topic, F.struct(
                F.lit(group).alias("consumer_group"), _accepts(need).alias("accepted"))))
    rows = parsed.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    per_group = rows.groupBy(F.col("e.consumer_group").alias("consumer_group")).agg(
        F.count_if(F.col("e.accepted")).alias("processed"),
        F.count_if(~F.col("e.accepted")).alias("rejected"))
    return per_group.withColumn("healthy", F.col("rejected") == 0)


def ingest_counts(log: DataFrame) -> DataFrame:
    """Messages, accepted and rejected per subscribed topic."""
    parsed = parse_log(log.where(F.col("topic").isin(*SUBSCRIBED)))
    return parsed.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), F.count_if(lands()).alias("accepted"),
                                       F.count_if(~lands()).alias("rejected"))


def topic_volume(log: DataFrame) -> DataFrame:
    """Messages, share of all messages and mean arrival rate per topic."""
    per_topic = log.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    overall = log.agg(F.count(F.lit(1)).alias("_all"),
                      ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / 1e6)
                      .alias("_span"))
    # ``overall`` is one row: a broadcast of bounded size.
    joined = per_topic.join(F.broadcast(overall))
    return joined.select(
        "topic", F.substring_index("topic", ".", -1).alias("label"), "messages",
        (F.col("messages") * 100.0 / F.col("_all")).alias("share"),
        F.when(F.col("_span") > 0, F.col("messages") / F.col("_span")).alias("rate"))


def partition_distribution(log: DataFrame) -> DataFrame:
    """Messages per topic partition, labelled ``<topic>-P<n>``."""
    per = log.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))
    return per.select(F.concat("topic", F.lit("-P"), F.col("partition").cast("string")).alias("label"),
                      "topic", "partition", "messages")


def late_arrivals(log: DataFrame) -> DataFrame:
    """Lag between event time and arrival per subscribed topic, to choose a
    stream's lateness allowance."""
    parsed = parse_log(log.where(F.col("topic").isin(*SUBSCRIBED)))
    timed = parsed.where(F.col("_ok_timestamp")).select(
        "topic", ((F.unix_micros("timestamp") - F.unix_micros(_typed("timestamp"))) / 1e6).alias("lag"))
    return timed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("lag") > 60).alias("over_1m"),
        F.count_if(F.col("lag") > 3600).alias("over_1h"), F.count_if(F.col("lag") > 86400).alias("over_1d"),
        F.max("lag").cast("double").alias("max_lag_seconds"))
