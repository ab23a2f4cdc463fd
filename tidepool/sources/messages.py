"""Message topics: records with Kafka's columns (topic, partition, offset, timestamp, key, value).

With the Kafka connector on the classpath ``topic_stream`` reads the topic itself, from the
earliest offset. Any other DataFrame with the same columns (a file stream of exported records,
for instance) goes through the same decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json import INTEGER_TYPES, parse_variant, variant_type
from tidepool.functions.text import INTEGER_PATTERN
from tidepool.operators.select import keep_rows

RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def topic_stream(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset, value and key as text."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", "partition", "offset", "timestamp",
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def message_text(records: DataFrame) -> DataFrame:
    """Record values as text, exactly as stored; NULL values stay NULL."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("value"))


def _typed_fields(records: DataFrame) -> DataFrame:
    """Parse each value once into ``_v``, then read the JSON types and values of its fields.

    The parse and the type reads are separate projections: Spark does not merge projections when
    that would repeat an expensive expression, so every payload is parsed exactly once.
    """
    parsed = records.where(F.col("value").isNotNull()).withColumn("_v", parse_variant("value"))
    return parsed.select(
        "*", F.schema_of_variant("_v").alias("_kind"),
        variant_type(F.col("_v"), "$.id").alias("_id_kind"), variant_type(F.col("_v"), "$.name").alias("_name_kind"),
        F.variant_get("_v", "$.id", "string").alias("_id_text"), F.try_variant_get("_v", "$.id", "bigint").alias("_id_int"),
        F.variant_get("_v", "$.name", "string").alias("_name_text"))


def _id_value() -> Column:
    kind, text = F.col("_id_kind"), F.col("_id_text")
    return (F.when(kind.isin(*INTEGER_TYPES), F.col("_id_int"))
            .when(kind == F.lit("STRING"), F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))))


def decode_persons(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Person payloads decoded, with ``accepted`` telling good records from rejected ones.

    A value is accepted when it is a JSON object whose ``id`` is absent, null or an integer within
    64 bits (a quoted integer is converted), and whose ``name`` is a string, null or absent.
    Records with a NULL value are skipped altogether.
    """
    typed = _typed_fields(records)
    id_value = _id_value()
    id_kind, name_kind = F.col("_id_kind"), F.col("_name_kind")
    id_ok = id_kind.isNull() | (id_kind == F.lit("VOID")) | id_value.isNotNull()
    name_ok = name_kind.isNull() | name_kind.isin("VOID", "STRING")
    ok = F.coalesce(F.col("_kind").startswith("OBJECT") & id_ok & name_ok, F.lit(False))
    return typed.select(*keep, "value", ok.alias("accepted"), id_value.alias("id"),
                        F.when(name_kind == F.lit("STRING"), F.col("_name_text")).alias("name"))


def accepted_persons(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed ``(id, name)`` rows of accepted person records."""
    return keep_rows(decode_persons(records, keep), F.col("accepted"), (*keep, "id", "name"))


def rejected_persons(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Records that do not decode, with their raw value, for the reject table."""
    return keep_rows(decode_persons(records, keep), ~F.col("accepted"), (*keep, "value"))


def decode_person_ids(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Records decoded for their id alone; ``accepted`` needs an integer id, other fields are ignored."""
    typed = _typed_fields(records)
    id_value = _id_value()
    ok = F.coalesce(F.col("_kind").startswith("OBJECT") & id_value.isNotNull(), F.lit(False))
    return typed.select(*keep, "value", ok.alias("accepted"), id_value.alias("id"))
