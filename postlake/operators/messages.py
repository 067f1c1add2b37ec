"""DataFrame operators over message tables: encode, decode, split good from bad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.messages import (
    RECORD_FIELDS,
    STATUS_OK,
    decoded_columns,
    message_key,
    message_value,
    record_fields,
)


def encode_messages(records: DataFrame) -> DataFrame:
    """One keyed JSON message per post record (``key``, ``value`` as bytes)."""
    return records.select(
        message_key("keyword").alias("key"), message_value(*RECORD_FIELDS).alias("value")
    )


def with_status(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` and the typed record fields to every message.

    All input columns are kept.  The value is parsed once per message (the
    parse is materialised in its own projection before it is inspected).
    """
    parsed = messages.withColumn("__s", F.col(value).cast("string")).withColumn(
        "__v", F.try_parse_json(F.col("__s"))
    )
    st = decoded_columns(F.col(value), F.col("__s"), F.col("__v"))
    with_st = parsed.withColumn("status", st["status"])
    fields = record_fields(F.col("__v"), F.col("status") == STATUS_OK)
    return with_st.withColumns(fields).drop("__s", "__v")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Offset, status and typed post record of every message."""
    return with_status(messages).select("kafka_offset", "status", *RECORD_FIELDS)


def usable_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == STATUS_OK)


def quarantined(decoded: DataFrame) -> DataFrame:
    """Unusable messages with their position, raw bytes and reason."""
    return decoded.where(F.col("status") != STATUS_OK).select(
        "kafka_offset", "kafka_partition", "kafka_ts", "key", "value", "status"
    )


def status_counts(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))
