"""Declared schemas of every table form a post takes.

Declaring them (instead of inferring per file) keeps one schema across the
whole lake, whatever the first record of a batch happened to contain.
"""

from pyspark.sql import types as T

# The nested post as the search service returns it.
SOURCE_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StructType([T.StructField("username", T.StringType())])),
    T.StructField("rawContent", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

# The flat five-field record published as a JSON message.
POST_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("keyword", T.StringType()),
])

# A message of the topic (or of its offline Parquet stand-in).
MESSAGE = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

INGEST_PARTS = ["year", "month", "day", "hour"]

# The raw lake: one row per delivery, partitioned by UTC ingest hour.
RAW_POST = T.StructType(
    POST_RECORD.fields + [T.StructField(c, T.IntegerType()) for c in INGEST_PARTS]
)

# The cleaned lake: partitioned by ingest day, then by event hour.
CLEANED_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("cleaned_text", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("ingest_date", T.DateType()),
])

# The keyed serving table: one row per post id.
SERVING_POST = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("username", T.StringType()),
    T.StructField("cleaned_text", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# The keyed sentiment table.
SENTIMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sentiment", T.StringType()),
])

# As stored: with the update that set the label, null before any.
STORED_SENTIMENT = T.StructType([*SENTIMENT.fields, T.StructField("update_seq", T.LongType())])

SENTIMENT_UPDATE = T.StructType([
    T.StructField("update_seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])
