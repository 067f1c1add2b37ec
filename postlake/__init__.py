"""postlake: Spark-native analytics for keyword-search social posts.

Posts found by keyword search travel as JSON messages through a topic, land in a
raw Parquet lake by ingest hour, are cleaned into a lake by event hour, exported
to a keyed serving table and labelled with a sentiment.  Every step here is a
Spark DataFrame or Structured Streaming job built from the column functions in
``postlake.functions`` and the DataFrame operators in ``postlake.operators``.
"""

__version__ = "0.1.0"
