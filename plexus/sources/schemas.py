"""Explicit schemas of the input tables; nothing is inferred at read time."""

from pyspark.sql import types as T

FOLLOWS = T.StructType([
    T.StructField("source", T.LongType()),
    T.StructField("target", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("via", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

EDGE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("home_group", T.LongType()),
    T.StructField("spam_label", T.BooleanType()),
])

GROUPS = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("visibility", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes_sent", T.LongType()),
    T.StructField("latency_ms", T.DoubleType()),
])
