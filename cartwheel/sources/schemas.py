"""Fixed schemas of the event lakehouse tables."""

from pyspark.sql import types as T

# The nine event fields, in order; every one nullable. Bronze keeps the event
# time as the text the client sent.
EVENT_FIELDS = [
    "event_id", "event_timestamp", "user_id", "session_id", "event_type",
    "product_id", "category", "price", "platform",
]

BRONZE_SCHEMA = T.StructType([
    T.StructField(name, T.DoubleType() if name == "price" else T.StringType(), True)
    for name in EVENT_FIELDS
])

# Silver: typed event time, a price that is never null, and the time of the
# run or micro-batch that wrote the row.
SILVER_SCHEMA = T.StructType([
    T.StructField(f.name, T.TimestampType() if f.name == "event_timestamp" else f.dataType, True)
    for f in BRONZE_SCHEMA.fields
] + [T.StructField("processed_at", T.TimestampType(), True)])

# Headerless CSV purchase feed read by the dashboard, in column order.
FEED_SCHEMA = T.StructType([
    T.StructField("event_timestamp", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("user_id", T.StringType(), True),
])

FEED_WITH_BATCH_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("batch_id", T.LongType(), True)])

# Records of the event topic as the broker stores them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("msg_value", T.BinaryType(), True),
    T.StructField("broker_time", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
])

# Valid event types, matched exactly.
EVENT_TYPES = ["view_item", "add_to_cart", "purchase"]
PURCHASE = "purchase"
