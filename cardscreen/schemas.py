"""Declared schemas of the raw tables and of the published card lookup."""

from pyspark.sql import types as T

TXN_HISTORY = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("pos_id", T.StringType()),
        T.StructField("transaction_dt", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

TXN_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

#: History entries that arrive later, one file a day.
HISTORY_LOADS = T.StructType(
    [
        T.StructField("entry_no", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("booked_ts", T.TimestampType()),
        *TXN_HISTORY.fields,
    ]
)

CARD_MEMBER = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("member_joining_dt", T.StringType()),
        T.StructField("card_purchase_dt", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

MEMBER_SCORE = T.StructType(
    [
        T.StructField("member_id", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]
)

ZIP_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "txn_history": TXN_HISTORY,
    "history_loads": HISTORY_LOADS,
    "txn_messages": TXN_MESSAGES,
    "card_member": CARD_MEMBER,
    "member_score": MEMBER_SCORE,
    "zip_lines": ZIP_LINES,
}

# The card lookup: one row per card, every non-key field may be null.
LOOKUP = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("holder_id", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("last_postcode", T.StringType()),
        T.StructField("last_transaction_dt", T.StringType()),
        T.StructField("ucl", T.DoubleType()),
    ]
)
LOOKUP_COLUMNS = [f.name for f in LOOKUP.fields]

# The six fields a transaction message carries, in message order.
TXN_FIELDS = ["card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt"]

# Scored output of the backlog and of the stream.
SCORED_COLUMNS = [
    "topic",
    "kafka_partition",
    "kafka_offset",
    "card_id",
    "member_id",
    "amount",
    "pos_id",
    "postcode",
    "transaction_dt",
    "status",
    "reason",
]
