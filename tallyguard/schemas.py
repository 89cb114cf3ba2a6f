"""Fixed schemas.  Nothing in the library infers a schema from data."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(24, 6)
TOTAL = DecimalType(34, 6)

# A topic record as Spark's Kafka source presents it, or files of the same shape.
ENVELOPE = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)

# The typed transfer log, one row per transfer in arrival (seq) order.
TRANSFER_EVENTS = StructType(
    [
        StructField("seq", LongType()),
        StructField("transaction_id", LongType()),
        StructField("from_account_id", LongType()),
        StructField("to_account_id", LongType()),
        StructField("amount", MONEY),
        StructField("commission", MONEY),
        StructField("status", StringType()),
        StructField("occurred_at", TimestampType()),
        StructField("event_time", TimestampType()),
    ]
)

TRANSFER_FIELDS = [
    "transaction_id",
    "from_account_id",
    "to_account_id",
    "amount",
    "commission",
    "status",
    "occurred_at",
]

ALERT_FIELDS = ["account_id", "window_start", "tx_count", "total_amount", "reason", "detected_at"]

DETECTION_RULES = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("name", StringType()),
        StructField("window", StringType()),
        StructField("velocity_threshold", LongType()),
        StructField("amount_threshold", MONEY),
    ]
)

ALERT_LOOKUPS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("account_id", StringType()),
        StructField("lim", IntegerType()),
    ]
)
