"""Alert records: encode to keyed JSON, decode back, and log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions import json as J
from tallyguard.functions.time import iso_instant
from tallyguard.sources.transfers import Decoded

DECODED_ALERT_COLUMNS = [
    "partition",
    "offset",
    "timestamp",
    "account_id",
    "window_start",
    "tx_count",
    "total_amount",
    "reason",
    "detected_at",
]
REJECT_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


def encode_alerts(alerts: DataFrame, keep=("seq",)) -> DataFrame:
    """Keyed records for the alert topic: key = account id, value = six-field JSON.

    Instants are written as ISO-8601 UTC text, the total as a JSON number.
    ``keep`` names columns carried next to key and value (e.g. the seq of the
    event that raised the alert).
    """
    value = F.to_json(
        F.struct(
            F.col("account_id").alias("accountId"),
            iso_instant("window_start").alias("windowStart"),
            F.col("tx_count").alias("txCount"),
            F.col("total_amount").alias("totalAmount"),
            F.col("reason").alias("reason"),
            iso_instant("detected_at").alias("detectedAt"),
        )
    )
    return alerts.select(*keep, F.col("account_id").alias("key"), value.alias("value"))


def with_decoded_alert(records: DataFrame) -> DataFrame:
    """Adds the six typed alert columns and a boolean ``_bad``; all six fields are required."""
    fields = {
        "account_id": ("accountId", J.read_text()),
        "window_start": ("windowStart", J.read_instant()),
        "tx_count": ("txCount", J.read_long(allow_text=False)),
        "total_amount": ("totalAmount", J.read_decimal("decimal(34,6)", allow_text=False)),
        "reason": ("reason", J.read_text()),
        "detected_at": ("detectedAt", J.read_instant()),
    }
    decoded = J.decode_object(records, fields)
    good = F.col("_object")
    for column in fields:
        good = good & F.col(column).isNotNull()
    return decoded.withColumn("_bad", ~good).drop("_object", "_json_null", "_fields_ok")


def decode_alerts(records: DataFrame, on_error: str = "reject", distinct: bool = True) -> DataFrame | Decoded:
    """Typed alerts from alert-topic records.

    A record decodes when its value is a JSON object with accountId and
    reason as text, windowStart and detectedAt as ISO-8601 text or epoch
    seconds, txCount an integer and totalAmount a number.  Anything else is
    quarantined (``"reject"``, returns :class:`Decoded`) or skipped
    (``"drop"``).  The alert stream is never stopped by a bad record.  With
    ``distinct``, copies of a record (equal partition and offset) count once.
    """
    decoded = with_decoded_alert(records)
    good = decoded.where(J.decoded_filter(~F.col("_bad"))).select(*DECODED_ALERT_COLUMNS)
    bad = decoded.where(J.decoded_filter(F.col("_bad"))).select(*REJECT_COLUMNS)
    if distinct:
        good = good.dropDuplicates(["partition", "offset"])
        bad = bad.dropDuplicates(["partition", "offset"])
    if on_error == "drop":
        return good
    if on_error == "reject":
        return Decoded(good, bad)
    raise ValueError(f"on_error must be reject or drop, not {on_error!r}")


def alert_log_lines(alerts: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """One warning line per alert.

    ``FRAUD ALERT [reason] account=.. txCount=.. total=.. window=..`` with the
    total printed with six decimals and the window start as ISO-8601 UTC.
    """
    line = F.concat(
        F.lit("FRAUD ALERT ["),
        F.col("reason"),
        F.lit("] account="),
        F.col("account_id"),
        F.lit(" txCount="),
        F.col("tx_count").cast("string"),
        F.lit(" total="),
        F.col("total_amount").cast("decimal(34,6)").cast("string"),
        F.lit(" window="),
        iso_instant("window_start"),
    )
    return alerts.select(*keep, line.alias("line"))
