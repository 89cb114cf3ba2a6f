"""Transfer records: JSON values to typed transfer rows.

A record is bad when its value is not JSON, is JSON other than an object or
null, or a present non-null known field does not fit its type.  SQL null,
JSON null and ``{}`` decode to a row of nulls.  Unknown fields are ignored.
The event time of a transfer is the record timestamp; the payload's
``occurredAt`` is kept but never drives windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions import json as J
from tallyguard.schemas import TRANSFER_EVENTS, TRANSFER_FIELDS

DECODED_COLUMNS = ["partition", "offset", "event_time"] + TRANSFER_FIELDS
REJECT_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]

# JSON field name for each typed transfer column.
TRANSFER_JSON_FIELDS = {
    "transaction_id": "transactionId",
    "from_account_id": "fromAccountId",
    "to_account_id": "toAccountId",
    "amount": "amount",
    "commission": "commission",
    "status": "status",
    "occurred_at": "occurredAt",
}


def with_decoded_transfer(df: DataFrame) -> DataFrame:
    """Adds the seven typed transfer columns and a boolean ``_bad``.

    Filter the result with :func:`tallyguard.functions.json.decoded_filter`.
    """
    readers = {
        "transaction_id": J.read_long(),
        "from_account_id": J.read_long(),
        "to_account_id": J.read_long(),
        "amount": J.read_decimal("decimal(24,6)"),
        "commission": J.read_decimal("decimal(24,6)"),
        "status": J.read_text(),
        "occurred_at": J.read_instant(),
    }
    fields = {col: (name, readers[col]) for col, name in TRANSFER_JSON_FIELDS.items()}
    decoded = J.decode_object(df, fields)
    good = F.col("value").isNull() | F.col("_json_null") | (F.col("_object") & F.col("_fields_ok"))
    return decoded.withColumn("_bad", ~good).drop("_object", "_json_null", "_fields_ok")


@dataclass
class Decoded:
    """Good rows and rejected raw records of one decode."""

    transfers: DataFrame
    rejects: DataFrame


def split_decoded(decoded: DataFrame, distinct: bool = True) -> Decoded:
    """The good and the bad rows of :func:`with_decoded_transfer`, which each read all of ``decoded``."""
    good = decoded.withColumnRenamed("timestamp", "event_time").where(J.decoded_filter(~F.col("_bad"))).select(*DECODED_COLUMNS)
    bad = decoded.where(J.decoded_filter(F.col("_bad"))).select(*REJECT_COLUMNS)
    if distinct:
        good, bad = (rows.dropDuplicates(["partition", "offset"]) for rows in (good, bad))
    return Decoded(good, bad)


def decode_transfers(records: DataFrame, on_error: str = "fail", distinct: bool = True) -> DataFrame | Decoded:
    """Typed transfer rows from envelope records.

    ``on_error="fail"`` stops the job with an error at the first bad record
    (the check runs inside the tasks, not on the driver) and returns the
    transfers; ``"reject"`` returns a :class:`Decoded` with the good rows and
    the bad raw records for a reject table; ``"drop"`` returns the good rows
    only.  Output columns: partition, offset, event_time (the record
    timestamp) and the seven transfer fields.

    With ``distinct`` (the default) copies of a record (equal partition and
    offset) count once.  Copies are exact, so they are removed after
    decoding: the shuffle carries the narrow typed rows, not the raw JSON.
    """
    decoded = with_decoded_transfer(records)
    out = decoded.withColumnRenamed("timestamp", "event_time")
    if on_error == "fail":
        checked = out.withColumn(
            "_bad",
            F.when(
                F.col("_bad"),
                F.raise_error(
                    F.concat(
                        F.lit("bad transfer record at partition "),
                        F.col("partition").cast("string"),
                        F.lit(" offset "),
                        F.col("offset").cast("string"),
                    )
                ),
            ).otherwise(F.lit(False)),
        )
        checked = checked.where(J.decoded_filter(~F.col("_bad"))).select(*DECODED_COLUMNS)
        return checked.dropDuplicates(["partition", "offset"]) if distinct else checked
    if on_error in ("drop", "reject"):
        parts = split_decoded(decoded, distinct)
        return parts if on_error == "reject" else parts.transfers
    raise ValueError(f"on_error must be fail, reject or drop, not {on_error!r}")


def read_transfer_events(spark: SparkSession, path: str, streaming: bool = False, options=None) -> DataFrame:
    """The typed transfer log (seq, transfer fields, event_time) with its fixed schema."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(TRANSFER_EVENTS).options(**(options or {})).parquet(path)
