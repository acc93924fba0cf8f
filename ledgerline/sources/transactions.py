"""Decoding of the transaction log into typed transactions, and its quarantine.

A log value decodes when it is non-null, valid UTF-8 and exactly one JSON object
in which customer and category are strings or null and amount and occurred are
integers within signed 64 bits or null. Unknown fields are ignored; absent or
null fields take the defaults ("", 0, "", 0). Strings are kept byte for byte.
Every other value goes to the quarantine with a reason.

The JSON work is row-local (no shuffle); the only shuffle is the removal of
consumer re-reads by log position, which callers place after projecting the
columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codec
from ledgerline.functions.timefn import event_time
from ledgerline.sources.tables import spread

POSITION = ["partition", "offset"]
FIELDS = ["customer", "amount", "category", "occurred"]


def with_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_parsed`` (the parsed payload) and ``_ok`` (whether it decodes)."""
    return (
        df.withColumn("_parsed", codec.parse_payload(F.col(value_col)))
        .withColumn("_ok", codec.payload_ok(F.col("_parsed")))
    )


def classify(log: DataFrame, value_col: str = "value", keys=POSITION, keep=()) -> DataFrame:
    """Every record with ``_ok``, the four decoded fields, the raw payload and a reason.

    The payload is parsed once per record. Callers remove repeats by ``keys`` before
    filtering on ``_ok`` (see :func:`first_per_key`): a filter placed directly on
    this projection would be pushed below it by the optimizer and repeat the parse
    for every reference.
    """
    parsed = with_payload(log, value_col)
    fields = codec.payload_fields(F.col("_parsed"))
    return parsed.select(
        *keys, *keep, "_ok",
        *[fields[f].alias(f) for f in FIELDS],
        F.col(value_col).alias("payload"),
        codec.payload_reason(F.col(value_col), F.col("_parsed")).alias("reason"),
    )


def first_per_key(df: DataFrame) -> DataFrame:
    """One row per group of copies, with ``_ok`` carried as an aggregate result.

    Grouping on every other column removes the copies (a hash aggregate with a
    map-side step). ``_ok`` is the same for all copies; taking it as ``max`` makes a
    later filter on it an aggregate-output filter, which the optimizer cannot push
    below the aggregate into the parsing projection (where it would repeat the parse).
    """
    keys = [c for c in df.columns if c != "_ok"]
    return df.groupBy(*keys).agg(F.max("_ok").alias("_ok"))


def decode_once(log: DataFrame, keep=()) -> DataFrame:
    """One row per distinct log position with ``_ok``, the decoded fields and, for
    records that do not decode, the raw ``payload`` and ``reason`` (null otherwise).
    Both the typed table and the quarantine are filters of it."""
    rows = classify(spread(log), keep=keep).select(
        *POSITION, *keep, "_ok", *FIELDS,
        F.when(~F.col("_ok"), F.col("payload")).alias("payload"),
        F.when(~F.col("_ok"), F.col("reason")).alias("reason"),
    )
    return first_per_key(rows)


def decode_transactions(log: DataFrame, keep=()) -> DataFrame:
    """One row per distinct log position whose value decodes.

    Columns: partition, offset, customer, amount, category, occurred, plus ``keep``.
    """
    rows = classify(spread(log), keep=keep).select(*POSITION, *keep, "_ok", *FIELDS)
    return first_per_key(rows).where(F.col("_ok")).select(*POSITION, *FIELDS, *keep)


def rejected(log: DataFrame) -> DataFrame:
    """Position, raw payload and reason of the records that do not decode, each position once.

    Payloads of good records are blanked before copies are removed, so only rejected ones are shuffled.
    """
    rows = classify(log).select(
        *POSITION, "_ok",
        F.when(~F.col("_ok"), F.col("payload")).alias("payload"),
        F.when(~F.col("_ok"), F.col("reason")).alias("reason"),
    )
    return first_per_key(rows).where(~F.col("_ok")).drop("_ok")


def quarantine_malformed(log: DataFrame) -> DataFrame:
    """One row per distinct log position whose value does not decode, with the raw
    bytes and a reason. Together with :func:`decode_transactions` it partitions the
    distinct positions of the log."""
    return rejected(spread(log))


def recoverable(quarantine: DataFrame) -> DataFrame:
    """The quarantined records whose only fault is an integer sent as text, decoded.

    ``quarantine`` has ``partition, offset, payload``; the result has the columns of :func:`decode_transactions`.
    """
    parsed = quarantine.select(*POSITION, codec.parse_payload(F.col("payload"), lenient=True).alias("_parsed"))
    ok, fields = codec.numbers_from_text(F.col("_parsed"))
    return parsed.where(ok).select(*POSITION, *(fields[f].alias(f) for f in FIELDS))


def quarantine_summary(log: DataFrame) -> DataFrame:
    """Quarantined records per UTC day of broker time and reason, with the first and
    last broker time seen: a daily view of producer faults.

    Columns: day, reason, records, first_log_time, last_log_time.
    """
    rows = classify(spread(log), keep=("log_time",)).select(*POSITION, "log_time", "_ok", "reason")
    bad = first_per_key(rows).where(~F.col("_ok"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("log_time") / F.lit(86_400)).cast("int"))
    return bad.groupBy(day.alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("log_time").alias("first_log_time"),
        F.max("log_time").alias("last_log_time"),
    )


def with_event_time(tx: DataFrame, occurred: str = "occurred") -> DataFrame:
    """Adds ``event_time``: the UTC instant taken from the payload, never the broker clock."""
    return tx.withColumn("event_time", event_time(F.col(occurred)))


def read_transactions(log: DataFrame) -> DataFrame:
    """Typed transactions from the start of the log, with the record key as text
    (it may differ from the payload's customer and never fills it), event time and
    broker time."""
    tx = decode_transactions(log, keep=("key", "log_time"))
    return with_event_time(tx).select(
        *POSITION, *FIELDS,
        codec.utf8_text(F.col("key")).alias("key"),
        "event_time", "log_time",
    )


def decode_payload_rows(rows: DataFrame, splits: int | None = None) -> DataFrame:
    """Classified rows of a relational table of JSON payloads: ``id, _ok``, the
    decoded fields, and ``payload, reason`` for rows that do not decode.

    The table is split into id ranges (as a database read by id ranges would be);
    the id is kept as the arrival order. Ids are unique, so :func:`first_per_key`
    keeps every row; it marks the step after which filters on ``_ok`` run.
    """
    ranged = rows.repartitionByRange(splits, "id") if splits else rows.repartitionByRange("id")
    classified = classify(ranged, value_col="payload", keys=["id"]).select(
        "id", "_ok", *FIELDS,
        F.when(~F.col("_ok"), F.col("payload")).alias("payload"),
        F.when(~F.col("_ok"), F.col("reason")).alias("reason"),
    )
    return first_per_key(classified)


def decode_payload_table(rows: DataFrame, splits: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed transactions and rejects (``id, payload, reason``) of a payload table."""
    decoded = decode_payload_rows(rows, splits)
    good = decoded.where(F.col("_ok")).select("id", *FIELDS)
    rejects = decoded.where(~F.col("_ok")).select("id", "payload", "reason")
    return good, rejects
