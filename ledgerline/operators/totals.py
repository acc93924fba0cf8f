"""Totals over decoded transactions: balances, window and month totals, and the
per-record update logs (running totals).

Final totals are plain group-bys: Spark aggregates partially on the map side, so a
customer holding a third of all rows costs one partial row per task, not a third
of the shuffle.

Running totals need an order within a customer, which a plain window function
would satisfy by sending each customer to one task. :func:`prefix_sum` does so for
customers with few rows. It splits the rows of the others into nested time buckets
(hour, and second where an hour is crowded), sums each bucket (partially aggregated)
and carries the earlier buckets' sums with windows over the small bucket tables. A
hot key is thus spread over as many tasks as it has active hours or seconds.

Every sum is exact: only a total outside signed 64 bits raises an error, in whatever
order its amounts come and whatever the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.codec import LONG_MAX, checked_long
from ledgerline.functions.timefn import DAY_MS, WINDOW_MS, epoch_ms, statement_month, utc_month, window_index, window_start

# Widths of the two levels of time buckets that split a crowded key's rows for prefix
# sums: an hour, then a second. The carry windows see at most 3,600 seconds of one
# hour, or the hours of the span.
BUCKET_MS = 3_600_000
FINE_BUCKET_MS = 1_000
# Most rows of a key, or of a key's hour, that one task sums without splitting them.
CROWDED_ROWS = 100_000

ARRIVAL = ["log_time", "partition", "offset"]


def _exact(col: str) -> Column:
    """A 64-bit amount as a decimal, whose sums can't overflow on the way to a total that fits."""
    return F.col(col).cast("decimal(20,0)")


def _sum_checked(col: str, what: str) -> Column:
    return checked_long(F.sum(_exact(col)), what)


def customer_totals(tx: DataFrame) -> DataFrame:
    """Balance of each customer: the sum of all amounts. Columns: customer, total."""
    return tx.groupBy("customer").agg(_sum_checked("amount", "customer total").alias("total"))


def with_window(tx: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Adds the epoch-aligned tumbling window [window_start, window_end) of ``occurred``.

    A bound that 64 bits cannot hold is null; the row stays and counts in that window.
    """
    start = window_start(F.col("occurred"), size_ms)
    end = F.try_multiply(window_index(F.col("occurred"), size_ms) + 1, F.lit(size_ms).cast("long"))
    return tx.withColumn("window_start", start).withColumn("window_end", end)


def windowed_totals(tx: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Spend per customer per tumbling event-time window; empty windows give no row.

    Columns: customer, window_start, window_end, total.
    """
    return (
        with_window(tx, size_ms)
        .groupBy("customer", "window_start", "window_end")
        .agg(_sum_checked("amount", "window total").alias("total"))
    )


def monthly_totals(tx: DataFrame) -> DataFrame:
    """Spend per customer per UTC calendar month of event time. Columns: customer, month, total."""
    return (
        tx.withColumn("month", utc_month(F.col("occurred")))
        .groupBy("customer", "month")
        .agg(_sum_checked("amount", "monthly total").alias("total"))
    )


def window_activity(tx: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per customer and tumbling window: transactions, spend and the first and last
    event time, for statements. Columns: customer, window_start, window_end,
    transactions, total, first_occurred, last_occurred."""
    return (
        with_window(tx, size_ms)
        .groupBy("customer", "window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _sum_checked("amount", "window total").alias("total"),
            F.min("occurred").alias("first_occurred"),
            F.max("occurred").alias("last_occurred"),
        )
    )


def late_share(tx: DataFrame, lateness_ms: int = 86_400_000) -> DataFrame:
    """Per log partition and UTC day of broker time: transactions, how many trail broker
    time by more than ``lateness_ms``, and their share, for watching producers.
    Columns: partition, day, transactions, late, late_share."""
    lag = epoch_ms(F.col("log_time")).cast("decimal(20,0)") - F.col("occurred").cast("decimal(20,0)")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("log_time") / F.lit(86_400)).cast("int"))
    counts = tx.groupBy("partition", day.alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(lag > F.lit(lateness_ms), F.lit(1))).alias("late"),
    )
    return counts.withColumn("late_share", F.col("late") / F.col("transactions"))


def category_totals(tx: DataFrame) -> DataFrame:
    """Spend per customer and category text. Columns: customer, category, total."""
    return tx.groupBy("customer", "category").agg(_sum_checked("amount", "category total").alias("total"))


def _in_buckets(df: DataFrame, keys: Sequence[str], buckets: Sequence[Column]) -> DataFrame:
    """``df`` with the bucket of every row at each level as ``_b0, _b1, ...``, and ``_split``, whether its key has several.

    A group of more than CROWDED_ROWS rows is split by the next level; in any other the bucket is 0.
    """
    rows, group = df, list(keys)
    for level, bucket in enumerate(buckets):
        inside = rows if level == 0 else rows.where("_crowded")
        # At most one group for every CROWDED_ROWS rows, so the list is small.
        crowded = inside.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > CROWDED_ROWS)
        rows = rows.drop("_crowded").join(F.broadcast(crowded.select(*group, F.lit(True).alias("_found"))), group, "left")
        rows = rows.withColumn("_crowded", F.col("_found").isNotNull()).drop("_found")
        rows = rows.withColumn(f"_b{level}", F.when(F.col("_crowded"), F.coalesce(bucket, F.lit(0))).otherwise(0).cast("long"))
        if level == 0:
            rows = rows.withColumn("_split", F.col("_crowded"))
        group.append(f"_b{level}")
    return rows.drop("_crowded")


def prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: Sequence[Column],
    value: str | None,
    out: str = "total",
    initial: str | None = None,
) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``order``, inclusive of the current row.

    ``buckets`` are longs from coarse to fine (for example hour, then second of a
    time) that never decrease along ``order``; ``order`` must be unique within a key.
    Only a key with more than CROWDED_ROWS rows is split by them, and each of its
    buckets is split further only if it is crowded too. Rows are summed within their
    piece; what came before it is carried from a window over the sums of the pieces,
    level by level. So a hot key spreads over many tasks, and all other keys cost
    one window. The result has the columns of ``df`` plus ``out``. ``initial`` names
    a column with the key's sum before the first row (null: 0). Without a ``value``,
    rows are counted.
    """
    keys, order = list(keys), list(order)
    names = [f"_b{i}" for i in range(len(buckets))]
    rows = _in_buckets(df, keys, buckets)
    # The map side adds up each bucket before the shuffle; keys in one piece have nothing to carry.
    finest = rows.where("_split").groupBy(*keys, *names).agg((F.sum(_exact(value)) if value else F.count(F.lit(1))).cast("decimal(38,0)").alias("_s"))
    carry = None
    for level in range(len(names)):
        outer, here = names[:level], names[level]
        blocks = finest if level == len(names) - 1 else finest.groupBy(*keys, *outer, here).agg(
            F.sum("_s").alias("_s"))
        earlier = Window.partitionBy(*keys, *outer).orderBy(here).rowsBetween(Window.unboundedPreceding, -1)
        step = blocks.select(*keys, *outer, here,
                             F.coalesce(F.sum("_s").over(earlier), F.lit(0).cast("decimal(38,0)")).alias("_c"))
        if carry is not None:
            step = step.join(carry, on=[*keys, *outer]).select(
                *keys, *outer, here, (F.col("_c") + F.col("_carry")).alias("_c"))
        carry = step.withColumnRenamed("_c", "_carry")
    upto = Window.partitionBy(*keys, *names).orderBy(*order)
    here = F.sum(_exact(value)).over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)) if value else F.row_number().over(upto)
    within = rows.withColumn("_within", here)
    joined = within.join(carry, on=[*keys, *names], how="left")
    if not value and not initial:
        number = F.coalesce(F.col("_carry").cast("long"), F.lit(0)) + F.col("_within")
        return joined.withColumn(out, number).drop(*names, "_split", "_carry", "_within")
    total = F.coalesce(F.col("_carry"), F.lit(0)).cast("decimal(38,0)") + F.col("_within").cast("decimal(38,0)")
    if initial:
        total = total + F.coalesce(F.col(initial), F.lit(0)).cast("decimal(38,0)")
    return joined.withColumn(out, checked_long(total, out)).drop(*names, "_split", "_carry", "_within")


def time_buckets(ms: Column) -> list[Column]:
    """Hour and second of an epoch-millisecond time: the bucket levels of :func:`prefix_sum`."""
    return [
        F.floor(ms / F.lit(BUCKET_MS)).cast("long"),
        F.floor(ms / F.lit(FINE_BUCKET_MS)).cast("long"),
    ]


def arrival_buckets() -> list[Column]:
    """Broker time in buckets: never decreases along arrival order (log_time, partition, offset)."""
    return time_buckets(epoch_ms(F.col("log_time")))


def running_totals(tx: DataFrame, keep=()) -> DataFrame:
    """Balance of the customer after every transaction in arrival order.

    ``tx`` holds distinct positions with log_time. Columns: partition, offset,
    customer, total, plus ``keep`` (columns of ``tx``).
    """
    out = prefix_sum(tx, ["customer"], ARRIVAL, arrival_buckets(), "amount")
    return out.select("partition", "offset", "customer", "total", *keep)


def running_windowed_totals(tx: DataFrame, size_ms: int = WINDOW_MS, keep=()) -> DataFrame:
    """Window total after every transaction, restarting in each tumbling window.

    Columns: partition, offset, customer, window_start, window_end, total, plus ``keep``.
    """
    # The window's number is never null, unlike its bounds, so it can be a join key.
    rows = with_window(tx, size_ms).withColumn("_window", window_index(F.col("occurred"), size_ms))
    out = prefix_sum(rows, ["customer", "_window"], ARRIVAL, arrival_buckets(), "amount")
    return out.select("partition", "offset", "customer", "window_start", "window_end", "total", *keep)


def latest_window_per_customer(running: DataFrame) -> DataFrame:
    """Per customer, the window and window total of its last transaction in arrival order.

    ``running`` is :func:`running_windowed_totals` keeping ``log_time``. The aggregate
    is partial on the map side, so a hot customer costs one candidate row per task.
    """
    rows = running
    last = F.max_by(
        F.struct("window_start", "window_end", "total"),
        F.struct("log_time", "partition", "offset"),
    )
    return rows.groupBy("customer").agg(last.alias("_w")).select("customer", "_w.*")


def daily_closing_balances(running: DataFrame) -> DataFrame:
    """Each customer's balance at the end of every UTC day of broker time with activity:
    the running total of its last transaction that day in arrival order.

    ``running`` is :func:`running_totals` keeping ``log_time``. Partial aggregation
    keeps one candidate per (customer, day) per task. Columns: customer, day, balance.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("log_time") / F.lit(86_400)).cast("int"))
    last = F.max_by(F.col("total"), F.struct("log_time", "partition", "offset"))
    return running.groupBy("customer", day.alias("day")).agg(last.alias("balance"))


def trailing_totals(tx: DataFrame, range_ms: int = WINDOW_MS) -> DataFrame:
    """Spend of the customer over (occurred - range, occurred] at each transaction.

    Each amount enters the range at ``occurred`` and leaves it at ``occurred + range``.
    Both events are summed per (customer, time); a prefix sum over those times then
    gives the range total at each time, and each transaction picks the value at its
    own time. All transactions sharing a time get the same total.
    Columns: partition, offset, customer, occurred, total.
    """
    # Both events of a transaction come from one pass over ``tx``; an exit beyond
    # the last representable millisecond can never be reached and is dropped.
    # Changes are exact decimals, so negating any 64-bit amount cannot overflow.
    amount = F.col("amount").cast("decimal(20,0)")
    events = tx.select("customer", F.explode(F.array(
        F.struct(F.col("occurred").alias("t"), amount.alias("d")),
        F.struct(F.try_add(F.col("occurred"), F.lit(range_ms)).alias("t"), (-amount).alias("d")),
    )).alias("e")).select("customer", "e.t", "e.d").where(F.col("t").isNotNull())
    deltas = events.groupBy("customer", "t").agg(F.sum("d").alias("d"))
    level = prefix_sum(deltas, ["customer"], ["t"], time_buckets(F.col("t")), "d", out="total")
    picked = tx.select("partition", "offset", "customer", "occurred").join(
        level.select("customer", F.col("t").alias("occurred"), "total"), ["customer", "occurred"]
    )
    return picked.select("partition", "offset", "customer", "occurred", "total")


def late_transactions(tx: DataFrame, lateness_ms: int = 86_400_000) -> DataFrame:
    """Transactions whose event time trails broker time by more than ``lateness_ms``.

    Columns: partition, offset, customer, occurred, log_time, lag_ms.
    """
    # Exact difference: an extreme event time can neither overflow nor wrap the lag.
    lag = epoch_ms(F.col("log_time")).cast("decimal(20,0)") - F.col("occurred").cast("decimal(20,0)")
    late = tx.withColumn("_lag", lag).where(F.col("_lag") > F.lit(lateness_ms))
    return late.select(
        "partition", "offset", "customer", "occurred", "log_time",
        F.when(F.col("_lag") <= F.lit(LONG_MAX), F.col("_lag").cast("long")).alias("lag_ms"),
    )


def label_mix(tx: DataFrame) -> DataFrame:
    """How each customer's spend in a month divides among the categories of ``tx``.

    ``share`` is the part of the customer's spend of that month, null where that is 0.
    Instants outside years 1 to 9999 share the month null.
    Columns: customer, month, category, total, share.
    """
    parts = tx.groupBy("customer", statement_month(F.col("occurred")).alias("month"), "category").agg(F.sum(_exact("amount")).alias("_part"))
    whole = F.sum("_part").over(Window.partitionBy("customer", "month"))
    return parts.withColumn("_whole", checked_long(whole, "monthly sum")).select(
        "customer", "month", "category", checked_long(F.col("_part"), "label total").alias("total"),
        F.when(F.col("_whole") != 0, F.col("_part").cast("double") / F.col("_whole")).alias("share"))


def restated_months(tx: DataFrame) -> DataFrame:
    """Monthly totals that changed after the month had ended, because transactions arrived late.

    A transaction is late when its broker time is at or after the first instant of the month after its own.
    Instants outside years 1 to 9999 are left out.
    Columns: customer, month, closed_total (without late ones), final_total, late_count.
    """
    rows = tx.withColumn("month", statement_month(F.col("occurred"))).where(F.col("month").isNotNull())
    end_ms = F.unix_date(F.add_months("month", 1)).cast("long") * DAY_MS
    late = epoch_ms(F.col("log_time")) >= end_ms
    sums = rows.groupBy("customer", "month").agg(
        F.coalesce(F.sum(F.when(~late, _exact("amount"))), F.lit(0)).alias("_closed"),
        F.sum(_exact("amount")).alias("_final"), F.count(F.when(late, 1)).alias("late_count"))
    return sums.where("late_count > 0").select(
        "customer", "month", checked_long(F.col("_closed"), "closed total").alias("closed_total"),
        checked_long(F.col("_final"), "final total").alias("final_total"), "late_count")


def repeated_transactions(tx: DataFrame) -> DataFrame:
    """Transactions with equal content at two or more log positions: payments that may have been sent twice.

    ``surplus`` is the amount of all copies but one.
    Columns: customer, amount, category, occurred, copies, surplus, first_time, last_time.
    """
    content = ["customer", "amount", "category", "occurred"]
    found = tx.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"), F.min("log_time").alias("first_time"), F.max("log_time").alias("last_time"))
    surplus = _exact("amount") * (F.col("copies") - 1).cast("decimal(18,0)")
    return found.where("copies > 1").select(*content, "copies", checked_long(surplus, "surplus").alias("surplus"), "first_time", "last_time")
