"""Running totals on a stream: one update per record, with DataFrame operators only.

Each micro-batch is summed like a table: the prefix sum of :mod:`ledgerline.operators.totals` spreads a hot
customer over many tasks, and the balances that earlier batches left are added. A record counts unless its own log
position was passed on before, so partitions of the log may advance at different speeds; the total after a record
then includes what was counted in earlier batches.

With a lateness bound, a record whose window ended that long before the record's own broker time is dropped. No other
record has a say in it, so neither batch cuts nor event times in the future change the result. Windows that ended
longer ago leave the active state. Unless the log is known to come in order, they are put away and not forgotten: a
record that comes late but was written in time still finds its total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timefn import WINDOW_MS, epoch_ms, window_index
from ledgerline.operators.totals import ARRIVAL, arrival_buckets, prefix_sum, with_window
from ledgerline.streaming import progress

BALANCES = "customer string, total long, batch_id long"
WINDOW_BALANCES = "customer string, window long, total long, batch_id long"


def lateness_ms(spark: SparkSession, lateness: str) -> int:
    """Milliseconds of an interval such as "1 day"."""
    return spark.range(1).select(F.unix_millis(F.timestamp_seconds(F.lit(0)) + F.expr(f"interval {lateness}"))).first()[0]


def _add_batch(rows: DataFrame, keys: list[str], before: DataFrame) -> DataFrame:
    known = before.withColumnRenamed("total", "_before")
    return prefix_sum(rows.join(known, keys, "left"), keys, ARRIVAL, arrival_buckets(), "amount", initial="_before").drop("_before")


def _last_totals(updates: DataFrame, keys: list[str]) -> DataFrame:
    return updates.groupBy(*keys).agg(F.max_by("total", F.struct(*ARRIVAL)).alias("total"))


def batch_totals(tx: DataFrame, state: str, batch_id: int) -> DataFrame:
    """The customer's balance after each transaction of a batch."""
    return _add_batch(tx, ["customer"], progress.carried(tx.sparkSession, state, BALANCES, ["customer"], batch_id))


def keep_totals(updates: DataFrame, state: str, batch_id: int) -> None:
    """Leave the balances after a batch, from its written updates, to later batches."""
    before = progress.carried(updates.sparkSession, state, BALANCES, ["customer"], batch_id)
    progress.write_totals(_last_totals(updates, ["customer"]), before, state, ["customer"], batch_id)


def batch_window_totals(tx: DataFrame, state: str, batch_id: int, size_ms: int = WINDOW_MS, late_ms: int | None = None,
                        put_away: bool = False) -> DataFrame:
    """The total of each transaction's own window after it; ``window`` is the window's number.

    With ``put_away``, ended windows are looked up where :func:`keep_window_totals` put them.
    """
    rows = with_window(tx, size_ms).withColumn("window", window_index(F.col("occurred"), size_ms))
    if late_ms is not None:
        lag = epoch_ms(F.col("log_time")).cast("decimal(20,0)") - F.col("window_end")
        rows = rows.where(F.coalesce(lag < late_ms, F.col("window") > 0))
    keys = ["customer", "window"]
    if not put_away:
        return _add_batch(rows, keys, progress.carried(tx.sparkSession, state, WINDOW_BALANCES, keys, batch_id))
    known = progress.earlier_state(tx.sparkSession, state, WINDOW_BALANCES, batch_id).union(
        progress.ended_state(rows, state, WINDOW_BALANCES, batch_id))
    return _add_batch(rows, keys, known.groupBy(*keys).agg(F.max_by("total", "batch_id").alias("total")))


def keep_window_totals(updates: DataFrame, state: str, batch_id: int, size_ms: int = WINDOW_MS, late_ms: int | None = None,
                       reached_ms: int | None = None, put_away: bool = False) -> None:
    """As :func:`keep_totals`, by window. ``reached_ms`` is the broker time that all log partitions have reached;
    windows that ended ``late_ms`` before leave the active state, for good unless ``put_away``."""
    keys = ["customer", "window"]
    before = progress.carried(updates.sparkSession, state, WINDOW_BALANCES, keys, batch_id)
    ended = None if late_ms is None or reached_ms is None else F.col("window") < (reached_ms - late_ms) // size_ms
    progress.write_totals(_last_totals(updates, keys), before, state, keys, batch_id, ended, put_away)
