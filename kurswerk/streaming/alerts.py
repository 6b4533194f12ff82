"""Price alerts from the trade feed while it runs.

An alert is the first trade of a day that is a set percentage away from the last
price of the instrument's trading day before. Reports may be late, so any alert can
still change: the day's first such trade may arrive last, and a late last trade of
one day moves the reference of the next.

Few trades of a day can ever matter, whatever the reference turns out to be: those
that were a new high or low of the day, and the last one. Tasks drop all others
before the shuffle, and Spark's state store keeps the rest per instrument and day.
A batch reads and writes only the days it touches and the trading days after them.
Resent reports change nothing, as none of this counts trades.

Every batch delivers the alerts that it changed, in a folder of its own. One
repeated after a failure overwrites that folder, so no alert is delivered twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from kurswerk.plans.volatility import sound_price
from kurswerk.session import fresh_dir, ship_package, state_session
from kurswerk.sources.files import table_feed

DAY = 86_400_000_000  # microseconds
TRADE_SCHEMA = "isin string, time bigint, tick_id bigint, price double"
CHANGE_SCHEMA = "isin string, day int, tick_id bigint, time bigint, price double, reference_price double"


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def telling_trades(trades: pd.DataFrame) -> pd.DataFrame:
    """Trades that were a new high or low of their instrument's day, and each day's last, in order of time."""
    trades = trades.sort_values(["isin", "time", "tick_id"], ignore_index=True)
    keys = [trades["isin"], trades["time"] // DAY]
    days = trades.groupby(keys, sort=False)["price"]
    before = days.shift()
    high, low = (extreme.groupby(keys, sort=False).shift() for extreme in (days.cummax(), days.cummin()))
    last = days.cumcount(ascending=False) == 0
    return trades[before.isna() | (trades["price"] > high) | (trades["price"] < low) | last]


def _thin_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for trades in batches:
        yield telling_trades(trades)


class AlertKeeper(StatefulProcessor):
    """Keeps the telling trades and the alert of each day of one instrument; returns alerts that changed."""

    def __init__(self, move: float) -> None:
        self.move = move

    def init(self, handle: StatefulProcessorHandle) -> None:
        trades = "times array<bigint>, tick_ids array<bigint>, prices array<double>"
        self.days = handle.getMapState("days", "day int", trades)
        self.alerts = handle.getMapState("alerts", "day int", "tick_id bigint, reference_price double")
        self.span = handle.getValueState("span", "first int, last int")

    def _neighbour(self, day: int, step: int, span: tuple[int, int]) -> int | None:
        """The nearest day with trades before or after ``day``."""
        day += step
        while span[0] <= day <= span[1]:
            if self.days.containsKey((day,)):
                return day
            day += step
        return None

    def _merged(self, isin: str, day: int, new: pd.DataFrame) -> None:
        if self.days.containsKey((day,)):
            times, tick_ids, prices = self.days.getValue((day,))
            old = pd.DataFrame({"isin": isin, "time": times, "tick_id": tick_ids, "price": prices})
            new = pd.concat([old, new])
        kept = telling_trades(new)
        self.days.updateValue((day,), tuple(kept[c].tolist() for c in ("time", "tick_id", "price")))

    def _alert(self, day: int, span: tuple[int, int]) -> tuple | None:
        """``tick_id``, time, price and reference of the day's first trade that moved far enough."""
        before = self._neighbour(day, -1, span)
        if before is None:
            return None
        reference = self.days.getValue((before,))[2][-1]
        times, tick_ids, prices = self.days.getValue((day,))
        far = np.flatnonzero(np.abs(np.array(prices) / reference - 1) >= self.move)
        return (tick_ids[far[0]], times[far[0]], prices[far[0]], reference) if len(far) else None

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        trades = pd.concat(list(rows))
        touched = {int(day): new for day, new in trades.groupby(trades["time"] // DAY)}
        span = (min(touched), max(touched))
        if self.span.exists():
            first, last = self.span.get()
            span = (min(first, span[0]), max(last, span[1]))
        self.span.update(span)
        for day, new in touched.items():
            self._merged(key[0], day, new)
        after = {self._neighbour(day, 1, span) for day in touched} - {None}
        changes = []
        for day in sorted(after | set(touched)):
            alert = self._alert(day, span)
            known = tuple(self.alerts.getValue((day,))) if self.alerts.containsKey((day,)) else None
            if known == (alert and (alert[0], alert[3])):
                continue
            if alert is None:
                self.alerts.removeKey((day,))
            else:
                self.alerts.updateValue((day,), (alert[0], alert[3]))
            changes.append((key[0], day, *(alert or (None,) * 4)))
        if changes:
            columns = ["isin", "day", "tick_id", "time", "price", "reference_price"]
            yield pd.DataFrame(changes, columns=columns).astype({"tick_id": "Int64", "time": "Int64"})

    def close(self) -> None:
        pass


def run_alerts(feed: DataFrame, alerts_path: str, checkpoint: str, move_pct: float = 1):
    """Deliver alert changes for all available reports of the feed; returns the finished query.

    The feed's session must use a state store that keeps several states per key (see ``state_session``).
    A change without ``tick_id`` withdraws the day's alert.
    """
    ship_package(feed.sparkSession)
    seconds = (F.col("ts") - _epoch()).cast("interval second").cast("decimal(18,6)")
    trades = feed.select("isin", (seconds * 1_000_000).cast("long").alias("time"), "tick_id", sound_price().alias("price"))
    telling = trades.dropna().mapInPandas(_thin_out, TRADE_SCHEMA)
    changes = telling.groupBy("isin").transformWithStateInPandas(AlertKeeper(move_pct / 100), CHANGE_SCHEMA, "Update", "None")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")

    query = changes.writeStream.outputMode("update").foreachBatch(deliver).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that hold after all delivered changes, at most one per instrument and day."""
    changes = spark.read.schema(f"{CHANGE_SCHEMA}, batch bigint").parquet(alerts_path)
    change = F.struct("tick_id", "time", "price", "reference_price")
    latest = changes.groupBy("isin", "day").agg(F.max_by(change, "batch").alias("alert")).select("isin", "day", "alert.*")
    zero = F.lit(0)
    since = F.make_dt_interval(zero, zero, zero, (F.col("time").cast("decimal(24,6)") / 1_000_000).cast("decimal(18,6)"))
    return latest.where("tick_id IS NOT NULL").select(
        "isin",
        F.date_from_unix_date("day").alias("date"),
        "tick_id",
        (_epoch() + since).alias("alert_ts"),
        "price",
        "reference_price",
        (F.col("price") / F.col("reference_price") - 1).alias("move"),
    )


def price_alerts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, move_pct: float = 1) -> DataFrame:
    """Per instrument and day the first trade at least ``move_pct`` percent away from the last price of the trading day before.

    The feed is read as a stream; run again with the same ``work_dir``, it goes on where it stopped.
    """
    work_dir = work_dir or fresh_dir(spark, "price-alerts")
    feed = table_feed(state_session(spark), data_dir, "trade_ticks")
    run_alerts(feed, f"{work_dir}/alerts", f"{work_dir}/checkpoint", move_pct)
    return read_alerts(spark, f"{work_dir}/alerts")


# ------------------------------------------------------------------ reference SQL (DuckDB)
PRICE_ALERTS_STREAM_SQL = """
WITH t AS (SELECT DISTINCT tick_id, isin, ts, price, CAST(ts AS DATE) AS date FROM trade_ticks
           WHERE price > 0 AND price < 'inf'::DOUBLE AND isin IS NOT NULL),
closes AS (SELECT isin, date, arg_max(price, (ts, tick_id)) AS close FROM t GROUP BY isin, date),
refs AS (SELECT isin, date, lag(close) OVER (PARTITION BY isin ORDER BY date) AS reference_price FROM closes),
far AS (SELECT t.*, reference_price, price / reference_price - 1 AS move FROM t JOIN refs USING (isin, date))
SELECT isin, date, tick_id, ts AS alert_ts, price, reference_price, move FROM far
WHERE abs(move) >= 0.01 QUALIFY row_number() OVER (PARTITION BY isin, date ORDER BY ts, tick_id) = 1
"""
