"""Streams fed file by file, with resent and late reports and a restart."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from kurswerk.sources.tables import SCHEMAS
from kurswerk.streaming import ticks as st

T0 = datetime(2024, 1, 2, 9, 0, 0)


def _tick(i, isin, minutes, price, late_minutes=0):
    ts = T0 + timedelta(minutes=minutes)
    return (i, isin, ts, price, 10, ts + timedelta(seconds=1, minutes=late_minutes))


ARROW = pa.schema([("tick_id", pa.int64()), ("isin", pa.string()), ("ts", pa.timestamp("us")),
                   ("price", pa.float64()), ("size", pa.int32()), ("received_at", pa.timestamp("us"))])


def _land(spark, folder, name, rows):
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, ARROW)], schema=ARROW)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_tick_stream_restart_late_and_resent(spark, tmp_dir):
    feed = os.path.join(tmp_dir, "feed")
    os.makedirs(feed)
    work = os.path.join(tmp_dir, "work")
    first = [_tick(1, "A", 0, 10.0), _tick(2, "A", 5, 11.0), _tick(3, "B", 1, 5.0)]
    _land(spark, feed, "b1", first)
    stream = st.trade_feed(spark, feed, "*.parquet", files_per_batch=1)
    st.run_landing(stream, f"{work}/landed", f"{work}/ckpt", f"{work}/close")
    # second delivery: a resent report, a report hours late for an earlier minute, and a new day;
    second = [first[1], _tick(4, "A", 3, 12.0, late_minutes=180), _tick(5, "A", 60 * 24, 20.0)]
    # the late report's ts is before tick 2, so it must not become the close
    _land(spark, feed, "b2", second)
    later = [_tick(6, "A", 6, 13.0, late_minutes=240)]
    _land(spark, feed, "b3", later)
    st.run_landing(st.trade_feed(spark, feed, "*.parquet", files_per_batch=1), f"{work}/landed", f"{work}/ckpt", f"{work}/close")
    landed = st.read_landed(spark, f"{work}/landed")
    assert sorted(r.tick_id for r in landed.collect()) == [1, 2, 3, 4, 5, 6]
    close = {(r.isin, str(r.date)): (r.close, r.trades, r.volume) for r in st.read_daily_close(spark, f"{work}/close").collect()}
    assert close == {
        ("A", "2024-01-02"): (13.0, 4, 40),
        ("B", "2024-01-02"): (5.0, 1, 10),
        ("A", "2024-01-03"): (20.0, 1, 10),
    }
    # the bounded memory of resends gives the same closes here, and a rerun without new files changes nothing
    for _ in range(2):
        st.run_daily_close(st.trade_feed(spark, feed, "*.parquet"), f"{work}/bounded", f"{work}/bounded-ckpt", "7 days")
    assert sorted(st.read_daily_close(spark, f"{work}/bounded").collect()) == sorted(st.read_daily_close(spark, f"{work}/close").collect())
    late = {r.tick_id: r.late for r in landed.collect()}
    assert late[4] and late[6] and not late[1]


def test_a_batch_lands_one_file_per_date(spark, tmp_dir):
    rows = [_tick(i, "A", 60 * 24 * (i % 5), 10.0 + i) for i in range(200)]
    batch = spark.createDataFrame(rows, SCHEMAS["trade_ticks"]).repartition(4)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")  # few rows would end up in one task
    try:
        st.land_batch(batch, f"{tmp_dir}/landed")
    finally:
        spark.conf.unset(joined)
    landed = [name for _, _, names in os.walk(f"{tmp_dir}/landed") for name in names if name.endswith(".parquet")]
    assert len(landed) == 5 and st.read_landed(spark, f"{tmp_dir}/landed").count() == 200
