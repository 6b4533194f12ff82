"""Snapshot jobs on the small tables with repeated rows and keys."""

import os

from pyspark.sql import functions as F

from kurswerk.plans import snapshots


def test_changes_agree_with_history(spark, data_root):
    odd = os.path.join(data_root, "odd")
    history = {r.snapshot_id: (r.n_new, r.n_gone) for r in snapshots.snapshot_history(spark, odd).collect()}
    changes = snapshots.snapshot_changes(spark, odd)
    counted = changes.groupBy("snapshot_id").agg(
        F.count_if(F.col("change") == "entered").alias("entered"),
        F.count_if(F.col("change") == "left").alias("left"),
    )
    got = {r.snapshot_id: (r.entered, r.left) for r in counted.collect()}
    assert {k: v for k, v in history.items() if v != (0, 0)} == got
    assert changes.select("snapshot_id", "isin").distinct().count() == changes.count()
    firsts = changes.where(F.col("previous_snapshot_id").isNull()).select("change").distinct().collect()
    assert [r.change for r in firsts] in ([], ["entered"])
