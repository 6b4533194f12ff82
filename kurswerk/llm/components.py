"""Connected components of a large undirected graph, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurswerk.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` (the smallest id reachable) of every vertex of ``links`` (``a``, ``b``).

    Each round takes the smallest label among a vertex and its neighbours and then
    the label of that label, so long chains halve. Labels are written each round,
    which keeps the plan short and survives lost executors.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = materialize(both, "component-links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("class_id")), "components")
    before = None
    while True:
        total = labels.agg(F.sum(F.col("class_id").cast("decimal(38,0)"))).first()[0]
        if total == before or total is None:
            return labels
        before = total
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("class_id").alias("near"))
        joined = labels.join(near, F.col("id") == F.col("a")).select("id", F.least("class_id", "near").alias("to"))
        jump = labels.select(F.col("id").alias("_id"), F.col("class_id").alias("_class"))
        joined = joined.join(jump, F.col("to") == F.col("_id")).select("id", F.least("to", "_class").alias("class_id"))
        labels = materialize(joined, "components")
