"""As-of join on dates, as an exact equi-join.

``asof_join(left, right, ...)`` attaches to each left row the right row whose
date is the nearest (ties: the earlier date), the latest on or before
(``backward``), or the earliest on or after (``forward``) the left date, within
the same ``by`` group. All left rows stay; a matched null payload stays null.

Plan: every right row is expanded to the calendar days for which it is the
match (for ``nearest`` the days up to the midpoints with its neighbours), over
the span of both inputs. The left side then joins on ``(by, date)`` equality,
so the large side is never sorted or windowed and no pairs are enumerated. The
expanded table has one row per calendar day and group, which is bounded by the
time span rather than by the data. Without ``by`` keys it is a single small
series: it is expanded over its own span only, and left dates beyond either end join the edge rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cover(direction: str, prev, cur, nxt, lo, hi):
    """First and last day for which the right row at ``cur`` is the match."""
    if direction == "backward":
        start = cur
        end = F.coalesce(F.date_sub(nxt, 1), F.greatest(hi, cur))
    elif direction == "forward":
        start = F.coalesce(F.date_add(prev, 1), F.least(lo, cur))
        end = cur
    elif direction == "nearest":
        # day d goes to cur when cur - d < d - prev, and when d - cur <= nxt - d
        start = F.when(
            prev.isNull(), F.least(lo, cur)
        ).otherwise(F.date_add(prev, F.floor(F.datediff(cur, prev) / 2).cast("int") + 1))
        end = F.when(
            nxt.isNull(), F.greatest(hi, cur)
        ).otherwise(F.date_add(cur, F.floor(F.datediff(nxt, cur) / 2).cast("int")))
    else:
        raise ValueError(f"direction must be nearest, backward or forward, not {direction!r}")
    return start, end


def _expand(r, gkey, payload, direction, lo, hi, match_col):
    start, end = _cover(direction, F.col("__prev"), F.col("__rd"), F.col("__next"), lo, hi)
    return r.select(
        *gkey,
        F.explode(F.sequence(start, end)).alias("__day"),
        F.col("__rd").alias(match_col),
        *payload,
    )


def asof_join(left: DataFrame, right: DataFrame, on: str = "date", by: list[str] | tuple = (),
              right_on: str | None = None, direction: str = "nearest",
              match_col: str = "match_date") -> DataFrame:
    """Left as-of join on a date column; see the module docstring.

    ``right`` holds ``by`` keys, its date column ``right_on`` (default ``on``)
    and payload columns; the matched right date is returned as ``match_col``.
    """
    by = list(by)
    right_on = right_on or on
    payload = [c for c in right.columns if c not in by and c != right_on]
    r = right.where(F.col(right_on).isNotNull()).select(*by, F.col(right_on).alias("__rd"), *payload)
    if not by:
        return _asof_single(left, r, on, payload, direction, match_col)

    span = left.groupBy(*by).agg(F.min(on).alias("__lo"), F.max(on).alias("__hi"))
    w = Window.partitionBy(*by).orderBy("__rd")
    r = r.select(
        *by, "__rd", *payload,
        F.lag("__rd").over(w).alias("__prev"),
        F.lead("__rd").over(w).alias("__next"),
    ).join(span, by, "left")
    lo = F.coalesce(F.col("__lo"), F.col("__rd"))
    hi = F.coalesce(F.col("__hi"), F.col("__rd"))
    days = _expand(r, by, payload, direction, lo, hi, match_col)
    cond = [left[on] == days["__day"]] + [left[k] == days[k] for k in by]
    out = left.join(days, cond, "left")
    return out.select(*[left[c] for c in left.columns], days[match_col], *[days[c] for c in payload])


def _asof_single(left: DataFrame, r: DataFrame, on: str, payload: list[str], direction: str,
                 match_col: str) -> DataFrame:
    """As-of join against one right series (no group keys).

    The right rows are expanded only over the right side's own date span and
    joined by day; left dates before the first or after the last right date
    join a two-row table of the edge rows on an edge label, which is broadcast.
    How the days are joined is left to Spark, which sends small ones to every task.
    """
    w = Window.orderBy("__rd")
    r = r.select("__rd", *payload, F.lag("__rd").over(w).alias("__prev"), F.lead("__rd").over(w).alias("__next"))
    first, last = r.agg(F.min("__rd"), F.max("__rd")).first()
    days = _expand(r, [], payload, direction, F.col("__rd"), F.col("__rd"), "__d_match")
    days = days.select("__day", "__d_match", *[F.col(c).alias(f"__d_{c}") for c in payload])
    edges = r.where(F.col("__prev").isNull() | F.col("__next").isNull())
    edges = edges.select(F.explode(F.array_distinct(F.array(
        F.when(F.col("__prev").isNull(), F.lit("lo")), F.when(F.col("__next").isNull(), F.lit("hi"))
    ))).alias("__edge"), F.col("__rd").alias("__edge_date"), *[F.col(c).alias(f"__e_{c}") for c in payload])
    edges = edges.where(F.col("__edge").isNotNull())
    if direction == "backward":
        edges = edges.where(F.col("__edge") == "hi")
    elif direction == "forward":
        edges = edges.where(F.col("__edge") == "lo")
    edge_key = F.when(F.col(on) < first, F.lit("lo")).when(F.col(on) > last, F.lit("hi"))
    tagged = left.withColumn("__edge_key", edge_key)
    out = tagged.join(days, F.col(on) == F.col("__day"), "left").join(
        F.broadcast(edges), F.col("__edge_key") == F.col("__edge"), "left"
    )
    hit = F.col("__d_match").isNotNull()
    return out.select(
        *left.columns,
        F.when(hit, F.col("__d_match")).otherwise(F.col("__edge_date")).alias(match_col),
        *[F.when(hit, F.col(f"__d_{c}")).otherwise(F.col(f"__e_{c}")).alias(c) for c in payload],
    )
