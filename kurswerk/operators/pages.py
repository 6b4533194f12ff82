"""Tables of captured web pages: page kinds, capture choice and the parsing pass.

``page_captures`` holds every HTTP capture: failures, retries of one URL and
repeated successful captures. Jobs use one *usable* capture per URL: the
latest status-200 capture with a body (ties: the larger ``capture_id``).

The parsing pass runs a per-page parser from :mod:`kurswerk.operators.parsers`
over Arrow batches (``mapInArrow``): each page is parsed once and only the
extracted fields leave the Python worker. The pass is narrow, so raw HTML is
not shuffled, except to spread pages that would keep only a few cores busy
(:func:`spread`, :func:`spread_kind`). The usable capture is picked *after* the pass with a
``max_by`` aggregate over the small extracted rows, which aggregates partially
on the map side; retries are a small share of captures, so parsing them costs
less than shuffling bodies.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 20  # markup that a worker turns into Python objects at a time

# URL shapes of the page kinds.
LISTING_URL = r"/aktien/suche/seg[0-9]+\?p=[0-9]+$"
INSTRUMENT_URL = r"/suche\?q="
NEWS_URL = r"/news/"
ARTICLE_URL = r"/artikel/"
PROFILE_URL = r"/wertpapier/"


# What a URL must contain to be of a kind; the first match counts.
URL_PARTS = {
    "/aktien/suche/seg": "listing",
    "/suche?q=": "instrument",
    "/news/": "overview",
    "/artikel/": "article",
    "/wertpapier/": "profile",
}


def page_kind(url: str = "url") -> Column:
    """The kind of page that a URL leads to, ``other`` if none of the known ones."""
    kind = F.lit("other")
    for part, name in reversed(URL_PARTS.items()):
        kind = F.when(F.contains(F.col(url), F.lit(part)), name).otherwise(kind)
    return kind


def is_kind(pattern: str, url: str = "url") -> Column:
    return F.col(url).rlike(pattern)


def usable(captures: DataFrame) -> DataFrame:
    return captures.where((F.col("status") == 200) & F.col("html").isNotNull())


def latest_order() -> Column:
    return F.struct("fetched_at", "capture_id")


def resolve(captures: DataFrame) -> DataFrame:
    """One row per URL: chosen usable capture, attempts, last status."""
    ok = (F.col("status") == 200) & F.col("has_html")
    slim = captures.select("url", "capture_id", "status", "fetched_at", F.col("html").isNotNull().alias("has_html"))
    out = slim.groupBy("url").agg(
        F.max_by(F.col("capture_id"), F.when(ok, latest_order())).alias("chosen_capture_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.col("status"), latest_order()).alias("last_status"),
    )
    return out.withColumn("needs_capture", F.col("chosen_capture_id").isNull())


def spread(df: DataFrame) -> DataFrame:
    """Give a Python pass at least one input partition per core.

    A scan is split by Parquet row groups, so a table written as a few large
    row groups arrives as a few partitions, and a narrow Python pass over it
    would use a few cores however large the cluster. Only then the (already
    filtered and projected) rows are spread round-robin over the default
    parallelism; a scan with enough splits is left as it is and not shuffled.
    Meant for scans with filters and projections: counting the partitions of
    a plan with exchanges would run its earlier stages.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def spread_kind(captures: DataFrame) -> DataFrame:
    """Spread captures chosen by URL, also when a scan with enough splits holds most of them in a few.

    A crawl requests one kind of page after the other, so the pages of a kind lie together in
    the table, and the few tasks that read them would do all the parsing. How many each split
    holds is counted on the URL alone. Pages that keep the cores evenly busy are not shuffled.
    """
    spread_out = spread(captures)
    if captures.isStreaming or spread_out is not captures:
        return spread_out
    cores = captures.sparkSession.sparkContext.defaultParallelism
    held = captures.groupBy(F.spark_partition_id().alias("split")).count()
    most, pages = held.agg(F.max("count"), F.sum("count")).first()
    if not pages or most * cores <= 2 * pages:
        return captures
    return captures.repartition(max(cores, captures.rdd.getNumPartitions()), "url", "capture_id")


def page_slices(batch: pa.RecordBatch, html_col: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with little markup each; a longer page has a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(html_col)), 0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last


def run_pass(df: DataFrame, parse: Callable[[str | None], dict] | dict[str, Callable[[str | None], dict]],
             fields: T.StructType, keep: list[str], html_col: str = "html", by: str | None = None) -> DataFrame:
    """Apply ``parse`` to every ``html_col`` value in Arrow batches.

    Pages are parsed and handed on slice by slice, so a worker's memory depends on
    neither the number of pages in a batch nor that in a partition.
    Returns the ``keep`` columns followed by the parser's ``fields``. With
    ``by``, ``parse`` maps each value of that column to its parser, and the
    fields a parser does not return are null.
    """
    from kurswerk.session import ship_package

    ship_package(df.sparkSession)
    in_cols = list(dict.fromkeys(keep + [html_col] + ([by] if by else [])))
    src = df.select(*in_cols)
    out_schema = T.StructType([src.schema[c] for c in keep] + list(fields.fields))
    arrow_schema = to_arrow_schema(out_schema)
    names = [f.name for f in fields.fields]

    def apply(batches):
        for part in (part for batch in batches for part in page_slices(batch, html_col)):
            pages = part.column(html_col).to_pylist()
            if by is None:
                parsed = [parse(h) for h in pages]
            else:
                parsed = [parse[k](h) for k, h in zip(part.column(by).to_pylist(), pages)]
            arrays = [part.column(c) for c in keep]
            for name in names:
                arrays.append(pa.array([p.get(name) for p in parsed], type=arrow_schema.field(name).type))
            del pages, parsed
            gc.collect()  # elements of a page refer to each other
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return src.mapInArrow(apply, out_schema)


def _latest_per_url(parsed: DataFrame, value_cols: list[str]) -> DataFrame:
    picked = parsed.groupBy("url").agg(
        F.max_by(F.struct(*value_cols), latest_order()).alias("__p")
    )
    return picked.select("url", *[F.col("__p")[c].alias(c) for c in value_cols])


def parse_usable(captures: DataFrame, url_pattern: str, parse, fields: T.StructType,
                 carry: list[str] | None = None) -> DataFrame:
    """Parse the usable captures of one page kind; one row per URL.

    The latest usable capture of each URL wins (ties: larger ``capture_id``).
    Returns ``url``, ``capture_id``, ``carry`` columns and the parsed fields.
    """
    carry = carry or []
    pages = usable(spread_kind(captures.where(is_kind(url_pattern))))
    parsed = run_pass(pages, parse, fields, ["url", "capture_id", "fetched_at", *carry])
    return _latest_per_url(parsed, ["capture_id", *carry, *[f.name for f in fields.fields]])


def parse_usable_kinds(captures: DataFrame, kinds: dict) -> DataFrame:
    """Parse the usable captures of several page kinds in one pass over the
    captures; one row per URL.

    ``kinds`` maps a kind name to ``(url_pattern, parse, fields)``; a URL
    takes the first kind whose pattern it matches, and field names must
    differ between kinds. Returns ``url``, ``capture_id``, ``kind`` and every
    kind's fields (null for the other kinds). Reading the large ``html``
    column once serves all kinds.
    """
    kind = None
    for name, (pattern, _, _) in kinds.items():
        kind = (F.when(is_kind(pattern), name) if kind is None else kind.when(is_kind(pattern), name))
    all_fields = [f for _, _, fields in kinds.values() for f in fields.fields]
    if len({f.name for f in all_fields}) != len(all_fields):
        raise ValueError("field names of the page kinds must differ")
    pages = usable(spread_kind(captures.where(kind.isNotNull()))).withColumn("kind", kind)
    parsers = {name: parse for name, (_, parse, _) in kinds.items()}
    parsed = run_pass(pages, parsers, T.StructType(all_fields), ["url", "capture_id", "fetched_at", "kind"], by="kind")
    return _latest_per_url(parsed, ["capture_id", "kind", *[f.name for f in all_fields]])


def site_base(url: str = "url") -> Column:
    """``scheme://host`` of a page URL, the base for its relative links."""
    return F.regexp_extract(F.col(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
