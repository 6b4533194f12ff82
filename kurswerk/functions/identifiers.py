"""Column expressions for identifiers: ISIN validity, snapshot ids, request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_ID_FORMAT = "yyyyMMdd'T'HHmmss"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def isin_is_valid(c) -> Column:
    """12 characters: two upper-case letters, nine upper-case letters or digits,
    and a check digit passing the Luhn test on the letter-expanded digits
    (A=10 … Z=35)."""
    col = _c(c)
    shaped = col.rlike(r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z")
    chars = F.split(col, "")
    expanded = F.array_join(
        F.transform(
            chars,
            lambda ch: F.when(ch.rlike("[A-Z]"), (F.ascii(ch) - 55).cast("string")).otherwise(ch),
        ),
        "",
    )
    digits = F.reverse(F.transform(F.split(expanded, ""), lambda d: d.try_cast("int")))
    weighted = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 1, F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)).otherwise(d),
    )
    total = F.aggregate(weighted, F.lit(0), lambda acc, d: acc + d)
    return F.coalesce(shaped & (total % 10 == 0), F.lit(False))


def snapshot_time(c) -> Column:
    """A snapshot id such as ``20240105T063000`` as a timestamp without zone."""
    part = [F.regexp_extract(_c(c), r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z", i).try_cast("int") for i in range(1, 7)]
    return F.try_make_timestamp_ntz(*part)


def snapshot_id_of(ts) -> Column:
    return F.date_format(_c(ts), SNAPSHOT_ID_FORMAT)


def snapshot_id_from_path(path) -> Column:
    """The base name of a file or folder up to its first ``_``."""
    name = F.regexp_extract(_c(path), r"([^/]+)/*(?:part-[^/]*)?$", 1)
    return F.substring_index(name, "_", 1)


def request_url(template: str, c) -> Column:
    """Put a value into a URL template with one ``%s``, unescaped."""
    return F.format_string(template, _c(c))
