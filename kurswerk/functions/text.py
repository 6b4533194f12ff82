"""Column expressions for text cleaning. All are native Spark expressions.

Spark 4 runs with ANSI mode on, so these use the ``try_`` forms wherever an
input may not fit (bad numbers, bad dates, invalid bytes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.split() sees it: Java's Unicode \s plus
# the information separators U+001C to U+001F.
WS = r"(?U)[\s\x{1c}-\x{1f}]"
NOT_WS = r"(?U)[^\s\x{1c}-\x{1f}]"
# Marker that starts the related-news tail of an article body.
RELATED_NEWS_MARKER = "Weitere News zum Thema"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c) -> Column:
    """Every run of Unicode whitespace becomes one space; ends are trimmed."""
    collapsed = F.regexp_replace(_c(c), WS + "+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode whitespace, newlines included."""
    return F.regexp_replace(_c(c), f"^{WS}+|{WS}+$", "")


def last_token(c) -> Column:
    """The last whitespace-separated token, or null when there is none."""
    token = F.regexp_extract(_c(c), f"({NOT_WS}+){WS}*$", 1)
    return F.when(token != "", token)


def first_token(c) -> Column:
    token = F.regexp_extract(_c(c), f"^{WS}*({NOT_WS}+)", 1)
    return F.when(token != "", token)


def repair_encoding(c) -> Column:
    """Undo mojibake: text that was UTF-8 read as Latin-1 is decoded again.

    Applies only when every character is at most U+00FF and the Latin-1 bytes
    form valid UTF-8; otherwise, and for ASCII, the text is returned unchanged.
    """
    col = _c(c)
    latin1_only = ~col.rlike(r"[^\x{00}-\x{ff}]")
    decoded = F.try_validate_utf8(F.encode(col, "ISO-8859-1").cast("string"))
    return F.when(latin1_only, F.coalesce(decoded, col)).otherwise(col)


def repair_encoding_lossy(c) -> Column:
    """Latin-1 encode (dropping characters above U+00FF), then UTF-8 decode
    dropping invalid bytes: ``MÃ¼ller`` gives ``Müller``, ``Müller`` gives ``Mller``."""
    latin1 = F.regexp_replace(_c(c), r"[^\x{00}-\x{ff}]", "")
    # invalid bytes become U+FFFD; one that the text itself encodes is set aside meanwhile
    aside = F.replace(latin1, F.lit("\u00ef\u00bf\u00bd"), F.lit("\x00fffd\x00"))
    valid = F.make_valid_utf8(F.encode(aside, "ISO-8859-1").cast("string"))
    return F.replace(F.replace(valid, F.lit("\ufffd"), F.lit("")), F.lit("\x00fffd\x00"), F.lit("\ufffd"))


def cut_at_marker(c, marker: str = RELATED_NEWS_MARKER) -> Column:
    """Text before the first occurrence of ``marker`` (all of it if absent)."""
    return F.substring_index(_c(c), marker, 1)


def parse_grouped_int(c) -> Column:
    """First token without ``.`` group separators, as a long; null if not a whole number."""
    token = F.replace(first_token(c), F.lit("."), F.lit(""))
    return F.when(token.rlike(r"\A[0-9]+\z"), token.try_cast("long"))


def parse_decimal_comma(c) -> Column:
    """``2,1`` → 2.1, ``+0,5`` → 0.5; anything else (``...``, ``-``, ``1.234,5``) → null."""
    col = _c(c)
    ok = col.rlike(r"\A[+-]?[0-9]+(,[0-9]+)?\z")
    return F.when(ok, F.replace(col, F.lit(","), F.lit(".")).try_cast("double"))


def split_name_currency(c) -> tuple[Column, Column]:
    """Line 1 of a listing name (untrimmed) and line 2 (null without a newline)."""
    lines = F.split(_c(c), "\n")
    return F.get(lines, 0), F.get(lines, 1)


def currency_code(c) -> Column:
    """First run of Unicode word characters, case kept; null if none."""
    code = F.regexp_extract(_c(c), r"(?U)(\w+)", 1)
    return F.when(_c(c).isNotNull() & (code != ""), code)


def base_url(url) -> Column:
    """Scheme and host of an absolute URL, e.g. ``https://host``."""
    return F.regexp_extract(_c(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def absolute_link(base, href) -> Column:
    """``base + href``; an empty href stays empty and a null href stays null."""
    h = _c(href)
    return F.when(h == "", h).otherwise(F.concat(_c(base), h))


def last_wins_entries(entries) -> Column:
    """Keep only the last entry per key ``k`` of an array of ``struct(k, v)``."""
    arr = _c(entries)
    keys = F.transform(arr, lambda e: e["k"])
    return F.filter(
        arr,
        lambda e, i: F.array_position(F.reverse(keys), e["k"]) == F.size(arr) - i,
    )


def last_wins_map(entries) -> Column:
    """A map from an array of ``struct(k, v)`` where the last duplicate key wins."""
    return F.map_from_entries(last_wins_entries(entries))


def split_label_value(badges) -> Column:
    """Badges ``'WKN 000001'`` → entries ``(WKN, 000001)``; badges without a space are skipped."""
    with_space = F.filter(_c(badges), lambda b: b.contains(" "))
    return F.transform(
        with_space,
        lambda b: F.struct(
            F.substring_index(b, " ", 1).alias("k"),
            F.substring(b, F.instr(b, " ") + 1, 1 << 30).alias("v"),
        ),
    )
