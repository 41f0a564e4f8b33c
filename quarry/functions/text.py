"""Text helpers: Unicode-aware stripping, merge keys, list splitting, null tokens and patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace: spaces, tabs, no-break and ideographic spaces.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# Cell texts that CSV readers in the pandas tradition read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")

# The same tokens without the empty string: the ones a catalog load blanks out.
NA_TOKENS = tuple(t for t in NULL_TOKENS if t)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, which ``trim`` leaves in place."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def normalize_title(c: Column | str) -> Column:
    """Merge key of a title: edge whitespace stripped, then lower-cased; inner text kept.

    Lower-casing a capital sigma depends on its place in the word, so both small sigmas count as one.
    """
    return F.translate(F.lower(strip_unicode(F.coalesce(_col(c), F.lit("")))), "ς", "σ")


def split_list(c: Column | str) -> Column:
    """Split comma-separated text into stripped, non-empty pieces; order and repeats are kept."""
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), strip_unicode)
    return F.filter(pieces, lambda x: x != F.lit(""))


def blank_na(c: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Null and the missing-value tokens become ``''``; every other text is kept as it is."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*tokens), F.lit("")).otherwise(c)


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The missing-value tokens become null; every other text is kept as it is."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def contains_pattern(c: Column | str, text: str) -> Column:
    """SQL ``LIKE '%text%'``: case-sensitive, and ``%`` or ``_`` inside ``text`` stay wildcards."""
    return _col(c).like(f"%{text}%")
