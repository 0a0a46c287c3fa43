"""Text helpers: surrogate keys, label unquoting, first error line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts) -> Column:
    """Lower-case hex MD5 of the parts joined by '-'; dates as yyyy-MM-dd.

    Keys are built from strings and dates only, never from doubles, so that
    they are stable across engines.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws("-", *[c.cast("string") for c in cols]))


def unquote(label) -> Column:
    """Remove leading and trailing double quotes, keep inner blanks."""
    c = F.col(label) if isinstance(label, str) else label
    return F.btrim(c, F.lit('"'))


def first_line(text) -> Column:
    """Text up to the first line break, trimmed of blanks; NULL stays NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_extract(c, r"^([^\r\n]*)", 1))


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal that no session time zone can shift."""
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))
