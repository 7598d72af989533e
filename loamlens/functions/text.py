"""Text predicates used by validation rules, and the comparison of names.

Patterns are anchored with \\A and \\z: with ``$`` a trailing newline would pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or holds only characters up to U+0020. NULL stays NULL."""
    return _col(c).rlike(r"\A[\x{0000}-\x{0020}]*\z")


def is_null_or_blank(c: Column | str) -> Column:
    col = _col(c)
    return col.isNull() | is_blank(col)


def is_digits(c: Column | str, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits."""
    return _col(c).rlike(r"\A[0-9]{%d}\z" % n)


def name_key(c: Column | str) -> Column:
    """A name without its spelling: lower case, no surrounding blanks or control characters."""
    return F.regexp_replace(F.lower(_col(c)), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
