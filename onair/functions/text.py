"""Text expressions: upper-casing names, length limits and case/accent folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation that compares text ignoring case and accents, with decomposed and
# precomposed accents equal; blanks still count.
FOLD_COLLATION = "UNICODE_CI_AI"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def upper_name(col) -> Column:
    """Upper-case by full Unicode case mapping (so 'ß' becomes 'SS'); NULL stays NULL."""
    return F.upper(_c(col))


def fold(col) -> Column:
    """The value under a case- and accent-insensitive collation, for grouping and matching."""
    return F.collate(_c(col), FOLD_COLLATION)


def too_long(col, limit: int) -> Column:
    """True when the text has more than ``limit`` code points once trailing blanks are dropped."""
    return F.char_length(F.rtrim(_c(col))) > F.lit(limit)
