"""Lenient typing of raw text: malformed values become null instead of failing the job.

Everything uses ``try_cast`` guarded by a pattern, so the result does not depend on the
session's ANSI setting and text that Spark would otherwise accept loosely (a bare date,
``NaN``, padded timestamps) is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both patterns end with \z, since $ would also match before a final line break.
# An integer optionally followed by a decimal point and digits that are dropped.
INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Wall-clock time with an optional fraction of any length.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# A character plain decimal text can't contain: it has digits, sign, point, exponent, padding.
NOT_DECIMAL = r"[^0-9.+\-eE \t]"


def lenient_int(c: Column) -> Column:
    """``2`` and ``2.0`` give 2; anything else gives null."""
    return F.when(
        c.rlike(INT_TEXT), F.regexp_extract(c, INT_TEXT, 1).try_cast("int")
    )


def lenient_timestamp(c: Column) -> Column:
    """Wall-clock timestamp with no zone shift, fraction truncated to the microsecond."""
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def lenient_double(c: Column) -> Column:
    """Decimal text to double; ``N/A``, empty, ``-`` and other text give null.

    Text made only of decimal characters is cast; anything malformed among it (``-``,
    ``1.2.3``, a lone exponent) fails the cast and becomes null. Letters are refused up
    front, which rules out ``NaN``, ``Infinity`` and the ``1d`` / ``1f`` suffixes that a
    plain cast would accept. Looking for one such character is much cheaper than removing all others.
    """
    return F.when(~c.rlike(NOT_DECIMAL), c.try_cast("double"))
