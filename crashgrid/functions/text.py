"""Text categorisers and flag parsers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_by_words(low: Column, labels: Sequence[tuple[str, Sequence[str]]], other: str) -> Column:
    """The first of ``labels`` with one of its words anywhere in the lower-cased text ``low``.

    Text with none of the words, and null, is ``other``.
    """
    fits = (F.when(reduce(or_, map(low.contains, words)), label) for label, words in labels)
    return F.coalesce(*fits, F.lit(other))


def true_flag(c: Column) -> Column:
    """1 when the lower-cased text is exactly ``true``, 0 for other text, null for null."""
    return (F.lower(c) == F.lit("true")).cast("int")


def equals_flag(c: Column, value: str) -> Column:
    """1 when the text equals ``value`` exactly (case-sensitive), 0 otherwise, null for null."""
    return (c == F.lit(value)).cast("int")
