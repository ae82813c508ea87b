"""Words of a text, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but blanks and the five ASCII line and tab characters.
GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and wherever it is used.

    The value becomes the variable of a lambda, so the optimiser can't copy its expression
    to every place, for example when it moves a filter below a projection.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
