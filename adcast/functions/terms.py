"""Commercial terms typed into line-item sheets: price, goal, creative size.

Event and regular sheets write them differently, so each has its own rules:

=============  ==============================  =================================
term           events                          regular
=============  ==============================  =================================
CPM            text after the last '$'         every '$' removed
goal           whole number before first '%'   every ',' and '%' removed
size           split on lower-case 'x'         lower-cased, then split on 'x'
delivery rate  not used                        spaces removed; blank is none
=============  ==============================  =================================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcast.functions.text import col, plain_decimal, remove_spaces, whole_number


def line_item_type(c: str | Column = "line_item_type") -> Column:
    """Upper case without spaces."""
    return F.upper(remove_spaces(c))


def event_cpm(c: str | Column = "cpm") -> Column:
    return plain_decimal(F.substring_index(col(c), "$", -1))


def regular_cpm(c: str | Column = "cpm") -> Column:
    return plain_decimal(F.replace(col(c), F.lit("$"), F.lit("")))


def event_goal(c: str | Column = "goal") -> Column:
    return whole_number(F.substring_index(col(c), "%", 1))


def regular_goal(c: str | Column = "goal") -> Column:
    return whole_number(F.regexp_replace(col(c), "[,%]", ""))


def _size(text: Column) -> tuple[Column, Column]:
    parts = F.split(text, "x", -1)
    width = F.when(F.size(parts) >= 2, whole_number(F.get(parts, 0)))
    height = F.when(F.size(parts) >= 2, whole_number(F.get(parts, 1)))
    return width.try_cast("int"), height.try_cast("int")


def event_size(c: str | Column = "expected_creatives") -> tuple[Column, Column]:
    return _size(col(c))


def regular_size(c: str | Column = "expected_creatives") -> tuple[Column, Column]:
    return _size(F.lower(col(c)))


def regular_delivery_rate(c: str | Column = "delivery_rate_type") -> Column:
    t = remove_spaces(c)
    return F.when(t != "", t)


def whole_number_cell(c: str | Column) -> Column:
    """A whole-number cell; blank or unreadable gives null."""
    return whole_number(col(c))


def first_error(*checks: tuple[Column, str]) -> Column:
    """The code of the first failing check, or null when all pass."""
    out = None
    for failed, code in checks:
        out = F.when(failed, F.lit(code)) if out is None else out.when(failed, F.lit(code))
    return out


def micros(cpm: str | Column, exact: bool = False) -> Column:
    """Price in micros.

    By default the double 1e6 x cpm truncated toward zero, as the ad server
    has always been sent it (8.2 gives 8199999).  ``exact`` rounds the price
    to six decimals first, so 8.2 gives 8200000.
    """
    if exact:
        return (col(cpm).try_cast("decimal(24,6)") * F.lit(1_000_000)).try_cast("long")
    return (F.lit(1_000_000.0) * col(cpm)).try_cast("long")
