"""Column expressions for the text rules of sheets, reports and names.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with accents and the plain letters they fold to, in the same
# positions (lower case, then upper case).
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçýÿÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇÝ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuncyyAAAAAAEEEEIIIIOOOOOUUUUNCY"

# Whitespace at either end of a cell, as typed into a sheet.
_EDGE_SPACE = r"^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c: str | Column) -> Column:
    """Replace accented Latin letters by their plain letter, case kept."""
    return F.translate(col(c), ACCENTED, UNACCENTED)


def fold_key(c: str | Column) -> Column:
    """Lookup key of a place or device name: no accents, lower case, no spaces."""
    return F.replace(F.lower(strip_accents(c)), F.lit(" "), F.lit(""))


def trim_ws(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def remove_spaces(c: str | Column) -> Column:
    return F.replace(col(c), F.lit(" "), F.lit(""))


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col(c).rlike(r"^[0-9]+$")


def digits_to_long(c: str | Column) -> Column:
    """The text as a whole number when it is all digits, else null."""
    return F.when(is_digits(c), col(c).try_cast("long"))


def trimmed_digits_to_long(c: str | Column) -> Column:
    """Like :func:`digits_to_long` after removing surrounding white space."""
    return digits_to_long(trim_ws(c))


def blank(c: str | Column) -> Column:
    """Null or the empty string."""
    return col(c).isNull() | (col(c) == "")


def cut_date(c: str | Column) -> Column:
    """Report timestamp cut before its 'T'; 'Unlimited' and other text unchanged."""
    return F.substring_index(col(c), "T", 1)


def iso_date(c: str | Column) -> Column:
    """The ISO date at the start of a report value, or null if it is no date."""
    return F.when(col(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                  F.try_to_date(F.substring(col(c), 1, 10), "yyyy-MM-dd"))


def goal_as_number(c: str | Column) -> Column:
    """Goal text of a line item counted in a rollup: null is 0, 'Unlimited' -1."""
    return (F.when(col(c).isNull(), F.lit(0).cast("long"))
            .when(col(c) == "Unlimited", F.lit(-1).cast("long"))
            .otherwise(col(c).try_cast("long")))


def plain_decimal(c: str | Column) -> Column:
    """A plain decimal number with optional surrounding spaces, as a double."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def whole_number(c: str | Column) -> Column:
    """A whole number with optional sign and surrounding spaces, as a long."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def status_actionable(c: str | Column = "status") -> Column:
    """A sheet row asks for work unless its status is done, cancelled, ignored or blank.

    The test is exact: case and surrounding spaces count, so ' OK' and 'ok'
    are work.  Null is not.
    """
    return col(c).isNotNull() & ~col(c).isin("OK", "CANCELED", "IGNORE", "")


def status_pending(c: str | Column = "status") -> Column:
    """Rows that still need a look: everything except exactly 'OK' or 'IGNORE'."""
    return col(c).isNull() | ~col(c).isin("OK", "IGNORE")
