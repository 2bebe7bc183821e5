"""Scalar column expressions.

Everything here is composed from ``pyspark.sql.functions`` so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that CSV extracts use for "no value"; after unquoting, a field
# equal to one of these is read as null.  This is the usual CSV reader
# default set, listed in its customary order.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
]

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Two-digit years from this value up are read as 19yy, below it as 20yy.
CENTURY_PIVOT = 69


def _month_number(abbreviation: Column) -> Column:
    mapping = F.create_map(*[x for i, name in enumerate(MONTH_ABBREVIATIONS)
                             for x in (F.lit(name), F.lit(i + 1))])
    return F.element_at(mapping, abbreviation)


# A number in plain or exponent notation: 5, -3, +2, 12.5, .5, 5., 1e3, -2.5E-4.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MONTH_LABEL_PATTERN = r"^[0-9]{2}-[A-Za-z]{3}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c: str | Column) -> Column:
    """True when the text is one of the CSV no-value tokens."""
    return _col(c).isin(NA_TOKENS)


def is_plain_number(c: str | Column) -> Column:
    """True when the text is a number in plain or exponent notation.

    Grouping separators (``1,234``), blanks and words such as ``inf`` are
    not numbers.
    """
    return _col(c).rlike(PLAIN_NUMBER_PATTERN)


def parse_month_label(c: str | Column) -> Column:
    """``yy-Mon`` month label to the month's first day, else null.

    The whole label must be two digits, a hyphen and an English month
    abbreviation in any letter case.  ``69``-``99`` are 19yy and
    ``00``-``68`` are 20yy.  Spanish abbreviations that differ from the
    English ones, full names, other separators and blanks give null.
    """
    label = _col(c)
    yy = F.substring(label, 1, 2).cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    month = _month_number(F.lower(F.substring(label, 4, 3)))
    return F.when(label.rlike(MONTH_LABEL_PATTERN) & month.isNotNull(),
                  F.make_date(year, month, F.lit(1)))


def fill_missing_qty(c: str | Column) -> Column:
    """Missing and NaN quantities count as 0; other values are unchanged."""
    return F.coalesce(F.nanvl(_col(c), F.lit(0.0)), F.lit(0.0))


def clip_non_negative(c: str | Column) -> Column:
    """Floor a forecast at 0; null stays null."""
    value = _col(c)
    return F.when(value.isNotNull(), F.greatest(value, F.lit(0.0)))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def calendar_features(c: str | Column) -> list[Column]:
    """Year, month (1-12) and quarter (1-4) of a date, as int columns."""
    d = _col(c)
    return [F.year(d).alias("year"), F.month(d).alias("month"),
            F.quarter(d).alias("quarter")]
