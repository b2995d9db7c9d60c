"""Column functions over reading values.

Readings are text as the sheet shows it. Cleaning is literal: the layout's no-data token is replaced
as a substring, never as a pattern, and only the ordinary space U+0020 is removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks a reading as no-data after cleaning; such readings are dropped.
NODATA = "ND"
# Parameters whose readings are categories rather than numbers (case-sensitive name prefixes).
CATEGORICAL_PREFIXES = ("Lime", "Texture", "Peat")
# Min and Max of a categorical reading.
CATEGORICAL_MINMAX = -999.0
# A plain decimal: optional sign, digits, optional '.' and digits; nothing else, to the end.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A below-detection-limit reading after cleaning: '<' and a plain decimal.
NONDETECT_PATTERN = r"^<([+-]?[0-9]+(\.[0-9]+)?)\z"


#: Between two cells of an array written as text, and in place of a null one.
CELL_END, NULL_CELL = "\u0001", "\u0002"


def as_text(cells: Column) -> Column:
    """An array of text as one text, which takes less than half the space in a shuffle; ``from_text`` undoes it. Empty
    arrays, and those in which a cell holds one of the two marks, are written as JSON."""
    whole = F.array_join(cells, "")
    plain = (F.size(cells) > 0) & ~whole.contains(CELL_END) & ~whole.contains(NULL_CELL)
    return F.when(plain, F.concat(F.lit(CELL_END), F.array_join(cells, CELL_END, NULL_CELL))).otherwise(F.to_json(cells))


def from_text(text: Column) -> Column:
    cells = F.split(F.substring(text, 2, 2**31 - 1), CELL_END, -1)
    return F.when(F.startswith(text, F.lit(CELL_END)), F.transform(cells, lambda c: F.nullif(c, F.lit(NULL_CELL)))).otherwise(
        F.from_json(text, "array<string>"))


def without_contents(text: Column) -> Column:
    """The text of an array, its cells emptied and null ones kept; one written as JSON stays as it is."""
    emptied = F.regexp_replace(text, f"[^{CELL_END}{NULL_CELL}]+", "")
    return F.when(F.startswith(text, F.lit(CELL_END)), emptied).otherwise(text)


def mark_nodata(value: Column, token: Column) -> Column:
    """Replace every literal occurrence of the no-data token with ``ND`` (no-op without a token)."""
    return F.when(token.isNotNull() & (F.char_length(token) > 0),
                  F.replace(value, token, F.lit(NODATA))).otherwise(value)


def strip_spaces(value: Column) -> Column:
    """Remove every U+0020 space; other white space such as U+00A0 stays."""
    return F.replace(value, F.lit(" "), F.lit(""))


def trim_spaces(value: Column) -> Column:
    """Remove leading and trailing U+0020 spaces."""
    return F.btrim(value, F.lit(" "))


def is_plain_decimal(text: Column) -> Column:
    """True for a plain decimal; no exponent, comma, NaN, Infinity or surrounding text."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def is_categorical(parameter: Column, prefixes=CATEGORICAL_PREFIXES) -> Column:
    """True when the parameter name starts with one of the categorical prefixes."""
    test = F.lit(False)
    for prefix in prefixes:
        test = test | F.coalesce(F.startswith(parameter, F.lit(prefix)), F.lit(False))
    return test


def nondetect_limit(value: Column) -> Column:
    """For '<0.5' the limit text '0.5'; null for anything that is not '<' and a plain decimal."""
    return F.when(value.rlike(NONDETECT_PATTERN), F.regexp_extract(value, NONDETECT_PATTERN, 1))


def parse_start_date(value: Column, pattern: str = "M/d/yyyy") -> Column:
    """Month/day/year text to a timestamp without time zone; null when the text does not parse."""
    return F.try_to_timestamp(value, F.lit(pattern)).cast("timestamp_ntz")
