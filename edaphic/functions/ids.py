"""Column functions over lab IDs and sample IDs.

Upland sample IDs look like ``SSSS_NNN_yyyyMMdd_CM``: the site is the first 8 characters, the event
is the first three ``_``-separated tokens and the date is the third token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lab number: a decimal integer without leading zeros ("0" alone allowed), to the end of the text.
LAB_NUMBER_PATTERN = r"^(0|[1-9][0-9]*)\z"


def cell_at(cells: Column, position: Column) -> Column:
    """The cell at a 1-based position; null past the end of the row or for a position below 1."""
    return F.when(position >= 1, F.try_element_at(cells, position))


def site_from_sample(sample_id: Column) -> Column:
    """First 8 characters of the sample ID."""
    return F.substring(sample_id, 1, 8)


def event_from_sample(sample_id: Column) -> Column:
    """First three ``_``-separated tokens, or the whole ID when it has fewer."""
    return F.substring_index(sample_id, "_", 3)


def datenum_from_event(event: Column) -> Column:
    """Third ``_``-separated token of the event name; '' when there is none."""
    return F.split_part(event, F.lit("_"), F.lit(3))


def harmonize_suffix(sample_id: Column, suffix_from: Column, suffix_to: Column) -> Column:
    """Replace every occurrence of ``suffix_from`` by ``suffix_to`` when both are set."""
    return F.when(suffix_from.isNotNull() & suffix_to.isNotNull(),
                  F.replace(sample_id, suffix_from, suffix_to)).otherwise(sample_id)


def lab_number(lab_id: Column, prefix: Column) -> Column:
    """The integer after ``prefix`` in a lab ID such as ``R62``; null unless the rest is a plain number."""
    tail = lab_id.substr(F.char_length(prefix) + 1, F.char_length(lab_id))
    ok = F.startswith(lab_id, prefix) & tail.rlike(LAB_NUMBER_PATTERN)
    return F.when(ok, tail.try_cast("bigint"))
