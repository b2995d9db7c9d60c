"""Layouts of sheets that nobody has described yet, found from the sheets and from other deliveries' layouts.

A block begins at the first lab row below a header whose columns differ from those of the header before it; a
header that is merely repeated continues its block. What such columns mean is learned from deliveries that are
described: the layout style and parameter names that most other deliveries declare for blocks under the same
header, in sheets with the same set of headers, or else in any sheet. A delivery's own description is never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edaphic.functions.ids import cell_at

#: The header of the lab ID column, which the sample ID's column follows.
LAB_HEADER = "Lab #"
#: A block's first lab row lies at most so many rows below its header.
HEADER_ROWS = 16
SEPARATOR = "\u0001"


def headers(current: DataFrame) -> DataFrame:
    """delivery_id, header_row, first_col, columns (the headers right of the sample ID) of each header row."""
    at = F.array_position(F.transform("cells", lambda c: F.coalesce(F.btrim(c), F.lit(""))), LAB_HEADER).cast("int")
    named = F.transform(F.slice("cells", F.col("first_col") + 2, F.greatest(F.size("cells"), F.lit(1))),
                        lambda c: F.coalesce(F.btrim(c), F.lit("")))
    return (current.select("delivery_id", F.col("row_idx").alias("header_row"), at.alias("first_col"), "cells")
            .filter("first_col > 0").select("delivery_id", "header_row", "first_col",
                                            F.rtrim(F.array_join(named, SEPARATOR), F.lit(SEPARATOR)).alias("columns")))


def find_blocks(current: DataFrame) -> DataFrame:
    """delivery_id, first_row, first_col, anchor_lab_id, columns of every block, and the sheet's ``all_columns``."""
    found = headers(current)
    downwards = Window.partitionBy("delivery_id").orderBy("header_row")
    new = ~F.lag("columns").over(downwards).eqNullSafe(F.col("columns"))
    sheets = found.groupBy("delivery_id").agg(F.array_sort(F.collect_set("columns")).alias("all_columns"))
    begun = (found.withColumn("new", new).withColumn("until", F.lead("header_row").over(downwards)).filter("new")
             .withColumn("row_idx", F.explode(F.sequence(F.col("header_row") + 1, F.col("header_row") + HEADER_ROWS)))
             .filter("until is null or row_idx < until"))
    lab = cell_at(F.col("cells"), F.col("first_col"))
    sample = cell_at(F.col("cells"), F.col("first_col") + 1)
    rows = begun.join(current.select("delivery_id", "row_idx", "cells"), ["delivery_id", "row_idx"]).filter(
        lab.isNotNull() & sample.isNotNull())
    first = rows.groupBy("delivery_id", "header_row", "first_col", "columns").agg(
        F.min(F.struct("row_idx", lab.alias("lab"))).alias("first"))
    return first.join(sheets, "delivery_id").select(
        "delivery_id", F.col("first.row_idx").alias("first_row"), "first_col", F.col("first.lab").alias("anchor_lab_id"),
        "columns", "all_columns")


def _most_declared(asked: DataFrame, examples: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each delivery and ``keys`` the style and names that most other deliveries declare for them; of equally many
    the first in order."""
    declared = ["layout_style", "param_names"]
    own = examples.select("delivery_id", *keys, *declared).distinct()
    counts = own.groupBy(*keys, *declared).agg(F.count(F.lit(1)).alias("n"))
    votes = (asked.select("delivery_id", *keys).distinct().join(counts, keys)
             .join(own.withColumn("own", F.lit(1)), ["delivery_id", *keys, *declared], "left")
             .withColumn("n", F.col("n") - F.coalesce("own", F.lit(0))).filter("n > 0"))
    return votes.groupBy("delivery_id", *keys).agg(F.min(F.struct(-F.col("n"), *declared)).alias(name))


def infer_layouts(current: DataFrame, located_layouts: DataFrame) -> DataFrame:
    """One row per block found: delivery_id, first_row, first_col, anchor_lab_id, layout_style and param_names."""
    blocks = find_blocks(current).checkpoint()
    known = located_layouts.select("delivery_id", F.col("anchor_row").alias("first_row"), "layout_style", "param_names")
    examples = blocks.join(known, ["delivery_id", "first_row"]).select(
        "delivery_id", "columns", "all_columns", "layout_style", "param_names").distinct().checkpoint()
    alike = _most_declared(blocks, examples, ["columns", "all_columns"], "alike")
    anywhere = _most_declared(blocks, examples, ["columns"], "anywhere")
    found = blocks.join(alike, ["delivery_id", "columns", "all_columns"], "left").join(anywhere, ["delivery_id", "columns"], "left")
    best = F.coalesce("alike", "anywhere")
    return found.select("delivery_id", "first_row", "first_col", "anchor_lab_id", best["layout_style"].alias("layout_style"),
                        best["param_names"].alias("param_names"))
