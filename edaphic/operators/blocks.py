"""Cutting stacked blocks out of sheets.

A sheet holds several tables ("blocks") one below another. The layout of each delivery declares, per
block, the lab ID on its first row (the anchor), its row count and its parameter names. Later blocks
may share an anchor with an earlier one and are then searched below it.

Plan shape, chosen for sheets of any size and for one sheet that holds a large share of all rows:

* Anchor candidates come from one equi-join of (delivery_id, first_col, lab cell) against the layout's
  anchors; the sheet side carries only the cells up to the last column in which any sheet has its lab IDs.
* The chained search "first anchor at or below the previous block's end" goes through the few candidates of a
  sheet in order; in a sheet with very many it follows steps from candidate to candidate, twice as many with every pass.
* Rows are assigned to blocks with a bucketed range join on (delivery_id, row_idx div BUCKET_ROWS),
  so no task ever receives a whole sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edaphic.functions.ids import cell_at, harmonize_suffix, lab_number
from edaphic.functions.values import as_text, from_text
from edaphic.session import stored
from edaphic.sources.sheets import BUCKET_ROWS

#: Sheets with at most so many rows that may be an anchor are searched in one expression each.
FOLDED_CANDIDATES = 4_000
ID_RANGE = "id_range"


def block_layouts(sheet_layouts: DataFrame, current: DataFrame) -> DataFrame:
    """Layout rows of the deliveries present in the current sheet, with each block's ordinal and the
    delivery's id-range parameters (taken from its first block)."""
    layouts = sheet_layouts.dropDuplicates(["delivery_id", "block_no"])
    delivered = current.select("delivery_id").distinct()
    layouts = layouts.join(delivered, "delivery_id", "left_semi")
    ordinal = Window.partitionBy("delivery_id").orderBy("block_no")
    layouts = layouts.withColumn("block_ord", F.row_number().over(ordinal))
    first = layouts.filter(F.col("block_ord") == 1).select(
        "delivery_id",
        F.col("layout_style").alias("delivery_style"),
        F.col("id_prefix").alias("range_prefix"),
        F.col("id_first").alias("range_first"),
        F.col("id_last").alias("range_last"),
        F.col("first_col").alias("range_first_col"),
        F.col("anchor_lab_id").alias("delivery_anchor"))
    return layouts.join(first, "delivery_id", "left")


def delivery_styles(layouts: DataFrame) -> DataFrame:
    """delivery_id, layout_style of each delivery (the style of its first block)."""
    return layouts.select("delivery_id", F.col("delivery_style").alias("layout_style")).distinct()


def last_rows(current: DataFrame) -> DataFrame:
    return current.groupBy("delivery_id").agg(F.max("row_idx").alias("last_row"))


def leading_cells(current: DataFrame, layouts: DataFrame) -> DataFrame:
    """delivery_id, row_idx and the cells up to the last lab ID column of any layout, which is much less to shuffle."""
    last = layouts.agg(F.max("first_col")).first()[0]
    return current.select("delivery_id", "row_idx", F.slice("cells", 1, max(last or 0, 0)).alias("cells"))


def anchor_candidates(current: DataFrame, layouts: DataFrame) -> DataFrame:
    """delivery_id, block_no, row_idx of every row whose lab cell equals the block's anchor exactly."""
    keys = layouts.select("delivery_id", "block_no", "first_col", "anchor_lab_id")
    columns = keys.select("delivery_id", "first_col").distinct()
    cells = (leading_cells(current, keys).join(columns, "delivery_id")
             .select("delivery_id", "row_idx", "first_col", cell_at(F.col("cells"), F.col("first_col")).alias("anchor_lab_id"))
             .filter(F.col("anchor_lab_id").isNotNull()))
    return cells.join(keys, ["delivery_id", "first_col", "anchor_lab_id"]).select("delivery_id", "block_no", "row_idx")


def _next_candidates(nodes: DataFrame) -> DataFrame:
    """For each candidate the one that the next block takes if this block starts here: the least
    candidate of that block at or below this block's end."""
    asks = nodes.select("delivery_id", (F.col("block_ord") + 1).alias("block_ord"),
                        (F.col("row_idx") + F.col("n_rows")).alias("pos"), F.col("row_idx").alias("from_row"),
                        F.lit(None).cast("int").alias("found")).filter("pos is not null")
    have = nodes.select("delivery_id", "block_ord", F.col("row_idx").alias("pos"),
                        F.lit(None).cast("int").alias("from_row"), F.col("row_idx").alias("found"))
    below = (Window.partitionBy("delivery_id", "block_ord").orderBy("pos")
             .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return (asks.unionByName(have).withColumn("to_row", F.min("found").over(below))
            .filter("from_row is not null and to_row is not null")
            .select("delivery_id", (F.col("block_ord") - 1).alias("block_ord"), F.col("from_row").alias("row_idx"),
                    F.col("block_ord").alias("to_ord"), "to_row"))


def locate_chained(blocks: DataFrame, cands: DataFrame) -> DataFrame:
    """Anchors of non-id_range blocks: the least candidate at or after the previous block's end.

    ``blocks`` has delivery_id, block_no, block_ord, n_rows. A sheet with at most FOLDED_CANDIDATES candidates is
    gone through block by block in one expression; larger sheets are searched by steps that double."""
    blocks = blocks.select("delivery_id", "block_no", "block_ord", "n_rows")
    nodes = cands.join(blocks, ["delivery_id", "block_no"]).select(
        "delivery_id", "block_ord", "row_idx", "n_rows").checkpoint(eager=True)
    large = (nodes.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > FOLDED_CANDIDATES)
             .select("delivery_id").checkpoint(eager=True))
    found = _fold_chains(nodes.join(large, "delivery_id", "left_anti"))
    if not large.isEmpty():
        found = found.unionByName(_double_chains(nodes.join(large, "delivery_id", "left_semi").checkpoint(eager=True)))
    return (blocks.join(found.withColumnRenamed("row_idx", "anchor_row"), ["delivery_id", "block_ord"], "left")
            .select("delivery_id", "block_no", "anchor_row", (F.col("anchor_row") + F.col("n_rows") - 1).alias("end_row")))


def _fold_chains(nodes: DataFrame) -> DataFrame:
    """delivery_id, block_ord, row_idx of each block's anchor, from each sheet's blocks in order."""
    per_block = nodes.groupBy("delivery_id", "block_ord", "n_rows").agg(F.collect_list("row_idx").alias("rows"))
    per_sheet = per_block.groupBy("delivery_id").agg(
        F.array_sort(F.collect_list(F.struct("block_ord", "n_rows", "rows"))).alias("blocks"))
    start = F.struct(F.lit(1).alias("block_ord"), F.lit(-1).alias("pos"),
                     F.array().cast("array<struct<block_ord:int,row_idx:int>>").alias("found"))

    def follow(state, block):
        # A block without a candidate left, or without a row count, ends the chain: nothing lies at or after null.
        row = F.when(block["block_ord"] == state["block_ord"],
                     F.array_min(F.filter(block["rows"], lambda r: r >= state["pos"])))
        anchor = F.struct(block["block_ord"].alias("block_ord"), row.alias("row_idx"))
        return F.struct((state["block_ord"] + 1).alias("block_ord"), (row + block["n_rows"]).alias("pos"),
                        F.when(row.isNotNull(), F.concat(state["found"], F.array(anchor))).otherwise(state["found"]).alias("found"))

    return per_sheet.select("delivery_id", F.inline(F.aggregate("blocks", start, follow)["found"]))


def _double_chains(nodes: DataFrame) -> DataFrame:
    """As ``_fold_chains``, without bringing a sheet's candidates together.

    Every candidate knows which one the next block would take after it. From the first block's anchor these steps
    are followed for one block, then for two more, four more and so on, as each pass joins the steps with
    themselves. The longest chain of blocks tells how many passes that takes, which is its logarithm."""
    place = ["delivery_id", "block_ord", "row_idx"]
    found = (nodes.filter(F.col("block_ord") == 1).groupBy("delivery_id", "block_ord")
             .agg(F.min("row_idx").alias("row_idx")))
    steps = _next_candidates(nodes).checkpoint(eager=True)
    longest = nodes.agg(F.max("block_ord")).first()[0] or 1
    passes = (longest - 1).bit_length()
    for done in range(1, passes + 1):
        further = found.join(steps, place).select(
            "delivery_id", F.col("to_ord").alias("block_ord"), F.col("to_row").alias("row_idx"))
        found = found.unionByName(further)
        if done == passes:
            break
        found = found.checkpoint(eager=True)
        following = steps.select("delivery_id", F.col("block_ord").alias("to_ord"), F.col("row_idx").alias("to_row"),
                                 F.col("to_ord").alias("far_ord"), F.col("to_row").alias("far_row"))
        steps = steps.join(following, ["delivery_id", "to_ord", "to_row"]).select(
            *place, F.col("far_ord").alias("to_ord"), F.col("far_row").alias("to_row")).checkpoint(eager=True)
    return found


def locate_id_range(blocks: DataFrame, cands: DataFrame, lasts: DataFrame) -> DataFrame:
    """id_range blocks: block 1 from the first anchor row to just before the second, block 2 from the
    second to the sheet's last row. Both occurrences are found by aggregates over the candidates."""
    first_block = blocks.filter(F.col("block_ord") == 1).select("delivery_id", "block_no")
    occ = cands.join(first_block, ["delivery_id", "block_no"], "left_semi")
    first = occ.groupBy("delivery_id").agg(F.min("row_idx").alias("first_row"))
    second = (occ.join(first, "delivery_id").filter(F.col("row_idx") > F.col("first_row"))
              .groupBy("delivery_id").agg(F.min("row_idx").alias("second_row")))
    pos = (blocks.select("delivery_id", "block_no", "block_ord")
           .join(first, "delivery_id", "left").join(second, "delivery_id", "left")
           .join(lasts, "delivery_id", "left"))
    ord_ = F.col("block_ord")
    anchor = (F.when(ord_ == 1, F.col("first_row"))
              .when((ord_ == 2) & F.col("first_row").isNotNull(), F.col("second_row")))
    end = (F.when(ord_ == 1, F.col("second_row") - 1)
           .when((ord_ == 2) & F.col("first_row").isNotNull() & F.col("second_row").isNotNull(),
                 F.col("last_row")))
    return pos.select("delivery_id", "block_no", anchor.alias("anchor_row"), end.alias("end_row"))


def locate_blocks(current: DataFrame, layouts: DataFrame) -> DataFrame:
    """delivery_id, block_no, anchor_row, end_row for every layout row of a delivered sheet."""
    cands = stored(anchor_candidates(current, layouts), "anchor-candidates")
    is_range = F.col("delivery_style") == ID_RANGE
    chained = locate_chained(layouts.filter(~is_range), cands)
    ranged = locate_id_range(layouts.filter(is_range), cands, last_rows(current))
    return chained.unionByName(ranged)


def located_layouts(layouts: DataFrame, located: DataFrame) -> DataFrame:
    return layouts.join(located, ["delivery_id", "block_no"], "left")


def rows_of_blocks(current: DataFrame, located: DataFrame, lasts: DataFrame) -> DataFrame:
    """The sheet rows from each block's anchor to its end with the block's layout columns, via a bucketed range join."""
    spans = (located.filter(F.col("anchor_row").isNotNull() & F.col("end_row").isNotNull())
             .join(lasts, "delivery_id")
             .withColumn("span_end", F.least("end_row", "last_row"))
             .filter(F.col("span_end") >= F.col("anchor_row"))
             .withColumn("bucket", F.explode(F.sequence(
                 F.floor(F.col("anchor_row") / BUCKET_ROWS).cast("int"),
                 F.floor(F.col("span_end") / BUCKET_ROWS).cast("int")))))
    rows = current.select("delivery_id", "row_idx", as_text(F.col("cells")).alias("cells"),
                          F.floor(F.col("row_idx") / BUCKET_ROWS).cast("int").alias("bucket"))
    return (rows.join(spans, ["delivery_id", "bucket"])
            .filter(F.col("row_idx").between(F.col("anchor_row"), F.col("end_row")))
            .withColumn("cells", from_text(F.col("cells"))))


def extract_rows(current: DataFrame, located: DataFrame, lasts: DataFrame) -> DataFrame:
    """Block rows with layout columns attached.

    Output: delivery_id, block_no, row_idx, lab_id, sample_id, readings, plus the layout columns
    param_names, layout_style, delivery_style, nodata_token, roster_block, first_col.
    """
    joined = rows_of_blocks(current, located, lasts)
    lab = cell_at(F.col("cells"), F.col("first_col"))
    sample = harmonize_suffix(cell_at(F.col("cells"), F.col("first_col") + 1),
                              F.col("suffix_from"), F.col("suffix_to"))
    readings = F.expr("transform(param_names, (p, i) -> try_element_at(cells, first_col + 2 + i))")
    out = joined.select(
        "delivery_id", "block_no", "row_idx", lab.alias("lab_id"), sample.alias("sample_id"),
        readings.alias("readings"), "param_names", "layout_style", "delivery_style", "nodata_token",
        "roster_block", "first_col", "range_prefix", "range_first", "range_last")
    in_range = lab_number(F.col("lab_id"), F.col("range_prefix")).between(
        F.col("range_first"), F.col("range_last"))
    keep = (F.col("delivery_style") != ID_RANGE) | F.coalesce(in_range, F.lit(False))
    return out.filter(keep).drop("range_prefix", "range_first", "range_last")


def id_range_rows(current: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rows of id_range sheets whose lab cell is the prefix and an unpadded number in range."""
    params = (layouts.filter((F.col("delivery_style") == ID_RANGE) & (F.col("block_ord") == 1))
              .select("delivery_id", "first_col", "id_prefix", "id_first", "id_last"))
    rows = leading_cells(current, params).join(params, "delivery_id")
    lab = cell_at(F.col("cells"), F.col("first_col"))
    number = lab_number(lab, F.col("id_prefix"))
    return (rows.select("delivery_id", "row_idx", lab.alias("lab_id"), number.alias("lab_number"),
                        "id_first", "id_last")
            .filter(F.col("lab_number").between(F.col("id_first"), F.col("id_last")))
            .select("delivery_id", "row_idx", "lab_id", "lab_number"))


def split_at_repeated_anchor(kept: DataFrame, layouts: DataFrame) -> DataFrame:
    """block_no 1 from the first row whose lab ID equals the anchor, 2 from the second such row on. Rows
    above the first belong to no block and are left out."""
    anchors = (layouts.filter((F.col("delivery_style") == ID_RANGE) & (F.col("block_ord") == 1))
               .select("delivery_id", F.col("anchor_lab_id").alias("lab_id")))
    occ = kept.join(anchors, ["delivery_id", "lab_id"], "left_semi")
    first = occ.groupBy("delivery_id").agg(F.min("row_idx").alias("first_row"))
    second = (occ.join(first, "delivery_id").filter(F.col("row_idx") > F.col("first_row"))
              .groupBy("delivery_id").agg(F.min("first_row").alias("first_row"), F.min("row_idx").alias("second_row")))
    return kept.join(second, "delivery_id").filter(F.col("row_idx") >= F.col("first_row")).select(
        "delivery_id", "row_idx", "lab_id",
        F.when(F.col("row_idx") < F.col("second_row"), 1).otherwise(2).alias("block_no"))


def missing_anchors(located_layouts_df: DataFrame) -> DataFrame:
    """Blocks whose anchor was not found (id_range sheets with fewer than two anchors lack block 2)."""
    missing = located_layouts_df.filter(F.col("anchor_row").isNull()).select(
        "delivery_id", "block_no", "anchor_lab_id", "layout_style")
    ranged = (located_layouts_df.filter((F.col("delivery_style") == ID_RANGE)
                                        & (F.col("block_ord") == 2)
                                        & F.col("anchor_row").isNull())
              .select("delivery_id", F.lit(2).alias("block_no"), "anchor_lab_id", "layout_style"))
    return missing.unionByName(ranged).dropDuplicates(["delivery_id", "block_no"])


def complete_blocks(current: DataFrame, located: DataFrame, lasts: DataFrame) -> DataFrame:
    """delivery_id, block_no of the blocks of which every row is there. A block of an id_range sheet ends where the
    sheet does, so it must also hold the last lab ID of its range."""
    last_id = cell_at(F.col("cells"), F.col("first_col")) == F.concat("id_prefix", F.col("id_last").cast("string"))
    counted = rows_of_blocks(leading_cells(current, located), located, lasts).groupBy("delivery_id", "block_no", "delivery_style", "anchor_row", "end_row").agg(
        F.countDistinct("row_idx").alias("n"), F.max(last_id).alias("has_last"))
    whole = F.col("n") == F.col("end_row") - F.col("anchor_row") + 1
    return counted.filter(whole & ((F.col("delivery_style") != ID_RANGE) | F.coalesce("has_last", F.lit(False)))).select(
        "delivery_id", "block_no")


def row_count_mismatch(current: DataFrame, located_layouts_df: DataFrame,
                       extracted: DataFrame) -> DataFrame:
    """Declared versus present lab rows of each located non-id_range block."""
    blocks = located_layouts_df.filter((F.col("delivery_style") != ID_RANGE)
                                       & F.col("anchor_row").isNotNull())
    counts = extracted.groupBy("delivery_id", "block_no").agg(
        F.count(F.lit(1)).alias("taken"),
        F.count(F.when(F.col("lab_id").isNotNull() & F.col("sample_id").isNotNull()
                       & (F.col("lab_id") != "Lab #"), 1)).alias("lab_rows"))
    after = current.select("delivery_id", (F.col("row_idx") - 1).alias("end_row"), "cells")
    probe = (blocks.join(after, ["delivery_id", "end_row"], "left")
             .withColumn("next_lab", cell_at(F.col("cells"), F.col("first_col"))))
    trailing = F.when(F.col("next_lab").isNotNull()
                      & F.startswith(F.col("next_lab"), F.substring(F.col("anchor_lab_id"), 1, 4)),
                      1).otherwise(0)
    out = (probe.join(counts, ["delivery_id", "block_no"], "left")
           .select("delivery_id", "block_no", F.col("n_rows").alias("declared"),
                   F.coalesce("taken", F.lit(0)).cast("int").alias("taken"),
                   F.coalesce("lab_rows", F.lit(0)).cast("int").alias("lab_rows"),
                   trailing.alias("trailing")))
    return out.filter((F.col("taken") != F.col("lab_rows")) | (F.col("trailing") == 1))
