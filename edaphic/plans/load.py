"""A load: every stage from the current sheet to master rows, for all deliveries of all layouts.

``SoilLoad`` builds each stage once, lazily, as a DataFrame. Layout rules are data: each delivery's
``layout_style`` decides how it is loaded:

* ``two_block`` / ``three_block``: cleaned readings, events by site and date, every check holds back.
* ``id_range``: range-filtered blocks split at the repeated anchor, events by parsed name, no cleaning,
  no orphan check, and each block loads only up to its first reading the target would refuse.
* ``reviewed``: metadata corrections applied; unresolved samples only warn and load as corrected/TBD.

The current sheet and the rows cut out of it are stored once, because many steps read them. A block row becomes about
ten readings, so everything that needs a join (sample metadata, what holds a delivery back, where a block stops) is
joined to the block rows; they are taken apart into readings last, without moving them again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.functions import values as V
from edaphic.operators import blocks as BL
from edaphic.operators import checks as CH
from edaphic.operators import readings as RD
from edaphic.operators import samples as SM
from edaphic.session import stored
from edaphic.sources.sheets import current_sheet
from edaphic.sources.tables import MASTER_ROWS, SoilTables

TWO_BLOCK, THREE_BLOCK, ID_RANGE, REVIEWED = "two_block", "three_block", "id_range", "reviewed"
LOAD_STYLES = (TWO_BLOCK, THREE_BLOCK, ID_RANGE, REVIEWED)

# The constant QC columns of every master row: status, flag, notes, data flag, count and the two
# spreads (constants, not statistics; -999 marks "not computed").
QC_DEFAULTS = {"QC_Status": 0, "QC_Flag": "", "QC_Notes": "", "DataFlag": "Null", "Count": 1,
               "StDev": -999.0, "STErr": -999.0}


def qc_columns(skip=("DataFlag",)) -> dict:
    return {k: F.lit(v) for k, v in QC_DEFAULTS.items() if k not in skip}


def master_projection(df: DataFrame) -> DataFrame:
    """The 19 master columns followed by the lineage columns, in table order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MASTER_ROWS.fields])


class SoilLoad:
    """All stages of a load over one set of input tables."""

    def __init__(self, tables: SoilTables, checkpoint_current: bool = True, nondetect_flags: bool = False):
        """``nondetect_flags``: load '<' readings as their limit, flagged, instead of refusing them."""
        self.tables = tables
        self.nondetect_flags = nondetect_flags
        self.checkpoint_current = checkpoint_current

    def of_styles(self, styles) -> "SoilLoad":
        """The load of only the deliveries with one of these layout styles; the others' sheets are left out at once."""
        chosen = BL.delivery_styles(BL.block_layouts(self.tables.sheet_layouts, self.tables.lab_sheets)).filter(
            F.col("layout_style").isin(*styles))
        sheets = self.tables.lab_sheets.join(stored(chosen, "chosen-deliveries"), "delivery_id", "left_semi")
        return SoilLoad(self.tables.with_table("lab_sheets", sheets), self.checkpoint_current, self.nondetect_flags)

    # -- sheet and blocks -------------------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        """The current sheet with only the columns a load reads."""
        cur = current_sheet(self.tables.lab_sheets).select("delivery_id", "row_idx", "received_at",
                                                           "cells")
        return stored(cur, "current-sheet") if self.checkpoint_current else cur

    @cached_property
    def layouts(self) -> DataFrame:
        return stored(BL.block_layouts(self.tables.sheet_layouts, self.current), "layouts")

    @cached_property
    def styles(self) -> DataFrame:
        return BL.delivery_styles(self.located_layouts)

    @cached_property
    def last_rows(self) -> DataFrame:
        return BL.last_rows(self.current)

    @cached_property
    def located(self) -> DataFrame:
        return BL.locate_blocks(self.current, self.layouts)

    @cached_property
    def located_layouts(self) -> DataFrame:
        return stored(BL.located_layouts(self.layouts, self.located), "located-layouts")

    @cached_property
    def extracted(self) -> DataFrame:
        return stored(BL.extract_rows(self.current, self.located_layouts, self.last_rows), "block-rows")

    @cached_property
    def missing_anchors(self) -> DataFrame:
        return BL.missing_anchors(self.located_layouts)

    # -- samples ------------------------------------------------------------------------------------
    @cached_property
    def roster(self) -> DataFrame:
        return SM.sample_roster(self.extracted)

    @cached_property
    def upland_by_site_date(self) -> DataFrame:
        return SM.match_upland_by_site_date(self.roster, self.tables.upland_events)

    @cached_property
    def upland_by_name(self) -> DataFrame:
        return SM.match_upland_by_name(self.roster, self.tables.upland_events)

    @cached_property
    def wetland(self) -> DataFrame:
        return SM.wetland_sample_events(self.tables.wetland_soil, self.tables.wetland_events)

    @cached_property
    def metadata(self) -> DataFrame:
        upland = self.upland_by_site_date.unionByName(self.upland_by_name)
        return stored(SM.resolve_metadata(upland, self.wetland), "metadata")

    @cached_property
    def corrected_metadata(self) -> DataFrame:
        return SM.apply_corrections(self.metadata, self.tables.corrections)

    @cached_property
    def unresolved(self) -> DataFrame:
        return SM.unresolved_samples(self.metadata)

    # -- readings -----------------------------------------------------------------------------------
    @cached_property
    def readings(self) -> DataFrame:
        return RD.unpivot(self.extracted)

    @cached_property
    def labels(self) -> DataFrame:
        return RD.crosswalk_labels(self.tables.crosswalk)

    @cached_property
    def parameter_counts(self) -> DataFrame:
        return RD.parameter_counts(self.readings)

    @cached_property
    def unmapped(self) -> DataFrame:
        return RD.unmapped_parameters(self.parameter_counts, self.labels)

    @cached_property
    def sampled(self) -> DataFrame:
        """The block rows with their sample's metadata."""
        return stored(self._with_samples(self.metadata), "sampled-rows")

    def _with_samples(self, metadata: DataFrame) -> DataFrame:
        return RD.unpack_rows(RD.attach_metadata(RD.pack_rows(self.extracted.select(*RD.READING_ROW)), metadata))

    @cached_property
    def with_metadata(self) -> DataFrame:
        return RD.unpivot(self.sampled)

    @cached_property
    def orphan_samples(self) -> DataFrame:
        return stored(RD.orphan_samples(self.extracted, self.metadata), "orphan-samples")

    @cached_property
    def orphans(self) -> DataFrame:
        """Readings of non-id_range sheets whose sample is not on the delivery's roster."""
        return RD.unpivot(RD.mark_orphans(self.extracted, self.orphan_samples).filter(~F.col("_matched")))

    @cached_property
    def cleaned(self) -> DataFrame:
        return RD.clean_readings(self.readings)

    # -- checks -------------------------------------------------------------------------------------
    @cached_property
    def violations(self) -> DataFrame:
        return stored(CH.violation_counts(self.missing_anchors, self.unresolved, self.unmapped, self.orphan_samples),
                      "violations")

    @cached_property
    def hold_back(self) -> DataFrame:
        return CH.hold_back(self.current, self.violations)

    @cached_property
    def held_deliveries(self) -> DataFrame:
        return self.violations.select("delivery_id").distinct()

    @cached_property
    def load_held_deliveries(self) -> DataFrame:
        """Deliveries held back under their own layout's rules (reviewed ones ignore unresolved)."""
        v = self.violations.join(self.styles, "delivery_id", "left")
        blocking = ~((F.col("layout_style") == REVIEWED) & (F.col("check_name") == CH.UNRESOLVED_EVENT))
        return v.filter(blocking).select("delivery_id").distinct()

    # -- master rows --------------------------------------------------------------------------------
    def candidate_rows(self, metadata: DataFrame, nondetect_flags: bool = False) -> DataFrame:
        """Cleaned, non-orphan readings with metadata, crosswalk labels and Min/Max (before the
        numeric check and before holding back deliveries)."""
        rows = self.sampled if metadata is self.metadata else self._with_samples(metadata)
        return self._candidates(rows, nondetect_flags)

    def _candidates(self, rows: DataFrame, nondetect_flags: bool = False) -> DataFrame:
        rows = rows.filter((F.col("delivery_style") == ID_RANGE) | F.col("_matched"))
        rows = RD.attach_crosswalk(self._classified(rows, nondetect_flags).filter(~F.col("nodata")), self.labels)
        return rows.withColumns(qc_columns())

    @staticmethod
    def _classified(rows: DataFrame, nondetect_flags: bool) -> DataFrame:
        """The cleaned readings of block rows, those without data marked, with Min, Max, DataFlag and reject_reason."""
        readings = RD.clean(RD.unpivot(rows))
        if nondetect_flags:
            return RD.with_nondetect_flags(readings)
        return RD.with_minmax(readings).withColumn("DataFlag", F.lit("Null"))

    def master_rows(self, metadata: DataFrame | None = None) -> DataFrame:
        rows = self.candidate_rows(self.metadata if metadata is None else metadata)
        return master_projection(rows.filter(F.col("reject_reason").isNull()))

    def master_rows_with_sites(self, sites: DataFrame) -> DataFrame:
        """``master_rows`` with the further columns of ``sites``, which has one row for each SiteName."""
        rows = RD.unpack_rows(RD.pack_rows(self.sampled).join(sites, "SiteName", "left"))
        rows = self._candidates(rows).filter(F.col("reject_reason").isNull())
        return rows.select(*master_projection(rows).columns, *[c for c in sites.columns if c != "SiteName"])

    @staticmethod
    def first_errors(candidates: DataFrame) -> DataFrame:
        """The first refused reading of each (delivery_id, block_no), ordered by col_idx, row_idx."""
        bad = candidates.filter(F.col("reject_reason").isNotNull())
        return bad.groupBy("delivery_id", "block_no").agg(
            F.min(F.struct("col_idx", "row_idx")).alias("first_bad"))

    @classmethod
    def until_first_error(cls, candidates: DataFrame) -> DataFrame:
        """The readings before their block's first refused one, whose place ``candidates`` may tell already."""
        if "first_bad" not in candidates.columns:
            candidates = candidates.join(cls.first_errors(candidates), ["delivery_id", "block_no"], "left")
        pos = F.struct("col_idx", "row_idx")
        return master_projection(candidates.filter(F.col("first_bad").isNull() | (pos < F.col("first_bad"))))

    @cached_property
    def rows_to_first_error(self) -> DataFrame:
        """The block rows with ``first_bad`` of their block and only the readings up to that one. Few are left behind
        it, so this comes before the samples' metadata is joined."""
        refused = self._classified(self.extracted, False).filter(~F.col("nodata") & F.col("reject_reason").isNotNull())
        place = F.struct("col_idx", "row_idx")
        by_sample = refused.groupBy("delivery_id", "block_no", "sample_id").agg(F.min(place).alias("first_bad"))
        known = RD.mark_orphans(by_sample, self.orphan_samples).filter("_matched")
        first = stored(known.groupBy("delivery_id", "block_no").agg(F.min("first_bad").alias("first_bad")), "first-bad")
        rows = RD.unpack_rows(RD.pack_rows(self.extracted.select(*RD.READING_ROW)).join(first, ["delivery_id", "block_no"], "left"))
        kept = F.transform("readings", lambda value, i: F.when(
            F.col("first_bad").isNull() | (F.struct((i + RD.FIRST_READING).alias("col_idx"), "row_idx") <= F.col("first_bad")), value))
        return stored(rows.withColumn("readings", kept).filter(F.exists("readings", lambda value: value.isNotNull())),
                      "rows-to-first-error")

    def loaded_until_first_error(self) -> DataFrame:
        """``until_first_error`` of all ``candidate_rows``."""
        rows = RD.attach_metadata(RD.pack_rows(self.rows_to_first_error), self.metadata)
        return self.until_first_error(self._candidates(RD.unpack_rows(rows)))

    def first_error_report(self) -> DataFrame:
        """The first refused reading of each block."""
        readings = self._classified(self.rows_to_first_error, False)
        return readings.filter(F.struct("col_idx", "row_idx") == F.col("first_bad")).select(
            "delivery_id", "block_no", "row_idx", "col_idx", "ParameterRaw", "raw_value", "reject_reason")

    @cached_property
    def load_metadata(self) -> DataFrame:
        """Metadata the load uses: corrected for reviewed deliveries, as resolved for the others."""
        reviewed = self.styles.filter(F.col("layout_style") == REVIEWED).select("delivery_id")
        corrected = SM.apply_corrections(self.metadata.join(reviewed, "delivery_id", "left_semi"), self.tables.corrections)
        resolved = self.metadata.join(reviewed, "delivery_id", "left_anti")
        return stored(corrected.unionByName(resolved), "load-metadata")

    @cached_property
    def considered_rows(self) -> DataFrame:
        """The block rows of every delivery with all that decides what its load makes of their readings. A load of some
        deliveries or readings only is narrowed down here, where there are a tenth as many rows, by ``of_rows``. The
        readings of held-back deliveries are counted but never used, so they are empty text."""
        emptied = F.when(F.col("_held"), V.without_contents(F.col("readings"))).otherwise(F.col("readings"))
        return self._considered_rows(self._marked_held().withColumn("readings", emptied))

    @cached_property
    def loadable_rows(self) -> DataFrame:
        """The ``considered_rows`` of the deliveries that aren't held back, which are all that a load adds rows from."""
        return self._considered_rows(self._marked_held().filter(F.col("_held").isNull()))

    def _marked_held(self) -> DataFrame:
        held = stored(self.load_held_deliveries, "held").withColumn("_held", F.lit(True))
        return RD.pack_rows(self.extracted.select(*RD.READING_ROW)).join(held, "delivery_id", "left")

    def _considered_rows(self, marked: DataFrame) -> DataFrame:
        ranged = self.extracted.filter(F.col("delivery_style") == ID_RANGE)
        first = stored(self.first_errors(self._classified(ranged, self.nondetect_flags)), "first-errors")
        rows = RD.attach_metadata(marked, self.load_metadata).join(first, ["delivery_id", "block_no"], "left")
        return stored(RD.unpack_rows(rows), "considered-rows")

    @cached_property
    def considered(self) -> DataFrame:
        """Every reading of every delivery with what its load makes of it.

        ``outcome`` is held_back, nodata, orphan, rejected, not_reached (behind the first refused reading
        of an id_range block, at which such a load stops) or loaded. Rows, rejects, first errors and audit
        of a load all come from here, so they can't disagree."""
        return self._with_outcome(self.considered_rows)

    def _with_outcome(self, rows: DataFrame) -> DataFrame:
        pos = F.struct("col_idx", "row_idx")
        outcome = (F.when(F.col("_held"), "held_back")
                   .when(F.col("nodata"), "nodata")
                   .when((F.col("delivery_style") != ID_RANGE) & ~F.col("_matched"), "orphan")
                   .when(pos > F.col("first_bad"), "not_reached")
                   .when(F.col("reject_reason").isNotNull(), "rejected")
                   .otherwise("loaded"))
        return (self._classified(rows, self.nondetect_flags)
                .withColumn("outcome", outcome).drop("_held", "first_bad"))

    def load_all(self) -> DataFrame:
        """Every delivery by its own layout's rules.

        id_range blocks keep only the readings before their first refused one; other layouts drop
        refused readings; held-back deliveries contribute nothing.
        """
        return self.accepted(self.considered)

    def of_rows(self, rows: DataFrame) -> DataFrame:
        """The part of ``load_all`` that comes from ``rows``, some of the ``considered_rows``."""
        return self.accepted(self._with_outcome(rows))

    def accepted(self, considered: DataFrame) -> DataFrame:
        rows = considered.filter(F.col("outcome") == "loaded")
        return master_projection(RD.attach_crosswalk(rows, self.labels).withColumns(qc_columns()))

    @staticmethod
    def load_audit(considered: DataFrame) -> DataFrame:
        """One audit row per reading that a load considered, with its outcome there."""
        return considered.select("delivery_id", "block_no", "row_idx", "col_idx", "EventName", "ParameterRaw",
                                 "outcome", F.localtimestamp().alias("logged_at"))

    def style_load(self, style: str) -> DataFrame:
        """Master rows of one layout style under that style's rules, held-back deliveries removed."""
        return master_projection(self.load_all().join(
            self.styles.filter(F.col("layout_style") == style).select("delivery_id"),
            "delivery_id", "left_semi"))

    @cached_property
    def considered_nondetects(self) -> DataFrame:
        """The '<' readings of reviewed deliveries with the limit as value, tagged as in ``considered``."""
        rows = RD.nondetects(self.cleaned).filter(F.col("delivery_style") == REVIEWED)
        rows = RD.attach_metadata(rows, self.corrected_metadata)
        held = self.load_held_deliveries.select("delivery_id", F.lit(True).alias("_held"))
        outcome = F.when(F.col("_held"), "held_back").when(~F.col("_matched"), "orphan").otherwise("loaded")
        return stored(rows.join(held, "delivery_id", "left").withColumn("outcome", outcome).drop("_held"), "considered-nondetects")

    def nondetect_load(self) -> DataFrame:
        """Second load of reviewed deliveries: only '<' readings, the limit as value, flagged '<'."""
        return self.accepted(self.considered_nondetects)

    def rejects(self, metadata: DataFrame | None = None) -> DataFrame:
        """Refused readings with their reason (join multiplication kept)."""
        rows = self.candidate_rows(self.metadata if metadata is None else metadata)
        return rows.filter(F.col("reject_reason").isNotNull()).select(
            "delivery_id", "block_no", "row_idx", "col_idx", "ParameterRaw", "Value",
            "raw_value", "reject_reason")

    def accepted_rejected(self) -> DataFrame:
        rows = self.candidate_rows(self.metadata)
        return rows.select("delivery_id", "block_no", "row_idx", "col_idx", "ParameterRaw", "Value",
                           F.col("reject_reason").isNull().alias("accepted"), "reject_reason")

    def reject_reasons(self) -> DataFrame:
        """Distinct rejected readings per delivery, parameter and reason."""
        rejected = self.accepted_rejected().filter(~F.col("accepted"))
        once = rejected.dropDuplicates(["delivery_id", "ParameterRaw", "reject_reason", "block_no", "row_idx", "col_idx"])
        return once.groupBy("delivery_id", "ParameterRaw", "reject_reason").agg(F.count(F.lit(1)).alias("n_rejected"))

    # -- audit --------------------------------------------------------------------------------------
    def audit_records(self, logged_at=None) -> DataFrame:
        """One row per reading considered (join multiplication kept) with its outcome."""
        stamp = F.localtimestamp() if logged_at is None else F.lit(logged_at).cast("timestamp_ntz")
        return self._audited(self.sampled).select("delivery_id", "block_no", "row_idx", "col_idx", "EventName",
                                                  "ParameterRaw", "outcome", stamp.alias("logged_at"))

    def _audited(self, rows: DataFrame) -> DataFrame:
        """The readings of block rows, which tell whether their sample is known, with their outcome."""
        held = stored(self.held_deliveries, "held").withColumn("_held", F.lit(True))
        outcome = (F.when(F.col("_held").isNotNull(), F.lit("held_back"))
                   .when(F.col("nodata"), F.lit("nodata"))
                   .when((F.col("delivery_style") != ID_RANGE) & ~F.col("_matched"), F.lit("orphan"))
                   .when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
                   .otherwise(F.lit("loaded")))
        marked = RD.unpack_rows(RD.pack_rows(rows).join(held, "delivery_id", "left"))
        return self._classified(marked, False).withColumn("outcome", outcome)

    @staticmethod
    def audit_totals(audit: DataFrame) -> DataFrame:
        return audit.groupBy("delivery_id", "outcome").agg(F.count(F.lit(1)).alias("n"))

    def reconciliation(self) -> DataFrame:
        """Per delivery: cells = loaded + nodata + orphan + rejected + held_back, once per reading."""
        audit = self._audited(RD.mark_orphans(self.extracted, self.orphan_samples))
        names = ["loaded", "nodata", "orphan", "rejected", "held_back"]
        counts = audit.groupBy("delivery_id").agg(
            *[F.count(F.when(F.col("outcome") == n, 1)).alias(n) for n in names])
        cells = self.readings.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("cells"))
        out = (self.current.select("delivery_id").distinct()
               .join(cells, "delivery_id", "left").join(counts, "delivery_id", "left"))
        out = out.select("delivery_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in ["cells"] + names])
        total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
        return out.withColumn("balanced", F.col("cells") == total)
