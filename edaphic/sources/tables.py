"""Input tables: expected schemas, reading with a schema check, and a bundle of all inputs.

Every reader selects exactly the expected columns (so the Parquet scan prunes the rest) and casts
each to its expected type; a missing column or an uncastable type fails the read. Dates held as text are read as
month/day/year or as ISO dates; text that is neither counts as null.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edaphic.functions.values import parse_start_date
from edaphic.session import checkpoint_root


class SchemaMismatch(ValueError):
    """A table lacks a required column or holds it in a type that cannot be cast."""


S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampNTZType())
STRINGS = T.ArrayType(T.StringType())


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LAB_SHEETS = _schema(("delivery_id", S), ("row_idx", I), ("cells", STRINGS), ("sheet_name", S),
                     ("source_file", S), ("received_at", TS))
SHEET_LAYOUTS = _schema(("delivery_id", S), ("block_no", I), ("layout_style", S), ("first_col", I),
                        ("anchor_lab_id", S), ("n_rows", I), ("id_prefix", S), ("id_first", L),
                        ("id_last", L), ("param_names", STRINGS), ("roster_block", B),
                        ("nodata_token", S), ("suffix_from", S), ("suffix_to", S))
LAB_WORKBOOKS = _schema(("delivery_id", S), ("received_at", TS), ("source_file", S), ("sheet_name", S),
                        ("content", T.BinaryType()))
UPLAND_EVENTS = _schema(("EventName", S), ("SiteName", S), ("DateNum", S), ("StartDate", TS),
                        ("Comments", S))
WETLAND_EVENTS = _schema(("EventName", S), ("StartDate", TS), ("SiteName", S), ("Comments", S))
WETLAND_SOIL = _schema(("EventName", S), ("Chem", S), ("Comments_Soil", S), ("Comments_Sample", S))
CROSSWALK = _schema(("ParameterNative", S), ("UnitNative", S), ("ParameterDataset", S),
                    ("UnitDataset", S))
CORRECTIONS = _schema(("delivery_id", S), ("Protocol", S), ("SampleName_Lab", S),
                      ("SampleName_Field", S), ("EventName", S), ("SiteName", S), ("StartDate", TS))

MASTER_COLUMNS = _schema(
    ("Protocol", S), ("SiteName", S), ("EventName", S), ("StartDate", TS), ("YearSampled", I),
    ("ParameterRaw", S), ("UnitRaw", S), ("ParameterDataset", S), ("UnitDataset", S),
    ("QC_Status", I), ("QC_Flag", S), ("QC_Notes", S), ("DataFlag", S), ("Count", I),
    ("StDev", D), ("STErr", D), ("Value", S), ("Min", D), ("Max", D))
LINEAGE = _schema(("delivery_id", S), ("block_no", I), ("row_idx", I), ("col_idx", I))
MASTER_ROWS = T.StructType(MASTER_COLUMNS.fields + LINEAGE.fields)
SOIL_DATASET = T.StructType([T.StructField("result_id", L, True)] + MASTER_ROWS.fields
                            + [T.StructField("loaded_at", TS, True)])

TABLE_SCHEMAS = {
    "lab_sheets": LAB_SHEETS,
    "sheet_layouts": SHEET_LAYOUTS,
    "lab_workbooks": LAB_WORKBOOKS,
    "workbook_layouts": SHEET_LAYOUTS,
    "upland_events": UPLAND_EVENTS,
    "wetland_events": WETLAND_EVENTS,
    "wetland_soil": WETLAND_SOIL,
    "name_unit_crosswalk": CROSSWALK,
    "metadata_corrections": CORRECTIONS,
    "soil_dataset": SOIL_DATASET,
}


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select and cast the expected columns of ``df``; raise SchemaMismatch when that is impossible."""
    present = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        have = present[field.name]
        if have == field.dataType:
            columns.append(F.col(field.name))
            continue
        if isinstance(field.dataType, T.ArrayType) != isinstance(have, T.ArrayType):
            raise SchemaMismatch(f"{table}.{field.name}: {have.simpleString()} is not "
                                 f"{field.dataType.simpleString()}")
        if isinstance(have, T.StringType) and isinstance(field.dataType, T.TimestampNTZType):
            columns.append(F.coalesce(parse_start_date(F.col(field.name)), F.col(field.name).try_cast(field.dataType))
                           .alias(field.name))
            continue
        columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and conform it to the table's expected schema."""
    return conform(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"),
                   TABLE_SCHEMAS[name], name)


@dataclass(frozen=True)
class SoilTables:
    """The input tables of a load. Each is read on first use; any may be replaced by a DataFrame."""

    spark: SparkSession
    base_dir: str | None = None
    overrides: tuple = ()

    def __post_init__(self):
        checkpoint_root(self.spark)

    def _get(self, name: str) -> DataFrame:
        for key, df in self.overrides:
            if key == name:
                return conform(df, TABLE_SCHEMAS[name], name)
        if self.base_dir is None:
            raise ValueError(f"no source for table {name}")
        return read_table(self.spark, self.base_dir, name)

    def with_table(self, name: str, df: DataFrame) -> "SoilTables":
        kept = tuple((k, v) for k, v in self.overrides if k != name)
        return replace(self, overrides=kept + ((name, df),))

    @cached_property
    def lab_sheets(self) -> DataFrame:
        return self._get("lab_sheets")

    @cached_property
    def sheet_layouts(self) -> DataFrame:
        return self._get("sheet_layouts")

    @cached_property
    def lab_workbooks(self) -> DataFrame:
        return self._get("lab_workbooks")

    @cached_property
    def workbook_layouts(self) -> DataFrame:
        return self._get("workbook_layouts")

    @cached_property
    def upland_events(self) -> DataFrame:
        return self._get("upland_events")

    @cached_property
    def wetland_events(self) -> DataFrame:
        return self._get("wetland_events")

    @cached_property
    def wetland_soil(self) -> DataFrame:
        return self._get("wetland_soil")

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self._get("name_unit_crosswalk")

    @cached_property
    def corrections(self) -> DataFrame:
        return self._get("metadata_corrections")

    @cached_property
    def soil_dataset(self) -> DataFrame:
        return self._get("soil_dataset")
