"""Lookup tables that arrive as comma-separated text exports with month/day/year dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edaphic.functions.values import parse_start_date
from edaphic.sources.tables import TABLE_SCHEMAS, SoilTables

LOOKUPS = ("upland_events", "wetland_events", "wetland_soil", "name_unit_crosswalk", "metadata_corrections")
#: Stands for null while a file is read, so that it differs from empty text; no file holds this character.
NO_VALUE = "\u0001"
READING = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": NO_VALUE, "emptyValue": "",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, named by the header. Nothing between commas is null; two quotes are empty text. Commas,
    quotes, line breaks and outer spaces of values stay."""
    return spark.read.options(**READING).csv(path)


def with_exports(tables: SoilTables, folder: str, names: tuple[str, ...] = LOOKUPS) -> SoilTables:
    """Tables in which each named lookup comes from the export ``<folder>/<name>``."""
    for name in names:
        tables = tables.with_table(name, read_export(tables.spark, f"{folder.rstrip('/')}/{name}"))
    return tables


def unreadable_dates(spark: SparkSession, folder: str, names: tuple[str, ...] = LOOKUPS) -> DataFrame:
    """table_name, column_name, text and rows of the dates in the exports that are no real month/day/year date."""
    found = spark.createDataFrame([], "table_name string, column_name string, text string, rows bigint")
    for name in names:
        for field in TABLE_SCHEMAS[name].fields:
            if isinstance(field.dataType, T.TimestampNTZType):
                text = F.col(field.name)
                bad = read_export(spark, f"{folder.rstrip('/')}/{name}").filter(text.isNotNull() & parse_start_date(text).isNull())
                found = found.unionByName(bad.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "text", "rows"))
    return found
