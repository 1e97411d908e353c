"""Import database exports: headed CSV files become typed tables, with a profile of what arrived."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomgrid.functions.timecols import EPOCH_NTZ
from roomgrid.sources.tables import SOURCES, csv_schema, read_csv_by_name, table_path


def declared_schemas() -> dict[str, T.StructType]:
    """The schemas of all readings tables, their bridges and the room register."""
    found = {name: csv_schema(name) for name in SOURCES}
    for source in SOURCES.values():
        if source.bridge:
            found[source.bridge] = T.StructType([T.StructField("lokaal_naam", T.StringType()), T.StructField(source.key, source.key_type)])
    return found | {"lokalen": T.StructType([T.StructField("naam", T.StringType())])}


def _as_number(name: str, kind: T.DataType) -> Column:
    """What a column's extremes compare: numbers and flags as they are, seconds of times, characters of texts."""
    value = F.col(f"`{name}`")
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), value.cast("timestamp_ntz")) / 1_000_000
    return (F.length(value) if isinstance(kind, T.StringType) else value).cast("double")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its rows, filled values and their extremes, from a single pass."""
    found = []
    for field in table.schema.fields:
        value = _as_number(field.name, field.dataType)
        found.append(F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.count("*").alias("rows"),
                              F.count(F.col(f"`{field.name}`")).alias("filled"), F.min(value).alias("smallest"), F.max(value).alias("largest")))
    return table.agg(F.array(*found).alias("columns")).select(F.inline("columns"))


def import_export(spark: SparkSession, folder: str, target: str, schemas: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Write every ``<table>.csv`` in ``folder`` as a typed table below ``target`` and profile its columns.

    Columns are bound by their header names. All jobs can read ``target`` as
    their root. A rerun replaces the tables.
    """
    profiles = []
    for name, schema in (schemas or declared_schemas()).items():
        path = table_path(target, name)
        read_csv_by_name(spark, f"{folder.rstrip('/')}/{name}.csv", schema).write.mode("overwrite").parquet(path)
        profiles.append(column_profile(spark.read.schema(schema).parquet(path), name))
    return reduce(DataFrame.unionByName, profiles)
