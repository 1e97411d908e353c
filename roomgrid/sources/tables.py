"""Readings, bridges and the room register, read with typed columns bound by name.

Every readings table carries a row id, an optional device key, the database
insertion time (the event time used everywhere) and nullable FLOAT measures.
Measures are widened to DOUBLE and NaN becomes NULL at the scan, because NaN
poisons ``avg`` and wins ``max`` in Spark while the data means "missing".
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Source:
    """Description of one readings table."""

    table: str
    key: str | None
    time: str
    measures: tuple[str, ...]
    bridge: str | None = None
    key_type: T.DataType = field(default_factory=T.StringType)
    texts: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()


# The six telemetry sources: table, device key, insertion-time column and numeric measures.
WEATHER_MEASURES = (
    "rWindSpeed", "rWindSpeedMean", "rWindDirection", "rWindDirectionMean", "rAirTemperature",
    "rHousingTemperature", "rDewPointTemperature", "rRelativeHumidity", "rAbsoluteHumidity",
    "rAbsoluteAirPressure", "rRelativeAirPressure", "rGlobalRadiation", "rBrightnessNorth",
    "rBrightnessEast", "rBrightnessSouth", "rBrightnessWest", "udiTwilight", "udiDate", "udiTime",
    "diTimeFormat", "rLongitude", "rLatitude", "rSunElevation", "rSunAzimuth", "rHeightAboveSea",
)

SOURCES: dict[str, Source] = {
    "klimaat": Source("klimaat", "sensor_id", "tijdstip",
                      ("temperatuur", "relatieve_vochtigheid", "co2"), "lokalen_klimaat"),
    "radiatoren": Source("radiatoren", "radiator_id", "tijdstip",
                         ("debiet", "aanvoer_temp", "retour_temp", "delta_t", "vermogen",
                          "positie_kraan", "energieteller"),
                         "lokalen_radiatoren", T.LongType()),
    "ventilatie": Source("ventilatie", "ventilatie_id", "tijdstip",
                         ("aanvoersnelheid", "afvoersnelheid", "aanvoer_temp", "afvoer_temp",
                          "buiten_temp", "co2", "rel_vochtigheid", "filtertijd_resterend"),
                         "lokalen_ventilatie", texts=("modus",)),
    "personentellers": Source("personentellers", "personenteller_id", "tijdstip",
                              ("aantal_personen", "temperatuur", "vochtigheid", "helderheid"),
                              "lokalen_personentellers"),
    "ramen": Source("ramen", "raam_id", "tijdstip", ("raamopen",), None, texts=("raamstand",)),
    "weather_wsc11": Source("weather_wsc11", None, "timestamp", WEATHER_MEASURES,
                            flags=("bPrecipitation",)),
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def with_campaign(spark: SparkSession, root: str, source: str) -> DataFrame:
    """A readings table together with the rows that the measuring campaign adds to it."""
    table = read_table(spark, root, source)
    if source == "weather_wsc11":
        return table.unionByName(read_table(spark, root, "campagne_weather_wsc11"))
    added = read_table(spark, root, "campagne").where(F.col("bron") == source)
    return table.unionByName(added.select(*table.columns))


def measure(col: str | Column) -> Column:
    """A FLOAT measure as DOUBLE with NaN turned into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def flag(col: str | Column) -> Column:
    """A boolean or 0/1 flag as DOUBLE: true 1.0, false 0.0, missing NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def scan_readings(spark: SparkSession, root: str, source: str,
                  measures: tuple[str, ...] | list[str] | None = None,
                  keep_texts: bool = False, raw: DataFrame | None = None) -> DataFrame:
    """Typed readings: ``id``, the device key, ``ts`` (insertion time) and DOUBLE measures.

    Columns are selected by name, so column order in the files does not
    matter, and only the requested measures are read (the projection reaches
    the Parquet scan). Both device clocks except the insertion time are dropped.
    """
    src = SOURCES[source]
    df = raw if raw is not None else read_table(spark, root, src.table)
    wanted = tuple(measures) if measures is not None else src.measures + src.flags
    cols = [F.col("id").cast("long").alias("id")]
    if src.key:
        cols.append(F.col(src.key).cast(src.key_type).alias(src.key))
    cols.append(F.col(src.time).cast("timestamp_ntz").alias("ts"))
    for m in wanted:
        cols.append((flag(m) if m in src.flags else measure(m)).alias(m))
    if keep_texts:
        cols += [F.col(t).cast("string").alias(t) for t in src.texts]
    return df.select(*cols)


def rooms(spark: SparkSession, root: str) -> DataFrame:
    """The room register as one ``room`` column (names are unique)."""
    return read_table(spark, root, "lokalen").select(F.col("naam").cast("string").alias("room"))


def bridge(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Raw room-to-device pairs of a source: ``label`` and the device key."""
    src = SOURCES[source]
    return (read_table(spark, root, src.bridge)
            .select(F.col("lokaal_naam").cast("string").alias("label"),
                    F.col(src.key).cast(src.key_type).alias(src.key)))


def csv_schema(source: str) -> T.StructType:
    """Declared schema of a readings table, for binding CSV headers by name."""
    src = SOURCES[source]
    fields = [T.StructField("id", T.LongType())]
    if src.key:
        fields.append(T.StructField(src.key, src.key_type))
    fields.append(T.StructField(src.time, T.TimestampNTZType()))
    fields.append(T.StructField("msg_timestamp", T.LongType()))
    fields += [T.StructField(m, T.DoubleType()) for m in src.measures]
    fields += [T.StructField(f, T.BooleanType()) for f in src.flags]
    fields += [T.StructField(t, T.StringType()) for t in src.texts]
    return T.StructType(fields)


def _spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether some quoted text of a CSV export holds a line break: then a line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV export as text and cast each declared column by its header name.

    A schema passed to the CSV reader binds by position, and its typed parsing
    turns flags such as ``1`` or ``t`` into NULL, so every column is read as a
    string and converted here. Texts keep their white space, quotes and line
    breaks; only empty ones and NaN become NULL. Declared columns missing from
    the file become NULL; undeclared columns are ignored. Large files are read
    in pieces, unless a quoted text spans lines.
    """
    text = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
            .option("multiLine", _spans_lines(spark, path)).csv(path))
    present = set(text.columns)
    cols = []
    for fld in schema.fields:
        if fld.name not in present:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
            continue
        raw = F.nullif(F.col(f"`{fld.name}`"), F.lit(""))
        bare = F.trim(raw)
        if isinstance(fld.dataType, T.StringType):
            value = raw
        elif isinstance(fld.dataType, T.BooleanType):
            low = F.lower(bare)
            value = (F.when(low.isin("1", "t", "true", "1.0"), F.lit(True))
                     .when(low.isin("0", "f", "false", "0.0"), F.lit(False)))
        elif isinstance(fld.dataType, (T.LongType, T.IntegerType, T.ByteType, T.ShortType)):
            value = F.coalesce(bare.try_cast(fld.dataType), bare.try_cast("double").try_cast(fld.dataType))
        elif isinstance(fld.dataType, (T.FloatType, T.DoubleType)):
            value = bare.try_cast(fld.dataType)
            value = F.when(~F.isnan(value), value)
        else:
            value = bare.try_cast(fld.dataType)
        cols.append(value.alias(fld.name))
    return text.select(*cols)
