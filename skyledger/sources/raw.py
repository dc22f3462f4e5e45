"""Declared layouts of the three raw inputs and readers that use them.

Raw data lands untransformed: every value column of the flight and weather
deliveries is text, so the readers declare an all-string layout and never
infer types.  Parquet files are read with the declared schema, which also
gives Spark the column list to prune against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHT_TEXT_COLUMNS = [
    "flight_dt", "carrier_code", "carrier_flight_num", "tail_num",
    "origin_code", "origin_city_name", "dest_code", "dest_city_name",
    "sched_dep_tm", "actual_dep_tm", "dep_delay_min", "taxi_out_min",
    "wheels_off_tm", "wheels_on_tm", "taxi_in_min", "sched_arr_tm",
    "actual_arr_tm", "arr_delay_min", "cancelled_flg", "cancellation_code",
    "diverted_flg", "sched_elapsed_min", "actual_elapsed_min", "air_time_min",
    "distance", "carrier_delay_min", "weather_delay_min", "nas_delay_min",
    "security_delay_min", "late_aircraft_delay_min", "source_file",
]

FLIGHT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FLIGHT_TEXT_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

WEATHER_TEXT_COLUMNS = ["source_file", "station", "local_time", "t", "p", "ff", "ww", "c", "vv"]

WEATHER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in WEATHER_TEXT_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

AIRPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ident", T.StringType()),
    T.StructField("airport_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude_deg", T.DoubleType()),
    T.StructField("longitude_deg", T.DoubleType()),
    T.StructField("elevation_ft", T.IntegerType()),
    T.StructField("iso_country", T.StringType()),
    T.StructField("iso_region", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("icao_code", T.StringType()),
    T.StructField("iata_code", T.StringType()),
    T.StructField("extract_date", T.DateType()),
])

SCHEMAS = {
    "flight_records": FLIGHT_SCHEMA,
    "weather_observations": WEATHER_SCHEMA,
    "airport_directory": AIRPORT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that would leave most of the cluster's cores idle.

    A Parquet row group is never split, so a table delivered as a few large
    row groups would run its text cleaning (regular expressions over every
    column) on a few cores.  Large inputs come as many files and already
    yield enough partitions; for those this is a no-op.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if 2 * df.rdd.getNumPartitions() < want else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared layout (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "flight_records"))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "weather_observations"))


def read_network_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the wider station network, in the layout of the weather reports."""
    return spread(spark.read.schema(WEATHER_SCHEMA).parquet(table_path(data_dir, "network_observations")))


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_directory")
