"""Reading layer tables from, and writing marts to, a SQL database over JDBC.

The dashboard tool queries a SQL database.  Reads are split into
``num_partitions`` range queries on a numeric column, so a large layer table
is fetched by many tasks in parallel; writes go out in batches from every
partition, with the number of concurrent connections capped by dealing the rows out anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_layer(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """A database table as a DataFrame, read in parallel ranges of ``partition_column``."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )


def write_mart(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "errorifexists",
    max_connections: int = 16,
    batch_size: int = 10_000,
) -> None:
    """Write a mart whole; ``mode`` 'errorifexists' (default) or 'overwrite'."""
    props = {**properties, "batchsize": str(batch_size)}
    out = df.repartition(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    out.write.jdbc(url, table, mode=mode, properties=props)
