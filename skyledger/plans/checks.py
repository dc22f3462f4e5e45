"""Checks of a warehouse's modelled tables: keys, references and weather intervals.

An ``error`` means that the tables contradict themselves, and keeps the marts
from being built; a ``warning`` counts flights that analyses have to leave out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.broadcast import small_side
from skyledger.operators.sequence import next_in_sequence


def _total(rows: Column) -> Column:
    return F.coalesce(F.sum(rows), F.lit(0)).cast("long")


def _check(name: str, severity: str, counted: DataFrame, failed: Column, checked: Column | None = None) -> DataFrame:
    """One row of the report from a table whose rows each stand for ``n`` rows."""
    failed, checked = F.coalesce(failed, F.lit(False)), F.lit(True) if checked is None else checked
    return counted.agg(_total(F.when(checked, F.col("n"))).alias("checked_rows"), _total(F.when(checked & failed, F.col("n"))).alias("failed_rows")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "checked_rows", "failed_rows")


def _key_check(name: str, table: DataFrame, key: str) -> DataFrame:
    return _check(name, "error", table.groupBy(key).agg(F.count("*").alias("n")), F.col(key).isNull() | (F.col("n") > 1))


def _interval_check(weather: DataFrame) -> DataFrame:
    """Versions that don't end where the next of their airport begins; those without an airport count as one airport's."""
    rows = weather.select(F.coalesce(F.col("airport_rk").cast("string"), F.lit("")).alias("airport"), "valid_from", "valid_to", F.lit(1).alias("n"))
    due = next_in_sequence(rows.where("valid_from is not null").select("airport", "valid_from").distinct(), ["airport"], "valid_from", "due")
    return _check("weather_interval", "error", rows.join(due, ["airport", "valid_from"], "left"),
                  F.col("valid_from").isNull() | ~F.col("valid_to").eqNullSafe(F.col("due")))


def check_tables(fact: DataFrame, airports: DataFrame, weather: DataFrame) -> DataFrame:
    """Nine checks: check_name, severity, checked_rows and failed_rows.

    Every row that shares a repeated key fails.  Nothing is repaired.
    """
    known = small_side(airports.select(F.col("airport_rk").alias("known_rk")).where("known_rk is not null").distinct())
    stations = weather.groupBy("airport_rk").agg(F.count("*").alias("n")).join(known, F.col("airport_rk") == F.col("known_rk"), "left")

    codes = small_side(airports.select("airport_iata_code").where("airport_iata_code is not null").distinct())
    coded = lambda column: codes.select(F.col("airport_iata_code").alias(column))
    routes = fact.groupBy("origin_code", "dest_code", "cancelled_flg", F.col("cancellation_code").isNull().alias("no_code")).agg(F.count("*").alias("n"))
    routes = routes.join(coded("known_origin"), F.col("origin_code") == F.col("known_origin"), "left").join(
        coded("known_dest"), F.col("dest_code") == F.col("known_dest"), "left")
    flag = F.col("cancelled_flg")
    report = [
        _key_check("flight_key", fact, "flight_rk"),
        _key_check("airport_key", airports, "airport_rk"),
        _key_check("airport_code", airports, "airport_iata_code"),
        _check("weather_airport", "error", stations, F.col("known_rk").isNull()),
        _interval_check(weather),
        _check("no_status", "warning", routes, flag.isNull() | ~flag.isin(0, 1)),
        _check("unknown_origin", "warning", routes, F.col("known_origin").isNull()),
        _check("unknown_destination", "warning", routes, F.col("known_dest").isNull()),
        _check("no_reason", "warning", routes, F.col("no_code"), F.coalesce(flag == 1, F.lit(False))),
    ]
    out = report[0]
    for row in report[1:]:
        out = out.unionAll(row)
    return out


class UnsoundWarehouse(ValueError):
    """The modelled tables fail a check that marts rely on."""


def require_sound(fact: DataFrame, airports: DataFrame, weather: DataFrame) -> None:
    """Raise ``UnsoundWarehouse`` when an error check fails."""
    failed = check_tables(fact, airports, weather).where("severity = 'error' and failed_rows > 0").collect()
    if failed:
        raise UnsoundWarehouse("marts not built: " + ", ".join(f"{r.check_name} fails for {r.failed_rows} rows" for r in failed))
