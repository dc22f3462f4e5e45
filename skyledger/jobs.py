"""Job entry points: each takes a SparkSession and the folder of input tables.

A job reads the raw Parquet inputs with their declared layouts, builds the
layers it needs and returns the resulting DataFrame without collecting it.
Scheduled runs write the layers once (see ``skyledger.plans.warehouse``) and
read marts from them; these functions rebuild from raw so each can run alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import analysis as A
from skyledger.plans import audit as Q
from skyledger.plans import charts as C
from skyledger.plans import checks as K
from skyledger.plans import dashboard as D
from skyledger.plans import datasets as X
from skyledger.plans import forecast as F_
from skyledger.plans import history as H
from skyledger.plans import incremental as I
from skyledger.plans import warehouse as W
from skyledger.plans import marts as MT
from skyledger.plans import model as M
from skyledger.plans import nearest_weather as NW
from skyledger.plans import network as N
from skyledger.plans import snow as SN
from skyledger.plans import staging as S
from skyledger.plans import summaries as SM
from skyledger.plans import traffic_forecast as TF
from skyledger.session import scratch_dir
from skyledger.sources.raw import read_airports, read_flights, read_network_weather, read_table, read_weather, table_path


class Layers:
    """The modelled tables derived from one input folder, built on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def raw_flights(self) -> DataFrame:
        return self._get("raw_flights", lambda: read_flights(self.spark, self.data_dir))

    @property
    def raw_weather(self) -> DataFrame:
        return self._get("raw_weather", lambda: read_weather(self.spark, self.data_dir))

    @property
    def raw_airports(self) -> DataFrame:
        return self._get("raw_airports", lambda: read_airports(self.spark, self.data_dir))

    @property
    def stg_flights(self) -> DataFrame:
        return self._get("stg_flights", lambda: S.stg_flights(self.raw_flights))

    @property
    def stg_weather(self) -> DataFrame:
        return self._get("stg_weather", lambda: S.stg_weather(self.raw_weather))

    @property
    def airports(self) -> DataFrame:
        return self._get("airports", lambda: M.dds_airport(self.raw_airports))

    @property
    def flights(self) -> DataFrame:
        return self._get("flights", lambda: M.dds_flights(self.stg_flights))

    @property
    def weather(self) -> DataFrame:
        return self._get("weather", lambda: M.dds_weather(self.stored_weather, self.airports))

    @property
    def stored_weather(self) -> DataFrame:
        """Staged weather, written once: the history reads it for the reports and for what follows them."""
        return self._get("stored_weather", lambda: self.stored(self.stg_weather))

    def stored(self, df: DataFrame) -> DataFrame:
        """``df`` written once, for jobs that read it several times."""
        path = scratch_dir(self.spark, "layer")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def weather_at(self, codes: list[str]) -> DataFrame:
        """The history of a few airports; reports of other stations are dropped before they are staged."""
        airports = self.airports.where(self.airports.airport_iata_code.isin(codes))
        stations = [r[0] for r in airports.select("airport_icao_code").where("airport_icao_code is not null").collect()]
        reports = self.raw_weather.where(S.station_code().isin(stations))
        return M.dds_weather(self.stored(S.stg_weather(reports)), airports)


# ------------------------------------------------------------------ layers


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def ingest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).raw_airports


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_observations")


def stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).stg_flights


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).stg_weather


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weather_rejects(Layers(spark, data_dir).raw_weather)


def dds_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).airports


def dds_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).flights


def dds_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).weather


def flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.flight_keys(Layers(spark, data_dir).stg_flights)


def unmatched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return M.unmatched_stations(L.stg_weather, L.airports)


# ------------------------------------------------------------------- marts


def cancel_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.cancel_flights(Layers(spark, data_dir).flights)


def success_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.success_flights(Layers(spark, data_dir).flights)


def dep_arr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return MT.dep_arr_report(L.flights, L.airports)


def dep_arr_report_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return MT.dep_arr_report_hourly(L.flights, L.airports)


def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return MT.cancellation_report(L.flights, L.airports, L.weather_at(MT.STUDY_AIRPORTS))


def cancellation_report_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return MT.cancellation_report_asof(L.flights, L.airports, L.weather_at(MT.STUDY_AIRPORTS))


def weather_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return MT.weather_flights(L.flights, L.airports, L.weather)


def weather_flights_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return MT.weather_flights_asof(L.flights, L.airports, L.weather)


def weather_flights_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    reports = L.stored(S.stg_weather(L.raw_weather.unionByName(read_network_weather(spark, data_dir))))
    flights = L.stored(L.flights.select(*S.FLIGHT_KEY, "cancelled_flg", "actual_dep_tm", "sched_dep_tm"))
    return NW.weather_flights_nearest(flights, L.airports, L.raw_airports, reports)


# --------------------------------------------------------------- dashboard


def airport_map(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return D.airport_map(L.flights, L.airports)


def route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return D.route_distance(L.flights, L.airports)


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.longest_routes(route_distance(spark, data_dir))


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.monthly_cancellations(cancel_flights(spark, data_dir))


def reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.reason_shares(Layers(spark, data_dir).flights)


def route_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.route_distribution(Layers(spark, data_dir).flights)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.delay_histogram(Layers(spark, data_dir).flights)


def temperature_by_snow(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return D.temperature_by_snow(L.weather, L.airports)


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_destinations(Layers(spark, data_dir).flights)


def hub_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.hub_concentration(Layers(spark, data_dir).flights)


# ---------------------------------------------------------------- analyses


def _asof(L: Layers) -> DataFrame:
    return MT.weather_flights_asof(L.flights, L.airports, L.weather)


def reason_share_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reason_share_range(Layers(spark, data_dir).flights)


def seasonal_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.seasonal_peaks(cancel_flights(spark, data_dir))


def airport_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.airport_monthly_kpis(Layers(spark, data_dir).flights)


def hourly_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_cancellation_rate(Layers(spark, data_dir).flights)


def delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delay_profile(Layers(spark, data_dir).flights)


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delay_quantiles_approx(Layers(spark, data_dir).flights)


def delay_quantiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of the delays per airport and month, and answer every period from the summaries."""
    stored = SM.summary_table(spark, scratch_dir(spark, "summaries"), "delay_sketches")
    stored.replace(SM.delay_sketches(SM.with_month(Layers(spark, data_dir).flights)), [])
    return SM.delay_quantiles(stored.read())


def delay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delay_extremes(Layers(spark, data_dir).flights)


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delay_cause_totals(Layers(spark, data_dir).flights)


def weather_cancel_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weather_cancel_risk(_asof(Layers(spark, data_dir)))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weather_correlation(_asof(Layers(spark, data_dir)))


def snow_day_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return A.snow_day_cancellations(L.flights, L.airports, L.weather)


def study_airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return A.study_airport_summary(L.flights, D.temperature_by_snow(L.weather, L.airports))


# ------------------------------------------------------------------ audits


def flight_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.flight_field_errors(Layers(spark, data_dir).raw_flights)


def flight_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.flight_load_audit(Layers(spark, data_dir).raw_flights)


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_flight_keys(Layers(spark, data_dir).raw_flights)


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return Q.unknown_airport_codes(L.flights, L.airports)


def duplicate_iata_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_iata_codes(Layers(spark, data_dir).raw_airports)


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.weather_gaps(Layers(spark, data_dir).stg_weather)


def weather_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.weather_conflicts(Layers(spark, data_dir).raw_weather)


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.daily_weather_summary(Layers(spark, data_dir).stg_weather)


# ------------------------------------------------------ history and datasets


def scd2_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.scd2_changes(Layers(spark, data_dir).weather)


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return H.current_weather(L.weather, L.airports)


def weather_snapshot_at(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return H.weather_snapshot_at(L.weather, L.airports)


def surrogate_airport_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.surrogate_airport_keys(Layers(spark, data_dir).raw_airports)


def merge_airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored dimension: the first extract, then the latest extract merged into it."""
    directory, root = Layers(spark, data_dir).raw_airports, scratch_dir(spark, "airports")
    H.upsert_airports(directory.where(directory.extract_date == H.extract_dates(directory)[0]), root)
    return H.upsert_airports(directory, root)


def airport_x_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return X.airport_x_weather(L.weather, L.airports)


def flight_x_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return X.flight_x_airport(L.flights, L.airports)


# --------------------------------------------------------- scheduled runs


def _inputs(data_dir: str) -> dict[str, str]:
    return {n: table_path(data_dir, n) for n in ("flight_records", "airport_directory", "weather_observations")}


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the modelled tables, and write the five marts from them into a new folder of the shared scratch area."""
    L = Layers(spark, data_dir)
    return W.build_marts(*map(L.stored, (L.flights, L.airports, L.weather)), scratch_dir(spark, "marts"))


def build_warehouse(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build every layer under ``out_root``, or into a new folder of the shared scratch area."""
    return W.build_warehouse(spark, _inputs(data_dir), out_root or scratch_dir(spark, "warehouse"))


def publish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and publish the datasets over its stored tables."""
    root = scratch_dir(spark, "warehouse")
    build_warehouse(spark, data_dir, root)
    return W.publish_datasets(spark, root)


def merge_flight_revisions(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """Stage the first run of delivery files, then merge the later runs in order."""
    raw = Layers(spark, data_dir).raw_flights
    return I.merge_flight_files(spark, raw, I.delivery_batches(raw, n_batches), scratch_dir(spark, "stg-flights"))


def reload_weather_history(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """Apply the weather files in delivery order, in batches, keeping the history current."""
    L = Layers(spark, data_dir)
    raw = L.raw_weather
    return I.reload_weather(spark, raw, L.airports, I.delivery_batches(raw, n_batches), scratch_dir(spark, "weather"))


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and check its stored tables."""
    root = scratch_dir(spark, "warehouse")
    build_warehouse(spark, data_dir, root)
    return K.check_tables(*W.stored_tables(spark, root))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and write the chart tables from it."""
    root = scratch_dir(spark, "warehouse")
    build_warehouse(spark, data_dir, root)
    return C.refresh_dashboard(spark, root, scratch_dir(spark, "charts"))


# --------------------------------------------------------------- forecasts


def _forecast(spark: SparkSession, data_dir: str, held_out: Column | None = None) -> DataFrame:
    scratch_dir(spark, "forecast")
    L = Layers(spark, data_dir)
    # Most cancelled flights have no actual clock, so only the schedule may speak.
    scheduled = L.flights.withColumn("actual_dep_tm", F.lit(None).cast("string"))
    return F_.cancellation_forecast(
        MT.weather_flights_asof(scheduled, L.airports, L.weather), F_.reports_per_hour(L.weather, L.airports), held_out=held_out)


def cancellation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of every flight from a model fitted on most of them."""
    return _forecast(spark, data_dir)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed cancellation rates on every fifth day of the month, held out from the model."""
    dated = _forecast(spark, data_dir, held_out=F.coalesce(F.dayofmonth("flight_dt") % 5 == 0, F.lit(False)))
    return F_.calibration(dated)


def operations_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return TF.operations_forecast(Layers(spark, data_dir).flights)


# ------------------------------------------------------------ hubs and snow


def hub_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.hub_closure_impact(Layers(spark, data_dir).flights)


def hub_disruption_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return N.hub_disruption_spread(L.stored(L.flights.select("origin_code", "dest_code", "flight_dt", "cancelled_flg")))


def snow_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    L = Layers(spark, data_dir)
    return SN.snow_spells(L.flights, L.airports, L.weather)


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.route_delay_profile(Layers(spark, data_dir).flights)


def carrier_cancellation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.carrier_cancellation_shares(Layers(spark, data_dir).flights)


def tail_rotation_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.tail_rotation_delays(Layers(spark, data_dir).flights)
