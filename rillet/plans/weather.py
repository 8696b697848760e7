"""Jobs over weather-station readings: conversions, selections and per-station extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import stats
from rillet.sources import tables


def readings_fahrenheit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with a value, converted from tenths of °C to °F, whatever its kind."""
    r = tables.read_readings(spark, folder)
    return r.where(F.col("tenths_c").isNotNull()).select(
        "station_id", "obs_date", "kind", stats.tenths_c_to_f(F.col("tenths_c")).alias("temp_f")
    )


def readings_of_kind_job(spark: SparkSession, folder: str, kind: str = "TMIN") -> DataFrame:
    """Readings whose kind equals ``kind`` exactly (case and blanks matter)."""
    return tables.read_readings(spark, folder).where(F.col("kind") == F.lit(kind))


def station_min_temp_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.station_extreme(tables.read_readings(spark, folder), "min")


def station_max_temp_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.station_extreme(tables.read_readings(spark, folder), "max")


def station_temp_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.station_range(tables.read_readings(spark, folder))


def station_wettest_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the day with the most precipitation (ties to the earliest day), in mm.

    ``PRCP`` values are tenths of a millimetre; one aggregation picks the day with ``max_by``.
    """
    r = tables.read_readings(spark, folder)
    rain = r.where((F.col("kind") == "PRCP") & F.col("tenths_c").isNotNull())
    rank_key = F.struct(F.col("tenths_c"), (-F.col("obs_date").try_cast("long")).alias("earlier"))
    return (
        rain.groupBy("station_id")
        .agg(F.max_by("obs_date", rank_key).alias("obs_date"),
             F.max("tenths_c").alias("tenths"))
        .select("station_id", "obs_date", (F.col("tenths") / F.lit(10.0)).alias("prcp_mm"))
        .orderBy("station_id")
    )


def station_monthly_climate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: mean daily high and low in °F, and precipitation in mm.

    Readings that failed a quality check are left out, and repeated ones count once.
    """
    r = tables.read_flagged_readings(spark, folder).where(
        F.col("kind").isin("TMAX", "TMIN", "PRCP") & F.col("tenths_c").isNotNull() & F.col("q_flag").isNull())
    of = lambda kind: F.when(F.col("kind") == kind, F.col("tenths_c"))
    return (r.select("station_id", "obs_date", "kind", "tenths_c").distinct()
            .groupBy("station_id", F.substring("obs_date", 1, 6).alias("month"))
            .agg(stats.tenths_c_to_f(F.avg(of("TMAX"))).alias("mean_high_f"), stats.tenths_c_to_f(F.avg(of("TMIN"))).alias("mean_low_f"),
                 (F.sum(of("PRCP")) / 10).alias("precipitation_mm")))


EXPECTED_SQL_JOBS = [("station_wettest_day", station_wettest_day_job, True), ("station_monthly_climate", station_monthly_climate_job, False)]
