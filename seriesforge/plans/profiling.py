"""Data profiling for readings: summaries, outliers, distributions, correlations and trends.

Unless noted otherwise, statistics are computed across all stations without deduplication.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import (
    AIR_MEASURES,
    POLLUTANT_TO_FEATURE,
    MEASURES,
    READING_KEY,
    STATION_ID,
)
from seriesforge.functions.clock import day_name, epoch_micros, to_local_time
from seriesforge.functions.levels import category
from seriesforge.functions.projection import aggregate
from seriesforge.operators.cleaning import count_nulls
from seriesforge.operators.correlation import pairwise_correlations, ranked_correlations
from seriesforge.operators.distributions import describe, histograms, kernel_densities
from seriesforge.operators.latest import keep_latest
from seriesforge.operators.outliers import (
    FENCE_TOLERANCE,
    Fences,
    clip_to_bounds,
    count_outliers,
    pooled_fences,
    with_station_iqr_bounds,
)
from seriesforge.operators.quartiles import (
    approximate_quartiles,
    collect_by_measure,
    global_quartiles,
    quartiles_by_station,
)
from seriesforge.sources.tables import read_table

LEVEL_BINS, POLLUTANT_BINS = 30, 50
# Pollutants whose distributions are also reported after outlier capping.
CAPPED_POLLUTANTS = ("pm25", "pm10", "co", "no2")

_MEAN_AQI_AGGREGATES = {"row_count": "count(*)", "mean_aqi": "avg(aqi)"}


def outlier_totals(readings: DataFrame, bounds: Mapping[str, Fences]) -> DataFrame:
    """Return the bounds and outlier counts per measure, plus a ``total`` row."""
    return count_outliers(readings, bounds, total=True).drop("value_count")


def capped_correlations(readings: DataFrame, bounds: Mapping[str, Fences]) -> DataFrame:
    """Compute pairwise correlations of the timestamp and measures after clipping to ``bounds``."""
    variables = {
        "ts": f"{epoch_micros('ts')} / 1e6",
        **{name: name for name in MEASURES},
    }
    return pairwise_correlations(clip_to_bounds(readings, bounds), variables)


def reading_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values for the timestamp and each measure."""
    return count_nulls(_load_readings(spark, data_dir), ("ts", *MEASURES))


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    readings = _load_readings(spark, data_dir)
    return describe(readings, MEASURES, global_quartiles(readings, MEASURES))


def station_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of each measure per station."""
    return quartiles_by_station(_load_readings(spark, data_dir), MEASURES)


def approx_reading_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles using single-pass sketches, with rank error below 0.1%."""
    return approximate_quartiles(_load_readings(spark, data_dir), MEASURES)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IQR bounds and outlier counts for AQI and each pollutant, plus a ``total`` row."""
    readings = _load_readings(spark, data_dir)
    return outlier_totals(readings, _exact_iqr_bounds(readings, AIR_MEASURES))


def station_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers using per-station IQR bounds, to avoid flagging an entire polluted site."""
    readings_with_bounds, bounds = with_station_iqr_bounds(
        _load_readings(spark, data_dir), AIR_MEASURES
    )
    return (
        count_outliers(readings_with_bounds, bounds, [STATION_ID])
        .filter("value_count > 0")
        .drop("value_count")
    )


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact outlier counts against approximate IQR bounds, as a low-cost routine check."""
    readings = _load_readings(spark, data_dir)
    bounds = pooled_fences(
        collect_by_measure(approximate_quartiles(readings, AIR_MEASURES)), AIR_MEASURES
    )
    return count_outliers(readings, bounds).filter("value_count > 0")


def reading_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of AQI and each pollutant."""
    bins = dict.fromkeys(AIR_MEASURES, POLLUTANT_BINS) | {"aqi": LEVEL_BINS}
    return histograms(_load_readings(spark, data_dir), bins)


def capped_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of ``CAPPED_POLLUTANTS`` after outlier capping, to show its effect."""
    bins = dict.fromkeys(CAPPED_POLLUTANTS, POLLUTANT_BINS)
    return histograms(
        _load_capped_pollutants(spark, data_dir), bins, edge_slack=FENCE_TOLERANCE
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of AQI and each pollutant to overlay on their histograms."""
    return kernel_densities(_load_readings(spark, data_dir), AIR_MEASURES)


def capped_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimates corresponding to ``capped_histograms``."""
    return kernel_densities(_load_capped_pollutants(spark, data_dir), CAPPED_POLLUTANTS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations of the timestamp and all measures after capping outliers."""
    readings = _load_readings(spark, data_dir)
    return capped_correlations(readings, _exact_iqr_bounds(readings, AIR_MEASURES))


def pollutant_aqi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pollutants, identified by feature name, by their correlation with AQI."""
    feature_to_pollutant = {
        feature: name for name, feature in POLLUTANT_TO_FEATURE.items()
    }
    return ranked_correlations(
        _load_readings(spark, data_dir), "aqi", feature_to_pollutant, "pollutant"
    )


def wind_aqi_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by 1 km/h wind speed bin and AQI, keeping scatter plot data small at any scale."""
    return aggregate(
        _load_readings(spark, data_dir).filter(
            "wind_speed_kph IS NOT NULL AND aqi IS NOT NULL"
        ),
        ["floor(wind_speed_kph) AS wind_bin", "aqi"],
        {"row_count": "count(*)", "mean_wind": "avg(wind_speed_kph)"},
    )


def aqi_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI by UTC day of the week."""
    weekday_stats = aggregate(
        _load_timestamped_readings(spark, data_dir),
        ["weekday(ts) AS day_of_week"],
        _MEAN_AQI_AGGREGATES,
    )
    return weekday_stats.selectExpr(
        "day_of_week", f"{day_name('day_of_week')} AS day_name", *_MEAN_AQI_AGGREGATES
    )


def aqi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI per station and calendar month, across all years."""
    return aggregate(
        _load_timestamped_readings(spark, data_dir),
        [STATION_ID, "month(ts) AS month"],
        _MEAN_AQI_AGGREGATES,
    )


def daily_max_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute max AQI and its category per station and local date, ignoring superseded readings."""
    aqi_readings = _load_timestamped_readings(spark, data_dir).select(
        *READING_KEY, "reading_id", "aqi"
    )
    return aggregate(
        keep_latest(aqi_readings, READING_KEY, ["reading_id"]),
        [STATION_ID, f"date({to_local_time('ts')}) AS local_date"],
        {"row_count": "count(*)", "max_aqi": "max(aqi)"},
    ).selectExpr("*", f"{category('max_aqi')} AS category")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _load_timestamped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_readings(spark, data_dir).filter("ts IS NOT NULL")


def _exact_iqr_bounds(
    readings: DataFrame, measures: Sequence[str]
) -> dict[str, Fences]:
    return pooled_fences(global_quartiles(readings, measures), measures)


def _load_capped_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = _load_readings(spark, data_dir)
    return clip_to_bounds(readings, _exact_iqr_bounds(readings, CAPPED_POLLUTANTS))
