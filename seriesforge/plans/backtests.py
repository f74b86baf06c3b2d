"""Train and evaluate ridge models per station and per day of a walk-forward backtest."""

from datetime import date, timedelta
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from seriesforge.columns import FEATURE_KEY, MODEL_INPUTS, STATION_ID
from seriesforge.functions.projection import aggregate
from seriesforge.ml.ridge import LINE_PREDICTION, LINE_SCHEMA, Ridge
from seriesforge.ml.scoring import ERROR_METRICS
from seriesforge.ml.split import TRAIN_FRACTION, select_model_columns
from seriesforge.operators.chunks import ChunkBoundaries
from seriesforge.operators.joins import join_per_station
from seriesforge.operators.moments import Moments, collect_moments, moments_by_group
from seriesforge.operators.windows import RunningAggregate, with_running_aggregates
from seriesforge.plans.warehouse import Warehouse
from seriesforge.session import create_local_df
from seriesforge.workspace import materialise

_INPUTS_AND_LABEL = (*MODEL_INPUTS, "aqi")


def station_ridge_models(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit a ridge model on the first 80% of each station's rows and evaluate it on the rest.

    Each model is solved from merged per-chunk moments, so fitting scales to any series length.
    """
    features = Warehouse(spark, data_dir, warehouse).feature_rows()
    chunks = ChunkBoundaries.plan(features, STATION_ID, ["datetime"])
    df = join_per_station(
        select_model_columns(features), materialise(_station_splits(features, chunks))
    )
    train = chunks.gather(
        df.filter("datetime <= train_until"), lambda chunk_df: chunk_df.distinct()
    )
    holdout = df.filter("datetime > train_until").distinct()
    moments = moments_by_group(train, STATION_ID, _INPUTS_AND_LABEL)

    @arrow_udf(LINE_SCHEMA)
    def fit_ridge(serialized: pa.Array) -> pa.Array:
        return pa.array(
            [Ridge().line(Moments.from_bytes(blob)) for blob in serialized.to_pylist()]
        )

    models = materialise(
        moments.select("group_id", fit_ridge("moments")).toDF(STATION_ID, "line")
    )
    scored = join_per_station(holdout, models).selectExpr(
        STATION_ID,
        "train_rows",
        "line.intercept",
        "aqi",
        f"{LINE_PREDICTION} AS prediction",
    )
    return aggregate(
        scored, [STATION_ID, "train_rows", "intercept"], ERROR_METRICS
    ).selectExpr(
        STATION_ID, "train_rows", "test_rows", "intercept", "rmse", "mae", "r2"
    )


def daily_retrain_backtest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backtest daily retraining by scoring each day with a ridge model fit on all earlier days.

    The backtest takes two passes. The first aggregates moments per day, whose cumulative totals
    give each day's model. The second scores the rows. The size of both aggregates depends only on
    the number of days.
    """
    features = Warehouse(spark, data_dir, warehouse).feature_rows()
    df = materialise(select_model_columns(features).distinct())
    daily_moments = collect_moments(df, "unix_date(date(datetime))", _INPUTS_AND_LABEL)
    cumulative_moments = accumulate(daily_moments.values(), Moments.merge)
    models = create_local_df(
        spark,
        [
            (
                date(1970, 1, 1) + timedelta(days=day),
                moments.count,
                Ridge().line(moments),
            )
            for day, moments in zip(
                list(daily_moments)[1:], cumulative_moments, strict=False
            )
        ],
        f"run_date date, train_rows bigint, line {LINE_SCHEMA}",
    )
    scored = (
        df.selectExpr("*", "date(datetime) AS run_date")
        .join(broadcast(models), "run_date")
        .selectExpr("run_date", "train_rows", "aqi", f"{LINE_PREDICTION} AS prediction")
    )
    return aggregate(scored, ["run_date", "train_rows"], ERROR_METRICS).drop("r2")


def _station_splits(features: DataFrame, chunks: ChunkBoundaries) -> DataFrame:
    """Return the training row count and cutoff timestamp for each station with training rows."""
    running_counts = with_running_aggregates(
        chunks.gather(
            features.select(*FEATURE_KEY), lambda chunk_df: chunk_df.distinct()
        ),
        chunks,
        {
            "train_rows": RunningAggregate("sum", "1"),
            "later_rows": RunningAggregate("sum", "1", later=True, include_own=False),
        },
    )
    fraction_sql = f"{TRAIN_FRACTION.numerator} div {TRAIN_FRACTION.denominator}"
    return running_counts.filter(
        f"train_rows = (train_rows + later_rows) * {fraction_sql}"
    ).selectExpr(STATION_ID, "train_rows", "datetime AS train_until")
