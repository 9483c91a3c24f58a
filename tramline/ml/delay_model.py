"""Arrival-delay features and models.

The 28 features: two position axes of the stop (the traffic site fit), cyclic
encodings of the trip bearing, of the scheduled arrival's weekday, hour,
minute and second and of the report time's weekday, hour, minute and second,
z-scores of the two historical means, a route code, min-max scaled shape
distances, stop sequence, the delay's sign and the direction.  Every fitted
constant lives in a SQL stage of the saved pipeline, so a reloaded model
transforms new rows exactly as it did the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.cycles import cycle_sql
from tramline.operators.traffic import position_axes_sql

CYCLES = [("direction_angle", 360, "angle"), ("arr_dow", 7, "arr_dow"), ("arr_hour", 24, "arr_hour"),
          ("arr_minute", 60, "arr_minute"), ("arr_second", 60, "arr_second"), ("ts_dow", 7, "ts_dow"),
          ("ts_hour", 24, "ts_hour"), ("ts_minute", 60, "ts_minute"), ("ts_second", 60, "ts_second")]
DELAY_FEATURES = (["pc1", "pc2"] + [f"{p}_{a}" for _, _, p in CYCLES for a in ("x", "y")]
                  + ["arrival_mean_z", "p_mean_vol_z", "route_code", "shape_dist_traveled_scaled",
                     "shape_dist_between_scaled", "stop_sequence_f", "delay_sign", "direction_f"])
DELAY_ROUNDS = 300
DELAY_STEP = 0.3
DELAY_DEPTH = 6


def _parts_stage() -> SQLTransformer:
    return SQLTransformer(statement=(
        "SELECT *, CAST(split(arrival_time, ':')[1] AS INT) AS arr_minute, "
        "CAST(split(arrival_time, ':')[2] AS INT) AS arr_second, weekday(timestamp) AS ts_dow, "
        "hour(timestamp) AS ts_hour, minute(timestamp) AS ts_minute, second(timestamp) AS ts_second, "
        "CAST(signum(arrival) AS DOUBLE) AS delay_sign, CAST(stop_sequence AS DOUBLE) AS stop_sequence_f, "
        "CAST(direction AS DOUBLE) AS direction_f FROM __THIS__"))


def _cycles_stage() -> SQLTransformer:
    items = ", ".join(cycle_sql(src, period, prefix) for src, period, prefix in CYCLES)
    return SQLTransformer(statement=f"SELECT *, {items} FROM __THIS__")


def scaling_constants(train: DataFrame) -> dict:
    """Means and population deviations of the historical means, extremes of the distances."""
    r = train.agg(F.avg("arrival_mean").alias("m_a"), F.stddev_pop("arrival_mean").alias("s_a"),
                  F.avg("p_mean_vol").alias("m_v"), F.stddev_pop("p_mean_vol").alias("s_v"),
                  F.min("shape_dist_traveled").alias("lo_t"), F.max("shape_dist_traveled").alias("hi_t"),
                  F.min("shape_dist_between").alias("lo_b"), F.max("shape_dist_between").alias("hi_b")).first()
    return {k: (float(v) if v is not None else None) for k, v in r.asDict().items()}


def zscore_sql(column: str, mean: float | None, std: float | None, output: str) -> str:
    """z-score of a column with saved constants; null stays null, a zero deviation gives null."""
    return f"try_divide({column} - ({mean!r}), {std!r}) AS {output}" if mean is not None else f"CAST(NULL AS DOUBLE) AS {output}"


def minmax_sql(column: str, lo: float | None, hi: float | None, output: str) -> str:
    """(x - min) / (max - min) with saved constants; 0.5 when max equals min."""
    if lo is None or hi is None:
        return f"CAST(NULL AS DOUBLE) AS {output}"
    if hi == lo:
        return f"CASE WHEN {column} IS NULL THEN NULL ELSE 0.5 END AS {output}"
    return f"({column} - ({lo!r})) / ({hi - lo!r}) AS {output}"


def scaling_stage(c: dict) -> SQLTransformer:
    items = [zscore_sql("arrival_mean", c["m_a"], c["s_a"], "arrival_mean_z"),
             zscore_sql("p_mean_vol", c["m_v"], c["s_v"], "p_mean_vol_z"),
             minmax_sql("shape_dist_traveled", c["lo_t"], c["hi_t"], "shape_dist_traveled_scaled"),
             minmax_sql("shape_dist_between", c["lo_b"], c["hi_b"], "shape_dist_between_scaled")]
    return SQLTransformer(statement=f"SELECT *, {', '.join(items)} FROM __THIS__")


def fit_delay_features(train: DataFrame, site_fit: dict, names: Sequence[str] = DELAY_FEATURES) -> PipelineModel:
    """Feature pipeline fitted on the training rows (constants, route codes), giving the features in ``names``."""
    consts = scaling_constants(train)
    indexer = StringIndexer(inputCol="route_id", outputCol="route_index", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(train)
    fill = SQLTransformer(statement=(
        "SELECT *, CAST(route_index AS DOUBLE) + 0.0 AS route_code FROM __THIS__"))
    impute = SQLTransformer(statement=(
        "SELECT * EXCEPT (arrival_mean_z, p_mean_vol_z), coalesce(arrival_mean_z, 0.0) AS arrival_mean_z, "
        "coalesce(p_mean_vol_z, 0.0) AS p_mean_vol_z FROM __THIS__"))
    assembler = VectorAssembler(inputCols=list(names), outputCol="features", handleInvalid="keep")
    return PipelineModel(stages=[SQLTransformer(statement=position_axes_sql(site_fit)), _parts_stage(),
                                 _cycles_stage(), scaling_stage(consts), indexer, fill, impute, assembler])


def gbt(rounds: int = DELAY_ROUNDS, step: float = DELAY_STEP, depth: int = DELAY_DEPTH, seed: int = 42,
        prediction: str = "prediction") -> GBTRegressor:
    return GBTRegressor(maxIter=rounds, stepSize=step, maxDepth=depth, seed=seed, labelCol="arrival",
                        featuresCol="features", predictionCol=prediction, checkpointInterval=10, maxBins=64)


def fit_delay_model(train: DataFrame, site_fit: dict, regressor: GBTRegressor | None = None,
                    names: Sequence[str] = DELAY_FEATURES) -> PipelineModel:
    """Feature pipeline plus boosted trees, fitted on ``train`` (arrival in minutes).

    Every level of every tree reads all rows, and a staged table of few bytes may
    be a single file, so the rows are first dealt evenly over all cores.
    """
    features = fit_delay_features(train, site_fit, names)
    cores = train.sparkSession.sparkContext.defaultParallelism
    prepared = features.transform(train).select("features", "arrival").repartition(cores).persist()
    try:
        trees = (regressor or gbt()).fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=list(features.stages) + [trees])
