"""Batch scoring with saved models. Each row pairs a model with all its days, so models are not duplicated per day."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType

from pricepanel.models.ensemble import to_feature_matrices, read_ensembles, unpack_nodes
from pricepanel.operators.features import DEFAULT_FEATURES, FeatureSet
from pricepanel.operators.forecasting import validate_ma_mode
from pricepanel.sources.schemas import CURRENT_SLOT, NODES_TYPE

MODEL_COLUMNS = ("base_score", "tree_weight", "nodes")


def filter_unregistered_models(
    models: DataFrame, model_types: Sequence[str] | None = None
) -> DataFrame:
    """Return the models with no registered version, with uppercased types, optionally filtered to ``model_types``."""
    df = models.withColumn("model_type", F.upper("model_type"))
    if "slot" in models.columns:
        df = df.where(F.col("slot") == CURRENT_SLOT).drop("slot")
    return (
        df
        if model_types is None
        else df.where(F.col("model_type").isin(*map(str.upper, model_types)))
    )


def get_latest_models(
    models: DataFrame, model_types: Sequence[str] | None = None
) -> DataFrame:
    """Return the unregistered model with the highest ID for each stock and model type.

    The IDs are selected without shuffling the ``nodes`` column.
    """
    unregistered = filter_unregistered_models(models, model_types)
    latest_ids = unregistered.groupBy("stock", "model_type").agg(
        F.max("model_id").alias("model_id")
    )
    return unregistered.join(latest_ids.select("model_id"), "model_id", "left_semi")


def _apply_model_udf(
    batch_fn: Callable[[pa.RecordBatch], list[np.ndarray]], *input_cols: Column | str
) -> Column:
    """Apply ``batch_fn`` to Arrow batches of models and ``input_cols``, returning one array of doubles per model."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            batch_fn(pa.RecordBatch.from_struct_array(batch)), pa.list_(pa.float64())
        )

    # Marked as non-deterministic only so that the optimizer never evaluates it twice.
    return F.arrow_udf(process_batch, "array<double>").asNondeterministic()(
        F.struct(*MODEL_COLUMNS, *input_cols)
    )


def with_predictions(
    models: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Add ``predictions``, one for each of a row's ``days``, computed from the observed features."""

    def predict(batch):
        pairs = zip(
            read_ensembles(batch, features.names),
            to_feature_matrices(batch["days"], features.names),
        )
        return [ensemble.predict(x) for ensemble, x in pairs]

    return models.withColumn("predictions", _apply_model_udf(predict, "days")).drop(
        *MODEL_COLUMNS
    )


def explode_predictions(df: DataFrame, days_col: str, *key_cols: str) -> DataFrame:
    """Explode ``predictions`` into one row per day with ``key_cols``, ``day``, ``forecast`` and ``actual``."""
    exploded = df.select(
        *key_cols,
        F.inline(F.arrays_zip(days_col, "predictions")).alias("day", "forecast")
    )
    return exploded.withColumn("actual", F.col("day.close_price"))


def compute_learning_curves(
    models: DataFrame, key_cols: Sequence[str], features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Return one row per boosted model and number of ``rounds``, with the ``rmse`` of that many trees on ``days``."""

    def compute_curves(batch):
        pairs = zip(
            read_ensembles(batch, features.names),
            to_feature_matrices(batch["days"], (*features.names, "close_price")),
        )
        return [
            ensemble.error_curve(matrix[:-1], matrix[-1]) for ensemble, matrix in pairs
        ]

    curves = models.select(
        *key_cols,
        F.size("days").cast("bigint").alias("scored_rows"),
        _apply_model_udf(compute_curves, "days").alias("curve")
    )
    points = curves.select("*", F.posexplode("curve").alias("index", "rmse"))
    return points.select(
        *key_cols, (F.col("index") + 1).alias("rounds"), "scored_rows", "rmse"
    )


def forecast_recursively(
    models: DataFrame, ma_mode: str, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Return one row per model and step with the features used and the ``forecast``; other columns pass through.

    Each input row has a model, the historical ``closes`` that precede the forecast, and the ``dates`` to forecast.
    """
    repeat_last_close = validate_ma_mode(ma_mode) == "doubled"
    # Each step is a vector of the features and the forecast. Spark computes the calendar features, the UDF the rest.
    fields = (*features.names, "forecast")

    def fill_steps(ensemble, closes, steps):
        for step in range(steps.shape[1]):
            ma_closes = [*closes, closes[-1]] if repeat_last_close and step else closes
            for name, lag in features.lags.items():
                steps[fields.index(name), step] = closes[-lag]
            for name, window_size in features.averages.items():
                steps[fields.index(name), step] = (
                    np.cumsum(ma_closes[-window_size:])[-1] / window_size
                )
            steps[-1, step] = ensemble.predict(steps[:-1, step : step + 1])[0]
            closes.append(steps[-1, step])
        return steps.T.ravel()

    def forecast(batch):
        ensembles = read_ensembles(batch, features.names)
        return list(
            map(
                fill_steps,
                ensembles,
                batch["closes"].to_pylist(),
                to_feature_matrices(batch["steps"], fields),
            )
        )

    def init_step(date):
        calendar_cols = features.calendar_columns(date)
        return F.struct(
            *(calendar_cols.get(name, F.lit(0.0)).alias(name) for name in fields)
        )

    forecasts = models.withColumn(
        "filled",
        _apply_model_udf(
            forecast, "closes", F.transform("dates", init_step).alias("steps")
        ),
    )
    exploded = forecasts.drop(*MODEL_COLUMNS).select(
        "*", F.posexplode("dates").alias("index", "trade_date")
    )
    offset = F.col("index") * len(fields)
    output_cols = {
        name: F.get("filled", offset + i) for i, name in enumerate(fields)
    } | features.calendar_columns()
    return exploded.withColumns({"step": F.col("index") + 1} | output_cols).drop(
        "closes", "dates", "filled", "index"
    )


def with_node_structs(models: DataFrame) -> DataFrame:
    """Deserialize packed ``nodes`` into an array of structs for inspection or export.

    Nodes deeper than level 30, where heap indexes overflow 32 bits, are numbered in level order instead.
    """
    if models.schema["nodes"].dataType != BinaryType():
        return models
    return_type = DataType.fromDDL(
        NODES_TYPE.replace("node_no: int", "node_no: bigint")
    )
    node_type = to_arrow_type(return_type.elementType)

    def unpack_batch(packed: pa.Array) -> pa.Array:
        nodes = [unpack_nodes(model).cast(node_type) for model in packed]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, nodes)]), pa.concat_arrays(nodes)
        )

    return models.withColumn("nodes", F.arrow_udf(unpack_batch, return_type)("nodes"))


def compute_feature_importance(models: DataFrame) -> DataFrame:
    """Return the split count, gain and importance (normalized mean gain) of each feature that a model splits on."""
    nodes = with_node_structs(models).select(
        "model_id",
        "stock",
        F.upper("model_type").alias("model_type"),
        F.inline(F.arrays_zip("nodes.feature", "nodes.gain")),
    )
    gains = (
        nodes.where(F.col("feature").isNotNull())
        .groupBy("model_id", "feature", "stock", "model_type")
        .agg(
            F.count("*").alias("splits"),
            F.sum("gain").alias("total_gain"),
            (F.sum("gain") / F.count("*")).alias("mean_gain"),
        )
    )
    total_mean_gain = F.sum("mean_gain").over(Window.partitionBy("model_id"))
    return gains.withColumn("importance", F.try_divide("mean_gain", total_mean_gain))
