"""Classifiers that predict behind-the-meter equipment and site type from a meter's features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, expr, get, lit

from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.operators.daily import SCALAR_FEATURES
from loadprint.operators.learning.discriminant import (
    NUM_FOLDS,
    fit_held_out_models,
    input_vector,
    with_probabilities,
)
from loadprint.storage import materialize

# Intermittent loads, such as twice-weekly EV charging, show up in the standard deviation and maximum, not the mean.
_DAILY_AGGREGATES = ("avg", "stddev_pop", "max")


def build_daily_vectors(features: DataFrame) -> DataFrame:
    """Aggregate daily features into one ``vector`` per meter; ``varies`` is true if any day is non-constant."""
    agg_exprs = [
        f"{agg_func}({name})"
        for name in SCALAR_FEATURES
        for agg_func in _DAILY_AGGREGATES
    ]
    return features.groupBy("unique_id").agg(
        *to_aliased_columns(
            vector=input_vector(agg_exprs), varies="max(load_range) > 0"
        )
    )


def get_max_labels(labels: DataFrame) -> DataFrame:
    """Return the maximum valid label (0 or 1) per meter and equipment column, or null if there is none."""
    equipment_cols = labels.drop("unique_id").columns
    max_exprs = {
        column: f"int(max({column}) FILTER (WHERE {column} IN (0, 1)))"
        for column in equipment_cols
    }
    return labels.groupBy("unique_id").agg(*to_aliased_columns(**max_exprs))


def score_equipment(
    features: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return an out-of-fold ``score`` per meter and equipment type, along with the fitted models.

    ``labels`` has a numeric ``unique_id`` and one binary column per equipment type; a meter's ``label`` is
    its maximum value. Each meter is scored by a model trained on the other folds. The score defaults
    to 0.5 if those folds are missing either class.
    """
    equipment_cols = labels.drop("unique_id").columns
    meters = materialize(
        build_daily_vectors(features).join(get_max_labels(labels), "unique_id", "left"),
        "meters",
    )
    labelled = meters.unpivot(["unique_id", "vector"], equipment_cols, "task", "label")
    examples = derive(labelled, fold=f"int(pmod(unique_id, {NUM_FOLDS}))")

    models = fit_held_out_models(examples, classes=2).filter(
        "array_min(intercepts) > double('-Infinity')"
    )
    scores = with_probabilities(examples, models).selectExpr(
        "unique_id",
        "task AS equipment",
        "fold",
        "label",
        "coalesce(probabilities[1], 0.5D) AS score",
    )
    return scores, models


def build_family_vectors(daily: DataFrame, series: DataFrame) -> DataFrame:
    """Build ``daily`` and ``series`` feature vectors for each meter with at least one non-constant day."""
    daily_vectors = (
        build_daily_vectors(daily)
        .filter("varies")
        .selectExpr("unique_id", "vector AS daily")
    )
    series_vector = input_vector(series.drop("unique_id").columns)
    return daily_vectors.join(series, "unique_id", "left").select(
        "unique_id", "daily", *to_aliased_columns(series=series_vector)
    )


def predict_datasets(vectors: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Predict each held-out meter's source dataset, once per feature family from :func:`build_family_vectors`."""
    dataset_names = lit(list(datasets))
    examples = derive(
        vectors.unpivot(
            ["dataset", "unique_id"], ["daily", "series"], "task", "vector"
        ),
        fold=f"int(pmod(xxhash64(dataset, unique_id), {NUM_FOLDS}))",
        label=array_position(dataset_names, col("dataset")) - 1,
    )
    scored = with_probabilities(
        examples, fit_held_out_models(examples, len(datasets), balanced=True)
    )
    argmax_position = expr(
        "int(array_position(probabilities, array_max(probabilities)))"
    )
    return scored.select(
        "dataset",
        "unique_id",
        *to_aliased_columns(
            family="task", predicted=get(dataset_names, argmax_position - 1)
        ),
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count ``meters`` by feature family, actual dataset and predicted dataset."""
    return predictions.groupBy("family", "dataset", "predicted").agg(
        count("*").alias("meters")
    )


def compute_accuracies(confusion_matrix: DataFrame) -> DataFrame:
    """Compute overall accuracy and balanced accuracy (mean per-dataset recall) for each feature family."""
    return (
        confusion_matrix.groupBy("family", "dataset")
        .agg(
            *to_aliased_columns(
                hits="sum(if(predicted = dataset, meters, 0))", meters="sum(meters)"
            )
        )
        .groupBy("family")
        .agg(
            *to_aliased_columns(
                accuracy="sum(hits) / sum(meters)",
                balanced_accuracy="avg(hits / meters)",
            )
        )
    )
