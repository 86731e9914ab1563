"""Cross-validated classification by regularised linear discriminant analysis.

The method needs only each class's sums and cross products. One aggregation takes those per task and
fold, and the model for a fold is then put together from the other folds' sums. So any number of tasks
and folds is trained in a single pass, and no example ever reaches the model that scores it.

*Examples* are rows of ``task``, ``fold``, ``label`` (a class number, null if unknown) and ``vector``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from loadprint.functions.arrays import let, total, null_if_overflow
from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.functions.vectors import as_matrix, elementwise_sum
from loadprint.storage import create_small_dataframe

NUM_FOLDS = 5
# The pooled covariance is shrunk towards the features' own variances, as if by this many further
# examples, and by at least the given share.
_PRIOR_EXAMPLES = 30
_MIN_SHRINKAGE = 0.01
_SCORE_BINS = 1024

_MODEL_SCHEMA = (
    "task string, fold int, weights array<array<double>>, intercepts array<double>"
)


def input_vector(formulas: Sequence[str]) -> str:
    """SQL for a model's input. A signed logarithm tames heavy tails, and a null counts as 0."""
    tamed = f"coalesce(signum(x) * {null_if_overflow('log1p(abs(x))')}, 0D)"
    return f"transform(array({', '.join(formulas)}), x -> {tamed})"


def fit_held_out_models(
    examples: DataFrame, classes: int, folds: int = NUM_FOLDS, balanced: bool = False
) -> DataFrame:
    """For every task and fold, a model trained on the labelled examples of the other folds.

    A class that those lack gets an intercept of minus infinity. ``balanced`` weighs all classes alike
    instead of by their frequency.
    """
    moments = (
        examples.where("label IS NOT NULL")
        .select("task", "fold", "label", "vector")
        .mapInArrow(
            _batch_moments, "task string, fold bigint, label bigint, gram array<double>"
        )
        .groupBy("task", "fold", "label")
        .agg(elementwise_sum(col("gram")).alias("gram"))
    )
    by_task: dict[str, np.ndarray] = {}
    for task, fold, label, gram in moments.collect():
        size = round(len(gram) ** 0.5)
        by_task.setdefault(task, np.zeros((folds, classes, size, size)))[
            fold, label
        ] = np.reshape(gram, (size, size))

    models = [
        (task, fold, *_fit_discriminant(training, balanced))
        for task, grams in sorted(by_task.items())
        for fold in range(folds)
        if (training := np.delete(grams, fold, axis=0).sum(axis=0)).any()
    ]
    return create_small_dataframe(examples.sparkSession, models, _MODEL_SCHEMA)


def with_probabilities(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Add each class's ``probabilities`` by the model of the example's task and fold; null without one."""
    logits = f"zip_with(weights, intercepts, (row, base) -> base + {total('zip_with(row, vector, (w, x) -> w * x)')})"
    odds = let("logits", logits, "transform(logits, z -> exp(z - array_max(logits)))")
    shares = let("odds", odds, f"transform(odds, o -> o / {total('odds')})")
    # There is one model per task and fold, however many examples there are.
    with_model = examples.join(broadcast(models), ["task", "fold"], "left")
    return derive(with_model, probabilities=shares).drop("weights", "intercepts")


def compute_roc_auc(scored: DataFrame, by: str) -> DataFrame:
    """The exact area under the ROC curve per group, for a ``score`` in 0..1 and a ``label`` of 0 or 1.

    Negatives are ranked within narrow bins of the score, and then the bins among each other, so that no
    task sorts a whole group.
    """

    def outranked(counts: DataFrame, within: list[str], order: str) -> DataFrame:
        below = f"sum(negatives) OVER (PARTITION BY {', '.join(within)} ORDER BY {order}) - negatives"
        sums = to_aliased_columns(
            positives="sum(positives)",
            negatives="sum(negatives)",
            wins="sum(wins + 1D * positives * below)",
        )
        return derive(counts, below=below).groupBy(*within).agg(*sums)

    ties = scored.groupBy(by, "score").agg(
        *to_aliased_columns(
            positives="count_if(label = 1)", negatives="count_if(label = 0)"
        )
    )
    binned = derive(
        ties, bin=f"floor(score * {_SCORE_BINS})", wins="0.5D * positives * negatives"
    )
    totals = outranked(outranked(binned, [by, "bin"], "score"), [by], "bin")
    return totals.selectExpr(
        by,
        "positives",
        "negatives",
        "try_divide(wins, 1D * positives * negatives) AS roc_area",
    )


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["task", "fold", "label"]
    for batch in batches:
        rows = []
        for (task, fold, label), members in (
            batch.select(keys).to_pandas().groupby(keys).indices.items()
        ):
            design = np.insert(as_matrix(batch["vector"].take(members)), 0, 1, axis=1)
            rows.append(
                {
                    "task": task,
                    "fold": int(fold),
                    "label": int(label),
                    "gram": (design.T @ design).ravel(),
                }
            )
        yield pa.RecordBatch.from_pylist(rows)


def _fit_discriminant(grams: np.ndarray, balanced: bool) -> tuple[list, list]:
    """Weights and intercepts per class, from each class's cross products of (1, features...)."""
    counts = grams[:, 0, 0].round()
    sums = grams[:, 0, 1:]
    products = grams[:, 1:, 1:].sum(axis=0)
    size = counts.sum()
    means = sums / np.maximum(counts, 1)[:, None]
    centre = sums.sum(axis=0) / size
    mean_squares = np.diag(products) / size
    variances = mean_squares - centre**2
    varies = variances > 1e-12 * mean_squares

    pooled = (products - sums.T @ means) / size
    shrinkage = max(_PRIOR_EXAMPLES / (size + _PRIOR_EXAMPLES), _MIN_SHRINKAGE)
    covariance = (1 - shrinkage) * pooled + shrinkage * np.diag(
        np.where(varies, variances, 1)
    )
    weights = np.linalg.solve(covariance, (means - centre).T).T * varies
    with np.errstate(divide="ignore"):
        priors = np.log(np.sign(counts) if balanced else counts)
    return (
        weights.tolist(),
        (priors - (weights * (means + centre)).sum(axis=1) / 2).tolist(),
    )
