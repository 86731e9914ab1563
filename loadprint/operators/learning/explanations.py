"""Feature-level explanations: which features make a meter an outlier, and which predict its equipment."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loadprint.functions.arrays import double
from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.operators.daily import SCALAR_FEATURES
from loadprint.operators.learning.classifiers import get_max_labels
from loadprint.operators.medians import exact_medians
from loadprint.operators.skew import with_positions
from loadprint.storage import materialize, create_small_dataframe

# Values within this tolerance are tied, and a median absolute deviation (MAD) below it is treated as zero.
TIE_TOLERANCE = 1e-9
# Features whose deviation is within this tolerance of a meter's score tie for top feature.
SCORE_TIE_TOLERANCE = 1e-6

_EQUIPMENT_FEATURE_KEY = ["equipment", "feature"]


def score_meter_outliers(features: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each meter's outlier ``score``: its largest deviation from the fleet median, in MAD units.

    ``top_feature`` is the feature with that deviation, with ties broken by name; ``feature_value`` and
    ``fleet_median`` give its value and median. Null values and features with zero MAD are skipped; if none
    remain, all four columns are null. Medians are exact.
    """
    materialized = materialize(
        features.selectExpr(
            "unique_id", *(f"double({name}) AS {name}" for name in feature_cols)
        ),
        "features",
    )
    values = materialized.unpivot("unique_id", list(feature_cols), "feature", "value")

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = exact_medians(
            df, ["feature"], value_col, ["unique_id"]
        ).withColumnRenamed("median", output_col)
        # Safe to broadcast: there is one row per feature.
        return df.join(broadcast(materialize(medians, output_col)), "feature", "left")

    centred = derive(with_median(values, "value", "centre"), gap="abs(value - centre)")
    scaled = derive(
        with_median(centred, "gap", "spread"),
        deviation=f"if(spread >= {double(TIE_TOLERANCE)}, gap / spread, NULL)",
    )
    meter_scores = scaled.groupBy("unique_id").agg(
        *to_aliased_columns(
            score="max(deviation)",
            found="collect_list(struct(feature, value, centre, deviation))",
        )
    )
    top_feature = f"array_min(filter(found, it -> it.deviation >= score - {double(SCORE_TIE_TOLERANCE)}))"
    return derive(meter_scores, top=top_feature).selectExpr(
        "unique_id",
        "score",
        "top.feature AS top_feature",
        "top.value AS feature_value",
        "top.centre AS fleet_median",
    )


def rank_features(
    features: DataFrame,
    equipment_labels: DataFrame,
    feature_cols: Sequence[str] = SCALAR_FEATURES,
) -> DataFrame:
    """Rank daily features by how well each one alone separates meters with and without each equipment type.

    Features are averaged over each meter's days. ``auc`` is the probability that an equipped meter has the higher
    value, with ties counting as half. ``feature_rank`` ranks features per equipment type by the AUC's distance
    from 0.5. Both are null unless both classes are present. See ``score_equipment`` for the label format.
    """
    equipment_types = equipment_labels.drop("unique_id").columns
    means = features.groupBy("unique_id").agg(
        *to_aliased_columns(**{name: f"avg({name})" for name in feature_cols})
    )
    meters = materialize(
        means.join(get_max_labels(equipment_labels), "unique_id"), "labelled"
    )
    labelled = meters.unpivot(
        ["unique_id", *feature_cols], equipment_types, "equipment", "label"
    )
    values = labelled.unpivot(
        ["unique_id", "equipment", "label"], list(feature_cols), "feature", "value"
    ).dropna()

    summaries = values.groupBy(*_EQUIPMENT_FEATURE_KEY).agg(
        *to_aliased_columns(
            with_count="count_if(label = 1)",
            without_count="count_if(label = 0)",
            mean_with="avg(value) FILTER (WHERE label = 1)",
            mean_without="avg(value) FILTER (WHERE label = 0)",
        )
    )
    all_pairs = create_small_dataframe(
        features.sparkSession,
        product(equipment_types, feature_cols),
        "equipment string, feature string",
    )
    pair_stats = all_pairs.join(summaries, _EQUIPMENT_FEATURE_KEY, "left").fillna(
        0, ["with_count", "without_count"]
    )
    with_wins = pair_stats.join(
        _count_pairwise_wins(values), _EQUIPMENT_FEATURE_KEY, "left"
    )
    with_auc = derive(
        with_wins, auc="try_divide(wins, with_count * double(without_count))"
    )
    with_effect_sizes = derive(
        with_auc, rivals="collect_list(abs(auc - 0.5D)) OVER (PARTITION BY equipment)"
    )
    num_ranked_higher = f"size(filter(rivals, rival -> rival > abs(auc - 0.5D) + {double(TIE_TOLERANCE)}))"
    return derive(
        with_effect_sizes,
        feature_rank=f"if(auc IS NULL, NULL, 1 + {num_ranked_higher})",
    ).drop("wins", "rivals")


def _count_pairwise_wins(values: DataFrame) -> DataFrame:
    """Count pairs where the equipped meter has the higher value (Mann-Whitney U), using one sort instead of a cross join.

    Each equipped meter emits a marker at both ends of its tie interval. The numbers of unequipped meters sorted
    before the two markers sum to twice its win count, and are derived from the marker positions.
    """
    tie_bounds = f"array(struct(value - {double(TIE_TOLERANCE)}, -1), struct(value + {double(TIE_TOLERANCE)}, 1))"
    markers = values.selectExpr(
        "*",
        f"inline(if(label = 1, {tie_bounds}, array(struct(value + 0, 0)))) AS (mark, side)",
    )
    ranked = with_positions(
        markers.drop("value", "label"),
        _EQUIPMENT_FEATURE_KEY,
        ["mark", "side", "unique_id"],
    )
    negatives_below = "sum(cast(position AS decimal(19))) - cast(count(*) AS decimal(19)) * (count(*) - 1) / 2"
    return (
        ranked.filter("side != 0")
        .groupBy(*_EQUIPMENT_FEATURE_KEY)
        .agg(*to_aliased_columns(wins=f"double({negatives_below}) / 2"))
    )
