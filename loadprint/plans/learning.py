"""Machine learning jobs: feature vectors, PCA, clustering, nearest neighbours and classification."""

from pyspark.sql import DataFrame, SparkSession

from loadprint.functions.columns import to_aliased_columns
from loadprint.operators.cleaning import apply_cleaning, plan_cleaning
from loadprint.operators.daily import DAY_KEY, GLOBAL_FEATURES, SCALAR_FEATURES
from loadprint.operators.learning import classifiers, explanations
from loadprint.operators.learning.discriminant import compute_roc_auc
from loadprint.operators.learning.kmeans import fit_kmeans
from loadprint.operators.learning.peers import find_nearest_neighbours
from loadprint.operators.learning.similar_days import find_similar_days
from loadprint.operators.learning.vectors import PrincipalComponents, Scaler
from loadprint.operators.sax import day_shapes
from loadprint.operators.series import series_features
from loadprint.operators.summaries import meter_averages
from loadprint.plans.daily import daily_features, global_features
from loadprint.plans.grid import daily_profiles
from loadprint.plans.ingest import union_datasets
from loadprint.plans.series import raw_series_features
from loadprint.session import map_concurrently
from loadprint.sources.layouts import BUILDING, HOME, PLANT, QUARTER, Layout
from loadprint.sources.scans import read_readings
from loadprint.storage import (
    materialize,
    resolve_output_folder,
    overwrite_table,
    scratch_tables,
    create_small_dataframe,
)

# Series feature families that are cheap enough to compute alongside the daily features for any dataset.
COMPACT_FAMILIES = ("acf", "tiles", "entropy")

# Feature families used to compare meters. None requires model fitting, and only crossings scale with series length.
COMPARABLE_FAMILIES = (
    "acf",
    "pacf",
    "crossings",
    "tiles",
    "nonlinearity",
    "arch_lm",
    "entropy",
    "hurst",
)

LABEL_TABLE = "meter_labels"
# Maps each equipment type to its customer-reported indicator column.
EQUIPMENT_INDICATORS = {
    "heat_pump": "warmtepomp_indicator",
    "electric_car": "elektrisch_voertuig_indicator",
    "solar": "pv_installatie_indicator",
}


def meter_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per household with its average daily features and its whole-series features."""
    averages = meter_averages(daily_features(spark, data_dir), SCALAR_FEATURES)
    vectors = averages.join(
        raw_series_features(spark, data_dir, HOME, *COMPACT_FAMILIES),
        "unique_id",
        "left",
    )
    return overwrite_table(
        vectors, f"{resolve_output_folder(spark, output_dir, 'vectors')}/meter_vectors"
    )


def daily_feature_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = 3,
) -> DataFrame:
    """Project each non-constant household day onto the principal components and write their ``loadings``."""
    features = materialize(global_features(spark, data_dir), "days").dropna()
    pca = PrincipalComponents.fit(features, GLOBAL_FEATURES, n_components)
    overwrite_table(
        pca.as_table(spark),
        f"{resolve_output_folder(spark, output_dir, 'components')}/loadings",
    )
    return pca.project(features, DAY_KEY)


def cluster_daily_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 8
) -> DataFrame:
    """Cluster daily household load shapes with k-means and write centroids and cluster sizes to ``shape_centres``."""
    points = _build_shape_points(spark, data_dir)
    model = fit_kmeans(points, DAY_KEY, k)
    rows = zip(range(k), model.sizes, model.centres)
    centroids = create_small_dataframe(
        spark, rows, "cluster int, size bigint, centre array<double>"
    )
    overwrite_table(
        centroids, f"{resolve_output_folder(spark, output_dir, 'shapes')}/shape_centres"
    )
    return model.assign(points)


def cluster_meters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Cluster households by their mean whole-day features and write the centroids to ``segments`` in original units."""
    points, scaler = _build_household_points(spark, data_dir)
    model = fit_kmeans(points, ["unique_id"], k)
    centroids = map(scaler.restore, model.centres)
    rows = (
        (cluster_id, size, *centroid)
        for cluster_id, size, centroid in zip(range(k), model.sizes, centroids)
    )
    schema = ", ".join(
        ["cluster int", "size bigint", *(f"{name} double" for name in scaler.columns)]
    )
    overwrite_table(
        create_small_dataframe(spark, rows, schema),
        f"{resolve_output_folder(spark, output_dir, 'segments')}/segments",
    )
    return model.assign(points)


def similar_meters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each household's exact ``k`` nearest neighbours by mean whole-day features."""
    return find_nearest_neighbours(_build_household_points(spark, data_dir)[0], k)


def approx_similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each household day's approximate nearest neighbour by load shape among other households' days."""
    return find_similar_days(_build_shape_points(spark, data_dir))


def unusual_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each household's cleaned series and report which of 18 features drive it."""
    readings = read_readings(spark, data_dir, HOME)
    plan = plan_cleaning(readings)
    features = series_features(
        apply_cleaning(readings, plan), HOME.period, COMPARABLE_FAMILIES, sizes=plan
    )
    return explanations.score_meter_outliers(
        features, features.drop("unique_id", "crossing_points").columns
    )


def equipment_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank daily features by how well they detect heat pumps, electric cars or solar panels in labelled connections."""
    return explanations.rank_features(
        daily_features(spark, data_dir, QUARTER),
        _load_equipment_labels(spark, data_dir),
    )


def classify_equipment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every grid connection for each equipment type and write ``scores``, ``models`` and ``roc_areas``."""
    folder = resolve_output_folder(spark, output_dir, "equipment")
    features = daily_features(spark, data_dir, QUARTER)
    labels = _load_equipment_labels(spark, data_dir)
    with scratch_tables(spark):
        scores, models = classifiers.score_equipment(features, labels)
        overwrite_table(models, f"{folder}/models")
        saved_scores = overwrite_table(scores, f"{folder}/scores")
        overwrite_table(
            compute_roc_auc(saved_scores, "equipment"), f"{folder}/roc_areas"
        )
    return saved_scores


def compare_feature_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each meter's dataset separately from its daily features and from its whole-series features.

    Predictions are written to ``guesses``, alongside each family's ``confusion`` matrix and ``accuracy``.
    """
    folder = resolve_output_folder(spark, output_dir, "families")
    layouts = [HOME, BUILDING, PLANT]

    def materialize_vectors(layout: Layout) -> DataFrame:
        series_df = raw_series_features(spark, data_dir, layout, *COMPACT_FAMILIES)
        return materialize(
            classifiers.build_family_vectors(
                daily_features(spark, data_dir, layout), series_df
            ),
            "vectors",
        )

    with scratch_tables(spark):
        vectors = union_datasets(
            layouts, map_concurrently(spark, materialize_vectors, layouts)
        )
        predictions = classifiers.predict_datasets(
            vectors, [layout.name for layout in layouts]
        )
        saved_predictions = overwrite_table(predictions, f"{folder}/guesses")
    confusion_matrix = overwrite_table(
        classifiers.confusion_counts(saved_predictions), f"{folder}/confusion"
    )
    overwrite_table(
        classifiers.compute_accuracies(confusion_matrix), f"{folder}/accuracy"
    )
    return saved_predictions


def _load_equipment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/{LABEL_TABLE}.parquet")
    return labels.select(
        *to_aliased_columns(unique_id="ean_id", **EQUIPMENT_INDICATORS)
    )


def _build_shape_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        day_shapes(daily_profiles(spark, data_dir)).withColumnRenamed(
            "z_scores", "vector"
        ),
        "shapes",
    )


def _build_household_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaler]:
    means = (
        meter_averages(global_features(spark, data_dir), GLOBAL_FEATURES)
        .drop("day_count")
        .dropna()
    )
    materialized_df = materialize(means, "households")
    scaler = Scaler.fit(materialized_df, materialized_df.columns[1:])
    return scaler.points(materialized_df, ["unique_id"]), scaler
