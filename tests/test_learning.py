"""Tests for PCA, clustering, nearest neighbours and classifiers, using brute-force references and held-out accuracy."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from loadprint.operators.daily import GLOBAL_FEATURES, SCALAR_FEATURES
from loadprint.operators.learning import classifiers, explanations
from loadprint.operators.learning.discriminant import compute_roc_auc
from loadprint.operators.learning.kmeans import ConvergenceError, fit_kmeans
from loadprint.operators.learning.peers import find_nearest_neighbours
from loadprint.operators.learning.similar_days import find_similar_days
from loadprint.operators.learning.vectors import Scaler
from loadprint.plans import daily_sql, learning, series_sql
from loadprint.plans.daily import daily_features
from loadprint.sources.layouts import QUARTER
from loadprint.storage import materialize, create_small_dataframe
from tests.support import MONDAY, assert_same_rows, collect_by_key, column, run_sql

DAY_KEY = ["unique_id", "date"]


def create_points_df(spark, vectors, meter_ids=None):
    meter_ids = meter_ids or [f"m{i:05d}" for i in range(len(vectors))]
    rows = [
        (meter_ids[i], MONDAY.date() + timedelta(i), list(vector))
        for i, vector in enumerate(vectors)
    ]
    points_df = create_small_dataframe(
        spark, rows, "unique_id string, date date, vector array<double>"
    )
    return materialize(points_df.repartition(3), "test")


def pairwise_distances(left, right):
    return np.linalg.norm(left[:, None] - right, axis=2)


def pairwise_squared_distances(left, right):
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def best_kmeans_cost(vectors, k):
    costs = []
    for seed in range(10):
        centroids, labels = (
            np.random.default_rng(seed).choice(vectors, k, replace=False),
            None,
        )
        while not np.array_equal(
            labels,
            labels := pairwise_squared_distances(vectors, centroids).argmin(axis=1),
        ):
            centroids = np.array(
                [
                    vectors[labels == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(labels)
                ]
            )
        costs.append((pairwise_distances(vectors, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def assert_good_clustering(assignments, vectors, k, slack):
    assert sorted(set(assignments.cluster)) == list(range(k))
    centroid_distances = pairwise_distances(
        vectors,
        np.array(
            [
                vectors[assignments.cluster == cluster_id].mean(axis=0)
                for cluster_id in range(k)
            ]
        ),
    )
    assert np.allclose(
        assignments.distance,
        centroid_distances[range(len(vectors)), assignments.cluster],
    )
    assert (centroid_distances.argmin(axis=1) == assignments.cluster).mean() >= 0.95
    assert (assignments.distance**2).sum() <= slack * best_kmeans_cost(vectors, k)


def standardised(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()


def assert_exact_peers(neighbours_df, meter_ids, vectors, k=5):
    distances = pairwise_distances(vectors, vectors)
    expected = {
        (meter_id, meter_ids[j]): distances[i, j]
        for i, meter_id in enumerate(meter_ids)
        for j in [
            other for other in np.argsort(distances[i], kind="stable") if other != i
        ][:k]
    }
    actual = collect_by_key(neighbours_df, "unique_id", "peer_id")
    assert {pair: row["distance"] for pair, row in actual.items()} == pytest.approx(
        expected
    )


@pytest.fixture(scope="module")
def days(data_dir):
    return (
        run_sql(data_dir, daily_sql.DAILY_FEATURES)
        .to_pandas()
        .set_index(DAY_KEY)
        .sort_index()
    )


@pytest.fixture(scope="module")
def households(days):
    return days[list(GLOBAL_FEATURES)].groupby("unique_id").mean().dropna()


def load_daily_shapes(data_dir):
    return (
        run_sql(data_dir, daily_sql.SAX_TRANSFORM)
        .to_pandas()
        .set_index(DAY_KEY)
        .sort_index()
        .z_scores.dropna()
    )


@pytest.fixture(scope="module")
def shapes(data_dir):
    return load_daily_shapes(data_dir)


@pytest.fixture(scope="module")
def many_shapes(large_dir):
    return load_daily_shapes(large_dir)


def test_meter_vectors_join_daily_and_acf_features(spark, data_dir, days):
    vectors = (
        learning.meter_feature_vectors(spark, data_dir)
        .toPandas()
        .set_index("unique_id")
        .sort_index()
    )
    means = days[list(SCALAR_FEATURES)].groupby("unique_id").mean().add_prefix("avg_")
    expected = means.join(
        run_sql(data_dir, series_sql.ACF_FEATURES).to_pandas().set_index("unique_id")
    )
    pd.testing.assert_frame_equal(
        vectors[expected.columns], expected, rtol=1e-9, atol=1e-9
    )
    assert vectors.day_count.sum() == len(days)


def test_principal_components(spark, data_dir, days, tmp_path):
    actual = (
        learning.daily_feature_components(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(DAY_KEY)
    )
    z_scores = standardised(days[list(GLOBAL_FEATURES)].dropna())
    _, singular_values, components = np.linalg.svd(z_scores, full_matrices=False)
    components = (
        components[:3]
        * np.sign(components[range(3), abs(components[:3]).argmax(axis=1)])[:, None]
    )
    assert np.allclose(actual[["pc1", "pc2", "pc3"]], z_scores @ components.T)
    loadings_df = spark.read.parquet(f"{tmp_path}/loadings")
    explained_variance_ratios = column(
        loadings_df.where("feature = 'load_max'"), "variance_share", "component"
    )
    assert explained_variance_ratios == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )


def test_cluster_daily_shapes(spark, large_dir, many_shapes, tmp_path):
    assignments = (
        learning.cluster_daily_shapes(spark, large_dir, str(tmp_path))
        .toPandas()
        .sort_values(DAY_KEY)
    )
    assert_good_clustering(assignments, np.stack(many_shapes), 8, slack=1.02)
    centroids_df = spark.read.parquet(f"{tmp_path}/shape_centres")
    assert column(centroids_df, "size", "cluster") == list(
        np.bincount(assignments.cluster)
    )


def test_cluster_meters(spark, large_dir, tmp_path):
    features = run_sql(large_dir, daily_sql.GLOBAL_FEATURES).to_pandas()
    meter_means = features.groupby("unique_id")[list(GLOBAL_FEATURES)].mean().dropna()
    assignments = (
        learning.cluster_meters(spark, large_dir, str(tmp_path))
        .toPandas()
        .sort_values("unique_id")
    )
    assert_good_clustering(assignments, standardised(meter_means), 4, slack=1.25)
    stored_means = column(
        spark.read.parquet(f"{tmp_path}/segments"), "avg_load_max", "cluster"
    )
    assert stored_means == pytest.approx(
        meter_means.load_max.groupby(assignments.cluster.to_numpy()).mean().tolist()
    )


def test_kmeans_is_partition_invariant_and_raises_on_non_convergence(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 4)) + rng.choice(2 * np.eye(4), 3000)
    points_df = create_points_df(spark, vectors)
    model, repartitioned_model = (
        fit_kmeans(df, ["unique_id"], 4) for df in (points_df, points_df.repartition(7))
    )
    assert_good_clustering(
        model.assign(points_df).toPandas().sort_values("unique_id"),
        vectors,
        4,
        slack=1.02,
    )
    assert_same_rows(model.assign(points_df), repartitioned_model.assign(points_df))
    assert model.cost == pytest.approx(
        sum(distance**2 for distance in column(model.assign(points_df), "distance"))
    )
    with pytest.raises(ConvergenceError):
        fit_kmeans(points_df, ["unique_id"], 4, tolerance=0, max_passes=2)


@pytest.mark.parametrize(
    ("rare", "sizes"), [([], [500]), ([[0.2]], [1, 500]), ([[0.2], [0.4]], [1, 1, 500])]
)
def test_kmeans_uses_one_cluster_per_distinct_point(spark, rare, sizes):
    assert (
        sorted(
            fit_kmeans(
                create_points_df(spark, [[0.1]] * 500 + rare), ["unique_id"], 3
            ).sizes
        )
        == sizes
    )


def test_similar_meters_match_brute_force(spark, data_dir, households):
    assert_exact_peers(
        learning.similar_meters(spark, data_dir),
        list(households.index),
        standardised(households),
    )


def test_nearest_neighbours_are_exact_across_cells_with_duplicates_ties_and_outliers(
    spark,
):
    rng = np.random.default_rng(5)
    duplicates = np.ones((400, 3))
    lattice = rng.integers(-3, 3, (290, 3))
    outliers = 300 * rng.normal(size=(10, 3))
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(500, 3)), duplicates, lattice, outliers])
    )
    neighbours_df = find_nearest_neighbours(
        create_points_df(spark, vectors).drop("date"), 5, tile_size=24
    )
    assert_exact_peers(
        neighbours_df, [f"m{i:05d}" for i in range(len(vectors))], vectors
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_all_other_meters_are_neighbours_when_k_exceeds_meter_count(spark, count):
    assert find_nearest_neighbours(
        create_points_df(spark, np.zeros((count, 2))).drop("date"), 5
    ).count() == count * (count - 1)


def test_similar_days_approximate_nearest_neighbours_with_small_tiles(spark, shapes):
    meter_ids = shapes.index.get_level_values("unique_id").to_numpy()
    vectors = np.stack(shapes)
    points_df = create_points_df(spark, vectors, list(meter_ids))
    matches_df = find_similar_days(points_df, tile_size=64)
    actual = matches_df.toPandas().sort_values("date")
    match_indices = [(date - MONDAY.date()).days for date in actual.match_date]

    assert (actual.match_id == meter_ids[match_indices]).all() and (
        actual.match_id != meter_ids
    ).all()
    assert np.allclose(
        actual.distance, np.linalg.norm(vectors - vectors[match_indices], axis=1)
    )
    min_distances = [
        pairwise_distances(vectors[[i]], vectors[meter_ids != meter_id]).min()
        for i, meter_id in enumerate(meter_ids)
    ]
    assert (actual.distance <= 1.2 * np.array(min_distances) + 1e-9).mean() >= 0.9
    assert_same_rows(
        matches_df, find_similar_days(points_df.repartition(5), tile_size=64)
    )


def test_approx_similar_days_schema_and_accuracy(spark, large_dir, many_shapes):
    matches_df = learning.approx_similar_days(spark, large_dir)
    assert matches_df.schema.simpleString() == (
        "struct<unique_id:string,date:date,match_id:string,match_date:date,distance:double>"
    )
    actual = matches_df.toPandas().set_index(DAY_KEY).sort_index()
    meter_codes = many_shapes.index.codes[0]
    vectors = np.stack(many_shapes)
    match_indices = many_shapes.index.get_indexer(
        list(zip(actual.match_id, actual.match_date))
    )
    assert (
        actual.index.equals(many_shapes.index)
        and (meter_codes[match_indices] != meter_codes).all()
    )
    assert np.allclose(
        actual.distance, np.linalg.norm(vectors - vectors[match_indices], axis=1)
    )
    min_distances = [
        np.where(
            meter_codes[batch, None] == meter_codes,
            np.inf,
            pairwise_squared_distances(vectors[batch], vectors),
        ).min(axis=1)
        ** 0.5
        for batch in np.array_split(np.arange(len(vectors)), 100)
    ]
    assert (actual.distance <= 1.2 * np.concatenate(min_distances) + 1e-6).mean() >= 0.9


def test_day_is_unmatched_only_when_no_other_meter_exists(spark):
    vectors = np.random.default_rng(1).normal(size=(200, 3))
    assert set(
        column(
            find_similar_days(create_points_df(spark, vectors[:9], ["a"] * 9)),
            "match_id",
            "date",
        )
    ) == {None}
    skewed_matches_df = find_similar_days(
        create_points_df(spark, vectors, ["a"] * 199 + ["b"]), tile_size=8
    )
    assert column(skewed_matches_df, "match_id", "date") == ["b"] * 199 + ["a"]


def test_roc_auc_counts_ties_as_half(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 400)
    scores = np.round((rng.random(400) + 0.3 * labels) / 40, 4)
    rows = [("a", score, label) for score, label in zip(scores, labels)] + [
        ("a", 0.5, None),
        ("b", 0.5, 1),
    ]
    scores_df = create_small_dataframe(
        spark, rows, "task string, score double, label int"
    )
    aucs = column(compute_roc_auc(scores_df, "task"), "roc_area", "task")
    assert aucs == [
        pytest.approx(
            (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
        ),
        None,
    ]


def test_equipment_classifier_generalises_to_held_out_meters(
    spark, large_dir, tmp_path
):
    scores = learning.classify_equipment(spark, large_dir, str(tmp_path)).toPandas()
    assert scores.score.between(0, 1).all() and scores.label.isna().any()
    assert (scores.fold == scores.unique_id % 5).all()
    assert min(column(spark.read.parquet(f"{tmp_path}/roc_areas"), "roc_area")) >= 0.75
    assert spark.read.parquet(f"{tmp_path}/models").count() == 3 * 5


def test_equipment_scores_have_no_label_leakage(spark, data_dir):
    features_df = materialize(daily_features(spark, data_dir, QUARTER), "test")
    labels_df = spark.read.parquet(f"{data_dir}/meter_labels.parquet").selectExpr(
        "ean_id AS unique_id",
        "pv_installatie_indicator AS solar",
        "1 AS everyone",
        "7 AS nonsense",
    )
    flipped_labels_df = labels_df.withColumn(
        "solar", expr("if(unique_id % 5 = 2, 1 - solar, solar)")
    )
    scores_df, flipped_scores_df = (
        classifiers.score_equipment(features_df, df)[0].drop("label")
        for df in (labels_df, flipped_labels_df)
    )
    assert_same_rows(scores_df.where("fold = 2"), flipped_scores_df.where("fold = 2"))
    assert set(column(scores_df.where("equipment != 'solar'"), "score")) == {0.5}


def test_both_feature_families_predict_source_dataset(spark, data_dir, tmp_path):
    predictions = learning.compare_feature_families(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    is_correct = predictions.predicted == predictions.dataset
    balanced_accuracy = (
        is_correct.groupby([predictions.family, predictions.dataset])
        .mean()
        .groupby("family")
        .mean()
    )
    assert balanced_accuracy.min() >= 0.65
    accuracy_df = spark.read.parquet(f"{tmp_path}/accuracy")
    assert column(accuracy_df, "balanced_accuracy", "family") == pytest.approx(
        list(balanced_accuracy)
    )


def test_predictions_are_null_without_training_data(spark):
    schema = (
        "dataset string, unique_id string, daily array<double>, series array<double>"
    )
    single_meter_df = create_small_dataframe(
        spark, [("home", "a", [1.0], [2.0])], schema
    )
    assert column(
        classifiers.predict_datasets(single_meter_df, ["home", "plant"]),
        "predicted",
        "family",
    ) == [None, None]


def test_scaler_does_not_overflow_on_large_values(spark):
    scaler = Scaler.fit(
        create_small_dataframe(spark, [(1e200,), (0.0,)], "load double"), ["load"]
    )
    assert (scaler.means[0], scaler.deviations[0]) == pytest.approx((5e199, 5e199))


def test_feature_ranking_matches_pairwise_auc(spark, data_dir):
    means = (
        run_sql(data_dir, daily_sql.QUARTER_FEATURE_TABLE)
        .to_pandas()
        .groupby("unique_id")[list(SCALAR_FEATURES)]
    )
    means, labels = means.mean(), run_sql(data_dir, "FROM meter_labels").to_pandas()
    actual = collect_by_key(
        learning.equipment_feature_ranking(spark, data_dir), "equipment", "feature"
    )
    assert len(actual) == 57
    for equipment, indicator in learning.EQUIPMENT_INDICATORS.items():
        label = (
            labels[labels[indicator].isin([0, 1])]
            .groupby("ean_id")[indicator]
            .max()
            .reindex(means.index)
        )
        effect_sizes = [
            abs(actual[equipment, feature]["auc"] - 0.5) for feature in SCALAR_FEATURES
        ]
        for feature, effect_size in zip(SCALAR_FEATURES, effect_sizes):
            positives, negatives = (
                means[feature][label == value].dropna().to_numpy() for value in (1, 0)
            )
            pairwise_diffs = positives[:, None] - negatives
            auc = (
                (pairwise_diffs > 1e-9).mean() + (pairwise_diffs >= -1e-9).mean()
            ) / 2
            rank = 1 + sum(other > effect_size + 1e-9 for other in effect_sizes)
            expected = [
                equipment,
                feature,
                len(positives),
                len(negatives),
                positives.mean(),
                negatives.mean(),
                auc,
                rank,
            ]
            assert list(actual[equipment, feature].values()) == pytest.approx(expected)


def test_feature_ranking_ties_near_equal_values_and_returns_null_for_single_class(
    spark,
):
    features_df = create_small_dataframe(
        spark,
        [(1, 1.0), (2, 1 + 5e-10), (3, 0.5), (4, None)],
        "unique_id bigint, load double",
    )
    rows = [(1, 1, 1), (1, 0, 7), (2, 0, None), (3, 0, 1), (4, 0, 0)]
    labels_df = create_small_dataframe(
        spark, rows, "unique_id bigint, car int, solar int"
    )
    assert sorted(
        map(
            tuple,
            explanations.rank_features(features_df, labels_df, ["load"]).collect(),
        )
    ) == [
        ("car", "load", 1, 2, 1.0, pytest.approx(0.75), 0.75, 1),
        ("solar", "load", 2, 0, 0.75, None, None, None),
    ]


def test_outlier_scores_ignore_null_and_zero_spread_features(spark):
    rows = [("a", 0, 0, 5), ("b", 1, 1, 5), ("c", 9, 9, 99), ("d", None, None, 5)]
    features_df = create_small_dataframe(
        spark, rows, "unique_id string, later int, first int, flat int"
    )
    assert sorted(
        map(
            tuple,
            explanations.score_meter_outliers(
                features_df, features_df.columns[1:]
            ).collect(),
        )
    ) == [
        ("a", 1, "first", 0, 1),
        ("b", 0, "first", 1, 1),
        ("c", 8, "first", 9, 1),
        ("d", None, None, None, None),
    ]
