"""Compare whole-series features with reference implementations, for both single-block and multi-block series."""

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadprint.operators.series import (
    seasonal_decomposition,
    series_features,
    series_scale,
    smoothing,
    volatility,
)
from loadprint.operators.series.blocks import BLOCK_SIZE, owned_slice_sql, pack_series
from loadprint.operators.series.spectrum import chirp
from loadprint.operators.series.statistics import Family, Statistic
from loadprint.plans import cleaning_sql
from loadprint.plans import series as series_plans
from loadprint.storage import materialize
from tests import textbook
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_by_key,
    create_readings_df,
    make_regular_rows,
    run_sql,
    approx_equal,
)

PERIOD = 12
SMALL_BLOCK = 8 * PERIOD
EXACT_FAMILIES = [
    textbook.acf,
    textbook.pacf,
    textbook.crossings,
    textbook.tiles,
    textbook.kpss,
    textbook.phillips_perron,
    textbook.nonlinearity,
    textbook.arch_lm,
    textbook.entropy,
    textbook.hurst,
]


def make_series():
    rng, t = np.random.default_rng(7), np.arange(1201)
    garch_values, variance = [0.0], 1.0
    for shock in rng.normal(size=2999):
        variance = 0.05 + 0.15 * garch_values[-1] ** 2 + 0.8 * variance
        garch_values.append(shock * math.sqrt(variance))
    noisy = {
        "seasonal": 3 * np.sin(2 * np.pi * t / PERIOD)
        + t / 200
        + rng.normal(0, 0.3, len(t)),
        "noise": rng.normal(size=997),
        "walk": rng.normal(size=1600).cumsum(),
        "volatile": garch_values,
        "far from zero": 1e6 + rng.integers(0, 64, 300) / 64,
        "spike": np.r_[rng.random(250), 3000, rng.random(133)],
        "one past a block": rng.exponential(size=2 * SMALL_BLOCK + 1),
        "late start": np.r_[np.zeros(300), rng.integers(0, 11, 150)],
        "three values": rng.integers(0, 3, 200),
    }
    degenerate = {
        "constant": np.full(200, 0.1),
        "ramp": np.arange(150),
        "parabola": np.arange(110) ** 2,
        "alternating": [0, 2] * 60,
        "ends in its only spike": np.r_[np.zeros(199), 5],
        **{
            f"{n} values": rng.integers(0, 99, n)
            for n in (1, 2, 3, 4, 5, 6, 11, 12, 13, 23, 24, 25, 26, 40)
        },
    }
    return {
        name: np.asarray(values, float) for name, values in (noisy | degenerate).items()
    }, list(noisy)


SERIES, NOISY = make_series()


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        row
        for name, values in SERIES.items()
        for row in make_regular_rows(name, [*values[:1], None, *values[1:]])
    ]
    # All "walk" readings share one timestamp, so their order depends only on the ingestion sequence.
    rows = [
        (name, MONDAY if name == "walk" else ts, y) for name, ts, y in rows
    ] + make_regular_rows("no values", [None] * 200)
    return materialize(create_readings_df(spark, rows).repartition(4), "test")


@pytest.fixture(
    scope="module", params=[BLOCK_SIZE, SMALL_BLOCK], ids=["whole", "split"]
)
def block_size(request):
    return request.param


@pytest.fixture(scope="module")
def features(readings, block_size):
    return collect_by_key(
        series_features(readings, PERIOD, fit_errors=True, block_size=block_size),
        "unique_id",
    )


@pytest.fixture(scope="module")
def components(readings):
    return dict(
        list(
            seasonal_decomposition(readings, PERIOD)
            .toPandas()
            .sort_values("seq")
            .groupby("unique_id")
        )
    )


def assert_features(actual, expected, tolerance=1e-9):
    for name, value in expected.items():
        assert approx_equal(actual[name], value, tolerance), (
            actual["unique_id"],
            name,
            actual[name],
            value,
        )


def assert_sound_decomposition(components_pdf, period):
    y = components_pdf.y.to_numpy()
    tolerance = 1e-6 * components_pdf.y.var()
    assert np.allclose(
        components_pdf.trend + components_pdf.seasonal + components_pdf.remainder, y
    )
    seasonal_means = components_pdf.y.groupby(np.arange(len(y)) % period).transform(
        "mean"
    )
    assert (
        components_pdf.remainder.var() <= 1.1 * (y - seasonal_means).var() + tolerance
    )
    assert (components_pdf.trend.diff() ** 2).mean() <= 0.1 * (
        components_pdf.y.diff() ** 2
    ).mean() + tolerance
    assert (components_pdf.seasonal.diff(period) ** 2).mean() <= 0.5 * (
        components_pdf.y.diff(period) ** 2
    ).mean() + tolerance


def test_non_empty_series_have_finite_features(features):
    lengths = {name: row["series_length"] for name, row in features.items()}
    assert lengths == {name: len(y) for name, y in SERIES.items()}
    assert all(
        math.isfinite(value)
        for row in features.values()
        for value in row.values()
        if isinstance(value, float)
    )


@pytest.mark.parametrize("family", EXACT_FAMILIES, ids=lambda family: family.__name__)
def test_exact_families_match_reference(features, family):
    for name, y in SERIES.items():
        assert_features(features[name], family(y, PERIOD))


def test_holt_parameters_minimize_sse_over_grid(features):
    alpha, beta = np.transpose(list(product(np.arange(11) / 10, repeat=2)))
    for name, y in SERIES.items():
        actual = features[name]
        if textbook.is_constant(y) or len(y) < 4:
            assert_features(actual, dict.fromkeys(("alpha", "beta", "holt_sse")))
        else:
            assert_features(
                actual,
                {
                    "holt_sse": textbook.smoothing_errors(
                        y, 1, actual["alpha"], actual["beta"], 0
                    )
                },
            )
            assert_features(
                actual,
                {"holt_sse": textbook.smoothing_errors(y, 1, alpha, beta, 0).min()},
            )


def test_holt_winters_parameters_minimize_sse_over_grid(features):
    coarse_grid = product(np.arange(6) / 5, repeat=3)
    fine_grid = product(smoothing.FINE_ALPHAS, [0], smoothing.FINE_GAMMAS)
    grid = np.transpose(
        [
            params
            for params in [*coarse_grid, *fine_grid]
            if params[0] + params[2] <= 1 + 1e-9
        ]
    )
    param_names = ("hw_alpha", "hw_beta", "hw_gamma")
    for name, y in SERIES.items():
        actual = features[name]
        if textbook.is_constant(y) or len(y) < 2 * PERIOD:
            assert_features(actual, dict.fromkeys((*param_names, "hw_sse")))
        else:
            assert_features(
                actual,
                {
                    "hw_sse": textbook.smoothing_errors(
                        y, PERIOD, *map(actual.get, param_names)
                    )
                },
            )
            assert_features(
                actual, {"hw_sse": textbook.smoothing_errors(y, PERIOD, *grid).min()}
            )


def test_smoothing_state_propagates_through_multi_level_scan(readings, monkeypatch):
    monkeypatch.setattr(smoothing, "_SCAN_FAN_IN", 4)
    multi_block_df, single_block_df = (
        series_features(
            readings, PERIOD, ["holt_winters"], fit_errors=True, block_size=size
        )
        for size in (SMALL_BLOCK, BLOCK_SIZE)
    )
    assert_same_rows(multi_block_df, single_block_df)


def test_heterogeneity_matches_reference(features):
    garch_grid = [
        (share * (1 - decay), decay)
        for decay in volatility.GARCH_DECAYS
        for share in volatility.GARCH_SHARES
    ]
    for name in NOISY:
        expected = textbook.heterogeneity(
            SERIES[name], volatility.max_order(len(SERIES[name])), garch_grid
        )
        assert_features(features[name], expected, tolerance=1e-7)
    for name in ("constant", "ramp", "alternating", "26 values"):
        assert_features(features[name], dict.fromkeys(expected))


def test_garch_removes_volatility_clustering(features):
    volatile = features["volatile"]
    noise = features["noise"]
    assert volatile["arch_acf"] > 10 * max(volatile["garch_acf"], noise["arch_acf"])
    assert volatile["arch_r2"] > 5 * max(volatile["garch_r2"], noise["arch_r2"])


def test_decomposition_recovers_trend_and_seasonality(components):
    components_pdf = components["seasonal"]
    t = np.arange(len(SERIES["seasonal"]))
    assert np.sqrt(np.mean((components_pdf.trend - t / 200) ** 2)) < 0.1
    assert (
        np.sqrt(
            np.mean((components_pdf.seasonal - 3 * np.sin(2 * np.pi * t / PERIOD)) ** 2)
        )
        < 0.15
    )


def test_components_are_null_for_short_or_constant_series(components):
    for name, y in SERIES.items():
        assert components[name].y.tolist() == y.tolist()
        null_mask = (
            components[name][["trend", "seasonal", "remainder"]].isna().to_numpy()
        )
        assert (null_mask == (textbook.is_constant(y) or len(y) <= 2 * PERIOD)).all()


def test_decomposition_features_are_consistent_with_components(features, components):
    for name in [*NOISY, "25 values", "40 values"]:
        centered_pdf = components[name][["trend", "seasonal", "remainder"]] - [
            SERIES[name].mean(),
            0,
            0,
        ]
        expected = textbook.component_features(
            *centered_pdf.to_numpy().T / SERIES[name].std(ddof=1), PERIOD
        )
        assert_features(features[name], expected)
        assert math.isclose(features[name]["spike"], expected["spike"], rel_tol=1e-6)
    for name in ("constant", "1 values", "2 values", "24 values"):
        assert_features(
            features[name],
            dict.fromkeys(expected) | {"nperiods": 1, "seasonal_period": PERIOD},
        )


def test_row_level_results_do_not_depend_on_block_size(readings):
    assert_same_rows(
        seasonal_decomposition(readings, PERIOD, block_size=100),
        seasonal_decomposition(readings, PERIOD),
    )
    assert_same_rows(series_scale(readings, block_size=100), series_scale(readings))


def test_block_length_is_bounded(readings):
    blocks_df = pack_series(readings, SMALL_BLOCK, margin=lambda n: 5).union()
    max_length, value_count = blocks_df.selectExpr(
        "max(size(ys))", "sum(own_end - own_start)"
    ).first()
    assert (max_length, value_count) == (
        SMALL_BLOCK + 10,
        sum(map(len, SERIES.values())),
    )


@pytest.mark.parametrize(
    "size", [SMALL_BLOCK, 1500], ids=["many long series", "two long series"]
)
def test_custom_feature_family(readings, size):
    negative_count = Statistic(
        "negative",
        f"named_struct('count', size(filter({owned_slice_sql('ys')}, y -> y < 0)))",
    )
    family = Family([negative_count], {"feed_in_share": "negative.count / n"})
    actual = collect_by_key(
        series_features(readings, PERIOD, [family], block_size=size), "unique_id"
    )
    for name, y in SERIES.items():
        assert_features(actual[name], {"feed_in_share": (y < 0).mean()})


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_multi_block_series_do_not_require_broadcast(readings):
    actual = collect_by_key(
        series_features(readings, PERIOD, ["kpss", "acf"], block_size=SMALL_BLOCK),
        "unique_id",
    )
    for name, y in SERIES.items():
        assert_features(
            actual[name], textbook.kpss(y, PERIOD) | textbook.acf(y, PERIOD)
        )


def test_minimum_seasonal_period(readings):
    actual = collect_by_key(series_features(readings, 2), "unique_id")
    assert actual["alternating"]["seasonal_strength"] == pytest.approx(1)
    assert_features(
        actual["noise"],
        textbook.pacf(SERIES["noise"], 2) | textbook.tiles(SERIES["noise"], 2),
    )


@given(st.integers(1, 10**13), st.integers(-4, 4), st.floats(0, 1))
def test_chirp_is_accurate_when_squared_lag_overflows(n, multiple, fraction):
    lag = int(n * multiple * fraction)
    assert chirp(np.array([lag]), n)[0] == pytest.approx(
        np.exp(1j * np.pi * (lag * lag % (2 * n)) / n), abs=1e-13
    )


@pytest.mark.parametrize(
    ("period", "families"), [(1, ["acf"]), (12, ["acf", "fft"]), (12, [])]
)
def test_rejects_invalid_period_or_families(readings, period, families):
    with pytest.raises(ValueError):
        series_features(readings, period, families)


def test_building_series_decompose_into_smooth_components(spark, data_dir):
    timestamps_pdf = run_sql(
        data_dir, "SELECT seq, ds FROM building_readings"
    ).to_pandas()
    components_pdf = (
        series_plans.seasonal_decomposition(spark, data_dir)
        .toPandas()
        .merge(timestamps_pdf)
        .sort_values(["ds", "seq"])
    )
    meter_pdfs = [
        pdf
        for _, pdf in components_pdf.groupby("unique_id")
        if len(pdf) >= 240 and pdf.y.nunique() > 1
    ]
    assert meter_pdfs
    for pdf in meter_pdfs:
        assert_sound_decomposition(pdf, 24)


def test_job_computes_features_from_cleaned_series_and_writes_reports(
    spark, data_dir, tmp_path
):
    features_df = series_plans.series_features_all_datasets(
        spark, data_dir, str(tmp_path), datasets=["Home", "export"]
    )
    assert len(features_df.columns) == 2 + 42
    actual = collect_by_key(features_df.where("dataset = 'home'"), "unique_id")
    cleaned_series_sql = f"""
        SELECT unique_id, list(y ORDER BY ts, seq) FROM ({cleaning_sql.CLEAN_READINGS})
        WHERE y IS NOT NULL GROUP BY unique_id"""
    expected = dict(map(dict.values, run_sql(data_dir, cleaned_series_sql).to_pylist()))
    assert actual.keys() == expected.keys()
    for meter, y in expected.items():
        for family in (
            textbook.pacf,
            textbook.nonlinearity,
            textbook.arch_lm,
            textbook.kpss,
        ):
            assert_features(actual[meter], family(np.array(y), 48))
    assert {path.name for path in (tmp_path / "export").iterdir()} == {
        "quarantine",
        "row_counts",
        "quality_report",
        "quality_rankings",
        "series_features",
    }
