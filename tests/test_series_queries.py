"""Run series queries and jobs on the sample tables, checking schemas and comparing with reference implementations."""

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
import pandas as pd
import pytest

from loadprint.operators.series import volatility
from loadprint.plans import any_source, cleaning_sql, learning, series
from loadprint.plans.ingest_sql import READINGS
from tests import textbook
from tests.support import run_sql
from tests.test_series import EXACT_FAMILIES, assert_features

DECOMPOSITION_FEATURES = "nperiods seasonal_period trend seasonal_strength spike linearity curvature e_acf1 e_acf10 peak trough"
HETEROGENEITY_FEATURES = "arch_acf garch_acf arch_r2 garch_r2"
ALL_FEATURES = f"""series_length x_acf1 x_acf10 diff1_acf1 diff1_acf10 diff2_acf1 diff2_acf10 seas_acf1
    x_pacf5 diff1x_pacf5 diff2x_pacf5 seas_pacf crossing_points flat_spots lumpiness stability unitroot_kpss unitroot_pp
    nonlinearity arch_lm entropy hurst {DECOMPOSITION_FEATURES} alpha beta hw_alpha hw_beta hw_gamma {HETEROGENEITY_FEATURES}"""
COUNT_DTYPES = dict.fromkeys(
    ["series_length", "crossing_points", "flat_spots"], "int64"
)
POSITION_DTYPES = dict.fromkeys(
    ["nperiods", "seasonal_period", "peak", "trough"], "int32"
)

# Maps each job to its readings SQL, seasonal period and ID type.
JOBS = {
    series.series_features_job_home: (
        cleaning_sql.clean_readings_sql(READINGS["home"]),
        48,
        "string",
    ),
    series.series_features_job_tariff: (
        cleaning_sql.clean_readings_sql(READINGS["tariff"]),
        48,
        "string",
    ),
    series.series_features_job_building: (
        cleaning_sql.clean_readings_sql(READINGS["building"]),
        24,
        "string",
    ),
    series.series_features_job_plant: (
        cleaning_sql.clean_readings_sql(READINGS["plant"]),
        24,
        "int64",
    ),
    series.series_features_job_export: (
        cleaning_sql.clean_readings_sql(READINGS["export"]),
        96,
        "int64",
    ),
    series.series_features_uncleaned: (READINGS["building"], 24, "string"),
    any_source.features_job_any_source: (
        cleaning_sql.clean_readings_sql(READINGS["building"]),
        168,
        "string",
    ),
}
HOUSEHOLD_FAMILIES = {
    series.pacf_features: textbook.pacf,
    series.nonlinearity: textbook.nonlinearity,
    series.arch_lm: textbook.arch_lm,
    series.spectral_entropy: textbook.entropy,
}
OTHER_FAMILIES = [
    series.holt_parameters,
    series.holt_winters_parameters,
    series.heterogeneity_features,
    series.decomposition_features,
    series.seasonal_decomposition,
    learning.unusual_meters,
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    queries = [*JOBS, *HOUSEHOLD_FAMILIES, *OTHER_FAMILIES]
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                queries,
                pool.map(lambda query: query(spark, data_dir).toArrow(), queries),
            )
        )


def pair_rows_with_series(table, data_dir, readings_sql, columns, id_type="string"):
    """Validate the result's schema and meter IDs, then pair each row with its meter's input series."""
    expected_fields = [
        (name, (COUNT_DTYPES | POSITION_DTYPES).get(name, "double"))
        for name in columns.split()
    ]
    assert [(field.name, str(field.type)) for field in table.schema] == [
        ("unique_id", id_type),
        *expected_fields,
    ]
    sql = f"SELECT unique_id, list(y ORDER BY ts, seq) FROM ({readings_sql}) WHERE y IS NOT NULL GROUP BY unique_id"
    series_by_meter = dict(map(dict.values, run_sql(data_dir, sql).to_pylist()))
    assert series_by_meter and sorted(table["unique_id"].to_pylist()) == sorted(
        series_by_meter
    )
    return [
        (row, np.array(series_by_meter[row["unique_id"]])) for row in table.to_pylist()
    ]


def holt_errors(row, y):
    """Return the SSE for the row's Holt parameters, asserting it is at most 1% above the 0.1-step grid minimum."""
    sse = textbook.smoothing_errors(y, 1, row["alpha"], row["beta"], 0)
    assert (
        sse
        <= 1.01 * textbook.smoothing_errors(y, 1, *np.indices((11, 11)) / 10, 0).min()
    )
    return sse


def holt_winters_errors(row, y, period):
    """Like :func:`holt_errors`, but for Holt-Winters, using a 0.2-step grid with alpha + gamma <= 1."""
    assert row["hw_alpha"] + row["hw_gamma"] <= 1
    grid = (
        np.transpose(
            [
                params
                for params in product(range(6), repeat=3)
                if params[0] + params[2] <= 5
            ]
        )
        / 5
    )
    sse = textbook.smoothing_errors(
        y, period, row["hw_alpha"], row["hw_beta"], row["hw_gamma"]
    )
    with np.errstate(over="ignore", invalid="ignore"):
        assert sse <= 1.01 * np.nanmin(textbook.smoothing_errors(y, period, *grid))
    return sse


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_features_match_reference(results, data_dir, job):
    readings_sql, period, id_type = JOBS[job]
    for row, y in pair_rows_with_series(
        results[job], data_dir, readings_sql, ALL_FEATURES, id_type
    ):
        assert (row["series_length"], row["nperiods"], row["seasonal_period"]) == (
            len(y),
            1,
            period,
        )
        assert all(
            math.isfinite(value) for value in row.values() if isinstance(value, float)
        )
        for family in EXACT_FAMILIES:
            assert_features(row, family(y, period))
        if len(y) > 2 * period and not textbook.is_constant(y):
            holt_errors(row, y)
            holt_winters_errors(row, y, period)
            assert all(
                0 <= row[name] <= 1
                for name in ("trend", "seasonal_strength", "arch_r2", "garch_r2")
            )
            assert {row["peak"], row["trough"]} <= set(range(1, period + 1))


@pytest.mark.parametrize("query", HOUSEHOLD_FAMILIES, ids=lambda query: query.__name__)
def test_household_families_match_reference(results, data_dir, query):
    family = HOUSEHOLD_FAMILIES[query]
    for row, y in pair_rows_with_series(
        results[query], data_dir, READINGS["home"], " ".join(family(np.ones(1), 48))
    ):
        assert_features(row, family(y, 48))


def test_holt_parameters(results, data_dir):
    table = results[series.holt_parameters]
    columns = "series_length alpha beta sse"
    for row, y in pair_rows_with_series(table, data_dir, READINGS["building"], columns):
        is_undefined = textbook.is_constant(y) or len(y) < 4
        assert_features(
            row,
            {
                "series_length": len(y),
                "sse": None if is_undefined else holt_errors(row, y),
            },
        )


def test_holt_winters_parameters(results, data_dir):
    table = results[series.holt_winters_parameters]
    columns = "series_length hw_alpha hw_beta hw_gamma sse"
    for row, y in pair_rows_with_series(table, data_dir, READINGS["building"], columns):
        is_undefined = textbook.is_constant(y) or len(y) < 48
        assert_features(
            row,
            {
                "series_length": len(y),
                "sse": None if is_undefined else holt_winters_errors(row, y, 24),
            },
        )


def test_heterogeneity_features(results, data_dir):
    garch_grid = [
        (share * (1 - decay), decay)
        for decay in volatility.GARCH_DECAYS
        for share in volatility.GARCH_SHARES
    ]
    table = results[series.heterogeneity_features]
    for row, y in pair_rows_with_series(
        table, data_dir, READINGS["building"], HETEROGENEITY_FEATURES
    ):
        if len(set(y)) > 100:
            assert_features(
                row,
                textbook.heterogeneity(y, volatility.max_order(len(y)), garch_grid),
                tolerance=1e-7,
            )
        elif textbook.is_constant(y):
            assert_features(row, dict.fromkeys(HETEROGENEITY_FEATURES.split()))


def test_decomposition_features_are_consistent_with_components(results, data_dir):
    timestamps_pdf = run_sql(
        data_dir, "SELECT seq, ds FROM building_readings"
    ).to_pandas()
    components_pdf = (
        results[series.seasonal_decomposition]
        .to_pandas()
        .merge(timestamps_pdf)
        .sort_values(["ds", "seq"])
    )
    table = results[series.decomposition_features]
    for row, y in pair_rows_with_series(
        table, data_dir, READINGS["building"], DECOMPOSITION_FEATURES
    ):
        expected = dict.fromkeys(DECOMPOSITION_FEATURES.split())
        if len(y) > 48 and not textbook.is_constant(y):
            centered_pdf = components_pdf.loc[
                components_pdf.unique_id == row["unique_id"],
                ["trend", "seasonal", "remainder"],
            ] - [y.mean(), 0, 0]
            expected = textbook.component_features(
                *centered_pdf.to_numpy().T / y.std(ddof=1), 24
            )
        assert_features(row, expected | {"nperiods": 1, "seasonal_period": 24})


def test_meter_outlier_scores_are_consistent_with_household_features(results):
    feature_names = [
        *ALL_FEATURES.split()[1:12],
        *"flat_spots lumpiness stability nonlinearity arch_lm entropy hurst".split(),
    ]
    features_pdf = (
        results[series.series_features_job_home]
        .to_pandas()
        .set_index("unique_id")
        .sort_index()[sorted(feature_names)]
    )
    abs_deviations = (features_pdf - features_pdf.median()).abs()
    scores = abs_deviations / abs_deviations.median().where(lambda mad: mad >= 1e-9)
    top_features = scores.ge(scores.max(axis=1) - 1e-6, axis=0).idxmax(axis=1)
    expected = {
        "score": scores.max(axis=1),
        "top_feature": top_features,
        "feature_value": [
            float(features_pdf.at[cell]) for cell in top_features.items()
        ],
        "fleet_median": top_features.map(features_pdf.median()),
    }
    actual_pdf = (
        results[learning.unusual_meters].to_pandas().set_index("unique_id").sort_index()
    )
    pd.testing.assert_frame_equal(actual_pdf, pd.DataFrame(expected), rtol=1e-9)
