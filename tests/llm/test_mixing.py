"""Tests for soft-membership mixing: held-out classifier accuracy and token totals under the fitted sampling rates."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadprint.llm import queries
from loadprint.llm.domains import train_domain_classifier
from loadprint.llm.mixing import MixSettings, sample_mixture, fit_mixture, fit_rates
from loadprint.storage import materialize, create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    create_documents_df,
    generate_prose,
    collect_sorted_rows,
)
from tests.support import column, get_physical_plan

SYLLABLES = {"hard": "ka ta pa ki ti", "soft": "lu mu nu lo mo"}


def generate_domain_text(domain, seed):
    return generate_prose(seed, syllables=SYLLABLES[domain])


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_domain_text(domain, seed), domain)
        for domain in SYLLABLES
        for seed in range(10)
    ]
    rows += [("x", None), (None, "soft")]
    return train_domain_classifier(
        create_small_dataframe(spark, rows, "text string, domain string"),
        [*SYLLABLES, "unseen"],
    )


@pytest.fixture(scope="module")
def blurred(spark):
    """Return memberships soft enough that naive target / total rates would miss the targets by a wide margin."""
    rng = np.random.default_rng(0)
    rows = zip(
        range(400),
        rng.integers(1, 500, 400).tolist(),
        rng.dirichlet([1.2, 0.5, 0.4], 400).tolist(),
    )
    return materialize(
        create_small_dataframe(
            spark, rows, "key bigint, n_tokens bigint, posteriors array<double>"
        ),
        "test",
    )


def test_language_mixture_meets_weights_and_held_out_accuracy(spark, data_dir):
    rates = queries.mixing_rates(spark, data_dir).toPandas()
    posteriors = rates[[f"p_{language}" for language in queries.LANGUAGE_WEIGHTS]]
    token_shares = (rates.rate * rates.n_tokens) @ posteriors / rates.n_tokens.sum()
    assert token_shares.tolist() == pytest.approx(
        list(queries.LANGUAGE_WEIGHTS.values()), abs=1e-4
    )
    assert (
        rates.rate.between(0, 4).all() and ((rates.copies - rates.rate).abs() < 1).all()
    )

    docs = queries.read_table(spark, data_dir, "documents")
    held_out = docs.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "anti"
    ).select("doc_id", "lang")
    predictions = held_out.toPandas().merge(
        rates.assign(guess=posteriors.idxmax(axis=1).str[2:])
    )
    assert (
        len(rates) == docs.count()
        and (predictions.guess == predictions.lang).mean() >= 0.95
    )


def test_soft_memberships_meet_targets_within_rate_bounds(blurred):
    mixture = fit_rates(
        blurred,
        {"a": 3, "b": 3, "c": 4},
        MixSettings(size=0.8, max_rate=2, tolerance=1e-3),
    )
    rates = mixture.rates.toPandas()
    domain_tokens = (rates.rate * rates.n_tokens).to_numpy() @ np.stack(
        rates.posteriors
    )
    assert mixture.on_target and domain_tokens == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    assert domain_tokens / (0.8 * rates.n_tokens.sum()) == pytest.approx(
        [0.3, 0.3, 0.4], abs=1e-3
    )
    assert (rates.rate.min(), rates.rate.max()) == (0, 2)


def test_infeasible_targets_yield_least_squares_optimum(blurred):
    mixture = fit_rates(
        blurred, {"a": 0, "b": 0, "c": 1}, MixSettings(max_rate=2, tolerance=1e-3)
    )
    memberships = blurred.toPandas()
    posteriors = np.stack(memberships.posteriors)
    tokens = posteriors * memberships.n_tokens.to_numpy()[:, None]
    targets, available_tokens, optimal_rates = (
        np.array(list(mixture.target_tokens.values())),
        tokens.sum(axis=0),
        np.ones(len(memberships)),
    )
    for _ in range(5000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors @ ((optimal_rates @ tokens - targets) / available_tokens),
            0,
            2,
        )
    actual_loss, optimal_loss = (
        ((totals - targets) ** 2 / available_tokens).sum()
        for totals in (list(mixture.expected_tokens.values()), optimal_rates @ tokens)
    )
    assert not mixture.on_target and actual_loss <= 1.01 * optimal_loss


def test_raises_on_negative_weights_or_non_convergence(blurred):
    with pytest.raises(ValueError, match="negative"):
        fit_rates(blurred, {"a": -1, "b": 1, "c": 1})
    with pytest.raises(RuntimeError, match="not settled"):
        fit_rates(blurred, {"a": 1, "b": 1, "c": 1}, MixSettings(max_steps=1))


def test_mixed_domain_text_has_mixed_posteriors(spark, classifier):
    docs = create_documents_df(
        spark,
        enumerate(
            [
                generate_domain_text("hard", 50),
                f"{generate_domain_text('hard', 51)} {generate_domain_text('soft', 51)}",
                None,
            ]
        ),
    )
    memberships = classifier.memberships(docs)
    pure, mixed, empty = column(memberships, "posteriors", "doc_id")
    assert classifier.domains == tuple(SYLLABLES)
    assert (
        pure[0] > 0.99
        and 0.3 < mixed[0] < 0.7
        and empty == pytest.approx(classifier.priors)
    )
    assert "Python" not in get_physical_plan(
        memberships
    ) and "Arrow" not in get_physical_plan(memberships)


def test_edge_case_sample_counts_match_planned_copies(
    spark, classifier, nothing_fits_a_broadcast
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        *(
            (i, generate_domain_text("soft" if i % 5 else "hard", i))
            for i in range(100, 300)
        ),
    ]
    docs = create_documents_df(
        spark,
        [
            *rows,
            (None, generate_domain_text("hard", 1)),
            (None, None),
            rows[-5],
            rows[-5],
        ],
    )
    mixture = fit_mixture(docs, classifier, {"hard": 1, "soft": 1, "unseen": 5})
    sampled_docs = materialize(sample_mixture(docs, mixture), "test")

    expected_counts = mixture.rates.groupBy("doc_id").agg(
        F.sum(col("copies") * col("n_rows")).alias("rows")
    )
    assert mixture.on_target and set(column(mixture.rates, "copies")) >= {0, 1, 2}
    assert collect_sorted_rows(
        sampled_docs.groupBy("doc_id").count()
    ) == collect_sorted_rows(expected_counts.where("rows > 0"))
    assert_columns_untouched(sampled_docs, docs)


def test_empty_training_set_yields_uniform_rates(odd_docs, no_docs):
    untrained_classifier = train_domain_classifier(no_docs, ["a", "b"])
    rates = column(
        fit_mixture(odd_docs, untrained_classifier, {"a": 9, "b": 1}).rates, "rate"
    )
    assert rates == pytest.approx([1] * len(EDGE_CASE_TEXTS))
    assert (
        sample_mixture(
            no_docs, fit_mixture(no_docs, untrained_classifier, {"a": 1})
        ).count()
        == 0
    )
