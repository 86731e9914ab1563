"""Mixing a corpus to target domain weights when documents belong to domains only by degree.

A document i with t_i tokens and posteriors p_ik, taken at the rate r_i, is expected to give domain k
r_i t_i p_ik tokens. The rates minimise

    sum over k of (expected_k - target_k)² / available_k,    with 0 <= r_i <= max_rate,

by accelerated projected gradient descent. Measuring steps in tokens makes the gradient of a document
p_i · (expected - target) / available, and a step of 1 always safe. Each step is one aggregation over a
narrow table that returns a sum per domain. Rates are never stored between steps: every row replays the
short list of steps so far. All of it runs in built-in functions.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from loadprint.llm.domains import DomainClassifier, document_key
from loadprint.llm.expressions import wrap_rows_in_struct, number_array, make_struct
from loadprint.llm.sampling import uniform_draw
from loadprint.operators.skew import skew_aware_lookup_join
from loadprint.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixSettings:
    """How much to draw, and how closely.

    :param size: the mixture's tokens as a multiple of the corpus's
    :param max_rate: how often a document may be repeated; 1 samples without replacement
    :param tolerance: the fit ends when no domain is off by more than this share of the mixture, or when
        a step lowers the squared error by less than this share of it
    :param max_steps: a fit that has not ended by then is an error
    """

    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """Fitted rates, and the tokens that each domain should have and can expect.

    ``rates`` has the columns of the memberships, each document's ``rate``, and ``copies``: the rate rounded
    up or down at random without bias, by a hash, so that a retried task rounds the same way.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    on_target: bool


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    settings: MixSettings = MixSettings(),
) -> Mixture:
    """Fit a rate for every document, so that the expected tokens of the domains follow ``weights``.

    Weights are relative, and are shared out among the domains that the classifier knows. If the corpus
    cannot meet them, the closest mixture is returned with ``on_target`` false. Null and empty texts add no
    tokens and get the rate of an average document; long ones count whole. Rows that share an id share a
    rate. An empty table gives no rates.
    """
    memberships = materialize(classifier.memberships(docs), "memberships")
    return fit_rates(
        memberships,
        {domain: weights.get(domain, 0.0) for domain in classifier.domains},
        settings,
    )


def fit_rates(
    memberships: DataFrame,
    weights: Mapping[str, float],
    settings: MixSettings = MixSettings(),
) -> Mixture:
    """:func:`fit_mixture` on a stored table of ``key``, ``n_tokens`` and ``posteriors`` in the order of ``weights``."""
    if min(weights.values()) < 0 or not sum(weights.values()) > 0:
        raise ValueError(
            "Weights must not be negative, and a known domain must have a positive one"
        )
    start = min(settings.size, settings.max_rate)
    available = _sum_tokens_by_domain(memberships, lit(1.0), len(weights))
    budget = settings.size * sum(available)
    targets = [budget * weight / sum(weights.values()) for weight in weights.values()]

    def gradient(tokens: Sequence[float]) -> list[float]:
        return [
            (have - want) / mass if mass else 0.0
            for have, want, mass in zip(tokens, targets, available)
        ]

    def error(tokens: Sequence[float]) -> float:
        return sum(
            slope * slope * mass for slope, mass in zip(gradient(tokens), available)
        )

    def on_target(tokens: Sequence[float]) -> bool:
        return all(
            abs(have - want) <= settings.tolerance * budget
            for have, want in zip(tokens, targets)
        )

    steps: list[list[float]] = []
    expected = previous = [start * mass for mass in available]
    streak = 0
    while not on_target(expected):
        if len(steps) == settings.max_steps:
            raise RuntimeError(
                f"The rates have not settled after {settings.max_steps} steps"
            )
        momentum = streak / (streak + 3)
        ahead = [
            now + momentum * (now - before) for now, before in zip(expected, previous)
        ]
        steps.append([*gradient(ahead), momentum])
        rate = _replay_rate_updates(steps, start, settings.max_rate)
        previous, expected = expected, _sum_tokens_by_domain(
            memberships, rate, len(weights)
        )
        if error(expected) < (1 - settings.tolerance) * error(previous):
            streak += 1
        elif streak:
            streak = 0
        else:
            log.warning(
                "The corpus cannot meet the weights: it gives %s tokens for %s",
                expected,
                targets,
            )
            break

    rates = memberships.withColumn(
        "rate", _replay_rate_updates(steps, start, settings.max_rate)
    )
    rates = rates.withColumn(
        "copies", floor(col("rate") + uniform_draw("key", settings.seed)).cast("int")
    )
    return Mixture(
        rates,
        dict(zip(weights, targets)),
        dict(zip(weights, expected)),
        on_target(expected),
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Every row of the documents that ``mixture`` was fitted on, with all its columns, ``copies`` times."""
    changes = mixture.rates.filter("copies != 1").select(
        "key", "copies", col("n_rows").alias("row_count")
    )
    changes = materialize(changes, "copies")
    rows = wrap_rows_in_struct(docs, key=document_key(), spread=xxhash64("text"))
    joined = skew_aware_lookup_join(
        rows, changes.drop("row_count"), ["key"], ["spread"], sizes=changes
    )
    return joined.select(
        "row", explode(array_repeat(lit(0), coalesce("copies", lit(1))))
    ).select("row.*")


def _replay_rate_updates(
    steps: Sequence[Sequence[float]], start: float, max_rate: float
) -> Column:
    """A document's rate after ``steps``, each of which is a slope per domain followed by the momentum."""
    rate = lit(float(start))
    if not steps:
        return rate
    domains = len(steps[0]) - 1

    def advance(state: Column, step: Column) -> Column:
        ahead = state["rate"] + step[domains] * (state["rate"] - state["before"])
        slope = sum(col("posteriors")[k] * step[k] for k in range(domains))
        return make_struct(
            rate=least(greatest(ahead - slope, lit(0.0)), lit(float(max_rate))),
            before=state["rate"],
        )

    return aggregate(
        array(*map(number_array, steps)), make_struct(rate=rate, before=rate), advance
    )["rate"]


def _sum_tokens_by_domain(
    memberships: DataFrame, rate: Column, domains: int
) -> list[float]:
    drawn = memberships.select("posteriors", (rate * col("n_tokens")).alias("tokens"))
    sums = drawn.agg(
        *(F.sum(col("tokens") * col("posteriors")[k]) for k in range(domains))
    ).first()
    return [total or 0.0 for total in sums]
