"""Resample a corpus to target domain weights using predicted domains.

A naive Bayes classifier, trained on a labelled table, gives each document d a posterior p(d) over
the domains. Sampling it at rate r(d) then adds r(d) * tokens(d) * p(d) to the expected tokens per
domain. Projected gradient descent finds non-negative rates for which these totals meet the targets.
Rows are processed only with built-in Spark functions, and every grouping by source or domain uses
map-side partial aggregation.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    shiftrightunsigned,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from dockcast.frames import collect_bounded, prepare_lookup, materialize
from dockcast.llm.corpus import deduplicate_documents, text_or_empty

log = logging.getLogger(__name__)

UNIT_STEPS = 6
# Longer steps give the same result, up to rounding error.
MAX_STEP_LENGTH = 1e9
# Line search candidates, as fractions of a Newton step, evaluated in a single aggregation.
STEP_SIZES = (0.0, *(2.0**power for power in range(-23, 1)))
# For infeasible targets, stop once the loss is within this relative tolerance of its minimum.
OPTIMALITY_TOLERANCE = 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    log_likelihoods: DataFrame
    features: int

    @classmethod
    def fit(
        cls, labelled: DataFrame, features: int = 2**16, max_domains: int = 1000
    ) -> DomainClassifier:
        """Train on the ``text`` and ``domain`` columns. Rows with a null domain are ignored."""
        train_docs = labelled.filter(col("domain").isNotNull())
        words = _explode_hashed_words(
            train_docs, col("domain").cast("string"), features
        )
        counts = materialize(words.dropna().groupBy("feature", "domain").count())
        totals = counts.groupBy("domain").sum("count")
        domain_tokens = dict(sorted(collect_bounded(totals, max_domains, "domains")))

        def log_likelihood(domain: str) -> Column:
            count = F.sum(when(col("domain") == domain, col("count")).otherwise(0))
            # Smoothing in proportion to size gives an unseen word equal probability in every domain.
            return F.log(
                count / domain_tokens[domain] + 1 / sum(domain_tokens.values())
            )

        weights = (
            array(*map(log_likelihood, domain_tokens))
            .cast("array<double>")
            .alias("weights")
        )
        log_priors = [
            math.log(total / sum(domain_tokens.values()))
            for total in domain_tokens.values()
        ]
        lookup = prepare_lookup(counts.groupBy("feature").agg(weights))
        return cls(list(domain_tokens), log_priors, lookup, features)

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` (word count) and ``posteriors``, in ``domains`` order.

        Words are not independent, so the summed log-likelihood is divided by the square root of the
        word count. A text with no in-vocabulary words falls back to the priors.
        """
        texts = deduplicate_documents(docs.select("doc_id", "text"))
        words = _explode_hashed_words(texts, col("doc_id"), self.features)
        domain_indices = range(len(self.domains))
        log_likelihood_sums = (
            words.join(self.log_likelihoods, "feature", "left")
            .groupBy("doc_id")
            .agg(
                F.count("feature").alias("n_tokens"),
                *[F.sum(col("weights")[i]).alias(f"sum_{i}") for i in domain_indices],
            )
        )
        scores = [
            coalesce(try_divide(f"sum_{i}", sqrt("n_tokens")), lit(0.0)) + prior
            for i, prior in enumerate(self.log_priors)
        ]
        scored = log_likelihood_sums.withColumn(
            "scores", array(*scores).cast("array<double>")
        )
        odds = transform("scores", lambda score: exp(score - array_max("scores")))
        total = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
        posteriors = transform("odds", lambda x: x / total).alias("posteriors")
        return scored.withColumn("odds", odds).select("doc_id", "n_tokens", posteriors)


def build_mixing_plan(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return ``n_tokens``, ``domain``, ``posteriors``, ``rate`` and ``copies`` for each ``doc_id``.

    ``domain`` is the most probable domain, with ties broken by name. ``copies`` is ``rate`` after
    stochastic rounding, which is deterministic per id. Weights are normalised to sum to one over the
    classifier's domains, and a domain without a weight has a target of zero. ``total_tokens``
    defaults to the corpus size, or less if ``max_rate`` would leave a domain below its target.

    If none of the classifier's domains has a weight, every document is kept exactly once. A null or
    empty text has no tokens and gets the rate of an average document, and texts are never truncated.
    Rows with a null id are dropped, the rest are deduplicated by id, extra columns are ignored, and
    empty input produces empty output.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0:
        raise ValueError("Weights must not be negative, and max_rate must be positive")
    domains = classifier.domains
    memberships = materialize(classifier.memberships(docs)).withColumn("rate", lit(1.0))
    target_weights = [weights.get(domain, 0.0) for domain in domains]
    if sum(target_weights) and sum(
        available := _expected_tokens(memberships, len(domains))
    ):
        shares = [weight / sum(target_weights) for weight in target_weights]
        if total_tokens is None:
            bottleneck_total = min(
                tokens / share for tokens, share in zip(available, shares) if share
            )
            # Leave headroom: memberships overlap, so exhausting one domain also samples from others.
            total_tokens = min(sum(available), 0.98 * max_rate * bottleneck_total)
        targets = [share * total_tokens for share in shares]
        memberships = fit_rates(memberships, available, targets, max_rate)

    domain_names = lit(list(domains)).cast("array<string>")
    predicted_index = (
        array_position("posteriors", array_max("posteriors")).cast("int") - 1
    )
    uniform_sample = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2.0**53
    return memberships.select(
        "doc_id",
        "n_tokens",
        get(domain_names, predicted_index).alias("domain"),
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + uniform_sample).cast("int").alias("copies"),
    )


def fit_rates(
    memberships: DataFrame,
    available: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Fit ``rate`` in [0, ``max_rate``] to minimise sum((expected - target)**2 / available).

    With rate changes weighted by document token count, the loss has a curvature of at most one, so a
    unit step is stable, and is exact for hard memberships. Each step is one aggregation that returns
    only one value per domain to the driver. Soft memberships make the loss nearly flat, so any
    residual left after a few unit steps is handled by ``_implicit_gradient_step``.

    Stops when the totals are within ``tolerance`` of their targets, or are provably as close as
    possible. Raises ``RuntimeError`` if neither happens within ``max_steps``.
    """
    targets = np.array(targets)
    expected = np.array(available)
    scale = np.maximum(expected, 1e-9 * expected.sum())
    abs_tol = tolerance * targets.sum() + 1e-9 * expected.sum()
    for _ in range(UNIT_STEPS):
        if math.dist(expected, targets) <= abs_tol:
            return memberships
        unclipped_rate = col("rate") - _posterior_weighted_sum(
            (expected - targets) / scale
        )
        memberships = memberships.withColumn(
            "rate", _clip_rate(unclipped_rate, max_rate)
        )
        expected = np.array(_expected_tokens(memberships, len(targets)))
    return _implicit_gradient_step(
        materialize(memberships), scale, targets, max_rate, abs_tol, max_steps
    )


def _implicit_gradient_step(
    memberships: DataFrame,
    scale: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    abs_tol: float,
    max_steps: int,
) -> DataFrame:
    """Take one implicit projected gradient step, which is stable for any step length.

    The gradient is evaluated at the step's endpoint. The step is parameterised by one ``shift`` per
    domain: the step length times that domain's scaled residual. Newton's method solves for the
    shifts, and the step length grows tenfold until no further improvement is possible.
    """
    shift, step_length = np.zeros(len(targets)), 10.0
    for _ in range(max_steps):
        updated = memberships.withColumn(
            "free", col("rate") - _posterior_weighted_sum(shift)
        )
        updated = updated.withColumn("rate", _clip_rate(col("free"), max_rate))
        expected, sensitivities = _totals_and_sensitivities(updated, len(targets))
        residual = expected - targets
        if math.hypot(*residual) <= abs_tol:
            return updated.drop("free")
        while (
            step_length <= MAX_STEP_LENGTH
            and math.hypot(*(residual - scale * shift / step_length)) <= abs_tol / 2
        ):
            step_length *= 10
        damping = scale / step_length
        direction = np.linalg.solve(
            sensitivities + np.diag(damping), residual - damping * shift
        )

        search_df = updated.withColumns(
            {
                "along": _posterior_weighted_sum(direction),
                "slope": _posterior_weighted_sum(residual / scale),
            }
        )
        # The loss is convex, so its linear approximation bounds the improvement from any rates.
        gap_expr = expr(
            f"sum(n_tokens * (slope * rate - least(slope * {max_rate!r}, 0)))"
        )
        trial_rates = (
            _clip_rate(col("free") - size * col("along"), max_rate)
            for size in STEP_SIZES
        )
        total_exprs = [
            F.sum(col("n_tokens") * col("along") * rate) for rate in trial_rates
        ]
        duality_gap, *projected_totals = search_df.agg(gap_expr, *total_exprs).first()
        if (
            step_length > MAX_STEP_LENGTH
            or duality_gap <= OPTIMALITY_TOLERANCE * residual @ (residual / scale) / 2
        ):
            log.warning(
                "The mix cannot reach %s tokens per domain; it has %s",
                targets,
                expected,
            )
            return updated.drop("free")
        projected_targets = (
            targets + damping * (shift + np.outer(STEP_SIZES, direction))
        ) @ direction
        shift = shift + direction * np.interp(
            0, projected_targets - projected_totals, STEP_SIZES
        )
    raise RuntimeError(f"The mixing rates have not settled after {max_steps} steps")


def resample(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each deduplicated document by its ``copies`` in the plan, preserving all columns."""
    copy_counts = prepare_lookup(plan.filter("copies > 0").select("doc_id", "copies"))
    rows = deduplicate_documents(docs).select("doc_id", struct("*").alias("row"))
    return rows.join(copy_counts, "doc_id").select(
        inline(array_repeat("row", "copies"))
    )


def _expected_tokens(memberships: DataFrame, n_domains: int) -> list[float]:
    sampled_tokens = col("rate") * col("n_tokens")
    totals = memberships.agg(
        *[F.sum(sampled_tokens * col("posteriors")[i]) for i in range(n_domains)]
    ).first()
    return [total or 0.0 for total in totals]


def _totals_and_sensitivities(
    memberships: DataFrame, n_domains: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected tokens per domain and their negated Jacobian with respect to the shifts."""
    exploded = memberships.select(
        "*", posexplode("posteriors").alias("domain", "share")
    )
    unclipped = "n_tokens * share * int(rate = free)"
    sensitivities = [
        expr(f"sum({unclipped} * posteriors[{i}])") for i in range(n_domains)
    ]
    domain_sums = exploded.groupBy("domain").agg(
        expr("sum(n_tokens * share * rate)"), *sensitivities
    )
    matrix = np.array(sorted(domain_sums.collect()))
    return matrix[:, 1], matrix[:, 2:]


def _posterior_weighted_sum(domain_values: np.ndarray) -> Column:
    return sum(
        col("posteriors")[i] * value for i, value in enumerate(domain_values.tolist())
    )


def _clip_rate(rate: Column, max_rate: float) -> Column:
    return least(greatest(rate, lit(0.0)), lit(max_rate))


def _explode_hashed_words(docs: DataFrame, key: Column, features: int) -> DataFrame:
    """Return one row per hashed word. A text with no words keeps a row with a null ``feature``."""
    words = docs.select(key, explode(split(text_or_empty(), r"\s+")).alias("word"))
    feature = when(col("word") != "", pmod(xxhash64("word"), lit(features)))
    return words.withColumn("feature", feature).drop("word")
