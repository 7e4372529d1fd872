"""Resample a corpus to match target token proportions per domain, using only Spark SQL.

Domain membership is probabilistic, so upsampling a document adds expected tokens to several
domains at once. Sampling rates therefore have to be fitted rather than looked up per domain.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import quote_identifier
from barloom.llm.domains import DomainClassifier, array_literal, tokenize
from barloom.session import save_state

log = logging.getLogger(__name__)

POSTERIOR_DECIMALS = 4
STEPS_PER_CHECKPOINT = 10

# Stop early if the relative loss improvement between two checkpoints falls below this value.
MIN_PROGRESS = 0.01


@dataclass(frozen=True)
class Mixture:
    """Documents with their sampling rates, plus target and expected token counts per domain."""

    docs: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    converged: bool

    @property
    def residual(self) -> float:
        """The largest absolute error of any domain, as a fraction of the total target tokens."""
        errors = (
            abs(target - self.expected_tokens[name])
            for name, target in self.target_tokens.items()
        )
        return max(errors, default=0.0) / (sum(self.target_tokens.values()) or 1.0)

    def sample(self) -> DataFrame:
        """Return the resampled corpus, with one row per document copy, numbered by ``copy``."""
        sampled = self.docs.where("copies > 0")
        return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def mix_domains(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> Mixture:
    """Fit each document's sampling rate so that expected domain totals match their targets.

    Targets split ``total_tokens`` (default: the corpus size) in proportion to ``weights``. Domains
    without a weight get a target of 0. Weights are renormalized over the domains present in the
    corpus; if none remain, all rates stay 1. Tokens are the classifier's terms. Adds:

    - ``n_tokens`` and ``posterior``, in the order of the classifier's domains;
    - ``rate``: non-negative, fitted by projected-gradient least squares from a uniform start;
    - ``copies``: the rate after unbiased stochastic rounding, based on a hash of ``doc_id``.

    Fitting stops when every domain's error is within ``tolerance``, as a fraction of all tokens.
    If the targets are infeasible, it stops at the best rates found, logs a warning and sets
    ``converged`` to false. Texts are never truncated. A NULL or empty text has no tokens and gets
    the same rate as a text with no informative terms. Rows are not deduplicated: duplicates each
    count toward the totals and share one random draw, as do all rows with a NULL id.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    scored = _score_documents(
        docs, classifier, seed, docs.columns if keep is None else keep
    )
    # Documents with equal posteriors get identical gradient updates, so fit them as one group.
    groups = save_state(
        scored.groupBy("posterior").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    corpus_totals = _domain_totals(groups, F.lit(1.0), len(classifier.domains))

    active_weights = [
        weights.get(name, 0.0) * (n > 0)
        for name, n in zip(classifier.domains, corpus_totals)
    ]
    token_budget = (
        sum(corpus_totals)
        if total_tokens is None or not any(active_weights)
        else total_tokens
    )
    targets = (
        [token_budget * w / sum(active_weights) for w in active_weights]
        if any(active_weights)
        else corpus_totals
    )
    initial_rate = token_budget / sum(corpus_totals) if any(active_weights) else 1.0
    steps, expected = _run_projected_gradient(
        groups,
        initial_rate,
        corpus_totals,
        targets,
        tolerance * token_budget,
        max_steps,
    )
    converged = _within_tolerance(expected, targets, tolerance * token_budget)
    if not converged:
        log.warning(
            "after %d steps, domains expect %s tokens of %s",
            len(steps),
            expected,
            targets,
        )
    with_rates = scored.withColumn(
        "rate", _apply_gradient_steps(steps, F.lit([initial_rate, initial_rate]))[0]
    )
    with_rates = with_rates.withColumn(
        "copies", F.floor(F.col("rate") + F.col("copies"))
    )
    by_domain = (
        dict(zip(classifier.domains, totals)) for totals in (targets, expected)
    )
    return Mixture(with_rates, *by_domain, converged)


def _score_documents(
    docs: DataFrame, classifier: DomainClassifier, seed: int, keep: Sequence[str]
) -> DataFrame:
    """Classify documents once and materialize the result so later reads can prune columns.

    At this stage, ``copies`` holds the uniform random draw used for stochastic rounding.
    """
    added_cols = ("n_tokens", "posterior", "rate", "copies")
    with_terms = docs.withColumn("posterior", tokenize(F.col("text")))
    posteriors = classifier.posteriors(F.col("posterior"))
    values = (
        F.size("posterior").cast("long"),
        F.transform(posteriors, lambda prob: F.round(prob, POSTERIOR_DECIMALS)),
        F.lit(1.0),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53),
    )
    passthrough_cols = [
        quote_identifier(name) for name in keep if name.lower() not in added_cols
    ]
    return save_state(
        with_terms.withColumns(dict(zip(added_cols, values))).select(
            *passthrough_cols, *added_cols
        )
    )


def _run_projected_gradient(
    groups: DataFrame,
    initial_rate: float,
    corpus_totals: Sequence[float],
    targets: Sequence[float],
    abs_tol: float,
    max_steps: int,
) -> tuple[list[list[float]], list[float]]:
    """Run accelerated projected gradient descent (Beck and Teboulle, 2009).

    Returns the steps and the resulting domain totals. Each step holds its momentum followed by one
    update per domain. Weighting each squared error by 1 / corpus total, and each rate by its token
    count, bounds the loss's curvature by 1. A step size of 1 then never overshoots, and hard domain
    assignments converge in one step. Momentum restarts whenever the loss increases.
    """
    loss_weights = [1 / n if n else 0.0 for n in corpus_totals]
    prev_totals = totals = [initial_rate * n for n in corpus_totals]
    groups = groups.withColumn("rates", F.lit([initial_rate, initial_rate]))
    steps, losses, steps_since_restart = [], [], 0
    while not _within_tolerance(totals, targets, abs_tol) and len(steps) < max_steps:
        losses.append(
            sum(
                w * (target - total) ** 2
                for w, target, total in zip(loss_weights, targets, totals)
            )
        )
        steps_since_restart = (
            steps_since_restart + 1 if steps and losses[-1] < losses[-2] else 0
        )
        if steps and len(steps) % STEPS_PER_CHECKPOINT == 0:
            if losses[-1] > (1 - MIN_PROGRESS) * losses[-1 - STEPS_PER_CHECKPOINT]:
                break
            rates = _apply_gradient_steps(steps[-STEPS_PER_CHECKPOINT:], F.col("rates"))
            groups = save_state(groups.withColumn("rates", rates))
        momentum, n_pending = (
            steps_since_restart / (steps_since_restart + 3),
            len(steps) % STEPS_PER_CHECKPOINT + 1,
        )
        lookahead = (
            curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)
        )
        steps.append(
            [
                momentum,
                *(
                    w * (target - total)
                    for w, target, total in zip(loss_weights, targets, lookahead)
                ),
            ]
        )
        rate = _apply_gradient_steps(steps[-n_pending:], F.col("rates"))[0]
        prev_totals, totals = totals, _domain_totals(groups, rate, len(corpus_totals))
    return steps, totals


def _apply_gradient_steps(steps: Sequence[Sequence[float]], rates: Column) -> Column:
    """Apply gradient steps to a [current, previous] rate pair, clipping each new rate at 0."""

    def apply_step(rate_pair: Column, step: Column) -> Column:
        lookahead = rate_pair[0] + step[0] * (rate_pair[0] - rate_pair[1])
        updates = F.transform("posterior", lambda prob, i: prob * step[i + 1])
        new_rate = F.aggregate(updates, lookahead, lambda acc, x: acc + x)
        return F.array(F.greatest(F.lit(0.0), new_rate), rate_pair[0])

    return F.aggregate(array_literal(steps, "array<double>"), rates, apply_step)


def _within_tolerance(
    totals: Sequence[float], targets: Sequence[float], abs_tol: float
) -> bool:
    return all(abs(total - target) <= abs_tol for total, target in zip(totals, targets))


def _domain_totals(groups: DataFrame, rate: Column, n_domains: int) -> list[float]:
    """Return expected token counts per domain. Each task emits only one partial sum per domain."""
    weighted = groups.select("posterior", (rate * F.col("n_tokens")).alias("drawn"))
    sum_exprs = (f"coalesce(sum(drawn * posterior[{i}]), 0D)" for i in range(n_domains))
    return list(weighted.selectExpr(*sum_exprs).first()) if n_domains else []
