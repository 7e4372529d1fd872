"""A text domain classifier, fitted and applied entirely in Spark SQL.

The model is a decision list (Yarowsky, 1994): the most discriminative stem in a text determines its
probabilities. A domain's features are highly correlated, such as the many symbols in one junk text,
so summing their evidence would outweigh a single, more reliable feature of another domain.
"""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.session import materialize

# Runs of letters, digits or symbols. Symbols identify noisy text just as words identify toxic text.
TERM_PATTERN = r"\p{L}+|\p{N}+|[^\p{L}\p{N}\s]+"

# A stem is either a prefix of longer terms, which groups a word's inflections, or a whole term
# followed by a space. Fitting selects the most informative length.
STEM_LENGTHS = range(3, 9)

# Synthetic terms the tokenizer never emits. They flag a repetition rate over 1/2, 1/4, 1/8 or 1/16.
REPETITION_MARKERS = ["~0", "~1", "~2", "~3"]

MAX_DOMAINS = 64

# Shingle size for near-duplicate detection. Shorter ones, such as "of the ,", occur in any text.
SHINGLE_TERMS = 6

# The decision list is built in sections, each fitted on the texts that no earlier rule matches.
# Fitting stops early if all but a negligible fraction of those belong to one domain.
SECTIONS, NEGLIGIBLE_SHARE = 2, 0.02

# A stem becomes a rule only if it is this many times as frequent in one domain as in the others.
MIN_RATIO = 10

# With few labels, no stem may be statistically significant; fall back to the top-ranked ones.
MIN_RULES = 8


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal in one call, whereas ``lit`` would make one call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def tokenize(text: Column) -> Column:
    """Split a text into lowercase terms, returning an empty array for NULL."""
    normalized = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.regexp_extract_all(normalized, F.lit(TERM_PATTERN), 0)


@dataclass(frozen=True)
class DomainClassifier:
    """Ranked rules mapping stems to probabilities of ``domains``, with a default if none match."""

    domains: tuple[str, ...]
    default: tuple[float, ...]
    rules: dict[str, tuple[float, ...]]

    def posteriors(self, terms: Column) -> Column:
        """Return the probabilities of ``domains`` given an array of terms."""
        probabilities = array_literal(
            [self.default, *self.rules.values()], "array<double>"
        )
        return F.get(
            probabilities,
            _first_matching_rule(list(self.rules), _add_repetition_marker(terms)),
        )


def fit_domain_classifier(
    labelled: DataFrame, max_rules: int = 256, dedup_rounds: int = 3
) -> DomainClassifier:
    """Fit a classifier on ``(text, domain)`` rows, where a domain may be a source, topic or grade.

    Each section of the decision list holds up to ``max_rules`` of the most significant stems. A
    rule's probabilities are the domain distribution of the labelled texts it is first to match.
    Rows with a NULL text or domain are ignored. Exact and near duplicates count roughly once,
    unless ``dedup_rounds`` is 0. Empty input produces a classifier with no domains.
    """
    examples = labelled.select(
        F.col("text").cast("string"), F.col("domain").cast("string")
    ).dropna()
    train_df = materialize(_drop_near_duplicates(examples, dedup_rounds))
    domain_counts = dict(
        train_df.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(domain_counts) > MAX_DOMAINS:
        raise ValueError(f"a classifier holds at most {MAX_DOMAINS} domains")
    if len(domain_counts) < 2:
        return DomainClassifier(tuple(domain_counts), (1.0,) * len(domain_counts), {})

    totals = list(domain_counts.values())
    counts_agg = F.array(
        *(F.count_if(F.col("domain") == domain) for domain in domain_counts)
    ).alias("having")
    stem_counts, unmatched_df, unmatched_counts = {}, train_df, totals
    for _ in range(SECTIONS):
        stems_df = unmatched_df.select(
            "domain", F.explode(_extract_stems(F.col("terms"))).alias("stem")
        )
        stem_counts |= _select_discriminative_stems(
            stems_df.groupBy("stem").agg(counts_agg), unmatched_counts, max_rules
        )
        assigned_df = train_df.withColumn(
            "rule", _first_matching_rule(list(stem_counts), F.col("terms"))
        )
        rule_counts = dict(assigned_df.groupBy("rule").agg(counts_agg).collect())
        unmatched_df = assigned_df.where("rule = 0")
        unmatched_counts = rule_counts.get(0, [0])
        if (
            sum(unmatched_counts) - max(unmatched_counts)
            <= sum(unmatched_counts) * NEGLIGIBLE_SHARE
        ):
            break
    default, *probabilities = (
        _shares(rule_counts.get(rule, [0] * len(totals)), prior_counts)
        for rule, prior_counts in enumerate([totals, *stem_counts.values()])
    )
    return DomainClassifier(
        tuple(domain_counts), default, dict(zip(stem_counts, probabilities))
    )


def _add_repetition_marker(terms: Column) -> Column:
    """Append one of ``REPETITION_MARKERS`` if many terms repeat two positions later.

    This detects repeated words and table delimiters. A single repeat never adds a marker,
    however short the text.
    """
    repeats = F.zip_with(
        terms, F.slice(terms, 3, F.size(terms)), lambda a, b: a.eqNullSafe(b)
    )
    repetition_rate = F.size(F.array_remove(repeats, False)) / (
        F.size(terms) + 2 ** len(REPETITION_MARKERS)
    )
    marker = F.get(F.lit(REPETITION_MARKERS), (-F.log2(repetition_rate)).cast("int"))
    return F.concat(terms, F.array_compact(F.array(marker)))


def _extract_stems(terms: Column) -> Column:
    def get_term_stems(term: Column) -> Column:
        prefixes = (
            F.when(F.length(term) > n, F.substring(term, 1, n)) for n in STEM_LENGTHS
        )
        return F.array(
            *(prefix.otherwise(F.concat(term, F.lit(" "))) for prefix in prefixes)
        )

    return F.array_distinct(F.flatten(F.transform(terms, get_term_stems)))


def _first_matching_rule(stems: list[str], terms: Column) -> Column:
    """Return the 1-based index of the first of ``stems`` to match any term, or 0 if none does."""
    by_initial = groupby(sorted(stems, key=itemgetter(0)), itemgetter(0))
    branches = (
        f"{re.escape(initial)}(?:{'|'.join(re.escape(stem[1:]) for stem in group)})"
        for initial, group in by_initial
    )
    joined_terms = F.concat_ws(" ", F.lit(""), terms, F.lit(""))
    matched_stems = F.regexp_extract_all(
        joined_terms, F.lit(f" (?=({'|'.join(branches)})(?! ))"), 1
    )
    stem_array = array_literal(stems, "string")
    positions = F.transform(
        F.array_distinct(matched_stems), lambda stem: F.array_position(stem_array, stem)
    )
    return F.coalesce(F.array_min(positions), F.lit(0)).cast("int")


def _select_discriminative_stems(
    counts: DataFrame, totals: list[int], limit: int
) -> dict[str, list[int]]:
    """Return the significantly discriminative stems, strongest first, with text counts per domain.

    When one stem is a prefix of another, only the more significant is kept, or the longer on ties.
    Repetition markers skip the significance test, as they are not selected from many candidates.
    """

    def one_vs_rest_ratio(hits: Column, domain_total: Column) -> Column:
        other_hits = sum(F.col("having")[i] for i in range(len(totals))) - hits
        return (
            F.try_divide(hits, domain_total)
            * (sum(totals) - domain_total)
            / (other_hits + 1)
        )

    def has_proper_prefix(stem: str, prefix: str) -> bool:
        return stem.rstrip(" ")[:-1].startswith(prefix)

    strength = F.array_max(F.zip_with("having", F.lit(totals), one_vs_rest_ratio))
    evidence = _g_statistic(F.col("having"), totals)
    scored = counts.withColumns({"strength": strength, "evidence": evidence})
    is_marker = F.rtrim("stem").isin(REPETITION_MARKERS)
    candidates = scored.where(is_marker | (F.col("strength") >= MIN_RATIO))
    ranked = candidates.orderBy(
        ~is_marker, F.desc("evidence"), -F.length(F.rtrim("stem")), "stem"
    )

    critical_value = 2 * (len(totals) - 1) * math.log(sum(totals))
    selected = []
    for row in ranked.take(limit * len(STEM_LENGTHS)):
        if len(selected) >= (
            limit if row.evidence >= critical_value else min(limit, MIN_RULES)
        ):
            break
        if not any(
            has_proper_prefix(row.stem, other.stem)
            or has_proper_prefix(other.stem, row.stem)
            for other in selected
        ):
            selected.append(row)
    return {
        row.stem: row.having for row in sorted(selected, key=lambda row: -row.strength)
    }


def _shares(
    observed_counts: Sequence[int], prior_counts: Sequence[int]
) -> tuple[float, ...]:
    """Convert counts to probabilities, adding one pseudo-count distributed like ``prior_counts``."""
    smoothed = [
        observed + prior / sum(prior_counts)
        for observed, prior in zip(observed_counts, prior_counts)
    ]
    return tuple(count / sum(smoothed) for count in smoothed)


def _drop_near_duplicates(df: DataFrame, rounds: int) -> DataFrame:
    """Deduplicate each ``domain`` with MinHash and return each remaining text's distinct ``terms``.

    Otherwise, every word of a heavily duplicated text would look predictive of its domain. Each
    round keeps one text per minimum hash over shingles of ``SHINGLE_TERMS`` consecutive terms.
    """
    tokenized = df.select("domain", tokenize(F.col("text")).alias("terms"))
    starts = f"sequence(1, greatest(size(terms) - {SHINGLE_TERMS - 1}, 1))"
    shingles = (
        f"transform({starts}, start -> xxhash64(slice(terms, start, {SHINGLE_TERMS})))"
    )
    distinct_terms = F.array_distinct(_add_repetition_marker(F.col("terms")))
    hashed = tokenized.withColumns(
        {"terms": distinct_terms, "shingles": F.expr(shingles)}
    )
    round_ids = range(rounds)
    minhashes = (
        f"array_min(transform(shingles, one -> xxhash64(one, {round_id})))"
        for round_id in round_ids
    )
    deduped = hashed.selectExpr(
        "domain", f"struct(array({', '.join(minhashes)}) AS keys, terms) AS row"
    )
    for round_id in round_ids:
        deduped = deduped.groupBy("domain", F.col("row.keys")[round_id]).agg(
            F.min("row").alias("row")
        )
    return deduped.select("domain", "row.terms")


def _g_statistic(counts: Column, totals: list[int]) -> Column:
    """Compute the G-test statistic for the hypothesis that a stem's rate is equal in all domains."""
    pooled_rate = sum(counts[i] for i in range(len(totals))) / sum(totals)
    cells = [
        cell
        for i, total in enumerate(totals)
        for cell in (
            (counts[i], total * pooled_rate),
            (total - counts[i], total * (1 - pooled_rate)),
        )
    ]
    return 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )
