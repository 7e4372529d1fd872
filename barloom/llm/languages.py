"""Identify a text's languages and their proportions using a mixture of n-gram models."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import sizes_to_offsets, run_ids, concat_ranges, chunk_slices
from barloom.llm.batches import add_computed_columns, list_column, iter_text_chunks
from barloom.llm.words import (
    ALPHA_MAP,
    SPACE,
    sliding_uint64,
    normalize_unicode,
    to_padded_bytes,
)

UNDETERMINED = "und"

# Byte n-grams of these lengths are hashed into a fixed number of slots, so a model takes half a
# megabyte per language regardless of corpus size.
NGRAM_ORDERS = (2, 4)
SLOT_BITS = 17
MAX_LANGUAGES = 256

SMOOTHING = 0.1
SEGMENT_BYTES = 32
EM_STEPS, EM_TOLERANCE = 200, 1e-4

PREDICTIONS_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>,"
    " converged boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against uniformly random text, indexed by n-gram slot and language."""

    languages: tuple[str, ...]
    evidence: np.ndarray


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text``, grouped by ``lang``.

    Rows with a NULL ``lang`` or no letters in their text are ignored; duplicates count each time.
    Raises ``ValueError`` before collecting any counts if there are over ``MAX_LANGUAGES`` labels.
    """
    examples = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    labels = examples.select("lang").dropna().distinct().limit(MAX_LANGUAGES + 1)
    if labels.count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    partial_counts = examples.dropna().mapInArrow(
        _count_ngrams, "lang string, slot bigint, n bigint"
    )
    totals = partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(totals["lang"].unique().to_pylist())
    lang_idx = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts = np.zeros((1 << SLOT_BITS, len(languages)))
    counts[totals["slot"].to_numpy(), lang_idx] = totals["n"].to_numpy()
    ratios = SMOOTHING + (1 - SMOOTHING) * counts / counts.mean(axis=0)
    return LanguageModel(tuple(languages), np.log(ratios).astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 4.0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Predict the languages of each document from its full text, without using other columns.

    Each text is split into segments of a few words, each assumed to be monolingual, and
    expectation-maximisation (EM) estimates the language shares. An extra component, ``und``, models
    text that matches no known language. Languages are then added greedily by share while refitting
    improves the log-likelihood by more than ``penalty * log(1 + segments)``. Adds:

    - ``languages``: the selected languages and their shares, largest first;
    - ``lang_pred``: the known language with the largest share, with ties broken by name;
    - ``score``: that share, times the probability that its segments are in that language;
    - ``converged``: false if any EM fit for the text did not converge within ``EM_STEPS``.

    A NULL text or one without letters gets ``und``, a score of 0 and no languages, as does every
    text if the model is empty. Rows are scored independently, so duplicates get the same result.
    """
    broadcast_evidence = docs.sparkSession.sparkContext.broadcast(model.evidence)
    labels = np.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> dict:
        best = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        shares = np.zeros((len(texts), len(labels)))
        converged = np.ones(len(texts), bool)
        rows = np.flatnonzero(_has_letter(texts))
        if len(rows) and len(labels) > 1:
            segments = _score_segments(texts.take(rows), broadcast_evidence.value)
            shares[rows], converged[rows] = segments.select(penalty)
            best[rows], score[rows] = segments.main_language(shares[rows])
        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        nonzero = sorted_shares > 0
        entries = pa.StructArray.from_arrays(
            [labels[order[nonzero]], sorted_shares[nonzero]], ["lang", "share"]
        )
        languages = list_column(entries, nonzero.sum(axis=1))
        predictions = {
            "lang_pred": labels[best],
            "score": score,
            "languages": languages,
        }
        return predictions | {"converged": converged}

    return add_computed_columns(docs, PREDICTIONS_SCHEMA, predict, keep)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.35
) -> DataFrame:
    """Keep the rows of :func:`identify_languages` where a known language reaches ``min_score``.

    The default threshold accepts short and bilingual texts. It rejects texts without letters, texts
    that mostly match no known language, and mixtures of three or more languages.
    """
    predictions = identify_languages(docs, model)
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _ngram_slots(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash slot at each position for each n-gram order, and the texts' offsets.

    Only letters are kept, with single spaces between words. N-grams do not cross text boundaries.
    """
    data, offsets = to_padded_bytes(normalize_unicode(texts), ALPHA_MAP)
    is_extra_space = (data == SPACE) & (np.roll(data, 1) == SPACE)
    is_extra_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    ngrams = sliding_uint64(data[~is_extra_space]).astype(np.uint32)
    for remaining in range(1, max(NGRAM_ORDERS)):
        ngrams[(offsets[1:] - remaining)[np.diff(offsets) >= remaining]] &= (
            1 << 8 * remaining
        ) - 1
    masks = (np.uint32((1 << 8 * order) - 1) for order in NGRAM_ORDERS)
    return [
        (ngrams & mask) * np.uint32(0x9E3779B1) >> (32 - SLOT_BITS) for mask in masks
    ], offsets


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for chunk in iter_text_chunks(batches):
        chunk = chunk.filter(_has_letter(chunk["text"]))
        for lang in chunk["lang"].unique().to_pylist():
            for slots in _ngram_slots(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )[0]:
                counts[lang] = counts.get(lang, 0) + np.bincount(
                    slots, minlength=1 << SLOT_BITS
                )
    for lang, totals in counts.items():
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "slot": nonzero,
                "n": totals[nonzero],
            }
        )


def _score_segments(texts: pa.Array, evidence: np.ndarray) -> "Segments":
    slots_by_order, offsets = _ngram_slots(texts)
    counts = np.maximum(np.diff(offsets) // SEGMENT_BYTES, 1)
    starts = np.repeat(offsets[:-1], counts) + SEGMENT_BYTES * concat_ranges(0, counts)
    bounds = np.append(starts, offsets[-1])
    log_likelihoods = np.zeros((len(starts), evidence.shape[1] + 1))
    for chunk_slice in chunk_slices(np.diff(bounds), (1 << 18) // evidence.shape[1]):
        start = bounds[chunk_slice.start]
        end = bounds[chunk_slice.stop]
        for slots in slots_by_order:
            ngram_scores = evidence.take(slots[start:end], axis=0)
            log_likelihoods[chunk_slice, :-1] += np.add.reduceat(
                ngram_scores, starts[chunk_slice] - start
            )
    # Rescale because overlapping n-grams count each byte several times.
    return Segments(log_likelihoods / max(NGRAM_ORDERS), counts)


@dataclass(frozen=True)
class Segments:
    """Log-likelihoods by segment and language (``und`` last), and the segment count per text."""

    logs: np.ndarray
    counts: np.ndarray

    def of_texts(self, rows: np.ndarray) -> "Segments":
        """Return the segments of the texts at the given row indices."""
        segment_idx = concat_ranges(
            sizes_to_offsets(self.counts)[rows], self.counts[rows]
        )
        return Segments(self.logs[segment_idx], self.counts[rows])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum values over the segments of each text."""
        return np.add.reduceat(values, sizes_to_offsets(self.counts)[:-1])

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run EM on the allowed languages; return shares, log-likelihoods and unconverged rows.

        Convergence is checked per text, so a result does not depend on the rest of the batch.
        """
        text_idx = run_ids(self.counts)
        starts = sizes_to_offsets(self.counts)[:-1]
        masked_logs = np.where(allowed[text_idx], self.logs, -np.inf)
        max_logs = masked_logs.max(axis=1)
        likelihoods = np.exp(masked_logs - max_logs[:, None])
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        active = np.arange(len(allowed))
        for _ in range(EM_STEPS):
            counts = self.counts[active]
            posteriors = likelihoods[concat_ranges(starts[active], counts)] * shares[
                active
            ].repeat(counts, 0)
            posteriors /= posteriors.sum(axis=1, keepdims=True)
            updated = (
                np.add.reduceat(posteriors, sizes_to_offsets(counts)[:-1])
                / counts[:, None]
            )
            changed = np.abs(updated - shares[active]).max(axis=1) > EM_TOLERANCE
            shares[active] = updated
            active = active[changed]
            if not len(active):
                break
        log_likelihoods = self.per_text(
            max_logs + np.log((likelihoods * shares[text_idx]).sum(axis=1))
        )
        return shares, log_likelihoods, active

    def select(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Select each text's languages by penalised likelihood; return shares and convergence flags."""
        monolingual_loglik = self.per_text(self.logs)
        converged = np.ones(len(self.counts), bool)
        full_shares, _, unconverged = self.fit(np.ones(monolingual_loglik.shape, bool))
        converged[unconverged] = False
        ranks = np.argsort(np.argsort(-full_shares, axis=1, kind="stable"), axis=1)
        shares = (ranks == 0).astype(float)
        best_loglik = monolingual_loglik[ranks == 0]
        active = np.arange(len(shares))
        for n_languages in range(2, shares.shape[1] + 1):
            new_shares, new_loglik, unconverged = self.of_texts(active).fit(
                ranks[active] < n_languages
            )
            converged[active[unconverged]] = False
            improved = new_loglik - best_loglik[active] > penalty * np.log1p(
                self.counts[active]
            )
            active = active[improved]
            if not len(active):
                break
            shares[active], best_loglik[active] = (
                new_shares[improved],
                new_loglik[improved],
            )
        return shares, converged

    def main_language(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and score of each text's dominant known language."""
        known_shares = shares[:, :-1]
        rows = np.arange(len(shares))
        most_likely = self.per_text(self.logs)[:, :-1].argmax(axis=1)
        best = np.where(
            known_shares.any(axis=1), known_shares.argmax(axis=1), most_likely
        )
        text_idx = run_ids(self.counts)
        assignments = np.where(shares[text_idx] > 0, self.logs, -np.inf).argmax(axis=1)
        log_likelihoods = self.per_text(
            self.logs * (assignments == best[text_idx])[:, None]
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        return best, np.minimum(
            shares[rows, best] * odds[rows, best] / odds.sum(axis=1), 1.0
        )
