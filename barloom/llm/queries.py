"""Built-in reports, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.credentials import scan_credentials
from barloom.llm.decontamination import find_contamination
from barloom.llm.grades import GRADE_WEIGHTS, fit_grade_classifier
from barloom.llm.importance import importance_resample
from barloom.llm.languages import fit_language_model, identify_languages
from barloom.llm.lines import remove_similar_lines
from barloom.llm.mixing import mix_domains
from barloom.llm.near_duplicates import group_near_duplicates
from barloom.llm.repetition import evaluate_repetition
from barloom.llm.substrings import remove_repeated_substrings
from barloom.llm.surrogates import replace_personal_data
from barloom.llm.tables import read_corpus
from barloom.llm.urls import apply_url_rules, parse_rules

SURROGATE_KEY_SETTING = "spark.barloom.surrogates.secret"

# Allow/block rules used by the ``url_verdicts`` report.
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report basic counts, repetition metrics and the quality filter result for each document.

    ``base_failed`` flags texts with fewer than 50 words or with over half of their words in
    repeated trigrams. ``kept`` additionally requires passing the thresholds on longer repeats.
    """
    metrics = evaluate_repetition(read_corpus(spark, data_dir), keep=["doc_id"])
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("passed")).alias("kept"),
        *("covered_fraction", "longest_repeat"),
        F.size("repeat_spans").cast("long").alias("n_repeat_spans"),
    )


def linked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document.

    Includes counts by kind, a digest of strong findings, and all findings as ``kind:start:end``.
    """

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return scan_credentials(read_corpus(spark, data_dir), keep=["doc_id"]).select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(F.filter("findings", lambda f: ~f["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from model training."""
    docs = read_corpus(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs.where(~held_out))
    shares = F.transform(
        "languages", lambda e: F.concat_ws(":", e["lang"], F.round(e["share"], 3))
    )
    return identify_languages(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        *("lang_pred", "score"),
        F.array_join(shares, ",").alias("mixture"),
        "converged",
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's clean, noisy and toxic probabilities and how often it is sampled.

    Every row also includes whether the fit ``converged`` and its ``residual``: the largest gap
    between a domain's expected and target token counts, as a fraction of all tokens.
    """
    classifier = fit_grade_classifier(spark, data_dir)
    docs = read_corpus(spark, data_dir)
    mixture = mix_domains(docs, classifier, GRADE_WEIGHTS, keep=["doc_id", "source"])
    probs = (
        F.col("posterior")[i].alias(f"p_{name}")
        for i, name in enumerate(classifier.domains)
    )
    report = mixture.docs.select(
        "doc_id", "source", "n_tokens", *probs, "rate", "copies"
    )
    fit_metrics = {
        "converged": F.lit(mixture.converged),
        "residual": F.lit(mixture.residual),
    }
    return report.withColumns(fit_metrics)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and best alignment."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    best = F.get("matches", 0)
    return find_contamination(docs, benchmark, keep=["doc_id"]).select(
        *("doc_id", "contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        *(
            best[name].alias(name)
            for name in ("item_id", "score", "coverage", "start", "end")
        ),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate bytes removed from each document and a digest of the remainder.

    Duplicates are 50-byte substrings that also occur in an earlier document.
    """
    return remove_repeated_substrings(
        read_corpus(spark, data_dir), keep=["doc_id"]
    ).selectExpr(
        *("doc_id", "n_bytes"),
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and report their line numbers."""
    return remove_similar_lines(read_corpus(spark, data_dir)).selectExpr(
        *("doc_id", "n_lines"),
        "bigint(size(removed_lines)) AS n_removed",
        "array_join(cast(removed_lines AS array<string>), ',') AS removed_lines",
        "text",
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report the original spans.

    The key is read from the Spark config ``SURROGATE_KEY_SETTING``. The default key is public and
    only suitable for testing: anyone could use it to reverse the surrogates.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "public trial key").encode()
    spans = F.transform(
        "entities", lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"])
    )
    return replace_personal_data(
        read_corpus(spark, data_dir), key, keep=["doc_id"]
    ).select(
        *("doc_id", "text"),
        F.size("entities").cast("long").alias("n_entities"),
        "n_collisions",
        F.array_join(spans, ",").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using word bigrams, and whether it is kept."""
    return group_near_duplicates(read_corpus(spark, data_dir), shingle_words=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path, longest matching rule in ``URL_RULES`` and verdict.

    Pages that match no rule are allowed.
    """
    rules = parse_rules(spark.range(1).select(F.explode(F.lit(list(URL_RULES)))))
    verdicts = apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark and rank those in the 5% sample."""
    docs = read_corpus(spark, data_dir)
    target = read_corpus(spark, data_dir, "benchmark")
    scored = importance_resample(docs, target, keep=["doc_id"])
    return scored.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
