"""Fit a classifier for clean, noisy and toxic text from a data directory's ``labels`` table."""

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barloom.llm.domains import DomainClassifier, fit_domain_classifier
from barloom.llm.tables import read_corpus
from barloom.session import broadcast_if_small

# Include just enough noisy and toxic text for a model to learn to recognise it.
GRADE_WEIGHTS = {"clean": 0.93, "noisy": 0.04, "toxic": 0.03}


def fit_grade_classifier(
    spark: SparkSession, data_dir: str, max_labelled: int = 20_000
) -> DomainClassifier:
    """Fit a grade classifier on a hash-based sample of up to about ``max_labelled`` documents.

    Toxicity takes precedence over quality. Labels too incomplete to determine a grade are ignored.
    """
    grade = F.expr(
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN toxic = 0 AND quality = 1 THEN 'clean'"
        " WHEN toxic = 0 AND quality = 0 THEN 'noisy' END"
    )
    labels = (
        read_corpus(spark, data_dir, "labels")
        .select("doc_id", grade.alias("domain"))
        .dropna()
    )
    n_buckets = max(math.ceil(labels.count() / max_labelled), 1)
    sampled_labels = broadcast_if_small(
        labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)) == 0)
    )
    return fit_domain_classifier(
        read_corpus(spark, data_dir).join(sampled_labels, "doc_id")
    )
