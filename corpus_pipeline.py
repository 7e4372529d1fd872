"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the session, the previous stage's full output and the data directory. All but the
last return the ``documents`` columns; other input columns are dropped. Texts are never truncated.
NULLs, duplicate rows and empty tables are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.decontamination import find_contamination
from barloom.llm.grades import GRADE_WEIGHTS, fit_grade_classifier
from barloom.llm.languages import fit_language_model, filter_by_language_score
from barloom.llm.lines import remove_similar_lines
from barloom.llm.mixing import mix_domains
from barloom.llm.near_duplicates import drop_near_duplicates
from barloom.llm.tables import read_corpus
from barloom.llm.words import WORD_PATTERN
from barloom.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled rows and drop texts that match no known language.

    NULL and empty texts are also dropped. If no row has a language label, the result is empty.
    """
    docs = docs.select(COLUMNS)
    return filter_by_language_score(docs, fit_language_model(docs)).select(COLUMNS)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Texts that had no words to begin with are kept.
    """
    deduped_df = remove_similar_lines(docs.select(COLUMNS))
    unchanged = F.size("removed_lines") == 0
    n_chars = F.when(unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.where(unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (five-word shingles, similarity >= 0.8).

    Texts with no words and rows with a NULL ID are not grouped and are always kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop only the rows whose text contains an exact or edited copy of a benchmark item."""
    flagged_df = find_contamination(
        docs.select(COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target shares of clean, noisy and toxic text at the input's token count.

    Returns one row per sampled copy, numbered by ``copy``, with its ``n_tokens`` and ``rate``.
    """
    mixture = mix_domains(
        docs.select(COLUMNS), fit_grade_classifier(spark, sf_dir), GRADE_WEIGHTS
    )
    return mixture.sample().select(*COLUMNS, "n_tokens", "rate", "copy")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet.

    Results are written under ``output``, by default a new directory in ``spark.checkpoint.dir``.
    """
    output = output or new_run_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
