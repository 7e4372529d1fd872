import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barloom.llm.tables import SCHEMAS
from tests.llm.corpus import collect_by_id, replace_random_words, random_text, table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus: IDs 0-99 are clean, 100-139 are abusive, and 200+ cover each stage."""
    rng = random.Random(18)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 30)
    texts = {
        doc_id: f"{random_text(rng, 80)}\n{random_text(rng, 80)}"
        for doc_id in range(100)
    }
    texts |= {doc_id: f"{random_text(rng, 160)} dolt oaf" for doc_id in range(100, 140)}
    texts |= {
        200: "12345 ?!",
        201: None,
        202: texts[0],
        203: f"{random_text(rng, 50)}\n{replace_random_words(rng, texts[1].splitlines()[0], 2)}",
        204: texts[2].replace("\n", " ").replace(" ", "\n", 50).replace("\n", " ", 49),
        205: f"{random_text(rng, 50)} {replace_random_words(rng, benchmark_text, 3)}",
    }
    rows_by_table = {
        "documents": [
            (n, text, "ka" if n % 9 else None, None, 1) for n, text in texts.items()
        ]
        * 2,
        "labels": [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(140)]
        + [(200, None, None)],
        "benchmark": [benchmark_text, None],
    }
    for name, rows in rows_by_table.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder, tmp_path):
    mixed = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == corpus_pipeline.COLUMNS for df in stage_dfs)
    remaining_case_ids = [
        {row.doc_id for row in df.collect()} ^ set(range(140)) for df in stage_dfs
    ]
    assert remaining_case_ids == [
        {202, 203, 204, 205},
        {203, 204, 205},
        {203, 205},
        {203},
    ]
    deduped_doc = collect_by_id(stage_dfs[-1])[203]
    assert "\n" not in deduped_doc.text and deduped_doc.n_chars == len(deduped_doc.text)
    assert {row.doc_id for row in mixed} >= set(range(100))
    assert sum("dolt" in row.text for row in mixed) < 0.1 * len(mixed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_accepts_empty_table_with_extra_columns(spark, folder, name, stage):
    docs = table(spark, [], SCHEMAS["documents"]).withColumn("kept", F.lit(name))
    assert stage(spark, docs, folder).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_very_long_text_with_conflicting_columns(
    spark, folder, name, stage
):
    text = random_text(random.Random(27), 150_000)
    conflicting_columns = (
        "kept score matches removed_lines contaminated rate copy posterior".split()
    )
    docs = table(
        spark, [(1, text, "ka", None, None), (None,) * 5], SCHEMAS["documents"]
    )
    result = stage(
        spark, docs.withColumns(dict.fromkeys(conflicting_columns, F.lit(name))), folder
    )
    assert result.columns[:5] == corpus_pipeline.COLUMNS
    assert {row.text for row in result.where("doc_id = 1").collect()} == {text}
