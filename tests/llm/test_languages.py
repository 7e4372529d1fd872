import random
import zlib

import numpy as np
import pytest

from barloom.llm import languages, queries
from barloom.llm.languages import (
    Segments,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import collect_by_id, random_text, table

LANGUAGE_SYLLABLES = {
    "ka": "ka lo mi ru te",
    "sh": "sch ung ei pf ach",
    "ru": "жи ло ва ть ко",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [
        (random_text(rng, 200, LANGUAGE_SYLLABLES[lang]), lang)
        for lang in LANGUAGE_SYLLABLES
        for _ in range(5)
    ]
    edge_cases = [(None, "xx"), ("123", "yy"), ("no label", None)]
    return fit_language_model(
        table(spark, rows + edge_cases, "text string, lang string")
    )


def test_identifies_languages_and_their_shares(spark, model):
    rng = random.Random(6)
    word_counts = [
        {"ka": 300},
        {"ka": 300, "sh": 100},
        {"sh": 200, "ru": 100, "ka": 40},
    ]
    word_counts.append({"ru": 90_000})
    parts = [
        {
            lang: random_text(rng, n, LANGUAGE_SYLLABLES[lang])
            for lang, n in counts.items()
        }
        for counts in word_counts
    ]
    rows = collect_by_id(
        identify_languages(table(spark, [" ".join(p.values()) for p in parts]), model)
    )
    assert model.languages == ("ka", "ru", "sh")
    for doc_id, text_by_lang in enumerate(parts):
        sizes = {lang: len(text.encode()) for lang, text in text_by_lang.items()}
        shares = {lang: size / sum(sizes.values()) for lang, size in sizes.items()}
        assert dict(rows[doc_id].languages) == pytest.approx(shares, abs=0.03)
        assert rows[doc_id].lang_pred == max(shares, key=shares.get)
        assert rows[doc_id].score == pytest.approx(max(shares.values()), abs=0.03)


def test_texts_without_letters_or_in_unknown_scripts_are_rejected(spark, model):
    docs = table(
        spark,
        [None, "", "12 + 3 — ☃", "这是一段没有学过的文字" * 20, "KALO MIRU!!", "é"],
    )
    rows = collect_by_id(identify_languages(docs, model))
    assert [
        (rows[n].lang_pred, rows[n].score, rows[n].languages) for n in range(3)
    ] == [("und", 0, [])] * 3
    assert {rows[3].lang_pred, rows[5].lang_pred} <= set(LANGUAGE_SYLLABLES) and rows[
        3
    ].score == 0
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        4
    ]


def test_predictions_are_independent_of_row_order(spark, model):
    rng = random.Random(7)
    texts = [
        random_text(rng, rng.randint(1, 30), " ".join(LANGUAGE_SYLLABLES.values()))
        for _ in range(40)
    ]
    forward, backward = (
        {
            row.text: row[2:]
            for row in identify_languages(table(spark, ordering), model).collect()
        }
        for ordering in (texts, texts[::-1])
    )
    assert forward == backward


def test_fitted_shares_match_maximum_likelihood_grid_search():
    log_probs = np.random.default_rng(24).normal(size=(40, 3)) * 2
    steps = np.linspace(0, 1, 201)
    grid = np.array([(a, b, 1 - a - b) for a in steps for b in steps if a + b <= 1])
    log_likelihoods = np.log(np.exp(log_probs) @ grid.T).sum(axis=0)
    shares, fitted_log_likelihoods, unconverged = Segments(
        log_probs, np.array([40])
    ).fit(np.ones((1, 3), bool))
    assert shares[0] == pytest.approx(grid[log_likelihoods.argmax()], abs=0.01)
    assert fitted_log_likelihoods[0] >= log_likelihoods.max() - 1e-4 and not len(
        unconverged
    )


def test_reports_non_convergence_at_em_iteration_limit(spark, model, monkeypatch):
    docs = table(
        spark, [random_text(random.Random(25), 99, LANGUAGE_SYLLABLES["ka"]), None]
    )
    assert [row.converged for row in identify_languages(docs, model).collect()] == [
        True,
        True,
    ]
    monkeypatch.setattr(languages, "EM_STEPS", 1)
    assert [row.converged for row in identify_languages(docs, model).collect()] == [
        False,
        True,
    ]


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], "text string, lang string"))
    assert identify_languages(table(spark, ["kalo"]), model).first().lang_pred == "und"
