import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.domains import DomainClassifier, fit_domain_classifier, tokenize
from barloom.llm.mixing import mix_domains
from tests.llm.corpus import replace_random_words, random_text, table

DOMAIN_MARKERS = {
    "code": "def return {} ==",
    "law": "court whereas hereby §",
    "news": "said today mayor",
}
LOG_ODDS = {"cee ": -2.5, "dee ": 0.5, "ay ": 1.5, "bee ": -1.5, "be ": -1.0}
SHARES = {stem: 1 / (1 + math.exp(-log_odds)) for stem, log_odds in LOG_ODDS.items()}
SOFT_CLASSIFIER = DomainClassifier(
    ("a", "b"), (0.5, 0.5), {stem: (a, 1 - a) for stem, a in SHARES.items()}
)
LABELLED_SCHEMA = "text string, domain string"


def marked(rng, domain):
    return f"{random_text(rng, rng.randint(20, 60))} {' '.join(rng.sample(DOMAIN_MARKERS[domain].split(), 2))}"


@pytest.fixture(scope="module")
def soft_docs(spark):
    rng = random.Random(8)
    prefixes = rng.choices(
        ["ay", "bee", "be", "cee be", "dee be", ""], [6, 1, 1, 1, 1, 1], k=3000
    )
    return table(
        spark,
        [f"{prefix} {'w ' * rng.randint(1, 30)}" for prefix in prefixes] + [None, ""],
    )


def test_predicts_held_out_domains_and_meets_token_targets(spark):
    rng = random.Random(9)
    labelled = [
        (marked(rng, domain), domain) for domain in DOMAIN_MARKERS for _ in range(80)
    ]
    train_df = table(spark, [*labelled, (None, "law"), ("x", None)], LABELLED_SCHEMA)
    classifier = fit_domain_classifier(train_df)
    labels = rng.choices(list(DOMAIN_MARKERS), [1, 2, 7], k=600)
    weights = {"code": 5, "law": 3, "news": 2, "absent": 4}
    docs = table(spark, [marked(rng, domain) for domain in labels])
    mixture = mix_domains(docs, classifier, weights, 50_000)
    rows = mixture.docs.collect()
    correct = [
        classifier.domains[np.argmax(row.posterior)] == labels[row.doc_id]
        for row in rows
    ]
    assert np.mean(correct) > 0.98 and mixture.converged
    totals = sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)
    assert totals == pytest.approx([25_000, 15_000, 10_000], abs=5)


def test_heavily_duplicated_text_contributes_no_features(spark):
    rng = random.Random(19)
    base_text = random_text(rng, 150, "zu wo qi fa")
    labelled = [
        (marked(rng, domain), domain) for domain in DOMAIN_MARKERS for _ in range(80)
    ]
    labelled += [(replace_random_words(rng, base_text, 3), "news") for _ in range(120)]
    classifier = fit_domain_classifier(table(spark, labelled, LABELLED_SCHEMA))
    assert set(classifier.rules) == {
        f"{word} " for word in " ".join(DOMAIN_MARKERS.values()).split()
    }


def posteriors(spark, classifier, texts):
    tokenized_df = (
        table(spark, texts)
        .withColumn("terms", tokenize(F.col("text")))
        .orderBy("doc_id")
    )
    return [
        tuple(row[0])
        for row in tokenized_df.select(classifier.posteriors(F.col("terms"))).collect()
    ]


def test_first_matching_rule_determines_posterior(spark):
    stems = ["kalom", "kal", "kal ", ".*( ", "\\e ", "né ", "$$$", "𐐨 "]
    rules = {stem: (rank / 10, 1 - rank / 10) for rank, stem in enumerate(stems, 1)}
    rng = random.Random(20)
    terms = "kalomi kalom kalo kal akalo .*( .* né née $$$ $$$$ 𐐨".split()
    texts = [rng.sample(terms, rng.randint(0, 3)) for _ in range(200)]

    def reference_posterior(tokens):
        features = {f"{term} " for term in tokens} | {
            t[:n] for t in tokens for n in range(len(t))
        }
        return next((rules[stem] for stem in stems if stem in features), (0.0, 1.0))

    classifier = DomainClassifier(("a", "b"), (0.0, 1.0), rules)
    actual = posteriors(
        spark, classifier, ["\n".join(text).upper() for text in texts] + [None]
    )
    assert actual == [*map(reference_posterior, texts), classifier.default]


def test_detects_repeated_words_and_unseen_toxic_terms_in_held_out_texts(spark):
    """Words starting with "grawlix" serve as synthetic toxic terms."""
    rng = random.Random(21)

    def make_noisy_text():
        symbol_text = " ".join(
            f"{random_text(rng, 3)} {symbol * 3}" for symbol in "#$%&*@^+"
        )
        return rng.choice(
            [symbol_text, " ".join(f"{random_text(rng, 1)} " * 9 for _ in range(5))]
        )

    generators = [
        ("clean", lambda: random_text(rng, rng.randint(2, 8))),
        ("clean", lambda: f"{random_text(rng, 80)}, grawl grawlix."),
        ("noisy", make_noisy_text),
        (
            "toxic",
            lambda: f"{rng.choice([make_noisy_text(), random_text(rng, 40)])} grawlix{random_text(rng, 1)}",
        ),
    ]
    labelled = [
        (generate(), domain)
        for domain, generate in rng.choices(generators, [8, 8, 3, 1], k=1500)
    ]
    classifier = fit_domain_classifier(table(spark, labelled[:1200], LABELLED_SCHEMA))
    texts, labels = zip(*labelled[1200:])
    predictions = posteriors(spark, classifier, texts)
    assert (
        tuple(classifier.domains[np.argmax(posterior)] for posterior in predictions)
        == labels
    )
    assert np.sum(predictions, axis=1) == pytest.approx(1)


def test_rates_match_per_document_projected_gradient_descent(soft_docs):
    mixture = mix_domains(soft_docs, SOFT_CLASSIFIER, {"a": 0.2, "b": 0.8})
    rows = mixture.docs.orderBy("doc_id").collect()
    assert rows[-1].posterior == [0.5, 0.5]
    assert max(row.posterior[0] for row in rows) == round(1 / (1 + math.exp(-1.5)), 4)
    shares = np.array([r.posterior for r in rows])
    tokens = np.array([r.n_tokens for r in rows])
    rates = np.ones(len(rows))
    targets = tokens.sum() * np.array([0.2, 0.8])
    prev_rates = rates
    momentum_steps = 0
    prev_loss = 0
    domain_tokens = tokens @ shares
    while (
        np.abs(errors := targets - (rates * tokens) @ shares).max()
        > 1e-4 * tokens.sum()
    ):
        loss = (errors**2 / domain_tokens).sum()
        momentum_steps = (momentum_steps + 1) * (loss < prev_loss)
        prev_loss = loss
        lookahead = rates + momentum_steps / (momentum_steps + 3) * (rates - prev_rates)
        gradient = shares @ (((lookahead * tokens) @ shares - targets) / domain_tokens)
        prev_rates = rates
        rates = np.maximum(lookahead - gradient, 0)
    assert mixture.converged and rates.min() == 0
    assert [row.rate for row in rows] == pytest.approx(rates)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
    )
    sampled_tokens = sum(
        row.n_tokens * np.array(row.posterior) for row in mixture.sample().collect()
    )
    assert sampled_tokens == pytest.approx(targets, rel=0.03)


def test_infeasible_targets_are_reported(spark, caplog):
    mixture = mix_domains(table(spark, ["w w", "w"]), SOFT_CLASSIFIER, {"a": 1})
    assert not mixture.converged and "domains expect" in caplog.text
    assert mixture.residual == pytest.approx(0.5)


def test_very_long_text_is_not_truncated(spark):
    row = mix_domains(
        table(spark, ["w " * 300_000 + "ay"]), SOFT_CLASSIFIER, {}
    ).docs.first()
    assert (row.n_tokens, row.posterior[0]) == (300_001, round(SHARES["ay "], 4))


def test_rates_default_to_one_without_labels(spark):
    classifier = fit_domain_classifier(table(spark, [], LABELLED_SCHEMA))
    rows = mix_domains(table(spark, ["w", None]), classifier, {"a": 1}).docs.collect()
    assert [(row.rate, row.copies) for row in rows] == [(1, 1)] * 2
