"""Test the toxicity classifier chain and secret scanner on held-out data. All insults and credentials are synthetic."""

import string
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_df, generate_words
from tests.support import rows, get_sample_dir, sorted_rows
from tillroll.llm import queries, toxicity
from tillroll.llm.character_network import CharacterNetwork, build_tiles
from tillroll.llm.secret_scan import LEARNED_KIND, fit_secret_model, scan_secrets

FINDINGS_SCHEMA = (
    ("before", pa.string()),
    ("value", pa.string()),
    ("after", pa.string()),
    ("is_secret", pa.bool_()),
)


def token(rng, length=24):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def generate_findings(count, seed, noise=0.0):
    """Yield labelled findings in which only the preceding word distinguishes secrets from benign values."""
    rng = Random(seed)
    for i in range(count):
        before = " ".join(
            [*generate_words(rng.random(), 3), "Bearer " if i % 2 else "request "]
        )
        yield before, token(rng), " and so on", bool(i % 2) != (rng.random() < noise)


@pytest.fixture(scope="module")
def secret_model(spark):
    return fit_secret_model(
        make_df(
            spark,
            [*generate_findings(1500, 1), (None, None, None, None)],
            schema=FINDINGS_SCHEMA,
        ),
        steps=150,
    )


def test_chain_has_high_recall_and_low_false_positive_rate_on_held_out_data(spark):
    docs, labels = (
        queries.read_table(spark, get_sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = queries.toxicity_chain(docs, labels.filter("doc_id % 4 > 0"))
    scored = toxicity.score(docs.filter("doc_id % 4 = 0"), chain).join(labels, "doc_id")
    toxic, rejected = np.array(rows(scored, "toxic", "rejected"), bool).T
    assert rejected[toxic].mean() > 0.85 and rejected[~toxic].mean() < 0.01


def test_chain_relies_on_upstream_classifier_only_if_it_generalizes():
    rng = np.random.default_rng(1)
    empty = np.zeros(0, int)
    target = (rng.random(400) < 0.4).astype(float)
    fold = np.arange(400) % 4
    predictive_features = toxicity.Features(
        target[:, None] + rng.normal(0, 0.1, (400, 1)), empty, empty
    )
    # A unique word per document lets the first classifier memorize the training labels without generalizing.
    id_features = toxicity.Features(np.zeros((400, 1)), np.arange(400), np.arange(400))
    targets = np.column_stack([target, target])
    chains = [
        toxicity.fit_links(features, targets, fold, 400)
        for features in (predictive_features, id_features)
    ]
    assert chains[0][1].dense[-1] > 2 and abs(chains[1][1].dense[-1]) < 0.5


def test_chain_handles_dirty_labels_and_scores_every_row(spark):
    docs = [
        (
            doc_id,
            " ".join(generate_words(doc_id, 20) + ["snarfblat"] * (doc_id % 5 == 0)),
        )
        for doc_id in range(200)
    ]
    labels = [
        (doc_id, None if doc_id % 7 else 0, int(doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    labels = spark.createDataFrame(
        [*labels, (0, 1, 0), (None, 1, 1), (999, 1, 1)],
        "doc_id long, first int, text int",
    )
    chain = toxicity.fit_chain(
        make_df(spark, [*docs, *docs[:9], (1, None)]),
        labels,
        ["first", "text"],
        max_rows=150,
    )
    toxic_text = " ".join([*generate_words(999, 20), "SNARFBLAT!"])
    held_out = make_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS[:3]),
            (None, toxic_text),
            (50, toxic_text),
            (50, toxic_text),
        ],
    )
    expected = [
        (None, True),
        (0, False),
        (1, False),
        (2, False),
        (50, True),
        (50, True),
    ]
    assert (
        sorted_rows(toxicity.score(held_out, chain), "doc_id", "rejected") == expected
    )
    probs = rows(
        toxicity.score(make_df(spark, list(enumerate(EDGE_CASE_TEXTS))), chain),
        "p_first",
        "p_text",
    )
    assert len(probs) == len(EDGE_CASE_TEXTS) and np.max(probs) < 0.5


def test_training_sample_respects_max_rows_with_duplicate_ids(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        toxicity,
        "fit_links",
        lambda features, targets, *_: sample_sizes.append(len(targets)),
    )
    docs = make_df(
        spark, [(1, " ".join(generate_words(seed, 20))) for seed in range(300)]
    )
    toxicity.fit_chain(
        docs,
        spark.createDataFrame([(1, 1)], "doc_id long, toxic int"),
        ["toxic"],
        max_rows=40,
    )
    assert sample_sizes == [40]


def test_chain_rejects_nothing_without_training_data(spark):
    chain = toxicity.fit_chain(
        make_df(spark, []),
        spark.createDataFrame([], "doc_id long, toxic int"),
        ["toxic"],
    )
    assert rows(toxicity.score(make_df(spark, [(1, "snarfblat")]), chain)) == [
        (1, 0, False)
    ]


def test_network_gradients_match_finite_differences():
    network = CharacterNetwork()
    labels = np.array([False, True])
    network.parameters = [param.astype(float) for param in network.parameters]
    examples, _ = build_tiles(finding[:3] for finding in generate_findings(2, 1))
    rng = np.random.default_rng(1)

    def compute_loss():
        logits = network.logits(examples)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for param, gradient in zip(
        network.parameters, network.gradients(examples, labels), strict=True
    ):
        base_loss = compute_loss()
        perturbation = rng.normal(0, 1e-8, param.shape)
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_rule_matches_are_always_reported(spark, secret_model):
    rng = Random(2)
    fragments = [
        "token",
        "API_KEY",
        "paſswd",
        "secret'",
        " ",
        "=",
        ":",
        '"',
        "AKIA",
        "A1" * 4,
        "0af" * 4,
        "abcde",
        "é😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(400)),
    ]
    findings = collect_by_id(
        scan_secrets(make_df(spark, list(enumerate(texts))), secret_model), "spans"
    )
    rule_matches = {
        doc_id: [span[:3] for span in spans if span.kind != LEARNED_KIND]
        for doc_id, (spans,) in findings.items()
    }
    assert rule_matches == dict(enumerate(map(support.rule_spans, texts)))
    assert {kind for spans in rule_matches.values() for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_classifies_by_context_when_no_rule_matches(spark, secret_model):
    value = token(Random(3))
    filler = " ".join(generate_words(1, 20_000))
    secret_doc = (1, f"{filler} é Bearer {value} and so on")
    docs = make_df(
        spark, [secret_doc, secret_doc, (None, f"{filler} request {value} and so on")]
    )
    benign_spans, *secret_spans = (
        spans for _, spans in sorted_rows(scan_secrets(docs, secret_model))
    )
    assert benign_spans == [] and len(secret_spans) == 2
    assert all(
        secret_doc[1][span.start : span.end] == value and span.probability > 0.9
        for (span,) in secret_spans
    )


def test_threshold_meets_target_recall_and_probabilities_are_calibrated(spark):
    model = fit_secret_model(
        make_df(
            spark, list(generate_findings(8000, 4, noise=0.1)), schema=FINDINGS_SCHEMA
        ),
        0.95,
        steps=100,
    )
    held_out = list(generate_findings(4000, 5, noise=0.1))
    scores = model.network.score(row[:3] for row in held_out)
    is_secret = np.array([row[3] for row in held_out])
    probs = model.probabilities(scores)
    assert (
        model.recall >= 0.95 and (scores[is_secret] >= model.least_score).mean() > 0.93
    )
    assert probs[probs > 0.5].mean() == pytest.approx(
        is_secret[probs > 0.5].mean(), abs=0.04
    )


def test_reports_only_rule_matches_without_training_data(spark):
    docs = make_df(
        spark, [(1, "Token = " + "ab" * 12 + " Bearer " + token(Random(1))), (2, None)]
    )
    assert sorted_rows(
        queries.secret_report(docs, make_df(spark, [], schema=FINDINGS_SCHEMA))
    ) == [
        (1, 1, 0, 1, support.digest("assign:0:32,hex:8:32"), "assign:0:32,hex:8:32"),
        (2, 0, 0, 0, support.digest(""), ""),
    ]


def test_secret_scan_handles_empty_input(spark, secret_model):
    assert scan_secrets(make_df(spark, []), secret_model).collect() == []
