from __future__ import annotations

import numpy as np
import pytest

from strongroom.llm.toxicity import FtrlConfig, fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, generate_text, table

LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(number: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair.

    Toxic texts contain an insulting unigram, bigram or skip-gram. The individual words of the
    bigram and skip-gram also occur in non-toxic texts.
    """
    filler = generate_text(-number, 1, "cc")
    toxic_phrases = ["dolt", "get lost", f"you {filler} worm"]
    benign_phrases = [
        f"get {filler} {filler} lost",
        f"worm {filler} you",
        "lost get",
        "",
        "",
    ]
    is_toxic = number % 4 == 0
    phrase = toxic_phrases[number % 3] if is_toxic else benign_phrases[number % 5]
    return f"{generate_text(number, number % 41)} {phrase} {filler}", int(is_toxic)


def test_single_ftrl_step_matches_manual_calculation():
    # The gradient is -0.5, so z is -0.5 and the weight is (0.5 - l1) / ((beta + 0.5) / alpha + l2).
    ftrl = FtrlConfig(alpha=3, beta=1, l1=0.1, l2=0.3, epochs=1)
    assert ftrl.fit([np.array([1])], [1], np.ones(2)) == pytest.approx([0, 0.5])
    # With a feature value of 4, the gradient is -2.
    assert ftrl.fit([np.array([1])], [1], np.array([1, 4])) == pytest.approx(
        [0, 1.9 / 1.3]
    )


def test_held_out_accuracy_with_sparse_model(strained):
    texts, labels = zip(*map(example, range(1000)))
    documents = table(
        strained,
        make_document_rows([*texts, f"{generate_text(1, 50_000, 'bb')} DOLT!"])
        + EDGE_CASE_ROWS,
    )
    label_rows = [*enumerate(labels[:800]), (0, 1), (None, 1), (801, None), (802, 7)]
    label_rows += [(9001, 0), (9004, 0)]
    model = fit_toxicity_model(
        documents,
        table(strained, label_rows, LABEL_SCHEMA),
        sample_rows=700,
        shard_bytes=100_000,
    )
    scored_rows = score_toxicity(documents, model).collect()
    predictions = {row.doc_id: row.predicted for row in scored_rows}
    assert sum(predictions[n] == labels[n] for n in range(800, 1000)) >= 198
    assert [predictions[n] for n in (1000, 9001, 9002, None)] == [1, 0, 0, 0]
    assert len(scored_rows) == documents.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len(model.features) < 100


def test_detects_unseen_inflections_despite_benign_padding(spark):
    # The insult and its suffixes are synthetic, and each inflected form is unique.
    texts = [
        f"{generate_text(n, 30)} {f'numbskul{n:x}' if n % 4 == 0 else 'number'}"
        for n in range(400)
    ]
    labels = table(spark, [(n, int(n % 4 == 0)) for n in range(400)], LABEL_SCHEMA)
    model = fit_toxicity_model(table(spark, make_document_rows(texts)), labels)
    padding = " ".join(texts[1:40:4])
    unseen_texts = [
        f"{generate_text(500, 30)} Numbskulls",
        f"{padding} numbskulled",
        padding,
        "numbers",
    ]
    scored_rows = (
        score_toxicity(table(spark, make_document_rows(unseen_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1, 1, 0, 0]


def test_model_is_independent_of_shard_size(spark):
    # The insults are synthetic, and each is too rare to recur within most of the small shards.
    insults = [f"{letter * 3}olt" for letter in "bcdfgjkmpq"]
    texts = [
        f"{generate_text(n, 30)} {insults[n // 4 % 10] if n % 4 == 0 else ''}"
        for n in range(240)
    ]
    documents = table(spark, make_document_rows(texts))
    labels = table(spark, [(n, int(n % 4 == 0)) for n in range(240)], LABEL_SCHEMA)
    unsharded, sharded = (
        fit_toxicity_model(documents, labels, shard_bytes=n) for n in (10**6, 6000)
    )
    assert dict(zip(sharded.features, sharded.weights)) == dict(
        zip(unsharded.features, unsharded.weights)
    )
    unseen_df = table(
        spark,
        make_document_rows(f"{generate_text(500, 30)} {insult}" for insult in insults),
    )
    assert all(row.predicted for row in score_toxicity(unseen_df, sharded).collect())


def test_empty_labels_and_empty_documents(spark):
    documents = table(spark, EDGE_CASE_ROWS)
    model = fit_toxicity_model(documents, table(spark, [], LABEL_SCHEMA))
    assert {row[1:] for row in score_toxicity(documents, model).collect()} == {(0, 0)}
    assert score_toxicity(documents.limit(0), model).collect() == []
