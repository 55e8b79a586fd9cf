from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from strongroom.llm.perplexity import POOLS, _tokenize, fit_class_model, score_texts
from strongroom.llm.word_classes import (
    cluster_words,
    log_likelihood,
    move_gains,
    placement_gains,
)
from strongroom.llm.words import tokenize_whitespace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    generate_text,
    table,
    tokenize_words,
)

GRAMMAR = [
    "the a this".split(),
    "cat dog bird fish".split(),
    "runs sleeps eats".split(),
]


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in GRAMMAR
    )


TRAINING_ROWS = (
    make_document_rows(
        [*(generate_sentences(n, 30) for n in range(30)), generate_text(1, 400)]
    )
    + EDGE_CASE_ROWS
)


@pytest.fixture(scope="module")
def model(strained):
    return fit_class_model(
        table(strained, TRAINING_ROWS), classes=6, clustered_words=20, passes=4
    )


def count_class_bigrams(
    bigrams: np.ndarray, class_ids: np.ndarray, num_classes: int
) -> np.ndarray:
    one_hot = np.eye(num_classes)[class_ids]
    return one_hot.T @ bigrams @ one_hot


def test_move_gains_equal_log_likelihood_change():
    bigrams = np.random.default_rng(0).integers(9, size=(9, 9))
    class_ids = np.arange(9) % 3
    base_counts = count_class_bigrams(bigrams[1:, 1:], class_ids[1:], 3)
    next_counts, prev_counts = (
        np.bincount(class_ids[1:], weights)
        for weights in (bigrams[0, 1:], bigrams[1:, 0])
    )
    counts_after_move = (
        count_class_bigrams(bigrams, np.append(target, class_ids[1:]), 3)
        for target in range(3)
    )
    assert move_gains(
        base_counts, next_counts, prev_counts, bigrams[0, 0]
    ) == pytest.approx(
        [
            log_likelihood(counts) - log_likelihood(base_counts)
            for counts in counts_after_move
        ]
    )


def test_sharded_clustering_recovers_latent_classes(spark):
    rng = np.random.default_rng(1)
    true_classes = rng.integers(3, size=700)
    bigrams = ((true_classes[:, None] + 1) % 3 == true_classes) * (
        rng.random((700, 700)) < 0.1
    )
    bigrams[5, 5] = True
    rows = [(int(first), int(second), 1) for first, second in np.argwhere(bigrams)]
    counts = spark.createDataFrame(rows, "first long, second long, n long")
    class_ids, transitions = cluster_words(counts, 700, 3, passes=8)
    assert len(set(zip(true_classes, class_ids))) == len(set(class_ids)) == 3
    assert (transitions == count_class_bigrams(bigrams, class_ids, 3)).all()


def test_counts_and_base_score_match_unigram_reference(strained, model):
    counts = Counter(
        token for _, text, _ in TRAINING_ROWS for token in [*tokenize_words(text), None]
    )
    total = counts.total()
    rows = (
        make_document_rows(
            [generate_sentences(99, 5), generate_text(2, 50_000), "The CAT unseen"]
        )
        + EDGE_CASE_ROWS
    )
    rows.sort(key=lambda row: -1 if row[0] is None else row[0])
    join_rows, broadcast_rows = (
        score_texts(table(strained, rows), model, broadcast_words)
        .orderBy("doc_id")
        .collect()
        for broadcast_words in (5, 10_000)
    )
    for row, broadcast_row, (doc_id, text, _) in zip(
        join_rows, broadcast_rows, rows, strict=True
    ):
        tokens = [*tokenize_words(text), None]
        expected_base_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        assert row[:4] == (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        assert row.base_score == pytest.approx(expected_base_score)
        assert row.score == pytest.approx(broadcast_row.score)


def test_next_word_probabilities_sum_to_one_for_each_class(model):
    vocab_weights = [(class_id, n + 1) for _, class_id, n in model.vocabulary.collect()]
    class_ids, weights = np.array(
        vocab_weights + [(model.pool_classes[pool], 1) for pool in range(POOLS)]
    ).T
    assert 10 ** model.log_steps[:, class_ids] @ weights == pytest.approx(1)


def test_placement_gains_match_per_word_log_likelihood_change():
    rng = np.random.default_rng(2)
    class_ids = np.arange(9) % 3
    bigrams = rng.integers(9, size=(9, 9)) * (rng.random((9, 9)) < 0.5)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(3)[class_ids]
    contexts = np.column_stack(
        [off_diagonal @ one_hot, off_diagonal.T @ one_hot, bigrams.diagonal()]
    )
    gains = placement_gains(
        count_class_bigrams(bigrams, class_ids, 3), class_ids, contexts
    )
    for word in range(9):
        assignments = (
            np.where(np.arange(9) == word, target, class_ids) for target in range(3)
        )
        log_likelihoods = np.array(
            [
                log_likelihood(count_class_bigrams(bigrams, ids, 3))
                for ids in assignments
            ]
        )
        assert gains[word] - gains[word, 0] == pytest.approx(
            log_likelihoods - log_likelihoods[0]
        )


def test_non_seed_words_are_classified_by_context_not_suffix(spark):
    # Synthetic nouns and verbs that all share the same suffix.
    nouns, verbs = (
        [f"{prefix}{n}en" for n in range(40)] for prefix in ("noun", "verb")
    )
    grammar = [["the"], ["cat"] * 160 + nouns, ["often"], ["runs"] * 160 + verbs]
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(word_class) for word_class in grammar * 100)
        for _ in range(30)
    ]
    fitted_model = fit_class_model(
        table(spark, make_document_rows(texts)), classes=8, clustered_words=5, passes=4
    )
    rows = make_document_rows(
        ["the noun1en often verb1en", "the verb1en often noun1en"]
    )
    fluent_row, swapped_row = (
        score_texts(table(spark, rows), fitted_model).orderBy("doc_id").collect()
    )
    assert fluent_row.score > swapped_row.score + 3

    class_by_hash = dict(fitted_model.vocabulary.select("word", "class").collect())
    noun_classes, verb_classes = (
        {
            class_by_hash[word_hash]
            for word_hash in tokenize_whitespace(pa.array(words))
            .hashes()
            .view(np.int64)
        }
        for words in (nouns, verbs)
    )
    assert noun_classes.isdisjoint(verb_classes)


def test_vocabulary_join_matches_broadcast_model_and_reference_scores(strained, model):
    join_model = fit_class_model(
        table(strained, TRAINING_ROWS), 6, 20, 4, broadcast_words=5
    )
    assert join_model.log_steps == pytest.approx(model.log_steps)

    vocabulary = {
        word: (class_id, n) for word, class_id, n in model.vocabulary.collect()
    }
    texts = [
        generate_text(1, 60),
        f"unseen {generate_text(3, 40)} the cat novel novel",
        "",
    ]
    scored_rows = (
        score_texts(table(strained, make_document_rows(texts)), join_model, 5)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(scored_rows, texts, strict=True):
        tokens, pools, _ = _tokenize(pa.array([text]))
        token_entries = [
            vocabulary.get(word, (model.pool_classes[pool], 0))
            for word, pool in zip(tokens, pools)
        ]
        class_ids, counts = np.array(token_entries).T
        log_probs = model.log_steps[np.roll(class_ids, 1), class_ids] + np.log10(
            counts + 1
        )
        assert row.score == pytest.approx(log_probs.sum())


def test_word_order_affects_score_of_unseen_text(strained, model):
    text = generate_sentences(100, 50)
    rows = make_document_rows([text, " ".join(reversed(text.split()))])
    fluent_row, reversed_row = (
        score_texts(table(strained, rows), model).orderBy("doc_id").collect()
    )
    assert fluent_row.score > fluent_row.base_score > reversed_row.score
    assert fluent_row.perplexity < 5


def test_empty_tables(spark):
    empty_model = fit_class_model(table(spark, []), passes=1)
    assert score_texts(table(spark, []), empty_model).collect() == []
    (row,) = score_texts(
        table(spark, make_document_rows(["a b"])), empty_model
    ).collect()
    assert row[1:5] == (3, 0, 0, 0)
    assert row.perplexity == pytest.approx(POOLS)
