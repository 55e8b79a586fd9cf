"""Perplexity scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | class of word)

Text is split on ASCII whitespace with A to Z lowercased, and one end token is appended, which is
also the context of a text's first word. Tokens are identified by their 64-bit hashes.

Classes are learned in two steps. The *seed* step clusters *units*: each of the most frequent words,
and *pools* that bucket all other words by their last two bytes. One exchange step then moves every
pooled word to the class with the highest gain over all of that word's bigrams. The pools' classes
are therefore used only for out-of-vocabulary words.

Emissions use exact word counts with add-one smoothing, plus one unknown word per pool.
Transitions are counted under the final classes, and interpolated with the class frequencies using
Witten-Bell smoothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, floor, lit, log2

from strongroom.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_bounds,
    slice_batches,
)
from strongroom.llm.frames import select_texts
from strongroom.llm.word_classes import cluster_words, placement_gains
from strongroom.llm.words import tokenize_whitespace
from strongroom.operators.skew import join_dimension
from strongroom.storage.scratch import materialize, staged, tidy

POOLS = 509
MAX_BROADCAST_WORDS = 2**19

_END_TOKEN = 0
_PREAGGREGATE_ROWS = 2**22
_PREAGGREGATE_CONTEXTS = 2**20
_TOKENS_PER_SHARD = 2**18
_WORDS_PER_CHUNK = 2**11
_CONTEXT_DTYPES = {
    "words": "i8",
    "pools": "i2",
    "sizes": "u2",
    "cells": "u2",
    "counts": "u4",
}
_RARE_TOKEN_SCHEMA = "word bigint, own int, previous bigint, before int, after int"


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` holds ``(word, class, n)`` for every training token and stays distributed.
    An unseen word gets its pool's class. ``log_steps[a, b] + log10(n + 1)`` is the log10
    probability of a word with count n and class b following class a.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    pool_classes: np.ndarray
    log_steps: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, their pool ids and each text's token bounds."""
    words = tokenize_whitespace(texts)
    suffix_hashes = (
        words.data[words.ends - 2].astype(np.int32) * 263 + words.data[words.ends - 1]
    )
    return (
        np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN),
        np.insert(1 + suffix_hashes % (POOLS - 1), words.bounds[1:], 0),
        words.bounds + np.arange(len(words.bounds)),
    )


def _unit_bigrams(
    tokens: np.ndarray, pools: np.ndarray, seed_index: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's previous and current unit. A text's first token follows an end token."""
    indices = seed_index.get_indexer(tokens)
    units = np.where(indices < 0, len(seed_index) + pools, indices)
    return np.roll(units, 1), units


def _buffer_columns(
    batches: Iterable[tuple[np.ndarray, ...]], flush_rows: int = _PREAGGREGATE_ROWS
) -> Iterator[list[np.ndarray]]:
    """Concatenate column batches to about ``flush_rows`` rows to pre-aggregate before a shuffle."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch[0])
        if n_rows >= flush_rows:
            columns = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            n_rows = 0
            yield columns
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_tokens(tokens: np.ndarray, counts: np.ndarray | None = None) -> tuple:
        codes, unique_tokens = pd.factorize(tokens, size_hint=len(tokens) // 4)
        return unique_tokens, np.bincount(codes, counts).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _buffer_columns(
            count_tokens(_tokenize(batch["text"])[0])
            for batch in slice_batches(batches)
        ):
            yield pa.record_batch(list(count_tokens(*columns)), ["word", "n"])

    partial_counts = texts.mapInArrow(count_partition, "word bigint, n bigint")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _count_bigrams(texts: DataFrame, seed_words: np.ndarray) -> DataFrame:
    n_units = len(seed_words) + POOLS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_index = pd.Index(seed_words)
        pair_dtype = np.min_scalar_type(n_units**2)
        pairs = (
            _unit_bigrams(*_tokenize(batch["text"])[:2], seed_index)
            for batch in slice_batches(batches)
        )
        for (pair_ids,) in _buffer_columns(
            [(first * n_units + second).astype(pair_dtype)] for first, second in pairs
        ):
            unique_pairs, counts = np.unique(pair_ids, return_counts=True)
            yield pa.record_batch({"pair": unique_pairs.astype(np.int64), "n": counts})

    partial_counts = texts.mapInArrow(count_partition, "pair bigint, n bigint").groupBy(
        "pair"
    )
    return partial_counts.agg(F.sum("n").alias("n")).selectExpr(
        f"pair DIV {n_units} AS first", f"pair % {n_units} AS second", "n"
    )


def _count_contexts(
    texts: DataFrame,
    seed_words: np.ndarray,
    unit_classes: np.ndarray,
    classes: int,
    n_shards: int,
) -> DataFrame:
    """Return partial counts of the classes adjacent to each pooled word, packed by ``shard``.

    ``sizes`` gives the number of ``cells`` and ``counts`` for each of the ``words``. A cell is a
    column index into the context matrix passed to :func:`placement_gains`.
    """
    width = 2 * classes + 1

    def extract_contexts(
        batch: pa.RecordBatch, seed_index: pd.Index
    ) -> tuple[np.ndarray, ...]:
        tokens, pools, _ = _tokenize(batch["text"])
        prev_units, units = _unit_bigrams(tokens, pools, seed_index)
        next_cells = np.where(
            tokens == np.roll(tokens, -1), 2 * classes, unit_classes[np.roll(units, -1)]
        )
        prev_cells = np.where(
            tokens == np.roll(tokens, 1), -1, classes + unit_classes[prev_units]
        )
        pooled = np.flatnonzero(units >= len(seed_words))
        return tokens[pooled], *(
            column[pooled].astype(np.int32)
            for column in (pools, next_cells, prev_cells)
        )

    def pack_counts(
        tokens: np.ndarray, pools: np.ndarray, *context_cells: np.ndarray
    ) -> pa.RecordBatch:
        codes, words = pd.factorize(tokens)
        order = np.argsort(words % n_shards)
        codes, words = np.argsort(order)[codes], words[order]
        word_pools = np.empty(len(words), np.int32)
        word_pools[codes] = pools
        keys = np.concatenate(
            [(codes * width + cells)[cells >= 0] for cells in context_cells]
        )
        keys, counts = np.unique(keys, return_counts=True)
        sizes = np.bincount(keys // width)
        shard_ids, shard_sizes = np.unique(words % n_shards, return_counts=True)
        word_bounds = sizes_to_bounds(shard_sizes)
        bounds = [word_bounds] * 3 + [sizes_to_bounds(sizes)[word_bounds]] * 2
        columns = zip(
            _CONTEXT_DTYPES.items(),
            (words, word_pools, sizes, keys % width, counts),
            bounds,
        )
        packed = {
            name: to_binary_array(values.astype(dtype), offsets)
            for (name, dtype), values, offsets in columns
        }
        return pa.record_batch({"shard": shard_ids, **packed})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_index = pd.Index(seed_words)
        buffers = _buffer_columns(
            (extract_contexts(batch, seed_index) for batch in slice_batches(batches)),
            _PREAGGREGATE_CONTEXTS,
        )
        yield from (pack_counts(*columns) for columns in buffers if len(columns[0]))

    binary_fields = ", ".join(f"{name} binary" for name in _CONTEXT_DTYPES)
    return texts.mapInArrow(count_partition, f"shard bigint, {binary_fields}")


def _assign_word_classes(
    context_counts: DataFrame, pool_classes: np.ndarray, seed_transitions: np.ndarray
) -> DataFrame:
    """Return ``(word, class, n)`` with each word in its best class under the seed transitions."""
    classes = len(seed_transitions)
    width = 2 * len(seed_transitions) + 1

    def assign_classes(shard: pa.Table) -> pa.Table:
        words, pools, sizes, cells, counts = (
            np.frombuffer(b"".join(shard[name].to_pylist()), dtype)
            for name, dtype in _CONTEXT_DTYPES.items()
        )
        words, first_indices, codes = np.unique(
            words, return_index=True, return_inverse=True
        )
        keys = np.repeat(codes, sizes) * width + cells
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        word_classes = pool_classes[pools[first_indices]]
        word_counts = np.empty(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            end = min(start + _WORDS_PER_CHUNK, len(words))
            chunk = slice(*np.searchsorted(keys, [start * width, end * width]))
            contexts = np.bincount(
                keys[chunk] - start * width, counts[chunk], (end - start) * width
            )
            contexts = contexts.reshape(-1, width)
            word_counts[start:end] = contexts[:, classes:].sum(axis=1)
            gains = placement_gains(seed_transitions, word_classes[start:end], contexts)
            word_classes[start:end] = gains.argmax(axis=1)
        return pa.table({"word": words, "class": word_classes, "n": word_counts})

    return context_counts.groupBy("shard").applyInArrow(
        assign_classes, "word bigint, class int, n bigint"
    )


def _broadcast_count_threshold(vocabulary: DataFrame, max_words: int) -> int:
    """Return a count threshold that at most ``max_words`` words reach, using a log histogram."""
    histogram = (
        vocabulary.groupBy(floor(8 * log2("n"))).agg(F.max("n"), count("*")).collect()
    )
    for _, max_count, n_words in sorted(histogram, reverse=True):
        max_words -= n_words
        if max_words < 0:
            return max_count + 1
    return 1


def _split_vocabulary(
    vocabulary: DataFrame, max_words: int
) -> tuple[pa.Table, DataFrame]:
    """Split into frequent words to broadcast (including the end token) and rare words."""
    is_frequent = expr(
        f"n >= {_broadcast_count_threshold(vocabulary, max_words)} OR word = {_END_TOKEN}"
    )
    return vocabulary.where(is_frequent).toArrow(), vocabulary.where(~is_frequent)


def _classify_tokens(
    batches: Iterator[pa.RecordBatch],
    frequent_words: pa.Table,
    pool_classes: np.ndarray,
) -> Iterator[
    tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]
]:
    """Yield each batch slice with its bounds, frequent-word indices, transitions and rare tokens.

    A transition is a token's previous and current class, with -1 for a rare word. Such transitions
    are deferred to the rare token's row. It holds the next class (``after``) if the next word is
    frequent, the ``previous`` word if that is rare, and pool classes as fallbacks for rare words.
    """
    word_index = pd.Index(frequent_words["word"].to_numpy())
    word_classes = np.append(frequent_words["class"].to_numpy(), np.int32(-1))
    for batch in slice_batches(batches):
        tokens, pools, bounds = _tokenize(batch["text"])
        indices = word_index.get_indexer(tokens)
        token_classes = word_classes[indices]
        rare_positions = np.flatnonzero(indices < 0)
        prev_classes = token_classes[rare_positions - 1]
        next_classes = token_classes.take(rare_positions + 1, mode="wrap")
        rare_tokens = {
            "word": tokens[rare_positions],
            "own": pool_classes[pools[rare_positions]],
            "previous": pa.array(tokens[rare_positions - 1], mask=prev_classes >= 0),
            "before": np.where(
                prev_classes < 0, pool_classes[pools[rare_positions - 1]], prev_classes
            ),
            "after": pa.array(next_classes, mask=next_classes < 0),
        }
        yield batch, bounds, indices, np.stack(
            [np.roll(token_classes, 1), token_classes]
        ), pa.record_batch(rare_tokens)


def _look_up_rare(tokens: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Replace pool classes with learned classes for known words, and add their count ``n``."""
    prev_classes = rare_words.selectExpr("word AS previous", "class")
    rare_bigrams = join_dimension(
        tokens.where("previous IS NOT NULL"), prev_classes, "previous"
    )
    rare_bigrams = rare_bigrams.withColumn("before", coalesce("class", "before")).drop(
        "class"
    )
    with_prev_class = (
        tokens.where("previous IS NULL").unionByName(rare_bigrams).drop("previous")
    )
    joined = join_dimension(with_prev_class, rare_words, "word", counted_in=tokens)
    return joined.withColumn("own", coalesce("class", "own"))


def _count_transitions(
    texts: DataFrame,
    frequent_words: pa.Table,
    rare_words: DataFrame,
    pool_classes: np.ndarray,
    classes: int,
) -> np.ndarray:
    """Count the class bigrams in the texts, using each word's class from the vocabulary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts, rare_tokens = np.zeros(classes**2, np.int64), None
        for *_, class_pairs, rare_tokens in _classify_tokens(
            batches, frequent_words, pool_classes
        ):
            pair_ids = (class_pairs[0] * classes + class_pairs[1])[
                class_pairs.min(axis=0) >= 0
            ]
            pair_counts += np.bincount(pair_ids, minlength=classes**2)
            rare_tokens = rare_tokens.append_column(
                "times", pa.repeat(1, len(rare_tokens))
            )
            yield rare_tokens
        # Transitions between frequent words need no lookup, so their rows have a null word.
        resolved_rows = [
            {
                "before": pair_id // classes,
                "own": pair_id % classes,
                "times": pair_counts[pair_id],
            }
            for pair_id in np.flatnonzero(pair_counts).tolist()
        ]
        if resolved_rows:
            yield pa.RecordBatch.from_pylist(resolved_rows, rare_tokens.schema)

    transitions = np.zeros(classes**2)
    pairs_expr = (
        f"explode(array(before * {classes} + own, own * {classes} + after)) AS pair"
    )
    with staged(
        texts.mapInArrow(count_partition, f"{_RARE_TOKEN_SCHEMA}, times bigint")
    ) as partial_counts:
        rare_pairs = _look_up_rare(
            partial_counts.where("word IS NOT NULL"), rare_words
        ).selectExpr(pairs_expr, "times")
        all_pairs = (
            partial_counts.where("word IS NULL")
            .selectExpr(pairs_expr, "times")
            .union(rare_pairs)
            .dropna()
        )
        pair_ids, counts = all_pairs.groupBy("pair").sum("times").toArrow().columns
    transitions[pair_ids.to_numpy()] = counts.to_numpy()
    return transitions.reshape(classes, classes)


def fit_class_model(
    documents: DataFrame,
    classes: int = 64,
    clustered_words: int = 4096,
    passes: int = 8,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> ClassModel:
    """Fit a model on every token in the ``text`` column. A null text yields only the end token.

    Seed clustering makes ``passes`` passes over the ``clustered_words`` most frequent words and the
    pools. All other words are then assigned a class from their own contexts. ``broadcast_words``
    affects only the execution plan.

    Duplicate rows count once per occurrence. With empty input, all words are unknown and all pools
    are equally likely.
    """
    texts = select_texts(documents).select("text")
    with staged(_count_words(texts)) as word_counts:
        top_words = (
            word_counts.orderBy(desc("n"), "word").limit(clustered_words).toArrow()
        )
        train_tokens, distinct_tokens = word_counts.selectExpr(
            "nvl(sum(n), 0)", "count(*)"
        ).first()

    seed_words = top_words["word"].to_numpy()
    unit_classes, seed_transitions = cluster_words(
        _count_bigrams(texts, seed_words), len(seed_words) + POOLS, classes, passes
    )
    seed_classes, pool_classes = np.split(
        unit_classes.astype(np.int32), [len(seed_words)]
    )
    seed_vocabulary = pa.table(
        {"word": seed_words, "class": seed_classes, "n": top_words["n"].to_numpy()}
    )
    n_shards = max(
        1, ceil((train_tokens - top_words["n"].to_numpy().sum()) / _TOKENS_PER_SHARD)
    )
    context_counts = _count_contexts(texts, seed_words, unit_classes, classes, n_shards)
    pooled_vocabulary = _assign_word_classes(
        context_counts, pool_classes, seed_transitions
    )
    vocabulary = materialize(
        pooled_vocabulary.union(texts.sparkSession.createDataFrame(seed_vocabulary))
    )

    frequent_words, rare_words = _split_vocabulary(vocabulary, broadcast_words)
    transitions = _count_transitions(
        texts, frequent_words, rare_words, pool_classes, classes
    )
    class_mass = np.bincount(pool_classes, minlength=classes).astype(float)
    for class_id, seen_mass in (
        vocabulary.groupBy("class").agg(expr("sum(n + 1)")).collect()
    ):
        class_mass[class_id] += seen_mass

    n_successors = np.maximum(np.count_nonzero(transitions, axis=1, keepdims=True), 1)
    transition_weights = (
        transitions / np.maximum(class_mass, 1) + n_successors / class_mass.sum()
    ) / (transitions.sum(axis=1, keepdims=True) + n_successors)
    return ClassModel(
        vocabulary,
        train_tokens,
        distinct_tokens,
        pool_classes,
        np.log10(transition_weights),
    )


@tidy
def score_texts(
    documents: DataFrame, model: ClassModel, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score the full text of each row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10 probability
    under ``model``) and ``perplexity``. The counts and classes of up to ``broadcast_words``
    frequent words are shipped with the tasks, so the join for all other words has no hot keys.

    A null or empty text yields only the end token. Duplicate rows and null ids are preserved.
    Other columns are ignored, and empty input returns no rows.
    """
    frequent_words, rare_words = _split_vocabulary(model.vocabulary, broadcast_words)
    pool_classes = model.pool_classes
    log_transitions = model.log_steps

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(np.log10(frequent_words["n"].to_numpy() + 1), 0)
        for batch, bounds, indices, class_pairs, rare_tokens in _classify_tokens(
            batches, frequent_words, pool_classes
        ):
            transition_scores = np.where(
                class_pairs.min(axis=0) < 0,
                0,
                log_transitions[class_pairs[0], class_pairs[1]],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "steps": np.add.reduceat(transition_scores, bounds[:-1]),
                    "counts": np.add.reduceat(log_counts[indices], bounds[:-1]),
                    "rare": to_list_array(
                        rare_tokens.to_struct_array(),
                        sizes_to_bounds(indices < 0)[bounds],
                    ),
                }
            )

    schema = f"doc_id long, n_tokens long, steps double, counts double, rare array<struct<{_RARE_TOKEN_SCHEMA}>>"
    scored = select_texts(documents).mapInArrow(score_batches, schema)
    scored = materialize(
        scored.selectExpr(
            "*", "size(rare) AS n_rare", "monotonically_increasing_id() AS row"
        )
    )
    transition_lookup = lit(log_transitions.ravel())
    incoming_score, outgoing_score = (
        coalesce(
            transition_lookup[col(from_col) * len(log_transitions) + col(to_col)],
            lit(0.0),
        )
        for from_col, to_col in (("before", "own"), ("own", "after"))
    )
    # Sum as decimals so that the result does not depend on row order.
    rare_scores = (
        _look_up_rare(scored.selectExpr("row", "inline(rare)"), rare_words)
        .withColumn("step", incoming_score + outgoing_score)
        .groupBy("row")
        .agg(
            count("n").alias("rare_known"),
            expr("DOUBLE(sum(CAST(log10(n + 1) AS DECIMAL(18, 15)))) AS rare_counts"),
            expr("DOUBLE(sum(CAST(step AS DECIMAL(18, 15)))) AS rare_steps"),
        )
    )
    unigram_mass = model.train_tokens + model.distinct_tokens + 1
    return scored.join(rare_scores, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - n_rare + nvl(rare_known, 0) AS n_known",
        f"{model.train_tokens}L AS train_tokens",
        f"counts + nvl(rare_counts, 0) - n_tokens * log10({unigram_mass}L) AS base_score",
        "counts + nvl(rare_counts, 0) + steps + nvl(rare_steps, 0) AS score",
        "pow(10, -score / n_tokens) AS perplexity",
    )
