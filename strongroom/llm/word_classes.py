"""Brown word clustering with the distributed exchange algorithm (Uszkoreit and Brants, 2008).

The objective is the likelihood of a class bigram model. Bigram counts stay on the cluster, sharded
by word. In each pass, every shard moves a subset of its words, one at a time, to the class with the
highest gain. Only class assignments and class transition counts pass between driver and executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strongroom.storage.scratch import staged

_WORDS_PER_SHARD = 512
_SHARD_SCHEMA = "shard int, sides binary, neighbours binary, counts binary"


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log-likelihood."""
    marginal_terms = (
        _n_log_n(transitions.sum(axis=0)).sum()
        + _n_log_n(transitions.sum(axis=1)).sum()
    )
    return _n_log_n(transitions).sum() - marginal_terms


def move_gains(
    transitions: np.ndarray, after: np.ndarray, before: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain from adding a word to each class.

    ``transitions`` must exclude the word. ``after`` and ``before`` count the other words that follow
    and precede it, by class, and ``self_count`` is how often it follows itself.
    """
    base = _n_log_n(transitions)
    diagonal = transitions.diagonal()
    gains = (_n_log_n(transitions + after) - base).sum(axis=1)
    gains += (_n_log_n(transitions + before[:, None]) - base).sum(axis=0)
    gains += _n_log_n(diagonal + after + before + self_count) + base.diagonal()
    gains -= _n_log_n(diagonal + after) + _n_log_n(diagonal + before)
    # Neighbours add to their own class totals regardless of the word's class.
    for axis, neighbours, added in ((1, before, after), (0, after, before)):
        sizes = transitions.sum(axis=axis) + neighbours
        gains -= _n_log_n(sizes + added.sum() + self_count) - _n_log_n(sizes)
        gains -= (_n_log_n(sizes) - _n_log_n(sizes - neighbours)).sum()
    return gains


def placement_gains(
    transitions: np.ndarray, assignments: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Compute :func:`move_gains` for many words independently, up to a constant per word.

    ``transitions`` includes the words under their current class ``assignments``. Each row of
    ``contexts`` concatenates a word's ``after``, ``before`` and ``self_count``.
    """
    num_classes = len(transitions)
    after, before, self_counts = np.split(
        contexts, [num_classes, 2 * num_classes], axis=1
    )
    one_hot = np.eye(num_classes)[assignments]
    diagonal = transitions.diagonal() - one_hot * (after + before + self_counts)
    gains = _n_log_n(diagonal + after + before + self_counts) + _n_log_n(diagonal)
    gains -= _n_log_n(diagonal + after) + _n_log_n(diagonal + before)
    for counts, outgoing, incoming in (
        (transitions, after, before),
        (transitions.T, before, after),
    ):
        for neighbour_class, is_adjacent in enumerate((outgoing > 0).T):
            words = np.flatnonzero(is_adjacent)
            added = outgoing[words, neighbour_class, None]
            remaining = counts[:, neighbour_class] - one_hot[words] * added
            is_member = assignments[words] == neighbour_class
            members = words[is_member]
            remaining[is_member] -= (
                incoming[members] + one_hot[members] * self_counts[members]
            )
            gains[words] += _n_log_n(remaining + added) - _n_log_n(remaining)
        total = outgoing.sum(axis=1, keepdims=True) + self_counts
        sizes = counts.sum(axis=1) - one_hot * total
        gains -= _n_log_n(sizes + total) - _n_log_n(sizes)
    return gains


def _shard_bigrams(bigrams: DataFrame, num_shards: int) -> DataFrame:
    """Pack the bigram counts into one row per shard.

    Each ``sides`` value is twice the word's index in the shard, plus one for its left context.
    """

    def pack_shard(rows: pa.Table) -> pa.Table:
        packed = {
            name: [rows[name].to_numpy().tobytes()] for name in rows.column_names[1:]
        }
        return pa.table({"shard": rows["shard"][:1], **packed})

    stack_expr = (
        "stack(2, first, 0, second, second, 1, first) AS (word, side, neighbour)"
    )
    neighbour_counts = bigrams.selectExpr(stack_expr, "n").selectExpr(
        f"INT(word % {num_shards}) AS shard",
        f"SMALLINT(word DIV {num_shards} * 2 + side) AS sides",
        "INT(neighbour) AS neighbours",
        "BIGINT(n) AS counts",
    )
    return neighbour_counts.groupBy("shard").applyInArrow(pack_shard, _SHARD_SCHEMA)


def _iter_shard_contexts(
    batches: Iterator[pa.RecordBatch],
    num_shards: int,
    assignments: np.ndarray,
    num_classes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each shard's word ids, successor and predecessor class counts, and self-bigram counts."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        words = np.arange(row["shard"].as_py(), len(assignments), num_shards)
        sides = np.frombuffer(row["sides"].as_buffer(), np.int16).astype(np.int64)
        neighbours = np.frombuffer(row["neighbours"].as_buffer(), np.int32)
        counts = np.frombuffer(row["counts"].as_buffer(), np.int64)
        columns = np.where(
            neighbours == words[sides >> 1], num_classes, assignments[neighbours]
        )
        contexts = np.bincount(
            sides * (num_classes + 1) + columns,
            counts,
            2 * len(words) * (num_classes + 1),
        )
        contexts = contexts.reshape(len(words), 2, num_classes + 1)
        yield words, contexts[:, :, :num_classes], contexts[:, 0, num_classes]


def _count_class_transitions(
    shards: DataFrame, num_shards: int, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_classes, num_classes))
        for words, contexts, self_counts in _iter_shard_contexts(
            batches, num_shards, assignments, num_classes
        ):
            np.add.at(total, assignments[words], contexts[:, 0])
            np.add.at(total, (assignments[words], assignments[words]), self_counts)
        yield pa.record_batch({"counts": [total.tobytes()]})

    partial_counts = shards.mapInArrow(count_transitions, "counts binary").collect()
    total = sum(
        (np.frombuffer(row.counts) for row in partial_counts), np.zeros(num_classes**2)
    )
    return total.reshape(num_classes, num_classes)


def _run_exchange_step(
    shards: DataFrame,
    num_shards: int,
    assignments: np.ndarray,
    transitions: np.ndarray,
    is_movable: np.ndarray,
) -> np.ndarray:
    """Return the class assignments after each shard independently reassigns its movable words."""

    def reassign_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, contexts, self_counts in _iter_shard_contexts(
            batches, num_shards, assignments, len(transitions)
        ):
            counts, targets = transitions.copy(), assignments[words]

            def update_counts(index: int, sign: int) -> None:
                counts[targets[index]] += sign * contexts[index, 0]
                counts[:, targets[index]] += sign * contexts[index, 1]
                counts[targets[index], targets[index]] += sign * self_counts[index]

            for index in np.flatnonzero(is_movable[words] & contexts.any(axis=(1, 2))):
                update_counts(index, -1)
                targets[index] = move_gains(
                    counts.clip(0), *contexts[index], self_counts[index]
                ).argmax()
                update_counts(index, 1)
            yield pa.record_batch({"word": words, "target": targets})

    new_assignments = assignments.copy()
    for word, target in shards.mapInArrow(
        reassign_words, "word bigint, target bigint"
    ).collect():
        new_assignments[word] = target
    return new_assignments


def cluster_words(
    bigrams: DataFrame, vocab_size: int, num_classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the word ids in the bigram counts ``(first, second, n)``.

    Returns the class of each word id and the class transition counts.

    Concurrent moves can cancel each other's gains, so only a random fraction of the words may move
    in each pass. A pass that lowers the likelihood is discarded, and the fraction is halved.
    """
    num_shards = ceil(vocab_size / _WORDS_PER_SHARD)
    rng = np.random.default_rng(0)
    assignments = np.arange(vocab_size) % num_classes
    move_fraction = 0.75
    with staged(_shard_bigrams(bigrams, num_shards)) as shards:
        transitions = _count_class_transitions(
            shards, num_shards, assignments, num_classes
        )
        for _ in range(passes):
            new_assignments = _run_exchange_step(
                shards,
                num_shards,
                assignments,
                transitions,
                rng.random(vocab_size) < move_fraction,
            )
            new_transitions = _count_class_transitions(
                shards, num_shards, new_assignments, num_classes
            )
            if log_likelihood(new_transitions) >= log_likelihood(transitions):
                assignments, transitions = new_assignments, new_transitions
            else:
                move_fraction /= 2
    return assignments, transitions
