"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013).

Features mark the presence of hashed unigrams, bigrams and one-skip bigrams. Word prefixes serve as
stems, so that what is learned about one form generalises to its other inflections. Each feature has
its own learning rate, and L1 regularisation keeps most weights at exactly zero, so the model is
small enough to ship in the task closure.

In training, a feature's value is its toxic-to-clean log-count ratio (after Wang and Manning, 2012),
and only positive ratios are kept. This stops the model from memorising examples through common
words, and stops padding with harmless words from masking toxic text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from strongroom.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    combine_hashes,
    mix64,
    element_row_indexes,
    slice_batches,
)
from strongroom.llm.frames import bounded_sample, select_texts
from strongroom.llm.words import tokenize_alphanumeric
from strongroom.operators.frames import get_first_row_per_key
from strongroom.storage.scratch import staged

SHARD_BYTES = 16 * 2**20

_FEATURE_BITS = 22
_FEATURES = 2**_FEATURE_BITS
_FEATURES_PER_BLOCK = 2**14
_BIAS = 0
_STEM_BYTES = range(4, 9)
# Pseudo-count added to every feature, split by class frequency, to smooth rare features.
_PRIOR_EXAMPLES = 5


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A feature's learning rate is ``alpha / (beta + sqrt(sum(grad**2)))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 10

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def fit(
        self, examples: list[np.ndarray], labels: list[int], values: np.ndarray
    ) -> np.ndarray:
        """Train on the examples, each an array of distinct feature indexes, and return the weights.

        ``values`` holds one value per feature, shared by every example that contains it.
        """
        z, sqrt_n = np.zeros((2, len(values)))
        for _ in range(self.epochs):
            for features, label in zip(examples, labels):
                old_z = z[features]
                old_sqrt_n = sqrt_n[features]
                inputs = values[features]
                weights = self.weights(old_z, old_sqrt_n)
                gradient = (_logistic((weights * inputs).sum()) - label) * inputs
                sqrt_n[features] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[features] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        return self.weights(z, sqrt_n)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of the features with non-zero weights, bounded in size by the hash space."""

    features: np.ndarray
    weights: np.ndarray


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids, bias first, and the per-text offsets.

    Words and stems get their own half of the hash space, so that collisions with the far more
    numerous bigrams do not obscure them.
    """
    words = tokenize_alphanumeric(texts)
    hashes = words.hashes()
    text_indexes = element_row_indexes(words.bounds)
    shift = 64 - _FEATURE_BITS + 1
    keys = [np.arange(len(texts)) * _FEATURES + _BIAS]
    keys.append(text_indexes * _FEATURES + (hashes >> shift).view("i8"))
    for size in _STEM_BYTES:
        word_indexes, stems = words.beginnings(size)
        keys.append(
            text_indexes[word_indexes] * _FEATURES + (mix64(stems) >> shift).view("i8")
        )
    for gap in (1, 2):
        bigrams = (combine_hashes(hashes[:-gap] + gap, hashes[gap:]) >> shift).view(
            "i8"
        ) + _FEATURES // 2
        keys.append(
            (text_indexes[gap:] * _FEATURES + bigrams)[
                text_indexes[gap:] == text_indexes[:-gap]
            ]
        )
    keys = np.concatenate(keys)
    keys.sort()
    unique_keys = keys[np.append(True, keys[1:] != keys[:-1])]
    bounds = np.searchsorted(unique_keys, np.arange(len(texts) + 1) * _FEATURES)
    return (unique_keys & (_FEATURES - 1)).astype(np.int32), bounds


def _select_toxic_features(
    examples: DataFrame, label_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bias and the recurring features associated with toxicity, and their log ratios.

    Features are counted over all examples. ``label_counts`` holds the clean and toxic totals.
    """
    prior_clean, prior_toxic = (
        _PRIOR_EXAMPLES * (label_counts + 1) / (label_counts.sum() + 2)
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _FEATURES, np.int32)
        for batch in slice_batches(batches):
            features, bounds = _extract_features(batch["text"])
            labels = np.repeat(batch["label"].to_numpy(), np.diff(bounds))
            np.add.at(counts, 2 * features + labels, np.int32(1))
        for block, block_counts in enumerate(
            counts.reshape(-1, 2 * _FEATURES_PER_BLOCK)
        ):
            if block_counts.any():
                yield pa.record_batch(
                    {"block": [block], "counts": [block_counts.tobytes()]}
                )

    def select_block_features(rows: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(part.as_buffer(), np.int32) for part in rows["counts"]
        )
        clean_counts, toxic_counts = counts.reshape(-1, 2).T
        features = rows["block"][0].as_py() * _FEATURES_PER_BLOCK + np.arange(
            _FEATURES_PER_BLOCK
        )
        log_ratio = np.log1p(toxic_counts / prior_toxic) - np.log1p(
            clean_counts / prior_clean
        )
        is_selected = (
            (log_ratio > 0) & (clean_counts + toxic_counts > 1) & (features != _BIAS)
        )
        return pa.table(
            {"feature": features[is_selected], "leaning": log_ratio[is_selected]}
        )

    blocks = examples.mapInArrow(count_features, "block bigint, counts binary").groupBy(
        "block"
    )
    selected = (
        blocks.applyInArrow(select_block_features, "feature bigint, leaning double")
        .toArrow()
        .sort_by("feature")
    )
    features, log_ratios = (column.to_numpy() for column in selected.columns)
    return np.append(_BIAS, features), np.append(1.0, log_ratios)


def _prune_features(examples: DataFrame, selected_features: np.ndarray) -> DataFrame:
    """Encode each example as indexes into ``selected_features``, dropping all other features."""
    bitmap = np.packbits(np.bincount(selected_features, minlength=_FEATURES))

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_selected = np.unpackbits(bitmap).view(bool)
        ranks = np.cumsum(is_selected, dtype=np.int32)
        for batch in slice_batches(batches):
            features, bounds = _extract_features(batch["text"])
            mask = is_selected[features]
            feature_indexes = to_binary_array(
                ranks[features[mask]] - 1, sizes_to_bounds(mask)[bounds]
            )
            yield batch.select(["draw", "label"]).append_column(
                "present", feature_indexes
            )

    return examples.mapInArrow(
        prune_partition, "draw bigint, label int, present binary"
    )


def _fit_weights(
    batches: Iterator[pa.RecordBatch], ftrl: FtrlConfig, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield each selected feature's contribution to the log odds, if non-zero.

    Examples are spilled to the task's local disk and memory-mapped, so they need not fit in memory.
    """
    sizes, labels, sort_keys = [], [], []
    with TemporaryFile() as spill_file:
        for batch in batches:
            sizes += [
                spill_file.write(features) // 4
                for features in batch["present"].to_pylist()
            ]
            labels += batch["label"].to_pylist()
            sort_keys += batch["draw"].to_pylist()
        if not sizes:
            return

        spill_file.flush()
        examples = np.split(
            np.asarray(np.memmap(spill_file, np.int32, "r")),
            sizes_to_bounds(sizes)[1:-1],
        )
        order = np.argsort(sort_keys, kind="stable")
        weights = ftrl.fit(
            [examples[i] for i in order], [labels[i] for i in order], values
        )
    nonzero = np.flatnonzero(weights)
    yield pa.record_batch(
        {"place": nonzero, "weight": weights[nonzero] * values[nonzero]}
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    ftrl: FtrlConfig = FtrlConfig(),
    sample_rows: int = 50_000,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train a model on the full text of about ``sample_rows`` labelled documents.

    ``labels`` has columns ``(doc_id, toxic)``. Features are extracted in shards of about
    ``shard_bytes``. They are counted over the whole sample, and a single task fits the model on
    all pruned examples, so the result does not depend on the sharding.

    Null ids and labels other than 0 and 1 are ignored. Null text is treated as empty. Examples are
    deduplicated by id and label, keeping the text that sorts first. With no examples, the model has
    no weights.
    """
    texts = select_texts(documents)
    labelled = (
        labels.filter("toxic IN (0, 1)")
        .selectExpr("BIGINT(doc_id) AS doc_id", "INT(toxic) AS label")
        .join(
            texts.groupBy("doc_id").agg(expr("max(octet_length(text)) AS bytes")),
            "doc_id",
        )
    )
    with staged(bounded_sample(labelled, sample_rows)) as sample:
        total_bytes, *label_counts = sample.selectExpr(
            "nvl(sum(bytes), 0)", "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        num_shards = max(1, ceil(total_bytes / shard_bytes))
        examples = texts.join(broadcast(sample), "doc_id").selectExpr(
            "xxhash64(doc_id, label) AS draw", "label", "text"
        )
        sharded = get_first_row_per_key(examples, ["draw"], ["text"]).repartitionById(
            num_shards, F.hash("draw")
        )
        with staged(sharded) as staged_examples:
            selected_features, values = _select_toxic_features(
                staged_examples, np.array(label_counts)
            )
            fit = partial(_fit_weights, ftrl=ftrl, values=values)
            pruned_examples = _prune_features(
                staged_examples, selected_features
            ).repartition(1)
            fitted = pruned_examples.mapInArrow(
                fit, "place bigint, weight double"
            ).toArrow()
    return ToxicityModel(
        selected_features[fitted["place"].to_numpy()], fitted["weight"].to_numpy()
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) for each row.

    The score depends only on the text, which is not truncated. A null or empty text is scored on
    the bias alone. A model without weights has no evidence of toxicity and scores every text 0.
    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input returns
    no rows.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(_FEATURES, np.float32)
        weights[model.features] = model.weights
        for batch in slice_batches(batches):
            features, bounds = _extract_features(batch["text"])
            margins = np.add.reduceat(weights[features], bounds[:-1], dtype=np.float64)
            scores = _logistic(margins) * bool(len(model.features))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored = select_texts(documents).mapInArrow(
        score_partition, "doc_id bigint, score double"
    )
    return scored.selectExpr("*", "INT(score >= 0.5) AS predicted")
