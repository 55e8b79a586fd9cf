"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over hashed byte
n-grams separates the languages that have the bit set from those that do not. Loss-weighted decoding
(Escalera, Pujol and Radeva, 2008) then picks the nearest codeword, weighting each bit by its
classifier's accuracy on that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from strongroom.llm.arrays import sizes_to_bounds, slice_batches
from strongroom.llm.frames import bounded_sample, repartition_texts, select_texts
from strongroom.llm.words import SPACE, tokenize_alphanumeric
from strongroom.storage.scratch import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_NGRAM_BYTES = (2, 4)
_LANGUAGES_PER_CHUNK = 32
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_SMOOTHING = 0.05 / _BUCKETS
# Pseudo-count of neutral n-grams in the mean log odds. Shrinks short texts' margins toward zero.
_PRIOR_NGRAMS = 20


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each word byte for each n-gram size, and the per-text offsets.

    Each n-gram starts one byte early to include the space before a word, and is truncated at the
    end of the word.
    """
    words = tokenize_alphanumeric(texts)
    is_word_byte = words.data[1:-2] != SPACE
    four_grams = np.ndarray(len(is_word_byte), "<u4", words.data, strides=1)[
        is_word_byte
    ]
    word_bounds = sizes_to_bounds(words.ends - words.starts)
    four_grams[word_bounds[1:] - 1] &= 2**24 - 1
    ngrams = (four_grams & (2 ** (8 * size) - 1) for size in _NGRAM_BYTES)
    buckets = [ngram * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS) for ngram in ngrams]
    return buckets, word_bounds[words.bounds]


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix with one row of +1 and -1 values per language.

    Uses an exhaustive code for small language counts, and otherwise the best of many random codes.
    """
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.resize([1, -1], num_languages)[:, None].repeat(
        ceil(10 * log2(num_languages)), axis=1
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Holds the classifier weights ``log_odds[bucket, bit]``, the codewords ``code[language, bit]``
    and the decoding weights ``trust[language, bit]``.
    """

    languages: list[str]
    code: np.ndarray
    log_odds: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log odds that each bit is set, indexed by ``[text, bit]``."""
        ngrams, bounds = _hash_ngrams(texts)
        sizes = np.diff(bounds)
        sums = np.zeros((len(texts), self.code.shape[1]))
        for bit_sums, weights in zip(sums.T, self.log_odds.T):
            log_odds = sum(weights.take(buckets) for buckets in ngrams)
            bit_sums[sizes > 0] = np.add.reduceat(log_odds, bounds[:-1][sizes > 0])
        return sums / (len(ngrams) * sizes + _PRIOR_NGRAMS)[:, None]

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language scores, a softmax over negative weighted codeword losses."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        is_set = self.code > 0
        losses = (
            loss_if_set @ (self.trust * is_set).T
            + loss_if_clear @ (self.trust * ~is_set).T
        )
        scores = np.exp(
            self.code.shape[1] * (losses.min(axis=1, keepdims=True) - losses)
        )
        return scores / scores.sum(axis=1, keepdims=True)


def _count_ngrams(labelled_df: DataFrame) -> DataFrame:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def flush_counts() -> Iterator[pa.RecordBatch]:
            while totals:
                lang, counts = totals.popitem()
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(nonzero)),
                        "bucket": nonzero,
                        "n": counts[nonzero],
                    }
                )

        for batch in slice_batches(batches, 2**21):
            for lang in batch["lang"].unique().to_pylist():
                ngrams, _ = _hash_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                counts = (
                    np.bincount(buckets, minlength=_BUCKETS) for buckets in ngrams
                )
                totals[lang] = sum(counts, totals.get(lang, 0))
                if len(totals) > _LANGUAGES_PER_CHUNK:
                    yield from flush_counts()
        yield from flush_counts()

    partial_counts = labelled_df.mapInArrow(
        count_partition_ngrams, "lang string, bucket bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def _fit_log_odds(
    counts: DataFrame, totals: dict[str, int], code: np.ndarray
) -> np.ndarray:
    """Train one classifier per bit, weighting a class's languages equally regardless of size."""
    log_odds = np.zeros((_BUCKETS, code.shape[1]), np.float32, order="F")
    if not code.size:
        return log_odds
    lang_idx = array_position(lit(list(totals)), col("lang")) - 1
    frequencies = counts.select(
        "bucket",
        lang_idx.alias("i"),
        (col("n") / lit([*totals.values()])[lang_idx]).alias("share"),
    )

    def build_likelihood_sql(class_mask: np.ndarray) -> str:
        lang_indexes = ", ".join(map(str, np.flatnonzero(class_mask)))
        return f"(sum(IF(i IN ({lang_indexes}), share, 0)) / {class_mask.sum()} + {_SMOOTHING})"

    ratios = (
        f"{build_likelihood_sql(bit > 0)} / {build_likelihood_sql(bit < 0)}"
        for bit in code.T
    )
    bit_aggs = (expr(f"ln({ratio}) AS bit_{i}") for i, ratio in enumerate(ratios))
    buckets, *columns = frequencies.groupBy("bucket").agg(*bit_aggs).toArrow().columns
    log_odds[buckets.to_numpy()] = np.column_stack(columns)
    return log_odds


def _fit_decoding_weights(model: LanguageModel, sample_df: DataFrame) -> np.ndarray:
    """Return each bit's accuracy on each language, normalized to sum to one per language."""
    num_bits = model.code.shape[1]

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            labels = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
            is_correct = model.margins(batch["text"]) * model.code[labels] > 0
            cells = labels[:, None] * num_bits + np.arange(num_bits)
            yield pa.record_batch(
                {"cell": cells.ravel(), "correct": is_correct.ravel()}
            )

    results_by_cell = sample_df.mapInArrow(
        evaluate_batches, "cell bigint, correct boolean"
    ).groupBy("cell")
    accuracies = np.full(model.code.shape, 0.5)
    for cell, accuracy in results_by_cell.agg(
        expr("(count_if(correct) + 1) / (count(*) + 2)")
    ).collect():
        accuracies.flat[cell] = accuracy
    return accuracies / accuracies.sum(axis=1, keepdims=True)


def fit_language_model(documents: DataFrame, trust_rows: int = 10_000) -> LanguageModel:
    """Train a model on all rows with a non-null ``lang`` and at least one word of ``text``.

    Only the decoding weights are fitted on a sample, of about ``trust_rows`` rows. The training data
    is not deduplicated. To bound model size, more than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    labelled_df = documents.selectExpr(
        "STRING(lang) AS lang", "STRING(text) AS text"
    ).dropna()
    with staged(_count_ngrams(repartition_texts(labelled_df))) as counts:
        totals = dict(sorted(counts.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1)))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        code = build_codewords(len(totals))
        log_odds = _fit_log_odds(counts, totals, code)
    model = LanguageModel(list(totals), code, log_odds, np.ones(code.shape))
    if not code.size:
        return model
    sample_df = bounded_sample(
        labelled_df.filter(col("lang").isin(model.languages)), trust_rows
    )
    return replace(model, trust=_fit_decoding_weights(model, sample_df))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous`` per input row.

    Predictions use the full text and no other features. A prediction is ambiguous if the top two
    scores differ by less than ``min_score_gap``; ties are broken by language name. Texts that are
    null or contain no letters are labelled ``und``, scored 0 and marked ambiguous, as are all texts
    if the model has no languages. Duplicate rows and null ids are preserved. Other columns are
    ignored, and empty input returns no rows.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *model.languages])
        for batch in slice_batches(batches):
            scores = np.zeros((len(batch), len(labels) + 1))
            if model.languages:
                has_letter = pc.match_substring_regex(
                    batch["text"].fill_null(""), r"\pL"
                )
                scores[:, 1:-1] = model.shares(model.margins(batch["text"]))
                scores *= has_letter.to_numpy(zero_copy_only=False)[:, None]
            second_best, best = np.sort(scores)[:, -2:].T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(scores.argmax(axis=1)),
                    "score": best,
                    "ambiguous": (best - second_best < min_score_gap) | (best == 0),
                }
            )

    schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"
    return select_texts(documents).mapInArrow(predict_batches, schema)
