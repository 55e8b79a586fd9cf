"""Quality rules, run as a cascade that stops at the first rule that rejects a document.

All metrics and rules are built-in, row-level SQL expressions, so the corpus is read once and is
never shuffled. A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, when

from strongroom.llm.frames import bounded_sample, select_texts
from strongroom.operators.frames import select_evaluated_once
from strongroom.storage.scratch import staged

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
_MIN_SECONDS = 1e-3


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a SQL predicate on ``text`` and ``QUALITY_METRICS``. Null does not reject."""

    name: str
    rejects: str

    def condition(self) -> Column:
        return coalesce(expr(self.rejects), lit(False))


DEFAULT_RULES = (
    Rule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule(
        "repeated_lines",
        r"n_dup_lines > 0 AND 2 * n_dup_lines > regexp_count(text, r'\S.*')",
    ),
    Rule("shouting", r"2 * regexp_count(text, r'\p{Lu}{2,}') > n_words"),
    Rule("few_letters", r"10 * regexp_count(text, r'\p{L}\S*') < 7 * n_words"),
    Rule("cut_off_lines", r"25 * regexp_count(text, r'(?m)(\.\.\.|…)$') > n_words"),
    Rule("placeholder", "text RLIKE '(?i)lorem ipsum'"),
)


def _compute_metrics(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``QUALITY_METRICS`` for each row.

    Sorting a text's word trigrams makes duplicates adjacent, so repeats in a long text are found
    in O(n log n) time.
    """
    tokenized = select_evaluated_once(
        texts.selectExpr("doc_id", "nvl(text, '') AS text"),
        ["doc_id", "text"],
        [
            f"regexp_extract_all(text, {_WORD_PATTERN}, 0) AS words",
            rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN}) AS lines",
        ],
    )
    n_trigrams = "greatest(size(words) - 2, 0)"
    shifted_words = ", ".join(
        f"slice(words, {start}, {n_trigrams})" for start in (1, 2, 3)
    )
    positions = f"slice(sequence(0, {n_trigrams}), 1, {n_trigrams})"
    with_trigrams = select_evaluated_once(
        tokenized,
        [
            "doc_id",
            "text",
            "BIGINT(size(words)) AS n_words",
            "BIGINT(length(concat_ws('', words))) AS word_chars",
            "BIGINT(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
            "BIGINT(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        ],
        [
            f"sort_array(arrays_zip(arrays_zip({shifted_words}), {positions})) AS windows"
        ],
    )
    repeat_indices = "filter(sequence(1, size(windows) - 1), i -> windows[i].`0` = windows[i - 1].`0`)"
    word_positions = ", ".join(
        f"windows[{i}].`1` + {offset}" for i in ("i", "i - 1") for offset in range(3)
    )
    n_repeat_words = f"size(array_distinct(flatten(transform({repeat_indices}, i -> array({word_positions})))))"
    return select_evaluated_once(
        with_trigrams,
        ["doc_id", "text", *QUALITY_METRICS[:-1]],
        [f"BIGINT(IF(size(windows) < 2, 0, {n_repeat_words})) AS n_repeat_words"],
    )


def _time_condition(sample: DataFrame, condition: Column) -> float:
    """Time a condition on the sample. Use the best of two runs, as the first also compiles it."""
    durations = []
    for _ in range(2):
        start = time.perf_counter()
        sample.select("*", condition).write.format("noop").mode("append").save()
        durations.append(time.perf_counter() - start)
    return min(durations)


def order_rules(
    costs: Mapping[Rule, float], outcomes: Mapping[frozenset[Rule], int]
) -> list[Rule]:
    """Order rules by rejections per unit cost. ``outcomes`` counts documents by their failed rules.

    A rule is credited only for documents that pass all earlier rules. Ties go to the cheaper
    rule.
    """
    ordered, remaining = [], list(costs)
    while remaining:
        rejections = {
            r: sum(n for failed, n in outcomes.items() if r in failed)
            for r in remaining
        }
        best = max(
            remaining, key=lambda rule: (rejections[rule] / costs[rule], -costs[rule])
        )
        ordered.append(best)
        remaining.remove(best)
        outcomes = {failed: n for failed, n in outcomes.items() if best not in failed}
    return ordered


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 1000
) -> list[Rule]:
    """Order the rules by profiling their cost and rejections on about ``sample_size`` documents.

    The sample determines only the order, which never changes whether a document is kept.
    """
    sampled_documents = bounded_sample(documents.select("doc_id", "text"), sample_size)
    with staged(
        _compute_metrics(select_texts(sampled_documents)).filter(
            f"NOT ({BASE_REJECT_CONDITION})"
        )
    ) as sample:
        scan_seconds = _time_condition(sample, lit(False))
        costs = {
            rule: max(
                _time_condition(sample, rule.condition()) - scan_seconds, _MIN_SECONDS
            )
            for rule in rules
        }
        outcome_rows = (
            sample.groupBy(array(*(rule.condition() for rule in rules)))
            .count()
            .collect()
        )
    outcomes = {
        frozenset(rule for rule, failed in zip(rules, flags) if failed): count
        for flags, count in outcome_rows
    }
    return order_rules(costs, outcomes)


def apply_cascade(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the base check and then the rules on each document, in the order given.

    Returns one row per input row, including duplicate rows and null ids:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters that are one of ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words inside a trigram that occurs more than once;
    - ``base_failed``: under 50 words, or over half of them in repeated trigrams;
    - ``rejected_by``: ``base`` or the first rule that rejects, else null; and ``kept``.

    A null text is treated as empty and fails the base check. Texts are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    rejected_by = when(expr(BASE_REJECT_CONDITION), "base")
    for rule in rules:
        rejected_by = rejected_by.when(rule.condition(), rule.name)
    results = _compute_metrics(select_texts(documents)).select(
        "doc_id",
        *QUALITY_METRICS,
        expr(BASE_REJECT_CONDITION).alias("base_failed"),
        rejected_by.alias("rejected_by"),
    )
    return results.withColumn("kept", col("rejected_by").isNull())
