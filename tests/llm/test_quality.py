from __future__ import annotations

import re
from collections import Counter

from strongroom.llm.quality import (
    DEFAULT_RULES,
    QUALITY_METRICS,
    Rule,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    generate_text,
    table,
    sort_rows,
    tokenize_words,
)


def measured_plainly(text: str | None) -> tuple:
    words = tokenize_words(text, lower_case=False)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "x\n\n \nx\n \nx \n<#>",
    ]
    rows = make_document_rows([*texts, generate_text(1, 60_000)]) + EDGE_CASE_ROWS
    result_df = apply_cascade(table(spark, rows), DEFAULT_RULES)
    assert sort_rows(
        result_df.select("doc_id", *QUALITY_METRICS, "base_failed").collect()
    ) == sort_rows((doc_id, *measured_plainly(text)) for doc_id, text, _ in rows)


def test_each_rule_rejects_low_quality_text_and_keeps_prose(spark):
    words = generate_text(2, 200).split()
    # Synthetic texts, keyed by the rule expected to reject them.
    cases = {
        None: " ".join(words),
        "base": "too short",
        "word_length": " ".join(word * 9 for word in words),
        "symbols": "### ".join(words),
        "repeated_lines": " ".join(words) + "\nmenu" * 5,
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(100, 300))),
        "cut_off_lines": "\n".join(f"{generate_text(n, 8)}..." for n in range(20)),
        "placeholder": "Lorem ipsum " + " ".join(words),
    }
    result_df = apply_cascade(
        table(spark, make_document_rows(cases.values())), DEFAULT_RULES
    ).orderBy("doc_id")
    assert [(row.rejected_by, row.kept) for row in result_df.collect()] == [
        (name, name is None) for name in cases
    ]


def test_cascade_short_circuits_after_rejection(spark):
    rules = [Rule("all", "n_words > 0"), Rule("never", "raise_error(text) IS NULL")]
    result_df = apply_cascade(
        table(spark, make_document_rows([generate_text(3, 99), "short"])), rules
    )
    assert {row.rejected_by for row in result_df.collect()} == {"all", "base"}


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, redundant, expensive, no_op = (
        Rule(name, "") for name in ("cheap", "same", "dear", "idle")
    )
    cost_seconds = {no_op: 0.5, expensive: 10, redundant: 2, cheap: 1}
    outcomes = {
        frozenset({cheap, redundant}): 50,
        frozenset({expensive}): 60,
        frozenset(): 900,
    }
    assert order_rules(cost_seconds, outcomes) == [cheap, expensive, no_op, redundant]


def test_plan_orders_rejecting_rule_first(spark):
    rules = [Rule("unknown", "CAST(NULL AS BOOLEAN)"), Rule("long", "n_words > 80")]
    documents = table(
        spark,
        make_document_rows(generate_text(n, 60 + n) for n in range(40))
        + EDGE_CASE_ROWS,
    )
    assert plan_cascade(documents, rules, sample_size=30) == rules[::-1]


def test_empty_table(spark):
    empty_df = table(spark, [])
    assert (
        apply_cascade(empty_df, plan_cascade(empty_df, DEFAULT_RULES[:1])).collect()
        == []
    )
