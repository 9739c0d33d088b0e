"""Tests for quality rules: metrics against a Python reference, cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true, repeat, sha2

from hazeline.llm import queries
from hazeline.llm.rules import (
    RULES,
    RuleEstimate,
    apply_rules,
    plan_cascade,
    with_text_measures,
)
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    table_rows,
    read_texts_by_id,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            pos + offset
            for pos, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\x0b\n \n",
        "a\xa0b 😀\x1c",
        "x\r\nx\nx\n\n",
        "a " * 8,
        "a " * 9,
        generate_text(1, 20_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "a ", "<b\n", "\t"], k=rng.randrange(70)))
        for _ in range(150)
    ]
    rows = [(None, text) for text in texts + texts[:3]]
    actual = collect_and_check_passthrough(
        apply_rules(
            with_text_measures(
                with_conflicting_columns(documents(spark, rows), "N_WORDS", "kept")
            )
        )
    )
    assert len(actual) == len(rows) and not any(
        row.kept and row.base_failed for row in actual
    )
    assert all(
        tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(row.text or "")
        for row in actual
    )
    assert apply_rules(documents(spark, [])).collect() == []


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    # One synthetic low-quality example per rule.
    clean_text = generate_text(0, 60)
    lines = [generate_text(seed, 6) for seed in range(10)]
    texts = {
        None: clean_text,
        "few_words": generate_text(0, 19),
        "repeated_passages": f"{clean_text} {clean_text}",
        "many_symbols": clean_text.replace(" ", "# "),
        "mostly_capitals": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1050))),
        "odd_word_length": " ".join(word * 5 for word in clean_text.split()),
        "duplicate_lines": "\n".join([clean_text, *["menu"] * 8]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
        "filler_text": f"Lorem ipsum {clean_text}",
    }
    assert texts.keys() - {None} == RULES.keys()
    for order in (list(RULES), list(RULES)[::-1]):
        result_df = apply_rules(
            documents(spark, texts.values()),
            plan=[RuleEstimate(name, 1, 0) for name in order],
        )
        actual = {(row.rejected_by, row.kept): row.text for row in result_df.collect()}
        assert actual == {(name, name is None): text for name, text in texts.items()}


def test_rules_are_ordered_by_marginal_selectivity_per_cost(spark):
    def expensive_predicate(text):
        return sha2(repeat(text, 300_000), 512) != ""

    rules = {
        "costly": lambda text: expensive_predicate(text) & text.startswith("a"),
        "idle": lambda text: expensive_predicate(text) & text.startswith("z"),
        "rest": lambda text: expensive_predicate(text) & text.startswith("b"),
        "cheap": lambda text: text.startswith("a"),
    }
    plan = plan_cascade(
        documents(spark, ["aaaa"] * 30 + ["bbbb"] * 10 + ["cccc"] * 10), rules
    )
    assert [(step.name, step.selectivity) for step in plan[:2]] == [
        ("cheap", 0.6),
        ("rest", 0.5),
    ]
    assert plan[0].nanoseconds < plan[1].nanoseconds


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {
        "first": lambda text: text == "bad",
        "trap": lambda text: assert_true(text != "bad").isNotNull(),
    }
    result_df = apply_rules(
        documents(spark, ["bad", "fine"]),
        rules,
        [RuleEstimate(name, 1, 0) for name in rules],
    )
    assert {row.text: row.rejected_by for row in result_df.collect()} == {
        "bad": "first",
        "fine": None,
    }


def test_query_runs_natively_matches_reference_and_keeps_high_quality_documents(
    spark, small_data_dir
):
    result_df = queries.rule_verdicts(spark, small_data_dir)
    texts = read_texts_by_id(small_data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    actual = {row.doc_id: row for row in result_df.collect()}
    assert {doc_id: tuple(row)[1:7] for doc_id, row in actual.items()} == {
        doc_id: reference_metrics(text) for doc_id, text in texts.items()
    }
    for label in table_rows(small_data_dir, "labels"):
        row = actual[label["doc_id"]]
        assert row.kept == (bool(label["quality"]) and not row.base_failed)
