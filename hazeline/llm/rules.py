"""Quality rules evaluated as a short-circuit cascade, using only built-in Spark functions.

Each rule's cost and selectivity are estimated on a sample. The rules are then ordered by rejections per unit
cost and combined into one ``CASE`` expression, which stops at the first rule that a document fails.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hazeline.llm.frames import as_text, with_struct_fields

# A predicate on a non-null text column; true means the text is rejected.
Rule = Callable[[Column], Column]

SAMPLE_ROWS = 500
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_OTHER_WHITESPACE = "\t\n\v\f\r"


class RuleEstimate(NamedTuple):
    """A rule's cost per document and its rejection rate among documents that pass the preceding rules."""

    name: str
    nanoseconds: float
    selectivity: float


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly or in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def _match_count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _words(text: Column) -> Column:
    """Split text on ASCII whitespace. Normalizing whitespace to spaces first avoids a regex split."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), _OTHER_WHITESPACE, text
    )
    return array_remove(split(normalized, " "), "")


def _char_count(words: Column) -> Column:
    return length(concat_ws("", words)).cast("long")


def symbol_count(text: Column) -> Column:
    return _match_count(text, "[#*$%&|<>]")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^ {_OTHER_WHITESPACE}]")
    )


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return _evaluate_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by a window of ``REPEAT_WINDOW`` words that occurs more than once in the text.

    A hash check rules out duplicates for most texts. For the rest, the windows themselves are sorted
    so that duplicates are adjacent.
    """

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("first"),
        )

    window_starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    window_hashes = _evaluate_once(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(
            window_starts, lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        ),
    )
    all_distinct = (size(words) <= REPEAT_WINDOW) | (
        size(array_distinct(window_hashes)) == size(window_starts)
    )
    duplicate_starts = _evaluate_once(
        sort_array(transform(window_starts, build_window)), _repeat_starts
    )
    return (
        when(all_distinct, 0)
        .otherwise(_evaluate_once(duplicate_starts, _covered_word_count))
        .cast("long")
    )


def _repeat_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return sort_array(F.filter(windows, is_duplicate)["first"])


def _covered_word_count(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(lit(REPEAT_WINDOW), start - get(starts, index - 1)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, words: acc + words)


def _matching_line_fraction(text: Column, pattern: str) -> Column:
    def compute_fraction(lines: Column) -> Column:
        return try_divide(
            size(F.filter(lines, lambda line: line.rlike(pattern))), size(lines)
        )

    return _evaluate_once(_non_blank_lines(text), compute_fraction)


def _make_word_rule(predicate: Callable[[Column], Column]) -> Rule:
    return lambda text: _evaluate_once(_words(text), predicate)


def _is_repetitive(num_repeated: Column, num_words: Column) -> Column:
    return 100 * num_repeated > MAX_REPEAT_PERCENT * num_words.cast("long")


def _has_abnormal_mean_word_length(words: Column) -> Column:
    return _evaluate_once(
        try_divide(_char_count(words), size(words)), lambda mean: ~mean.between(2, 15)
    )


BASE_RULES: Mapping[str, Rule] = {
    "few_words": lambda text: size(_words(text)) < MIN_WORDS,
    "repeated_passages": _make_word_rule(
        lambda words: _is_repetitive(repeated_word_count(words), size(words))
    ),
}
STYLE_RULES: Mapping[str, Rule] = {
    "many_symbols": lambda text: symbol_count(text) > 0.05 * length(text),
    "mostly_capitals": lambda text: _match_count(text, r"\p{Lu}") > 0.4 * length(text),
    "few_letters": lambda text: _match_count(text, r"[^\p{L}\p{M}\s]")
    > 0.45 * length(text),
    "odd_word_length": _make_word_rule(_has_abnormal_mean_word_length),
    "duplicate_lines": lambda text: duplicate_lines(text)
    > 0.7 * size(_non_blank_lines(text)),
    "bullet_lines": lambda text: _matching_line_fraction(text, r"^\s*[-*•‣◦]\s") > 0.9,
    "ellipsis_lines": lambda text: _matching_line_fraction(text, r"(\.\.\.|…)\s*$")
    > 0.3,
    "filler_text": lambda text: text.rlike("(?i)lorem ipsum"),
}
RULES: Mapping[str, Rule] = {**BASE_RULES, **STYLE_RULES}


def with_text_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` for each full text.

    ``base_failed`` is true if any of the ``BASE_RULES`` rejects the text. Null or empty text gets 0 for every
    metric and fails.
    """

    def compute_metrics(text: Column, words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _char_count(words).alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_word_count(words).alias("n_repeat_words"),
        )

    metrics_df = with_struct_fields(
        docs,
        _evaluate_once(
            as_text(),
            lambda text: _evaluate_once(_words(text), partial(compute_metrics, text)),
        ),
    )
    num_words = col("n_words")
    return metrics_df.withColumn(
        "base_failed",
        (num_words < MIN_WORDS) | _is_repetitive(col("n_repeat_words"), num_words),
    )


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Order rules by rejections per unit cost, measured on about ``sample_rows`` documents.

    Each rule is timed on the executors, and one row is collected per combination of rule results. Rules are
    chosen greedily, scoring only the documents that pass the preceding rules, so a rule gets no credit for
    documents that never reach it. Ties go to the cheaper rule. Empty input preserves the given order.
    """

    def profile_rule(text: Column, rule: Rule) -> Column:
        def nano_time() -> Column:
            return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

        is_rejected = coalesce(rule(text), lit(False))
        return struct(
            nano_time().alias("began"),
            is_rejected.alias("rejects"),
            nano_time().alias("ended"),
        )

    if not rules:
        return []
    sample_df = docs.select(as_text().alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = _evaluate_once(
        col("text"),
        lambda text: array(*(profile_rule(text, rule) for rule in rules.values())),
    )
    durations = [
        expr(f"sum(trials[{index}].ended - trials[{index}].began)")
        for index in range(len(rules))
    ]
    outcomes = (
        sample_df.select(trials.alias("trials"))
        .groupBy(col("trials.rejects").alias("rejects"))
        .agg(count("*").alias("documents"), array(*durations).alias("times"))
        .collect()
    )

    rule_names = list(rules)
    sample_size = max(sum(row.documents for row in outcomes), 1)
    costs = {
        index: max(sum(row.times[index] for row in outcomes) / sample_size, 1.0)
        for index in range(len(rule_names))
    }
    plan = []
    while costs:
        rejection_counts = {
            index: sum(row.documents for row in outcomes if row.rejects[index])
            for index in costs
        }
        best = max(
            costs,
            key=lambda index: (rejection_counts[index] / costs[index], -costs[index]),
        )
        num_remaining = max(sum(row.documents for row in outcomes), 1)
        plan.append(
            RuleEstimate(
                rule_names[best],
                costs.pop(best),
                rejection_counts[best] / num_remaining,
            )
        )
        outcomes = [row for row in outcomes if not row.rejects[best]]
    return plan


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    plan: list[RuleEstimate] | None = None,
) -> DataFrame:
    """Add ``rejected_by``, the first rule in the cascade that rejects a text, and ``kept``, true if none does.

    ``plan`` defaults to the result of ``plan_cascade`` and never affects ``kept``. Pass a fixed plan to make
    ``rejected_by`` deterministic for texts that fail several rules. Null text is treated as empty, a rule that
    returns null does not reject, and duplicate rows are evaluated independently. Documents are not shuffled.
    """
    steps = plan_cascade(docs, rules) if plan is None else plan

    def find_first_failed_rule(text: Column) -> Column:
        cascade = when(lit(False), "")
        for step in steps:
            cascade = cascade.when(rules[step.name](text), step.name)
        return cascade

    def build_result(rule_name: Column) -> Column:
        return struct(rule_name.isNull().alias("kept"), rule_name.alias("rejected_by"))

    return with_struct_fields(
        docs,
        _evaluate_once(_evaluate_once(as_text(), find_first_failed_rule), build_result),
    )
