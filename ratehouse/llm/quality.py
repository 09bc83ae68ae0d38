"""Heuristic quality filters based on Rae et al. (2021), defined as a table of thresholds.

The rules compile to a single expression of built-in functions, so evaluating a corpus is one projection over the
scan, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat,
    concat_ws,
    get,
    least,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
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

from ratehouse.llm.corpus import let, sanitize_text

REPEAT_NGRAM_SIZE = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les par pas pour que qui sur un une
    con de del el en es la las lo los no para por que se un una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the metric named by `measure`, applied to texts with at least `from_words` words."""

    name: str
    measure: str
    minimum: float | None = None
    maximum: float | None = None
    from_words: int = 0


# Minimum requirements for usable text, regardless of language or genre.
BASE_RULES = (
    QualityRule("too_short", "words", minimum=10),
    QualityRule("repetitive", "repeated_word_share", maximum=0.2),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", minimum=2, maximum=12),
    QualityRule("many_symbols", "symbols_per_word", maximum=0.1),
    QualityRule("few_letters", "letterless_word_share", maximum=0.3),
    QualityRule("shouting", "capital_share", maximum=0.4),
    QualityRule("few_stop_words", "stop_word_share", minimum=0.04, from_words=50),
    QualityRule("repeated_lines", "duplicate_line_share", maximum=0.3),
    QualityRule("mostly_bullets", "bullet_line_share", maximum=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_share", maximum=0.3),
)

# Maps each metric to its (numerator, denominator) counts. A denominator of None means the raw count is used.
METRICS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the counts used by `METRICS`, `failed_rules` (in rule order) and `kept` for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. All counts are zero for null and blank texts,
    and a ratio with a zero denominator never fails a rule. Rows are evaluated independently, regardless of id.
    """
    reports = docs.select(
        "doc_id", quality_report("text", rules, stop_words).alias("report")
    )
    passes_rules = size("report.failed_rules") == 0
    return reports.select(
        "doc_id", "report.counts.*", "report.failed_rules", passes_rules.alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, as determined by `evaluate_quality`."""
    return docs.filter(
        size(quality_report("text", rules, stop_words)["failed_rules"]) == 0
    )


def quality_report(
    text: Column | str, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Compile the rules into a struct column with the text's `counts` and `failed_rules`."""
    if unknown_metrics := {rule.measure for rule in rules} - METRICS.keys():
        raise ValueError(f"unknown measures: {sorted(unknown_metrics)}")

    def build_report(counts: Column) -> Column:
        failed = array(
            *[when(_violates_rule(rule, counts), rule.name) for rule in rules]
        ).cast("array<string>")
        return struct(
            counts.alias("counts"), array_compact(failed).alias("failed_rules")
        )

    return let(
        let(
            sanitize_text(text),
            lambda sanitized: _compute_text_counts(sanitized, stop_words),
        ),
        build_report,
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    numerator, denominator = METRICS[rule.measure]
    value = (
        try_divide(counts[numerator], counts[denominator])
        if denominator
        else counts[numerator]
    )
    return (counts["n_words"] >= rule.from_words) & (
        (value < lit(rule.minimum)) | (value > lit(rule.maximum))
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_stop_words": count_if(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": count_if(
                lines, lambda line: left(ltrim(line), lit(2)).isin("- ", "* ", "• ")
            ),
            "n_ellipsis_lines": count_if(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Duplicates are found by sorting, which scales to long texts."""
    n_ngrams = size(words) - (REPEAT_NGRAM_SIZE - 1)
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_NGRAM_SIZE)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(
                start - get(dup_starts, i - 1), lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    # Fast path: distinct hashes rule out repeated n-grams in most texts. The rest fall back to exact comparison.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    exact_count = let(
        let(sort_array(transform(starts, build_ngram_struct)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(exact_count)
    )
