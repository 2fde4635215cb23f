"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021). No shuffle is required and no Python runs on
the executors.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from yieldmill.llm.corpus import (
    bind_once,
    read_documents,
    text_or_empty,
    with_struct_fields,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*([-*] |[•‣▪])"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"
WINDOW_WORDS = 5

# The most frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the be to of and a in that have it for not on with as at this but by from is was are or an
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es
    le la les de des du un une et à en que qui dans est pour par pas sur au avec ce il
    el la los las de del que y a en un una se no por con para es su al lo como
    """.split())

# Each metric maps to (numerator, denominator). The denominator is None for a plain count.
METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric. A ratio is checked only if its denominator is at least `judged_from`."""

    measure: str
    low: float = 0.0
    high: float = math.inf
    judged_from: int = 1

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(METRICS)}"
            )
        if self.low > self.high or self.judged_from < 1:
            raise ValueError(
                f"the rule for {self.measure} needs low <= high and judged_from >= 1"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether the `counts` struct violates this rule. The result is never null."""
        numerator, denominator = METRICS[self.measure]
        if denominator is None:
            return ~counts[numerator].between(self.low, self.high)
        is_in_range = (counts[numerator] / counts[denominator]).between(
            self.low, self.high
        )
        return when(counts[denominator] >= self.judged_from, ~is_in_range).otherwise(
            False
        )


# Always applied: text that fails any of these is unsuitable for training, regardless of the other rules.
BASE_RULES = (
    QualityRule("words", low=10),
    QualityRule("repeat_word_share", high=0.2),
)

RULES = (
    QualityRule("word_length", low=2.5, high=12, judged_from=20),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("stop_word_share", low=0.04, judged_from=60),
    QualityRule("words_per_line", low=3, judged_from=10),
    QualityRule("dup_line_share", high=0.5, judged_from=10),
    QualityRule("bullet_line_share", high=0.9, judged_from=5),
    QualityRule("ellipsis_line_share", high=0.3, judged_from=5),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add text count columns, `failed_rules`, `base_failed` (fails a base rule) and `kept` (passes all rules).

    Words are delimited by ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts duplicates of an
    earlier line. `n_repeat_words` counts words covered by a 5-gram that occurs more than once in the text. Stop
    words match as given or capitalised; for other languages, pass custom `stop_words` or omit that rule.

    Each row is evaluated independently. Null or empty text gets counts of 0 and `kept` set to false.
    """
    return with_struct_fields(
        docs,
        bind_once(
            _compute_text_counts(text_or_empty(), stop_words),
            lambda counts: _evaluate_rules(counts, rules),
        ),
    )


def keep_passing(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that `apply_rules` marks as `kept`, preserving the input schema."""
    return docs.filter(
        bind_once(
            _compute_text_counts(text_or_empty(), stop_words),
            lambda counts: _evaluate_rules(counts, rules)["kept"],
        )
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text counts and quality rule results for each document."""
    return apply_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "n_stop_words",
        "n_lines",
        "n_bullet_lines",
        "n_ellipsis_lines",
    )


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def format_failed_rules(rule_set: Sequence[QualityRule]) -> Column:
        return concat_ws(
            ",", *(when(rule.is_broken(counts), rule.measure) for rule in rule_set)
        )

    failed_rules = format_failed_rules([*BASE_RULES, *rules])
    return (
        counts.withField("base_failed", format_failed_rules(BASE_RULES) != "")
        .withField("kept", failed_rules == "")
        .withField("failed_rules", failed_rules)
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_counts_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS,
                bind_once(_hash_word_windows(words), _count_repeated_window_words),
            ).otherwise(0),
            "n_stop_words": _count_if(
                words, lambda word: word.isin(stop_word_variants)
            ),
            "n_lines": size(lines),
            "n_bullet_lines": _count_if(
                lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": _count_if(
                lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _hash_word_windows(words: Column) -> Column:
    """Hash each sliding window of `WINDOW_WORDS` words."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    return transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting keeps this O(n log n) for any text."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return (get(sorted_windows, index - 1)["hash"] == window["hash"]) | (
                get(sorted_windows, index + 1)["hash"] == window["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        bind_once(
            bind_once(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _count_if(items: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, condition))
