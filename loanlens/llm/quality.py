"""Evaluate document quality against threshold rules, compiled into a single expression of built-in functions.

No shuffle is needed, so the result can be used as a column or filter in any batch or streaming query.
"""

import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.llm.texts import WORD, let

MIN_WORDS = 20
REPEAT_WINDOW = 8

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}


class Rule(NamedTuple):
    """Inclusive bounds on a statistic, or on its ratio to the statistic ``per``. ``base`` marks the baseline rules."""

    name: str
    statistic: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    base: bool = False

    def is_broken(self, statistics: Column) -> Column:
        """Check for a violation using integer arithmetic, so a ratio exactly on a bound passes. Nulls also pass."""
        value = statistics[self.statistic]
        divisor = statistics[self.per] if self.per else F.lit(1)
        is_violated = F.lit(False)
        for bound, compare in ((self.least, operator.lt), (self.most, operator.gt)):
            if bound is not None:
                exact_bound = Fraction(str(bound))
                is_violated |= compare(
                    value * exact_bound.denominator, divisor * exact_bound.numerator
                )
        return F.coalesce(is_violated, F.lit(False))


RULES = (
    Rule("too_short", "n_words", least=MIN_WORDS, base=True),
    Rule("repeated_words", "n_repeat_words", per="n_words", most=0.3, base=True),
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", most=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.04),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("cut_off_lines", "n_cut_off_lines", per="n_lines", most=0.3),
)


def evaluate_quality(
    text: Column,
    language: Column,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> Column:
    """Return a struct of the full text's statistics plus ``failed_rules``, ``base_failed`` and ``kept``.

    Statistics:
        n_words, word_chars: Words delimited by ASCII whitespace, and their total length in code points.
        n_symbols, n_capitals: Characters in ``#*$%&|<>``, and uppercase letters.
        n_repeat_words: Words covered by any repeated eight-word window, including its first occurrence.
        n_stop_words: Stop words from all configured languages, since a text may be mislabeled or multilingual. Null
            for a language with no stop word list, which disables the rules that use it. Computed for a null language.
        n_lines, n_dup_lines: Non-blank lines, and those that duplicate an earlier line.
        n_bullet_lines, n_cut_off_lines: Lines that start with a bullet, and lines that end with an ellipsis.

    A null text is treated as empty and fails as too short. Rows are evaluated independently, so duplicates get the
    same result. Each text is processed whole, using about 50 times its size in memory.
    """
    text = F.coalesce(text, F.lit(""))
    all_stop_words = sorted({word for words in stop_words.values() for word in words})
    case_variants = [
        variant
        for word in all_stop_words
        for variant in (word, word.capitalize(), word.upper())
    ]
    has_stop_list = language.isNull() | language.isin(*stop_words)

    def compute_statistics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.when(
                has_stop_list,
                F.size(F.filter(words, lambda word: word.isin(case_variants))),
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• "),
                )
            ),
            "n_cut_off_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def apply_rules(statistics: Column) -> Column:
        violations = {rule: rule.is_broken(statistics) for rule in rules}
        failed_names = F.array(
            *(
                F.when(is_violated, rule.name)
                for rule, is_violated in violations.items()
            )
        ).cast("array<string>")
        base_failed = reduce(
            operator.or_,
            (violations[rule] for rule in rules if rule.base),
            F.lit(False),
        )
        all_passed = ~reduce(operator.or_, violations.values(), F.lit(False))
        result = statistics.withField("base_failed", base_failed).withField(
            "kept", all_passed
        )
        return result.withField(
            "failed_rules", F.filter(failed_names, lambda name: name.isNotNull())
        )

    words_and_lines = F.struct(
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    return let(let(words_and_lines, compute_statistics), apply_rules)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A cheap hash check rules out most texts before the exact comparison."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def slice_window(items: Column, start: Column) -> list[Column]:
        return [items[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *slice_window(words, start)).alias("text"),
            start.alias("start"),
        )

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    window_hashes = let(
        word_hashes,
        lambda hashes: F.transform(
            starts, lambda start: F.xxhash64(*slice_window(hashes, start))
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(window_hashes)) > F.size(words) - REPEAT_WINDOW, 0
        )
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_window_struct)),
                    _find_repeated_window_starts,
                ),
                _count_covered_words,
            )
        )
    )


def _find_repeated_window_starts(sorted_windows: Column) -> Column:
    def has_duplicate(window: Column, index: Column) -> Column:
        return window["text"].isin(
            *(F.get(sorted_windows, index + offset)["text"] for offset in (-1, 1))
        )

    return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            F.lit(REPEAT_WINDOW), start - F.get(starts, index - 1)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, n_words: acc + n_words)
