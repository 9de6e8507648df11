"""Rank frequent phrases by collocation strength (Dice coefficient)."""

from pyspark.sql import DataFrame

from loanlens.operators.columns import aggregate, derive_columns, project
from loanlens.operators.joins import Lookup
from loanlens.operators.ordering import ascending, descending
from loanlens.operators.sequences import top_rows_in_two_levels

# The score of a phrase whose subphrases never occur outside it.
MAX_SCORE = 1_000_000

_DECIMAL_TYPE = "DECIMAL(20, 0)"


def top_collocations(
    phrases: DataFrame, k: int, subsumed_percent: int = 80
) -> DataFrame:
    """Return the top k multi-word phrases per ``group`` from the materialized output of ``frequent_phrases``.

    Each split point divides a phrase with count ``a`` into two subphrases with counts ``l`` and ``r``. The split's
    ``score`` is their Dice coefficient in integer millionths. A phrase takes the score of its lowest-scoring split,
    using the earliest on a tie. Phrases are excluded if a longer phrase accounts for at least ``subsumed_percent`` of
    their occurrences. ``rank`` orders by score and ``a`` descending, then by ``phrase`` in byte order, and ``n`` is the
    group's total word count. All arithmetic is exact, with no floating-point rounding.
    """
    n_words_expr = "IF(phrase = '', 0, regexp_count(phrase, ' ') + 1)"
    counts = project(
        phrases, ["phrase", "count"], {"key": "struct(group)", "n_words": n_words_expr}
    )
    count_lookup = Lookup(
        project(counts, [], {"part": _phrase_key("phrase"), "part_count": "count"}),
        ["part"],
    )

    def with_count(df: DataFrame, phrase_expr: str, output_col: str) -> DataFrame:
        return (
            count_lookup.join_onto(
                derive_columns(df, {"part": _phrase_key(phrase_expr)})
            )
            .withColumnRenamed("part_count", output_col)
            .drop("part")
        )

    # Checking one-word extensions is enough: any longer superphrase contains one that is at least as frequent.
    subphrases_expr = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    subphrases = project(
        counts.where("n_words > 2"), ["key", "count"], {"phrase": subphrases_expr}
    )
    superphrase_counts = aggregate(
        subphrases, ["key", "phrase"], {"longer": "max(count)"}
    )
    candidates = counts.where("n_words > 1").join(
        superphrase_counts, ["key", "phrase"], "left"
    )
    unsubsumed = candidates.where(
        f"longer IS NULL OR longer::{_DECIMAL_TYPE} * 100 < count::{_DECIMAL_TYPE} * {subsumed_percent}"
    )

    splits = derive_columns(unsubsumed, {"cut": "explode(sequence(1, n_words - 1))"})
    splits = with_count(splits, "substring_index(phrase, ' ', cut)", "l")
    splits = with_count(splits, "substring_index(phrase, ' ', cut - n_words)", "r")
    scored = derive_columns(
        splits,
        {
            "score": f"count::{_DECIMAL_TYPE} * {2 * MAX_SCORE} DIV (l::{_DECIMAL_TYPE} + r)"
        },
    )
    min_splits = aggregate(
        scored,
        ["key", "phrase"],
        {"a": "max(count)", "cut": "min(struct(score, cut, l, r))"},
    )
    order = [*descending("score", "a"), *ascending("phrase")]
    top_k = top_rows_in_two_levels(
        min_splits.select("key", "phrase", "a", "cut.*"), ["key"], order, k
    )
    return with_count(top_k, "''", "n").selectExpr(
        "key.group", "BIGINT(rank)", "phrase", "a", "l", "r", "n", "score"
    )


def _phrase_key(phrase_expr: str) -> str:
    """Build a join key from a phrase and its nullable group. Phrases never contain the newline delimiter."""
    return rf"concat_ws('\n', {phrase_expr}, key.group)"
