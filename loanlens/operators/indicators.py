"""One-hot encoding: a 0/1 column for each category, with column names sanitized for any file format."""

import hashlib
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanlens.functions.quoting import literal, quoted
from loanlens.functions.scalars import flag
from loanlens.operators.columns import (
    aggregate,
    derive_columns,
    keys_not_null,
    melt,
    project,
)

# Each category becomes a column, so a very large vocabulary is usually a mistake, such as encoding an id.
MAX_INDICATORS_SETTING = "spark.loanlens.maxIndicators"
DEFAULT_MAX_INDICATORS = 10_000

_MAX_LABEL_LENGTH = 48
_NULL_LABEL = "nan"

Categories = Mapping[str, Sequence[str]]


class Indicator(NamedTuple):
    """A 0/1 column called ``name`` that flags rows where ``column`` equals ``category``, which may be null."""

    name: str
    column: str
    category: str | None

    @property
    def sql(self) -> str:
        return flag(f"{quoted(self.column)} <=> {literal(self.category)}")


def indicator_name(column: str, category: str | None) -> str:
    """Return the column name suffixed with the category in ASCII snake_case."""
    label = (
        _NULL_LABEL
        if category is None
        else "_".join(re.findall(r"[a-z0-9]+", category.lower()))
    )
    return f"{column}_{label[:_MAX_LABEL_LENGTH]}"


def declared_indicators(declared_categories: Categories) -> dict[str, str]:
    """Return indicator column definitions for the declared categories, whether or not they appear in the data."""
    pairs = [
        (column, category)
        for column, categories in declared_categories.items()
        for category in categories
    ]
    return {
        indicator_name(*pair): Indicator(indicator_name(*pair), *pair).sql
        for pair in pairs
    }


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` for each ``column_name`` and non-null ``category`` in a single scan."""
    long_df = melt(df, [], columns, "category", "STRING").where("category IS NOT NULL")
    return aggregate(long_df, ["column_name", "category"], {"n_rows": "count(*)"})


def category_shares(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each observed category's ``share`` of its group's rows, in long format. The denominator includes nulls."""
    long_df = melt(
        df.where(keys_not_null([key])), [key], columns, "category", "STRING"
    ).where("category IS NOT NULL")
    counts_df = aggregate(
        long_df, [key, "column_name", "category"], {"n_rows": "count(*)"}
    )
    totals_df = aggregate(df, [key], {"_total": "count(*)"})
    return project(
        counts_df.join(totals_df, key), counts_df.columns, {"share": "n_rows / _total"}
    )


def fit_indicators(
    df: DataFrame,
    columns: Sequence[str],
    declared_categories: Categories | None = None,
    for_null: bool = True,
    limit: int | None = None,
) -> list[Indicator]:
    """Build each column's indicators: observed and declared categories in code point order, then null if ``for_null``.

    Name collisions, such as ``Alone`` and ``ALONE``, are resolved by appending a hash of the original value.
    Declared categories and null never get this suffix. Finding more than ``limit`` categories (by default
    the session's ``MAX_INDICATORS_SETTING``) raises a ``ValueError`` rather than truncating the vocabulary.
    """
    limit = limit or int(
        df.sparkSession.conf.get(MAX_INDICATORS_SETTING, str(DEFAULT_MAX_INDICATORS))
    )
    observed_pairs = (
        category_counts(df, columns).drop("n_rows").limit(limit + 1).collect()
    )
    if len(observed_pairs) > limit:
        raise ValueError(
            f"{list(columns)} hold over {limit} categories; raise {MAX_INDICATORS_SETTING} or use codes"
        )
    declared_pairs = {
        (column, category)
        for column, categories in (declared_categories or {}).items()
        for category in categories
    }
    vocabulary = sorted(declared_pairs.union(map(tuple, observed_pairs)))
    pairs = []
    for column in columns:
        pairs += [pair for pair in vocabulary if pair[0] == column]
        pairs += [(column, None)] if for_null else []
    name_counts = Counter(indicator_name(*pair) for pair in pairs)

    def make_unique_name(column: str, category: str | None) -> str:
        name = indicator_name(column, category)
        if (
            name_counts[name] == 1
            or category is None
            or (column, category) in declared_pairs
        ):
            return name
        return f"{name}__{hashlib.sha256(f'{column}={category}'.encode()).hexdigest()[:12]}"

    return [Indicator(make_unique_name(*pair), *pair) for pair in pairs]


def one_hot(df: DataFrame, indicators: Sequence[Indicator]) -> DataFrame:
    """Replace categorical columns with their indicators. A value with no indicator is encoded as all zeros."""
    encoded_df = derive_columns(
        df, {indicator.name: indicator.sql for indicator in indicators}
    )
    return encoded_df.drop(*{indicator.column for indicator in indicators})
