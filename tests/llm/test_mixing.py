import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm.jobs import source_mixture
from loanlens.llm.mixing import Margin, Mixture, sample_mixture, explode_sampled_rows
from loanlens.llm.topics import keyword_topic
from tests.llm.corpus import with_extra_columns
from tests.support import get_physical_plan, sample_dir

SCHEMA = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
SHARES = {
    "source": {"a": 0.4, "b": 0.3, "c": 0.3},
    "lang": {"x": 0.5, "y": 0.5},
    "topic": {"p": 0.3, "q": 0.7},
}
MARGINS = [Margin(column, shares) for column, shares in SHARES.items()]


@pytest.fixture(scope="module")
def rows():
    """Generate documents skewed towards one source, with language correlated with source."""
    rng = random.Random(0)
    sources = enumerate(rng.choices("abc", [6, 2, 2], k=20_000))
    languages = {"a": "xxxy", "b": "xyy", "c": "xyy"}
    return [
        (n, s, rng.choice(languages[s]), rng.choice("pq"), rng.randrange(99))
        for n, s in sources
    ]


def totals(mixed_rows, group_col, weight_col):
    token_totals = Counter()
    for row in mixed_rows:
        token_totals[row[group_col]] += row.n_tokens * row[weight_col]
    return dict(token_totals)


@pytest.mark.parametrize(
    "cells_per_task", [5, 1000], ids=["cells shuffled", "cells broadcast"]
)
def test_probabilities_match_reference_raking(table, rows, cells_per_task):
    def get_cell_index(row):
        return tuple(
            list(shares).index(value)
            for shares, value in zip(SHARES.values(), row[1:4])
        )

    token_counts = np.zeros((3, 2, 2))
    for row in rows:
        token_counts[get_cell_index(row)] += row[4]
    fitted = token_counts.copy()
    for axis, shares in list(enumerate(SHARES.values())) * 100:
        axis_view = np.moveaxis(fitted, axis, -1)
        axis_view *= (
            np.array(list(shares.values()))
            * 0.2
            * token_counts.sum()
            / axis_view.sum(axis=(0, 1))
        )
    mixed = sample_mixture(
        table(rows, SCHEMA), Mixture(MARGINS, 0.2), cells_per_task
    ).collect()
    assert len(mixed) == len(rows)
    for cell_index, probability in {
        (get_cell_index(row), row.probability) for row in mixed
    }:
        assert probability == pytest.approx(
            (fitted / token_counts)[cell_index], rel=1e-3
        )


def test_sample_matches_all_margins_with_saturated_cells(table, rows):
    mixed = sample_mixture(table(rows, SCHEMA), Mixture(MARGINS, 0.55)).collect()
    budget = 0.55 * sum(row[4] for row in rows)
    assert max(row.probability for row in mixed) == 1
    for column, shares in SHARES.items():
        expected = {value: share * budget for value, share in shares.items()}
        assert totals(mixed, column, "probability") == pytest.approx(
            expected, rel=0.002
        )
        assert totals(mixed, column, "sampled") == pytest.approx(expected, rel=0.04)


@pytest.mark.parametrize(
    ("max_copies", "copies", "tokens"),
    [(1, {1}, 1000), (2, {2}, 2000), (4, {2, 3}, 2500)],
)
def test_rare_source_is_upsampled_up_to_max_copies(spark, max_copies, copies, tokens):
    documents = spark.range(5000).selectExpr(
        "id AS doc_id", "IF(id < 1000, 'rare', 'web') AS source", "1 AS n_tokens"
    )
    mixture = Mixture(
        [Margin("source", exponent=0)], token_share=1, max_copies=max_copies
    )
    sample = explode_sampled_rows(sample_mixture(documents, mixture)).collect()
    assert Counter(row.source for row in sample) == pytest.approx(
        {"rare": tokens, "web": 2500}, rel=0.04
    )
    assert (
        set(Counter(row.doc_id for row in sample if row.source == "rare").values())
        == copies
    )
    assert len({(row.doc_id, row.copy) for row in sample}) == len(sample)


def test_unlisted_values_split_remaining_share_and_edge_case_rows_are_preserved(table):
    rows = [
        (1, "a", 400),
        (1, "a", 400),
        (2, None, 100),
        (None, "b", 900),
        (4, "banned", 200),
    ]
    rows += [(5, "c", None), (6, "c", -3)]
    input_df = with_extra_columns(
        table(rows, "doc_id int, source string, n_tokens int"),
        "cell draw row probability",
    )
    mixed = sample_mixture(
        input_df,
        Mixture([Margin("source", {"a": 0.6, "banned": 0}, exponent=0.5)], 0.1),
    ).collect()
    assert [row[:6] for row in mixed] == [
        (*row, "extra", "extra", "extra") for row in rows
    ]
    assert [row.probability for row in mixed] == pytest.approx(
        [0.15, 0.15, 0.2, 60 / 900, 0, 0, 0]
    )
    assert mixed[0].sampled == mixed[1].sampled and not any(
        row.sampled for row in mixed[4:]
    )


def test_empty_input_returns_no_rows(table):
    assert sample_mixture(table([], SCHEMA), Mixture(MARGINS)).collect() == []


def test_selects_topic_with_most_keyword_matches(table):
    texts = [
        ("Copyright and LICENSE of a loan",),
        ("a license for a loan",),
        ("nothing",),
        (None,),
    ]
    topics = table(texts, "text string").select(keyword_topic(F.col("text")))
    assert [row[0] for row in topics.collect()] == [
        "legal",
        "finance",
        "general",
        "general",
    ]


def test_source_mixture_balances_sources_without_python_udfs(spark):
    mixed_df = source_mixture(spark, sample_dir("sf0.1"))
    assert "Python" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    expected = list(totals(rows, "source", "probability").values())
    assert expected == pytest.approx(
        [sum(row.n_tokens for row in rows) / 2 / len(expected)] * len(expected),
        rel=0.002,
    )
