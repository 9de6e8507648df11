import pytest

from loanlens.operators import codes, indicators
from loanlens.operators.codes import encode, fit_code_book
from loanlens.operators.indicators import category_shares, fit_indicators, one_hot
from tests.support import assert_rows, settings

EDGE_CASE_CATEGORIES = [
    "Alone",
    "ALONE",
    "Alone ",
    "nan",
    "it's",
    "${x}",
    "渔业",
    "артель",
    "",
    "x" * 2000,
    "x" * 2001,
]


def test_similar_categories_get_distinct_one_hot_columns(table):
    df = table(enumerate([*sorted(EDGE_CASE_CATEGORIES), None]), "id int, c string")
    fitted = fit_indicators(df, ["c"])
    assert [indicator.category for indicator in fitted] == [
        *sorted(EDGE_CASE_CATEGORIES),
        None,
    ]
    assert len({indicator.name.lower() for indicator in fitted}) == len(fitted)
    assert all(
        indicator.name.isidentifier() and len(indicator.name) < 80
        for indicator in fitted
    )
    indices = range(len(fitted))
    assert_rows(
        one_hot(df, fitted),
        [(row, *(int(row == column) for column in indices)) for row in indices],
    )


def test_declared_categories_keep_their_columns_when_absent_from_data(table):
    df = table([(1, "active"), (2, None)], "id int, c string")
    fitted = fit_indicators(df, ["c"], {"c": ["Active", "Sold"]}, for_null=False)
    assert [indicator.name for indicator in fitted][:2] == ["c_active", "c_sold"]
    assert_rows(one_hot(df, fitted), [(1, 0, 0, 1), (2, 0, 0, 0)])


def test_rejects_high_cardinality_column_unless_limit_is_raised(spark):
    df = spark.range(6).selectExpr("STRING(id) AS c")
    with settings(spark, {indicators.MAX_INDICATORS_SETTING: 5}):
        with pytest.raises(ValueError, match="categories"):
            fit_indicators(df, ["c"])
        assert len(fit_indicators(df, ["c"], limit=6)) == 7


def test_category_shares_include_nulls_in_denominator(table):
    df = table(
        [(1, "a"), (1, "a"), (1, "A"), (1, None), (2, None)], "key int, c string"
    )
    assert_rows(
        category_shares(df, "key", ["c"]),
        [(1, "c", "a", 2, 0.5), (1, "c", "A", 1, 0.25)],
    )


@pytest.mark.parametrize("inline_limit", [1000, 0], ids=["inlined", "joined"])
def test_codes_follow_first_appearance_by_batch_and_id(
    table, monkeypatch, many_partitions, inline_limit
):
    monkeypatch.setattr(codes, "MAX_INLINE_CODES", inline_limit)
    schema = "id int, batch int, c string, blank string"
    train_rows = [
        (5, 0, "b", None),
        (6, 0, None, None),
        (7, 0, "it's", None),
        (1, 1, "B", None),
        (2, 1, "it's", None),
    ]
    code_book = fit_code_book(
        table(train_rows, schema), ["c", "blank"], "id", batch="batch"
    )
    assert_rows(
        code_book, [("c", "b", 0, 5, 1), ("c", "it's", 1, 7, 2), ("c", "B", 2, 1, 1)]
    )
    new_df = table(
        [(1, 2, "it's", "new"), (2, 2, "new", None), (3, 2, None, None)], schema
    )
    assert_rows(
        encode(new_df, code_book, ["c", "blank"]),
        [(1, 2, 1, -1), (2, 2, -1, -1), (3, 2, -1, -1)],
    )
