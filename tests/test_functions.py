import math

import pytest

from loanlens.functions import scalars
from loanlens.functions.quoting import literal, quoted
from tests.support import assert_rows


def evaluate_expression(table, expression, inputs):
    df = table([(value,) for value in inputs], "x double")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_literal_escapes_special_characters_and_prevents_variable_substitution(spark):
    strings = [
        "plain",
        "",
        "it's",
        'say "hi"',
        "back\\slash",
        "${spark.master}",
        "line\nbreak",
        "渔业",
        "é",
        "é",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


def test_quoted_identifiers_support_dots_spaces_and_backticks(spark):
    name = "a.b `c`"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_safe_divide_by_zero_returns_null_unless_infinite_is_set(table):
    df = table([(1, 2), (1, 0), (-1, 0), (0, 0), (None, 0), (1, None)], "a int, b int")
    result_df = df.selectExpr(
        scalars.safe_divide("a", "b"), scalars.safe_divide("a", "b", infinite=True)
    )
    assert_rows(
        result_df,
        [(0.5, 0.5), (None, math.inf), (None, -math.inf), *[(None, None)] * 3],
    )


@pytest.mark.parametrize(
    ("expression", "inputs", "expected"),
    [
        (scalars.positive_part("x"), [-2, 0, 3, None], [0, 0, 3, None]),
        (scalars.flag("x > 7"), [7, 7.5, None], [0, 1, 0]),
        (scalars.value_or_zero("x > 0", "x * 2"), [2, -2, None], [4, 0, 0]),
        (
            scalars.nullify_placeholders("x", 365243),
            [365243, -5, None],
            [None, -5, None],
        ),
        (
            scalars.within_months("x", 6),
            [-181, -180, 10, None],
            [False, True, True, None],
        ),
        (scalars.product(["x", "x + 1"]), [2, None], [6, None]),
        (scalars.weighted_sum({"x": 2, "x + 1": 3}), [1, None], [8, None]),
        (scalars.simple_interest("150", "x", "1000"), [10, 0], [0.05, None]),
        (
            scalars.band("x", [6, 12], above=7, missing=0),
            [-1, 6, 6.01, 12, 13, None],
            [1, 1, 2, 2, 7, 0],
        ),
    ],
)
def test_scalar_edge_cases(table, expression, inputs, expected):
    assert evaluate_expression(table, expression, inputs) == expected


def test_day_offsets_ignore_time_of_day(spark):
    offset = scalars.days_from("2001-08-02", "TIMESTAMP_NTZ '2001-08-01 23:59:59'")
    assert spark.range(1).selectExpr(offset).first()[0] == -1
