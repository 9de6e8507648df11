"""Statistics across the columns of one row, as plain arithmetic that stays in generated code."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanlens.functions.quoting import array_of, quoted
from loanlens.operators.columns import derive_columns, project

# Bias-corrected excess kurtosis, from the count and the summed second and fourth powers of the deviations.
_KURTOSIS = "(_n * (_n + 1D) * (_n - 1) * try_divide(_m4, _m2 * _m2) - 3 * pow(_n - 1, 2)) / ((_n - 2) * (_n - 3))"

ROW_STATISTICS = {
    "count": "_n",
    "sum": "_sum",
    "strict_sum": "IF(_n = _width, _sum, NULL)",
    "min": "_min",
    "max": "_max",
    "mean": "_mean",
    "median": "(get(_falling, INT((_n - 1) DIV 2)) + get(_falling, INT(_n DIV 2))) / 2",
    "variance": "try_divide(IF(_min = _max, 0, _m2), _n)",
    "kurtosis": f"CASE WHEN _n < 4 THEN NULL WHEN _min = _max THEN 0 ELSE {_KURTOSIS} END",
}


def with_row_statistics(
    rows: DataFrame, columns: Sequence[str], wanted: Mapping[str, str]
) -> DataFrame:
    """Add ``{name: statistic}`` over the values present in ``columns``.

    ``sum`` is 0 without values, and ``strict_sum`` is null if any is missing. ``variance`` divides by n.
    ``kurtosis`` needs four values and is 0 if they are all equal.
    """
    values = [quoted(name) for name in columns]
    deviations = [f"coalesce({value} - _mean, 0)" for value in values]
    totals = {
        "_width": str(len(values)),
        "_n": " + ".join(f"INT({value} IS NOT NULL)" for value in values),
        "_sum": " + ".join(f"coalesce({value}, 0)" for value in values),
        "_min": f"least(NULL, {', '.join(values)})",
        "_max": f"greatest(NULL, {', '.join(values)})",
        "_falling": f"sort_array({array_of(values, 'DOUBLE')}, false)",
    }
    squares = {
        f"_square_{index}": f"{deviation} * {deviation}"
        for index, deviation in enumerate(deviations)
    }
    moments = {
        "_m2": " + ".join(squares),
        "_m4": " + ".join(f"{square} * {square}" for square in squares),
    }
    prepared = derive_columns(
        rows, totals, {"_mean": "try_divide(_sum, _n)"}, squares, moments
    )
    return project(
        prepared,
        rows.columns,
        {name: ROW_STATISTICS[statistic] for name, statistic in wanted.items()},
    )
