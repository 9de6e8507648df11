"""Compare the categorical values in the history tables with those the features require."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.columns import (
    aggregate,
    derive_columns,
    union_by_name,
    string_columns,
)
from loanlens.operators.indicators import category_counts
from loanlens.plans.bureau.features import LOAN_CATEGORIES
from loanlens.plans.bureau.loans import REPORT_CATEGORIES
from loanlens.plans.pos_cash.features import IGNORED_STATUSES, STATUS
from loanlens.plans.previous.categories import CONTRACT_CATEGORIES
from loanlens.runtime import local_table
from loanlens.sources.inputs import read_table

REQUIRED_CATEGORIES = {
    "bureau": LOAN_CATEGORIES,
    "bureau_balance": REPORT_CATEGORIES,
    "previous_application": CONTRACT_CATEGORIES,
    "pos_cash_balance": {STATUS: ("Completed", *IGNORED_STATUSES)},
}


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every category in the history tables with its frequency, and whether the features rely on it.

    A required category with no rows has been renamed upstream, leaving the features derived from it empty.
    """
    required_rows = [
        (table, column, category, 0, True)
        for table, columns in REQUIRED_CATEGORIES.items()
        for column, categories in columns.items()
        for category in categories
    ]
    schema = "table_name string, column_name string, category string, n_rows bigint, is_required boolean"
    category_dfs = [local_table(spark, required_rows, schema)]
    for table in REQUIRED_CATEGORIES:
        df = read_table(spark, data_dir, table)
        observed_counts = category_counts(df, string_columns(df))
        category_dfs.append(
            derive_columns(
                observed_counts, {"table_name": f"'{table}'", "is_required": "false"}
            )
        )
    agg_exprs = {"n_rows": "sum(n_rows)", "is_required": "bool_or(is_required)"}
    return aggregate(
        union_by_name(category_dfs),
        ["table_name", "column_name", "category"],
        agg_exprs,
    )
