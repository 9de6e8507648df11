"""Referential integrity checks between the history tables and their parent tables."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.columns import (
    aggregate,
    to_select_exprs,
    project,
    union_by_name,
)
from loanlens.sources.inputs import read_table
from loanlens.sources.schemas import (
    APPLICANT_KEY,
    BUREAU_LOAN_KEY,
    PREVIOUS_LOAN_KEY,
    SCHEMAS,
)

_LOAN_HISTORIES = ("pos_cash_balance", "installments_payments", "credit_card_balance")

# For each key column, the parent tables that define it and the child tables that reference it.
PARENT_TABLES = {
    APPLICANT_KEY: ("application_train", "application_test"),
    BUREAU_LOAN_KEY: ("bureau",),
    PREVIOUS_LOAN_KEY: ("previous_application",),
}
CHILD_TABLES = {
    APPLICANT_KEY: ("bureau", "previous_application", *_LOAN_HISTORIES),
    BUREAU_LOAN_KEY: ("bureau_balance",),
    PREVIOUS_LOAN_KEY: _LOAN_HISTORIES,
}


def audit_foreign_key(
    parent_df: DataFrame, child_dfs: dict[str, DataFrame], key: str
) -> DataFrame:
    """Return one row of metrics per child table. Keys are counted across all tables in one shuffle to avoid join skew."""
    tagged_df = union_by_name(
        project(df, [key], {"side": str(index)})
        for index, df in enumerate([parent_df, *child_dfs.values()])
    )
    key_counts = aggregate(
        tagged_df,
        [key],
        {
            f"n_{index}": f"count_if(side = {index})"
            for index in range(len(child_dfs) + 1)
        },
    )

    def build_metrics_struct(count_column: str, table: str) -> str:
        metrics = {
            "child_table": f"'{table}'",
            "key_column": f"'{key}'",
            "n_rows": f"coalesce(sum({count_column}), 0)",
            "n_keys": f"count_if({count_column} > 0)",
            "max_rows_per_key": f"coalesce(max({count_column}), 0)",
            "orphan_rows": f"coalesce(sum(IF(n_0 = 0, {count_column}, 0)), 0)",
            "orphan_keys": f"count_if(n_0 = 0 AND {count_column} > 0)",
            "childless_parents": f"count_if(n_0 > 0 AND {count_column} = 0)",
        }
        return f"struct({', '.join(to_select_exprs(metrics))})"

    metric_structs = ", ".join(
        build_metrics_struct(f"n_{index}", table)
        for index, table in enumerate(child_dfs, 1)
    )
    return aggregate(key_counts, [], {"links": f"array({metric_structs})"}).selectExpr(
        "inline(links)"
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows, unreferenced parent keys and the maximum rows per key for every foreign key."""
    tables = {name: read_table(spark, data_dir, name) for name in SCHEMAS}
    return union_by_name(
        audit_foreign_key(
            union_by_name(project(tables[name], [key]) for name in PARENT_TABLES[key]),
            {name: tables[name] for name in child_names},
            key,
        )
        for key, child_names in CHILD_TABLES.items()
    )
