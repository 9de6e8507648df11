"""Write compact copies of the raw inputs by downcasting numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.quoting import literal
from loanlens.operators.columns import union_by_name
from loanlens.operators.narrowing import narrow, profile_numeric_columns
from loanlens.runtime import checkpoint, run_concurrently
from loanlens.sources.inputs import read_table
from loanlens.sources.outputs import Outputs

MOSTLY_NUMERIC_TABLES = (
    "application_train",
    "previous_application",
    "installments_payments",
    "credit_card_balance",
)


def narrow_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = MOSTLY_NUMERIC_TABLES,
) -> DataFrame:
    """Profile every numeric column, downcast it to the smallest lossless type, and save the tables."""
    outputs = Outputs(spark, output_dir)

    def downcast_and_save(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        profile = checkpoint(profile_numeric_columns(df))
        outputs.table(table).replace(
            narrow(df, dict(profile.select("column_name", "narrow_type").collect()))
        )
        return profile.selectExpr(f"{literal(table)} AS table_name", "*")

    return union_by_name(run_concurrently(spark, downcast_and_save, tables))
