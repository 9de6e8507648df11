"""Incrementally refresh the saved payment features without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.scalars import within_months
from loanlens.operators.columns import aggregate, derive_columns, project, union_by_name
from loanlens.operators.joins import semi_join
from loanlens.operators.narrowing import narrow
from loanlens.plans.payments.features import STAGE, build_payment_features
from loanlens.plans.payments.rows import PAYMENTS_TABLE
from loanlens.runtime import checkpoint
from loanlens.sources.inputs import read_table
from loanlens.sources.outputs import Outputs, SavedTable
from loanlens.sources.schemas import APPLICANT_KEY

LATEST_MONTH = within_months("days_entry_payment", 1)


def upsert_payment_features(
    feature_table: SavedTable, history: DataFrame, new_payments: DataFrame
) -> DataFrame:
    """Upsert features for applicants with new payments, and return each applicant's ``merge_action``.

    A new payment can complete an old instalment or change the latest loan, so affected applicants are
    recomputed from their full history. This also makes the merge idempotent.
    """
    affected_history = derive_columns(
        semi_join(history, new_payments, [APPLICANT_KEY]), {"is_new": "false"}
    )
    affected_payments = checkpoint(
        union_by_name(
            [affected_history, derive_columns(new_payments, {"is_new": "true"})]
        )
    )
    feature_table.upsert(
        narrow(build_payment_features(affected_payments.drop("is_new")))
    )
    return aggregate(
        affected_payments,
        [APPLICANT_KEY],
        {"merge_action": "IF(bool_and(is_new), 'inserted', 'updated')"},
    )


def refresh_installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest month's payments into the saved payment features, updating only the affected applicants.

    If the feature table does not exist, it is first built from the earlier payment history.
    """
    payments = read_table(spark, data_dir, PAYMENTS_TABLE)
    history = payments.where(f"({LATEST_MONTH}) IS NOT TRUE")
    feature_table = STAGE.table(Outputs(spark, output_dir))
    if not feature_table.exists():
        feature_table.replace(narrow(build_payment_features(history)))
    merge_actions = upsert_payment_features(
        feature_table, history, payments.where(LATEST_MONTH)
    )
    merged_df = (
        feature_table.read()
        .join(merge_actions, APPLICANT_KEY, "left")
        .fillna({"merge_action": "untouched"})
    )
    return project(merged_df, [APPLICANT_KEY, "merge_action", *STAGE.headline.split()])
