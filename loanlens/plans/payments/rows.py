"""Row-level payment features and extracts."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.scalars import (
    flag,
    positive_part,
    safe_divide,
    value_or_zero,
    within_months,
)
from loanlens.operators.cohorts import with_group_aggregates, with_window_aggregates
from loanlens.operators.columns import derive_columns, project
from loanlens.operators.ordering import first_rows
from loanlens.operators.sequences import top_k_per_group
from loanlens.sources.inputs import read_table
from loanlens.sources.schemas import APPLICANT_KEY, LOAN_KEYS, PREVIOUS_LOAN_KEY

PAYMENTS_TABLE = "installments_payments"
TRIAL_RUN_ROWS = 30_000

PAID_LATE = "days_entry_payment > days_instalment"
PAID_EARLY = "days_entry_payment < days_instalment"

# A flagged payment is significant if it covers more than this share of its instalment.
SIGNIFICANT_SHARE = 0.05

# Partial payments of an instalment share a due day, so all these columns are needed for a deterministic sort order.
RECENCY_ORDER = (
    "days_instalment",
    PREVIOUS_LOAN_KEY,
    "num_instalment_number",
    "days_entry_payment",
    "amt_payment",
    "amt_instalment",
)

# Overpayment amount, days past due (dpd) and days before due (dbd).
TIMING_FEATURES = {
    "paid_over_amount": "amt_payment - amt_instalment",
    "dpd": positive_part("days_entry_payment - days_instalment"),
    "dbd": positive_part("days_instalment - days_entry_payment"),
}
FLAGS = {
    "paid_over": flag("paid_over_amount > 0"),
    "dpd_7": flag("dpd > 7"),
    "dpd_15": flag("dpd > 15"),
}


def late_payment_exprs(condition: str) -> dict[str, str]:
    """Build expressions for the ``late_payment`` flag, its payment-to-instalment ratio and its significance flag."""
    ratio_expr = value_or_zero(condition, safe_divide("amt_payment", "amt_instalment"))
    return {
        "late_payment": flag(condition),
        "late_payment_ratio": ratio_expr,
        "significant_late_payment": flag(f"{ratio_expr} > {SIGNIFICANT_SHARE}"),
    }


def with_payment_features(
    payments: DataFrame, skip_skew_check: bool = False
) -> DataFrame:
    """Add timing features and flags to each payment, and compare its instalment's amount due with the total paid.

    ``skip_skew_check`` disables hot key detection, for callers that have already filtered out skewed loan keys.
    """
    instalment_keys = [*LOAN_KEYS, "num_instalment_number"]
    agg_exprs = {"amt_payment_grouped": "sum(coalesce(amt_payment, 0))"}
    if skip_skew_check:
        payments_with_totals = with_window_aggregates(
            payments, instalment_keys, agg_exprs
        )
    else:
        payments_with_totals = with_group_aggregates(
            payments, instalment_keys, agg_exprs, cluster_by=LOAN_KEYS
        )
    shortfall_exprs = {
        "payment_difference": "amt_instalment - amt_payment_grouped",
        "payment_ratio": safe_divide("amt_instalment", "amt_payment_grouped"),
    }
    return derive_columns(
        payments_with_totals, shortfall_exprs | TIMING_FEATURES, FLAGS
    )


def payment_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every payment with its instalment's total paid, shortfall, days late or early, and flags."""
    return with_payment_features(read_table(spark, data_dir, PAYMENTS_TABLE))


def recent_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full payment history of every loan that had an instalment due in the last 36 months."""
    payments = read_table(spark, data_dir, PAYMENTS_TABLE)
    payments_with_last_due = with_group_aggregates(
        payments, LOAN_KEYS, {"last_due": "max(days_instalment)"}
    )
    recent_loan_payments = payments_with_last_due.where(within_months("last_due", 36))
    return project(
        recent_loan_payments,
        payments.columns,
        {"within_18m": within_months("last_due", 18)},
    )


def newest_payments(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Return each applicant's ``count`` most recent payments, ranked by recency starting at 1."""
    return top_k_per_group(
        read_table(spark, data_dir, PAYMENTS_TABLE),
        [APPLICANT_KEY],
        RECENCY_ORDER,
        count,
        "recency",
    )


def limited_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = PAYMENTS_TABLE,
    row_limit: int = TRIAL_RUN_ROWS,
) -> DataFrame:
    """Deterministically limit an input table to its first ``row_limit`` rows, for a trial run."""
    return first_rows(read_table(spark, data_dir, table), row_limit)
