"""Exact and approximate distribution statistics and trends for each applicant's payments."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.aggregates import (
    SKETCH_ACCURACY,
    approx_distinct,
    distinct_sketch,
)
from loanlens.functions.scalars import within_months
from loanlens.operators.columns import (
    aggregate,
    to_select_exprs,
    derive_columns,
    project,
)
from loanlens.operators.recipes import value_where, build_measures, summarize
from loanlens.operators.sequences import history_trends
from loanlens.plans.payments.rows import PAID_LATE, PAYMENTS_TABLE, TIMING_FEATURES
from loanlens.sources.inputs import read_table
from loanlens.sources.schemas import APPLICANT_KEY, PREVIOUS_LOAN_KEY

PROFILE_STATISTICS = (
    "count",
    "sum",
    "mean",
    "min",
    "max",
    "median",
    "std",
    "skew",
    "kurt",
    "iqr",
)
LOOKBACK_MONTHS = (6, 12, 18, 24, 36)


def payment_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ``PROFILE_STATISTICS`` of each applicant's payment amounts."""
    measures = build_measures("", {"amt_payment": PROFILE_STATISTICS})
    return summarize(
        read_table(spark, data_dir, PAYMENTS_TABLE), [APPLICANT_KEY], measures
    )


def whole_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trends in days past due and days before due over each applicant's full payment history."""
    day_columns = ["days_instalment", "days_entry_payment"]
    payments = read_table(spark, data_dir, PAYMENTS_TABLE).dropna(subset=day_columns)
    return history_trends(
        derive_columns(payments, TIMING_FEATURES),
        [APPLICANT_KEY],
        day_columns,
        ["dpd", "dbd"],
    )


def approx_payment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each applicant's payments in a single pass (rank error within 0.1%)."""
    agg_exprs = {
        "n_values": "count(amt_payment)",
        "q": f"percentile_approx(amt_payment, array(0.25, 0.5, 0.75), {SKETCH_ACCURACY})",
    }
    quartiles_df = aggregate(
        read_table(spark, data_dir, PAYMENTS_TABLE), [APPLICANT_KEY], agg_exprs
    )
    quartile_exprs = {"q25": "q[0]", "q50": "q[1]", "q75": "q[2]", "iqr": "q[2] - q[0]"}
    return project(quartiles_df, [APPLICANT_KEY, "n_values"], quartile_exprs)


def approx_distinct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of loans, applicants and late loans with instalments in each lookback period.

    Each row is added only to the sketches of its shortest matching period; longer periods merge in the shorter ones.
    """
    distinct_exprs = {
        "n_loans": PREVIOUS_LOAN_KEY,
        "n_applicants": APPLICANT_KEY,
        "n_late_loans": value_where(PREVIOUS_LOAN_KEY, PAID_LATE),
    }
    when_clauses = " ".join(
        f"WHEN {within_months('days_instalment', months)} THEN {months}"
        for months in LOOKBACK_MONTHS
    )
    recent_payments = read_table(
        spark,
        data_dir,
        PAYMENTS_TABLE,
        where=within_months("days_instalment", max(LOOKBACK_MONTHS)),
    )
    sketches = aggregate(
        derive_columns(recent_payments, {"months": f"CASE {when_clauses} END"}),
        ["months"],
        {
            "n_rows": "count(*)",
            **{name: distinct_sketch(expr) for name, expr in distinct_exprs.items()},
        },
    )

    def build_period_struct(months: int) -> str:
        period_filter = f"months <= {months}"
        columns = {
            "lookback_months": str(months),
            "n_rows": f"coalesce(sum({value_where('n_rows', period_filter)}), 0)",
            **{
                name: approx_distinct(value_where(name, period_filter))
                for name in distinct_exprs
            },
        }
        return f"struct({', '.join(to_select_exprs(columns))})"

    periods = aggregate(
        sketches,
        [],
        {"periods": f"array({', '.join(map(build_period_struct, LOOKBACK_MONTHS))})"},
    )
    return periods.selectExpr("inline(periods)")
