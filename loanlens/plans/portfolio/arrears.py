"""Roll rate and vintage analysis, used to choose the default definition and performance window.

Both reports start from one row per loan and month, so per-loan window partitions are bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.quoting import literal
from loanlens.functions.scalars import band
from loanlens.operators.columns import aggregate, derive_columns, union_by_name
from loanlens.sources.inputs import read_table
from loanlens.sources.schemas import PREVIOUS_LOAN_KEY

PRODUCTS = {"loan": "pos_cash_balance", "card": "credit_card_balance"}

# Inclusive upper bound of each arrears bucket, in days past due. Larger values fall into a final, open-ended bucket.
BUCKET_EDGES = (0, 30, 60, 90)

_LOAN = ["product", PREVIOUS_LOAN_KEY]


def _load_monthly_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum ``dpd`` per loan and ``month``, dropping snapshots with a null loan key, month or DPD."""
    snapshots = (
        read_table(spark, data_dir, table).selectExpr(
            f"{literal(product)} AS product",
            PREVIOUS_LOAN_KEY,
            "BIGINT(months_balance) AS month",
            "sk_dpd",
        )
        for product, table in PRODUCTS.items()
    )
    return aggregate(
        union_by_name(snapshots).dropna(), [*_LOAN, "month"], {"dpd": "max(sk_dpd)"}
    )


def arrears_roll_rates(
    spark: SparkSession, data_dir: str, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Compute month-over-month roll rates between arrears buckets for loans and cards.

    The first bucket with a low cure rate marks the default threshold. Only consecutive monthly snapshots are compared.
    """
    bucketed_df = derive_columns(
        _load_monthly_dpd(spark, data_dir),
        {"from_bucket": band("dpd", edges, len(edges) + 1, 0)},
    )
    loan_window = f"OVER (PARTITION BY {', '.join(_LOAN)} ORDER BY month)"
    to_bucket_expr = f"IF(lead(month) {loan_window} = month + 1, lead(from_bucket) {loan_window}, NULL)"
    transitions = derive_columns(bucketed_df, {"to_bucket": to_bucket_expr}).where(
        "to_bucket IS NOT NULL"
    )
    transition_counts = aggregate(
        transitions, ["product", "from_bucket", "to_bucket"], {"n_moves": "count(*)"}
    )
    return derive_columns(
        transition_counts,
        {
            "roll_rate": "n_moves / sum(n_moves) OVER (PARTITION BY product, from_bucket)"
        },
    )


def vintage_curves(
    spark: SparkSession, data_dir: str, bad_days: int = 30, vintage_months: int = 12
) -> DataFrame:
    """Compute the cumulative bad rate (ever over ``bad_days`` days past due) by product, vintage and months on book.

    A loan is observed from its first snapshot to its last, and its ``vintage`` is the first month of its origination
    period. ``bad_share`` is the Kaplan-Meier estimate, so recent or repaid loans are right-censored at their last
    snapshot. Rows are emitted only for ages at which a loan went bad or was censored; the rate is constant in between.
    """
    lifecycle_exprs = {
        "opened": "min(month)",
        "last_seen": "max(month)",
        "went_bad": f"min(IF(dpd > {bad_days}, month, NULL))",
    }
    vintage_exprs = {
        "vintage": f"opened - pmod(opened, {vintage_months})",
        "months_on_book": "coalesce(went_bad, last_seen) - opened",
    }
    loans = derive_columns(
        aggregate(_load_monthly_dpd(spark, data_dir), _LOAN, lifecycle_exprs),
        vintage_exprs,
    )
    exit_counts = aggregate(
        loans,
        ["product", *vintage_exprs],
        {"n_leaving": "count(*)", "n_gone_bad": "count(went_bad)"},
    )
    vintage_window = (
        "OVER (PARTITION BY product, vintage ORDER BY months_on_book {})".format
    )
    survival_expr = f"exp(sum(ln(1 - n_gone_bad / n_at_risk)) {vintage_window('ASC')})"
    bad_rate_exprs = {
        "bad_share": f"IF(n_gone_bad = n_at_risk, 1, 1 - {survival_expr})"
    }
    return derive_columns(
        exit_counts,
        {"n_at_risk": f"sum(n_leaving) {vintage_window('DESC')}"},
        bad_rate_exprs,
    ).drop("n_leaving")
