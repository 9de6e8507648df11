"""Backfill point-in-time features for previous applications as of each decision day.

Each previous application becomes a training or audit row with no leakage of post-decision data.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.scalars import (
    DAYS_PER_MONTH,
    indicator,
    positive_part,
    safe_divide,
)
from loanlens.operators.as_of import History, with_features_as_of
from loanlens.operators.columns import derive_columns, project
from loanlens.operators.recipes import AggregationSpec, build_measures
from loanlens.sources.inputs import Inputs
from loanlens.sources.outputs import Outputs
from loanlens.sources.schemas import APPLICANT_KEY, PREVIOUS_LOAN_KEY

DECISION_DAY = "days_decision"
RECENT_MONTHS = 12

_MONTH_AS_DAY = f"BIGINT(months_balance) * {DAYS_PER_MONTH}"

# Column prefix -> (source table, event day expression, full-history aggregations, recent-window aggregations).
HISTORIES: dict[str, tuple[str, str, AggregationSpec, AggregationSpec]] = {
    "prev_": (
        "previous_application",
        DECISION_DAY,
        {
            PREVIOUS_LOAN_KEY: ["size"],
            "refused": ["mean"],
            "amt_annuity": ["mean"],
            "days_since": ["min"],
        },
        {"amt_credit": ["sum"]},
    ),
    "bureau_": (
        "bureau",
        "days_credit",
        {"sk_id_bureau": ["size"], "days_since": ["mean"], "amt_credit_sum": ["sum"]},
        {"amt_credit_sum": ["max"]},
    ),
    "ins_": (
        "installments_payments",
        "days_entry_payment",
        {
            PREVIOUS_LOAN_KEY: ["size", "nunique"],
            "amt_payment": ["sum"],
            "dpd": ["max", "mean", "var"],
        },
        {PREVIOUS_LOAN_KEY: ["size"], "amt_payment": ["sum"], "dpd": ["max"]},
    ),
    "pos_": (
        "pos_cash_balance",
        _MONTH_AS_DAY,
        {"months_balance": ["size"], "sk_dpd": ["max"]},
        {"sk_dpd": ["mean"]},
    ),
    "cc_": (
        "credit_card_balance",
        _MONTH_AS_DAY,
        {"amt_balance": ["max"], "limit_use": ["mean"]},
        {"limit_use": ["max"]},
    ),
}

_DERIVED_COLUMNS = {
    "refused": indicator("name_contract_status", "Refused"),
    "dpd": positive_part("days_entry_payment - days_instalment"),
    "limit_use": safe_divide("amt_balance", "amt_credit_limit_actual"),
}


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the five history tables over the rows before each previous application's decision day, and save the result."""
    inputs, histories = Inputs(spark, data_dir), []
    for prefix, (table, day_expr, full_history_spec, recent_spec) in HISTORIES.items():
        # days_since is relative to day 0 here, and is shifted to the decision day after aggregation.
        derived_exprs = {**_DERIVED_COLUMNS, "days_since": f"0L - {day_expr}"}
        measures_by_lookback = {
            None: build_measures(prefix, full_history_spec, inputs=derived_exprs),
            RECENT_MONTHS
            * DAYS_PER_MONTH: build_measures(
                f"{prefix}last{RECENT_MONTHS}m_", recent_spec, inputs=derived_exprs
            ),
        }
        histories.append(History(inputs.read(table), day_expr, measures_by_lookback))
    decisions = project(
        inputs.read("previous_application"),
        [PREVIOUS_LOAN_KEY, APPLICANT_KEY, DECISION_DAY],
    )
    features = with_features_as_of(decisions, APPLICANT_KEY, DECISION_DAY, histories)
    days_since_exprs = {
        name: f"{name} + {DECISION_DAY}"
        for name in features.columns
        if "days_since" in name
    }
    return Outputs(spark, output_dir).save(
        "point_in_time_features", derive_columns(features, days_since_exprs)
    )
