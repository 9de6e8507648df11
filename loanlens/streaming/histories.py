"""Incrementally update payment, card and bureau report features. Rows may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.columns import aggregate, derive_columns, project
from loanlens.operators.joins import build_key_filter
from loanlens.operators.recipes import Measure, build_measures, summarize
from loanlens.operators.sequences import latest_row_per_group
from loanlens.plans.bureau.loans import IN_ARREARS, STATUS_INDICATORS
from loanlens.plans.cards.features import SNAPSHOT_RATIOS, SNAPSHOTS
from loanlens.plans.payments.rows import FLAGS, PAYMENTS_TABLE, TIMING_FEATURES
from loanlens.runtime import checkpoint
from loanlens.sources.inputs import read_table_stream, read_table
from loanlens.sources.outputs import Outputs
from loanlens.sources.schemas import APPLICANT_KEY, BUREAU_LOAN_KEY, LOAN_KEYS
from loanlens.streaming.sinks import TriggerConfig, upsert_changes

# Payment aggregations that need only fixed-size state per applicant.
PAYMENT_AGGREGATIONS = {
    "sk_id_prev": ["size"],
    "amt_payment": ["min", "max", "mean", "sum"],
    "amt_instalment": ["sum"],
    "days_entry_payment": ["max"],
    "dpd": ["max", "mean", "var"],
    "dpd_7": ["mean"],
    "dpd_15": ["mean"],
}

# State columns per card, in the sort order that determines the latest snapshot.
CARD_STATE_COLUMNS = (
    "months_balance",
    "amt_balance",
    "amt_credit_limit_actual",
    "sk_dpd",
)

REPORT_SHARES = {
    "status_0": STATUS_INDICATORS["status_0"],
    "status_12345": IN_ARREARS,
    "status_c": STATUS_INDICATORS["status_c"],
}


def stream_payment_features(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each applicant's payment totals and days-past-due features as payment files arrive."""
    payments_df = derive_columns(
        read_table_stream(
            spark, landing_dir, PAYMENTS_TABLE, trigger_config.files_per_batch
        ),
        TIMING_FEATURES,
        FLAGS,
    )
    features_df = summarize(
        payments_df, [APPLICANT_KEY], build_measures("ins_", PAYMENT_AGGREGATIONS)
    )
    return upsert_changes(
        features_df,
        Outputs(spark, output_dir).table("payment_features", [APPLICANT_KEY]),
        trigger_config,
    )


def stream_latest_card_balance(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each card's latest balance and credit utilization. Late data for older months never overwrites them."""
    snapshots_df = project(
        read_table_stream(
            spark, landing_dir, SNAPSHOTS, trigger_config.files_per_batch
        ),
        [*LOAN_KEYS, *CARD_STATE_COLUMNS],
    )
    latest_df = derive_columns(
        latest_row_per_group(snapshots_df, LOAN_KEYS, "months_balance"),
        {"limit_use": SNAPSHOT_RATIOS["limit_use"]},
    )
    return upsert_changes(
        latest_df,
        Outputs(spark, output_dir).table("card_balances", LOAN_KEYS),
        trigger_config,
    )


def stream_bureau_arrears(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each applicant's arrears rates as monthly reports arrive for the bureau loans in ``data_dir``.

    The streaming state holds per-loan rates. Each micro-batch upserts the changed loans, then recomputes the
    averages over stored loans for the affected applicants only. The first run saves the loan-to-applicant mapping.
    Both tables are sorted by their lookup key and filtered to the micro-batch's keys before any join.
    """
    outputs = Outputs(spark, output_dir)
    owners_table = outputs.table("bureau_loan_owners", sorted_by=BUREAU_LOAN_KEY)
    if not owners_table.exists():
        owners_table.replace(
            project(
                read_table(spark, data_dir, "bureau"), [BUREAU_LOAN_KEY, APPLICANT_KEY]
            )
        )
    loans_table = outputs.table(
        "bureau_loan_arrears", [BUREAU_LOAN_KEY], sorted_by=APPLICANT_KEY
    )
    loan_measures = [
        Measure("n_reports", "1", "size"),
        Measure("newest_month", "months_balance", "max"),
        *(Measure(name, sql, "mean") for name, sql in REPORT_SHARES.items()),
    ]
    applicant_aggs = {
        "n_loans": "count(*)",
        "n_reports": "sum(n_reports)",
        "newest_month": "max(newest_month)",
        **{f"{name}_mean": f"avg({name})" for name in REPORT_SHARES},
    }

    def upsert_loans_and_reaggregate(changed_loans_df: DataFrame) -> DataFrame:
        # Checkpoint first: the state store commits only if its output is fully consumed exactly once.
        checkpointed_df = checkpoint(changed_loans_df)
        joined_df = checkpoint(
            owners_table.read(build_key_filter(checkpointed_df, BUREAU_LOAN_KEY)).join(
                checkpointed_df, BUREAU_LOAN_KEY
            )
        )
        loans_table.upsert(joined_df)
        return aggregate(
            loans_table.read(build_key_filter(joined_df, APPLICANT_KEY)),
            [APPLICANT_KEY],
            applicant_aggs,
        )

    reports_df = read_table_stream(
        spark, landing_dir, "bureau_balance", trigger_config.files_per_batch
    )
    arrears_table = outputs.table("bureau_arrears", [APPLICANT_KEY])
    return upsert_changes(
        summarize(reports_df, [BUREAU_LOAN_KEY], loan_measures),
        arrears_table,
        trigger_config,
        upsert_loans_and_reaggregate,
    )
