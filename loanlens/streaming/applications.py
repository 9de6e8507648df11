"""Enrich and score new applications as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling.model import MEAN_PREDICTION, FoldModels
from loanlens.modeling.params import BoostingParams
from loanlens.modeling.validation import cross_validate
from loanlens.operators.codes import encode, fit_code_book
from loanlens.operators.columns import derive_columns, project
from loanlens.operators.joins import join_features, build_key_filter
from loanlens.operators.recipes import build_measures, summarize
from loanlens.plans.applications.features import CATEGORY_COLUMNS, build_row_features
from loanlens.plans.bureau.features import DEBT_RATIOS
from loanlens.plans.combined.comparisons import COMPARISONS
from loanlens.plans.scoring.schedules import (
    APPLICATION_BOOSTING_PARAMS,
    DEFAULT_RISK_SPEC,
)
from loanlens.runtime import checkpoint
from loanlens.sources.inputs import read_table_stream, read_table
from loanlens.sources.outputs import Outputs
from loanlens.sources.schemas import APPLICANT_KEY, SCHEMAS
from loanlens.streaming.sinks import TriggerConfig, append_batches, append_rows

CODE_BOOK_TABLE = "model_code_book"

# Precomputed history features, keyed by source table.
HISTORY_MEASURES = {
    "bureau": build_measures(
        "bureau_", {"amt_credit_sum": ["mean", "sum"], "amt_credit_sum_debt": ["sum"]}
    ),
    "installments_payments": build_measures(
        "ins_", {"sk_id_prev": ["size"], "amt_payment": ["mean"]}
    ),
}

ENRICHED_COLUMNS = """
    credit_to_annuity_ratio ext_sources_mean bureau_debt_over_credit bureau_income_credit_ratio
    ins_sk_id_prev_size payment_mean_to_annuity_ratio
""".split()


def stream_application_enrichment(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each valid new application, enriched with its history features and derived ratios.

    The first run computes and saves the features from the history tables in ``data_dir``; later runs reuse them.
    They are sorted by applicant, and each micro-batch filters them to its own applicants before the join.
    """
    outputs = Outputs(spark, output_dir)
    summary_tables = []
    for name, measures in HISTORY_MEASURES.items():
        summary_table = outputs.table(f"{name}_summary", sorted_by=APPLICANT_KEY)
        if not summary_table.exists():
            summary_table.replace(
                summarize(read_table(spark, data_dir, name), [APPLICANT_KEY], measures)
            )
        summary_tables.append(summary_table)
    ratio_exprs = {
        name: sql
        for name, sql in (DEBT_RATIOS | COMPARISONS).items()
        if name in ENRICHED_COLUMNS
    }

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        key_filter = build_key_filter(batch_df, APPLICANT_KEY)
        joined_df = join_features(
            build_row_features(batch_df),
            [table.read(key_filter) for table in summary_tables],
            APPLICANT_KEY,
        )
        return project(
            derive_columns(joined_df, ratio_exprs), [APPLICANT_KEY, *ENRICHED_COLUMNS]
        )

    applications_df = read_table_stream(
        spark, landing_dir, "application_test", trigger_config.files_per_batch
    )
    return append_batches(
        applications_df, outputs, "enriched_applications", trigger_config, enrich_batch
    )


def train_application_models(
    applications_df: DataFrame, outputs: Outputs, params: BoostingParams
) -> None:
    """Fit and save the category encodings and fold models, using only the declared application columns."""
    declared_columns = [
        name for name in applications_df.columns if name in SCHEMAS["application_train"]
    ]
    features_df = checkpoint(
        build_row_features(project(applications_df, declared_columns))
    )
    code_book_df = outputs.save(
        CODE_BOOK_TABLE, fit_code_book(features_df, CATEGORY_COLUMNS, APPLICANT_KEY)
    )
    cross_validate(
        encode(features_df, code_book_df, CATEGORY_COLUMNS),
        DEFAULT_RISK_SPEC,
        outputs,
        params,
    )


def score_applications(applications_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Score the valid applications in a batch or streaming DataFrame using the saved encodings and models."""
    encoded_df = encode(
        build_row_features(applications_df),
        outputs.table(CODE_BOOK_TABLE).read(),
        CATEGORY_COLUMNS,
    )
    scored_df = FoldModels.load(outputs).with_fold_predictions(encoded_df)
    return scored_df.selectExpr(
        APPLICANT_KEY, f"{MEAN_PREDICTION} AS prediction", "fold_predictions"
    )


def stream_application_scores(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
    params: BoostingParams = APPLICATION_BOOSTING_PARAMS,
) -> DataFrame:
    """Append each valid new application's probability of default, averaged over the fold models.

    The first run trains the models on the labelled applications in ``data_dir``; later runs load them.
    """
    outputs = Outputs(spark, output_dir)
    if not FoldModels.is_saved(outputs):
        train_application_models(
            read_table(spark, data_dir, "application_train"), outputs, params
        )
    applications_df = read_table_stream(
        spark, landing_dir, "application_test", trigger_config.files_per_batch
    )
    return append_rows(
        score_applications(applications_df, outputs),
        outputs,
        "application_scores",
        trigger_config,
    )
