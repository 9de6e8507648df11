"""Alternative peer group statistics, and validation of the bands that define the peer groups."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.cohorts import fit_cohorts, with_cohort_statistics
from loanlens.operators.columns import derive_columns, project
from loanlens.operators.recipes import Measure, summarize
from loanlens.plans.applications.cleaning import clean_applications, union_applications
from loanlens.plans.applications.features import (
    BANDS,
    PEER_GROUPS,
    PEER_VALUES,
    peer_measures,
    with_ratios_and_bands,
    with_score_summaries,
)
from loanlens.sources.inputs import Inputs, read_table
from loanlens.sources.schemas import APPLICANT_KEY, LABEL


def cohort_stats_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add peer statistics to test applications, fitted on the training set only to avoid data leakage."""
    train_df = with_score_summaries(
        with_ratios_and_bands(
            clean_applications(read_table(spark, data_dir, "application_train"))
        )
    )
    test_df = with_ratios_and_bands(read_table(spark, data_dir, "application_test"))
    measures = [
        Measure("n_peers", "1", "size"),
        *peer_measures("", ["ext_sources", "income", "credit_to_annuity"]),
    ]
    enriched_df = fit_cohorts(train_df, PEER_GROUPS["group1_"], measures).join_onto(
        test_df
    )
    enriched_df = derive_columns(enriched_df, {"n_peers": "coalesce(n_peers, 0)"})
    return project(
        enriched_df,
        [APPLICANT_KEY, "age_range", *(measure.name for measure in measures)],
    )


def approx_cohort_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add approximate peer group medians to each application, using single-pass sketches (rank error within 0.1%)."""
    applications = with_ratios_and_bands(
        clean_applications(union_applications(Inputs(spark, data_dir)))
    )
    measures = [
        Measure("cohort_size", "1", "size"),
        *(
            Measure(f"{name}_median", PEER_VALUES[name], "approx_median")
            for name in ("income", "credit", "annuity")
        ),
    ]
    enriched_df = with_cohort_statistics(applications, PEER_GROUPS["group2_"], measures)
    return project(
        enriched_df,
        [
            APPLICANT_KEY,
            "credit_to_annuity_group",
            *(measure.name for measure in measures),
        ],
    )


def default_rate_by_age_and_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by age band and loan-term band, to check how well the bands separate risk."""
    labelled_df = clean_applications(
        read_table(spark, data_dir, "application_train")
    ).where(f"{LABEL} IS NOT NULL")
    measures = [
        Measure("n_rows", LABEL, "size"),
        Measure("n_defaults", LABEL, "sum"),
        Measure("default_rate", LABEL, "mean"),
        Measure("income_median", "amt_income_total", "median"),
    ]
    return summarize(with_ratios_and_bands(labelled_df), list(BANDS), measures)
