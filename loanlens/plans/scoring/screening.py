"""Univariate screening: how well each column separates defaults from repaid loans, without fitting a model."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling.auc import roc_auc, approx_roc_auc_by_group
from loanlens.modeling.validation import POOLED
from loanlens.operators.columns import (
    aggregate,
    derive_columns,
    melt,
    numeric_columns,
    project,
)
from loanlens.plans.applications.cleaning import nullify_sentinels
from loanlens.plans.applications.features import EXTERNAL_SCORES
from loanlens.runtime import local_table
from loanlens.sources.inputs import read_table
from loanlens.sources.schemas import APPLICANT_KEY, LABEL

# Negated because a higher external score means lower risk.
_RISK_SCORE = "-score"

_CLASS_REPORT = {
    "n_defaults": "coalesce(n_positive, 0)",
    "n_repaid": "coalesce(n_negative, 0)",
    "auc": "auc",
}


def _load_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train").where(
        f"{LABEL} IS NOT NULL"
    )


def _load_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = melt(
        _load_labelled_applications(spark, data_dir),
        [APPLICANT_KEY, LABEL],
        EXTERNAL_SCORES,
        "score",
        "DOUBLE",
    )
    return scores.withColumnRenamed("column_name", "score_name")


def roc_auc_by_fold(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Compute each external score's exact AUC per fold (assigned by id modulo ``n_folds``) and pooled as fold 0."""
    keys = ["score_name", "fold"]
    fold_expr = f"INT(pmod({APPLICANT_KEY}, {n_folds})) + 1"
    scores = derive_columns(
        _load_external_scores(spark, data_dir),
        {"fold": f"explode(array({POOLED}, {fold_expr}))"},
    )
    all_keys = local_table(
        spark,
        product(EXTERNAL_SCORES, range(n_folds + 1)),
        "score_name string, fold int",
    )
    return project(
        all_keys.join(roc_auc(scores, keys, LABEL, _RISK_SCORE), keys, "left"),
        keys,
        _CLASS_REPORT,
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each external score's AUC to within 0.0012 in one pass, without sorting the applications."""
    aucs = approx_roc_auc_by_group(
        _load_external_scores(spark, data_dir), ["score_name"], LABEL, _RISK_SCORE
    )
    all_keys = local_table(spark, product(EXTERNAL_SCORES), "score_name string")
    return project(
        all_keys.join(aucs, "score_name", "left"), ["score_name"], _CLASS_REPORT
    )


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric application column to detect noise; 0.5 means no signal."""
    applications = nullify_sentinels(_load_labelled_applications(spark, data_dir))
    features = [
        name
        for name in numeric_columns(applications)
        if name not in (APPLICANT_KEY, LABEL)
    ]
    aucs = roc_auc(
        melt(applications, [LABEL], features, "value", "DOUBLE"),
        ["column_name"],
        LABEL,
        "value",
    )
    null_counts = aggregate(
        applications, [], {name: f"count(*) - count(`{name}`)" for name in features}
    )
    report_exprs = {
        "feature": "column_name",
        "n_present": "coalesce(n_positive + n_negative, 0)",
        "n_missing": "n_missing",
        "n_distinct": "coalesce(n_distinct, 0)",
        "auc": "auc",
    }
    return project(
        melt(null_counts, [], features, "n_missing", "BIGINT").join(
            aucs, "column_name", "left"
        ),
        [],
        report_exprs,
    )
