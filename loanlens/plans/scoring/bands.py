"""Binned credit risk reports: weight of evidence, feature drift and approval cutoffs."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling.binning import DEFAULT_BINS, binned_counts, with_divergence
from loanlens.operators.columns import (
    aggregate,
    numeric_columns,
    project,
    string_columns,
)
from loanlens.plans.applications.cleaning import clean_applications, union_applications
from loanlens.plans.applications.features import EXTERNAL_SCORES
from loanlens.sources.inputs import Inputs
from loanlens.sources.schemas import APPLICANT_KEY, LABEL, EXTRA_ID_COLUMNS

_OUTCOME_CONDITIONS = {"n_repaid": f"{LABEL} = 0", "n_defaults": f"{LABEL} = 1"}
_ORIGIN_CONDITIONS = {"n_train": "origin = 'train'", "n_test": "origin = 'test'"}


def _load_valid_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_applications(union_applications(Inputs(spark, data_dir)))


def _feature_columns(applications: DataFrame) -> list[str]:
    binnable = (*numeric_columns(applications), *string_columns(applications))
    return [
        name
        for name in binnable
        if name not in (APPLICANT_KEY, LABEL, "origin", *EXTRA_ID_COLUMNS)
    ]


def weight_of_evidence(
    spark: SparkSession, data_dir: str, n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute the weight of evidence per bin or category, and the information value, of each application column.

    ``woe`` is positive where the repayment rate is above average. Unlike AUC, ``information_value`` also handles
    string columns, missing values and non-monotonic risk.
    """
    labelled = _load_valid_applications(spark, data_dir).where(f"{LABEL} IS NOT NULL")
    bins = with_divergence(
        binned_counts(
            labelled, _feature_columns(labelled), _OUTCOME_CONDITIONS, n_bins=n_bins
        ),
        *_OUTCOME_CONDITIONS,
    )
    return bins.withColumnsRenamed(
        {"log_ratio": "woe", "divergence": "information_value"}
    )


def feature_drift(
    spark: SparkSession, data_dir: str, n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Measure each column's drift between the training data and the new applications, before scoring.

    A ``stability_index`` (PSI) above 0.25 is a common threshold for retraining. ``n_unseen`` counts the new rows in
    bins with no training rows, such as an unseen category.
    """
    applications = _load_valid_applications(spark, data_dir)
    bins = binned_counts(
        applications,
        _feature_columns(applications),
        _ORIGIN_CONDITIONS,
        _ORIGIN_CONDITIONS["n_train"],
        n_bins,
    )
    missing_share = (
        "try_divide(sum(IF(bin IS NULL AND category IS NULL, {0}, 0)), sum({0}))".format
    )
    report_exprs = {
        "n_bins": "count(*)",
        "n_unseen": "sum(IF(n_train = 0, n_test, 0))",
        "train_missing_share": missing_share("n_train"),
        "test_missing_share": missing_share("n_test"),
        "stability_index": "max(divergence)",
    }
    return aggregate(
        with_divergence(bins, *_ORIGIN_CONDITIONS), ["feature"], report_exprs
    )


def approval_cutoffs(
    spark: SparkSession, data_dir: str, n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Report approval volume and default rate using the lower bound of each external score band as the cutoff.

    Applications missing the score or the label are excluded. ``separation`` is the approval rate of repaid loans
    minus that of defaults; its maximum is the Kolmogorov-Smirnov statistic over the bands.
    """
    labelled = _load_valid_applications(spark, data_dir).where(f"{LABEL} IS NOT NULL")
    bands = binned_counts(
        labelled, EXTERNAL_SCORES, _OUTCOME_CONDITIONS, n_bins=n_bins
    ).where("bin IS NOT NULL")
    # Each window partition (one score) has at most n_bins rows.
    approved = "sum({}) OVER (PARTITION BY feature ORDER BY bin DESC)".format
    total = "sum({}) OVER (PARTITION BY feature)".format

    def approval_rate(count_expr: str) -> str:
        return f"try_divide({approved(count_expr)}, {total(count_expr)})"

    report_exprs = {
        "score_name": "feature",
        "band": "bin",
        "cutoff": "low",
        "n_approved": approved("n_repaid + n_defaults"),
        "approval_rate": approval_rate("n_repaid + n_defaults"),
        "default_rate": f"try_divide({approved('n_defaults')}, {approved('n_repaid + n_defaults')})",
        "separation": f"{approval_rate('n_repaid')} - {approval_rate('n_defaults')}",
    }
    return project(bands, [], report_exprs)
