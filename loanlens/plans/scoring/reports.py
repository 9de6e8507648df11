"""Diagnostics for a default risk model cross-validated on the application features. Each job saves its models."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling.params import BoostingParams
from loanlens.modeling.validation import CrossValidation, cross_validate
from loanlens.operators.columns import derive_columns
from loanlens.plans.applications.features import build_application_features
from loanlens.plans.scoring.schedules import (
    APPLICATION_BOOSTING_PARAMS,
    DEFAULT_RISK_SPEC,
)
from loanlens.runtime import checkpoint
from loanlens.sources.inputs import Inputs
from loanlens.sources.outputs import Outputs


def _run_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    params: BoostingParams,
    track_training: bool = False,
) -> CrossValidation:
    features_df = checkpoint(build_application_features(Inputs(spark, data_dir)))
    return cross_validate(
        features_df,
        DEFAULT_RISK_SPEC,
        Outputs(spark, output_dir),
        params,
        track_training=track_training,
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = APPLICATION_BOOSTING_PARAMS,
) -> DataFrame:
    """Rank the predictors by split gain, averaged over folds, and export the importances."""
    result = _run_cross_validation(spark, data_dir, output_dir, params)
    result.export_importance()
    # The unpartitioned window holds only one row per predictor.
    return derive_columns(
        result.importance(),
        {"gain_rank": "row_number() OVER (ORDER BY gain DESC, feature)"},
    )


def fold_auc_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = APPLICATION_BOOSTING_PARAMS,
) -> DataFrame:
    """Report validation AUC per fold and pooled (as fold 0), and export the out-of-fold predictions."""
    result = _run_cross_validation(spark, data_dir, output_dir, params)
    result.export_out_of_fold()
    return result.auc_report()


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = APPLICATION_BOOSTING_PARAMS,
) -> DataFrame:
    """Report training and validation AUC per fold and boosting round, to show where overfitting begins."""
    return _run_cross_validation(
        spark, data_dir, output_dir, params, track_training=True
    ).curve.drop("is_best")


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: BoostingParams = APPLICATION_BOOSTING_PARAMS,
) -> DataFrame:
    """Train until validation AUC stops improving or the round limit is reached, and report each model's best round."""
    return _run_cross_validation(spark, data_dir, output_dir, params).stopping_report()
