"""Model-agnostic training inputs: predictor vectors and fold assignments."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling.folds import DEFAULT_SEED, FoldConfig
from loanlens.operators.columns import derive_columns
from loanlens.plans.applications.features import build_application_features
from loanlens.plans.scoring.schedules import DEFAULT_RISK_SPEC
from loanlens.runtime import local_table
from loanlens.sources.inputs import Inputs, read_table
from loanlens.sources.outputs import Outputs
from loanlens.sources.schemas import APPLICANT_KEY, LABEL


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the application features into one ordered predictor vector and label per application.

    The saved ``predictors`` table maps vector positions to names and flags the categorical predictors.
    """
    features_df = build_application_features(Inputs(spark, data_dir))
    names = DEFAULT_RISK_SPEC.predictor_names(features_df)
    metadata = [
        (position, name, name in DEFAULT_RISK_SPEC.categories)
        for position, name in enumerate(names)
    ]
    schema = "position int, name string, is_category boolean"
    Outputs(spark, output_dir).table("predictors").replace(
        local_table(spark, metadata, schema)
    )
    return derive_columns(
        DEFAULT_RISK_SPEC.matrix(features_df),
        {"n_missing": "size(filter(predictors, value -> value IS NULL))"},
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled applications to reproducible, shuffled folds of equal size."""
    return FoldConfig(n_folds, seed).assign(
        read_table(spark, data_dir, "application_train"), APPLICANT_KEY, LABEL
    )


def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled applications to reproducible, shuffled folds, stratified to preserve the default rate."""
    fold_config = FoldConfig(n_folds, seed, stratified=True)
    return fold_config.assign(
        read_table(spark, data_dir, "application_train"), APPLICANT_KEY, LABEL
    )
