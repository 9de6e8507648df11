"""Select and order the feature table columns used for model training."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanlens.functions.quoting import array_of, quoted
from loanlens.operators.columns import numeric_columns, project


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles for a feature table. Every column except the id, label and ``ignored`` columns is a predictor."""

    id_column: str
    label: str
    categories: Collection[str] = ()
    ignored: Collection[str] = ()

    def predictor_names(self, df: DataFrame) -> list[str]:
        """Return the predictor names, sorted so the result does not depend on the input column order."""
        names = sorted(
            set(df.columns) - {self.id_column, self.label, *self.ignored}, key=str.lower
        )
        if non_numeric := sorted(set(names) - set(numeric_columns(df))):
            raise ValueError(
                f"Predictors must be numeric; encode or drop {non_numeric}"
            )
        return names

    def matrix(self, df: DataFrame) -> DataFrame:
        """Return the id, the label and a ``predictors`` array of raw values, preserving nulls."""
        predictors = array_of(map(quoted, self.predictor_names(df)), "DOUBLE")
        return project(df, [self.id_column, self.label], {"predictors": predictors})
