"""Shuffled, equal-sized cross-validation folds, determined only by the seed, the ids and (if stratified) the labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanlens.functions.quoting import quoted
from loanlens.operators.columns import keys_not_null, project
from loanlens.operators.ordering import ascending, with_row_index

DEFAULT_SEED = 737851


@dataclass(frozen=True)
class FoldConfig:
    """K-fold split settings for labelled rows. Stratification distributes each class evenly across folds."""

    count: int = 5
    seed: int = DEFAULT_SEED
    stratified: bool = False

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError("Cross-validation needs at least two folds")

    @property
    def numbers(self) -> range:
        return range(1, self.count + 1)

    def assign(self, df: DataFrame, id_column: str, label: str) -> DataFrame:
        """Return the unique id, label and ``fold`` of each labelled row, assigned round-robin in seeded hash order."""
        labelled_df = df.where(keys_not_null([label]))
        hashed_df = project(
            labelled_df,
            [id_column, label],
            {"_hash": f"xxhash64({self.seed}L, {quoted(id_column)})"},
        )
        indexed_df = with_row_index(
            hashed_df,
            [label] if self.stratified else [],
            ascending("_hash", id_column),
            "_place",
        )
        return project(
            indexed_df, [id_column, label], {"fold": f"INT(_place % {self.count}) + 1"}
        )


def fold_by_modulo(id_column: str, label: str, n_folds: int) -> str:
    """Return SQL for a 1-based fold derived from the id alone, so it is stable as rows are added. Null if unlabelled."""
    return f"IF({quoted(label)} IS NULL, NULL, INT(pmod({quoted(id_column)}, {n_folds})) + 1)"
