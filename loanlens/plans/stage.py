"""A stage of the feature build: one table with a row per application, which can be saved and reused."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.columns import project
from loanlens.operators.narrowing import narrow
from loanlens.sources import files
from loanlens.sources.inputs import Inputs
from loanlens.sources.outputs import Outputs, SavedTable
from loanlens.sources.schemas import APPLICANT_KEY

BUCKETS_SETTING = "spark.loanlens.stageBuckets"

_INPUT_BYTES_PER_BUCKET = 64 * 2**20
_MAX_BUCKETS = 2**16
# New stages reuse the bucket count of saved stages until the inputs outgrow it by more than this factor.
_MAX_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class Stage:
    """A feature table computed by ``build``. ``headline`` lists the features that ``run`` returns (default: all)."""

    name: str
    build: Callable[[Inputs], DataFrame]
    headline: str = ""

    def table(self, outputs: Outputs) -> SavedTable:
        """Return the stage's saved table in an output folder."""
        return outputs.table(self.name, [APPLICANT_KEY])

    def save(self, inputs: Inputs, outputs: Outputs) -> None:
        """Build the full table, downcast its types and save it bucketed by applicant, overwriting any previous version."""
        replace(
            self.table(outputs), n_buckets=_resolve_bucket_count(inputs, outputs)
        ).replace(narrow(self.build(inputs)))

    def run(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> DataFrame:
        """Save the table and read back its ``headline`` features."""
        outputs = Outputs(spark, output_dir)
        self.save(Inputs(spark, data_dir), outputs)
        saved_df = self.table(outputs).read()
        return (
            project(saved_df, [APPLICANT_KEY, *self.headline.split()])
            if self.headline
            else saved_df
        )


def _resolve_bucket_count(inputs: Inputs, outputs: Outputs) -> int:
    """Return the configured bucket count, falling back to that of the saved stages, then to one based on input size."""
    spark = outputs.spark
    if count := spark.conf.get(BUCKETS_SETTING, None):
        return int(count)
    saved_counts = (
        outputs.table(name).saved_buckets()
        for name in files.list_names(spark, outputs.folder)
    )
    target_count = min(
        2 ** (inputs.size_in_bytes() // _INPUT_BYTES_PER_BUCKET).bit_length(),
        _MAX_BUCKETS,
    )
    return next(
        (
            count
            for count in saved_counts
            if count and count * _MAX_GROWTH_FACTOR >= target_count
        ),
        target_count,
    )
