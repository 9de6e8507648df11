"""Five-stage pipeline that turns raw documents into packed training sequences, saving each stage's output.

Every stage takes a SparkSession, the previous stage's output and the input table directory. All but the last
return ``DOCUMENT_COLUMNS`` and drop any other columns. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.jobs import (
    BALANCED_MIXTURE,
    build_training_pieces,
    with_mixture_columns,
)
from loanlens.llm.line_dedup import delete_repeated_runs
from loanlens.llm.mixing import sample_mixture
from loanlens.llm.quality import MIN_WORDS, evaluate_quality
from loanlens.llm.simhash import drop_near_duplicates
from loanlens.llm.texts import word_count
from loanlens.sources.inputs import read_table
from loanlens.sources.outputs import Outputs

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows are treated alike."""
    return docs.select(*DOCUMENT_COLUMNS).where(
        evaluate_quality(F.col("text"), F.col("lang"))["kept"]
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines, and drop documents that become too short as a result.

    A near duplicate is often reduced to a few words. Duplicate rows count as one document, so they are kept or
    dropped together.
    """
    deduped = delete_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.size("deleted_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = deduped.where(is_unchanged | (word_count(F.col("text")) >= MIN_WORDS))
    return filtered.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the smallest id.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the balanced mixture. Rows with the same id get the same random draw.

    A null source or language is treated as a regular value.
    """
    return (
        sample_mixture(with_mixture_columns(docs), BALANCED_MIXTURE)
        .where("sampled")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its pieces with their ids and sequence positions."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, save each output under its stage name, and return the final output."""
    outputs = Outputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.save(name, stage(spark, docs, sf_dir))
    return docs
