"""Jobs that run each corpus operator on a full input table with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.chat import format_chats
from loanlens.llm.line_dedup import delete_repeated_runs
from loanlens.llm.lm_scoring import cross_entropy_difference
from loanlens.llm.manifest import Manifest, build_manifest, leaf_digest, proof_digest
from loanlens.llm.mixing import Margin, Mixture, sample_mixture
from loanlens.llm.packing import pack
from loanlens.llm.pages.extraction import infer_wrappers, with_main_text
from loanlens.llm.phrases.collocations import top_collocations
from loanlens.llm.phrases.counting import PhraseSettings, frequent_phrases
from loanlens.llm.quality import evaluate_quality
from loanlens.llm.simhash import near_duplicate_components
from loanlens.llm.texts import text_or_empty, word_count
from loanlens.llm.token_counts import UnigramVocabulary, with_token_counts
from loanlens.llm.tokenization import Tokenization
from loanlens.llm.topics import keyword_topic
from loanlens.llm.toxicity.learning import LexiconSettings, learn_lexicon
from loanlens.llm.toxicity.lexicon import with_toxicity
from loanlens.llm.vector_search import quantize, top_inner_products
from loanlens.operators.joins import semi_join
from loanlens.runtime import checkpoint
from loanlens.sources.inputs import read_table
from loanlens.sources.outputs import Outputs

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2

# Sample half of the tokens, split evenly across sources, slightly upweighting rare languages and topics.
BALANCED_MIXTURE = Mixture(
    [
        Margin("topic", exponent=0.9),
        Margin("lang", exponent=0.7),
        Margin("source", exponent=0),
    ]
)

# Document columns hashed into each manifest leaf, in order.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UNKNOWN_LANGUAGE = "und"
TOXICITY_THRESHOLD = 0.7

_EMBEDDING_SCALE = 1024
_QUERY_STRIDE = 100


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece with a checksum of its token ids."""
    return build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = with_main_text(pages, infer_wrappers(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it passes the filter, and the rules it violates."""
    quality_result = evaluate_quality(F.col("text"), F.col("lang")).alias("verdict")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", quality_result)
        .select("doc_id", "verdict.*")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the k nearest neighbors by inner product for each embedding whose id is a multiple of 100."""
    vector = quantize(F.col("embedding"), _EMBEDDING_SCALE)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % _QUERY_STRIDE == 0), vectors, k
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its similarity to those labelled high-quality and non-toxic."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    target_labels = read_table(spark, data_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(
        documents, semi_join(documents, target_labels, ["doc_id"])
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens with a unigram model that uses the 32k SentencePiece vocabulary's scores."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        _get_vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    return with_token_counts(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "n_tokens")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as segments with loss flags, and report whether its turn order is valid."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability in the balanced mixture and whether it is sampled."""
    enriched = with_mixture_columns(read_table(spark, data_dir, "documents"))
    return sample_mixture(
        checkpoint(enriched.select("doc_id", "source", "lang", "topic", "n_tokens")),
        BALANCED_MIXTURE,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    components = near_duplicate_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, plus the deleted line numbers."""
    return delete_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the Merkle manifest, and return the document count, subroot and root for each language."""
    manifest = build_document_manifest(read_table(spark, data_dir, "documents"))
    manifest.save(Outputs(spark, output_dir))
    return (
        manifest.proofs()
        .groupBy("lang", "subroot", "root")
        .agg(F.count("*").alias("n_documents"))
    )


def verified_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Verify a copy of the documents against a saved manifest to detect modified, missing or added rows."""
    return verify_against_manifest(
        Manifest.load(Outputs(spark, manifest_dir)),
        read_table(spark, data_dir, "documents"),
    )


def collocations_by_language(
    spark: SparkSession,
    data_dir: str,
    k: int = 2000,
    settings: PhraseSettings = PhraseSettings(),
) -> DataFrame:
    """Return the top k frequent phrases per language, ranked by association strength."""
    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    documents = read_table(spark, data_dir, "documents").select(
        "text", language.alias("lang")
    )
    return top_collocations(
        frequent_phrases(documents, "lang", settings), k
    ).withColumnRenamed("group", "lang")


def toxicity_scores(
    spark: SparkSession, data_dir: str, settings: LexiconSettings = LexiconSettings()
) -> DataFrame:
    """Score each document for toxicity with a lexicon learned from the labels, holding out a third of them."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out), settings
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_toxicity(documents, lexicon)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def build_document_manifest(documents: DataFrame) -> Manifest:
    """Build a manifest over the documents' ``MANIFEST_FIELDS``, with one Merkle tree per language."""
    return build_manifest(_build_leaves(documents), "lang")


def verify_against_manifest(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Run ``Manifest.verify`` on the documents and replace each proof with its digest."""
    results = manifest.verify(_build_leaves(documents)).withColumn(
        "proof_sha256", proof_digest(F.col("proof"))
    )
    return results.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pack`` with the production tokenizer and add the CRC-32 of each piece's token ids."""
    path = _get_vocabulary_path(tokenizer_dir, "word_bpe_49k.json")
    pieces = pack(
        documents,
        Tokenization.from_file(path, END_OF_DOCUMENT, by_word=True),
        SEQUENCE_LENGTH,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def with_mixture_columns(documents: DataFrame) -> DataFrame:
    """Add or replace each document's ``topic`` and ``n_tokens`` (its word count)."""
    return documents.withColumns(
        {"topic": keyword_topic(F.col("text")), "n_tokens": word_count(text_or_empty())}
    )


def _build_leaves(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", "lang", leaf_digest([*map(F.col, MANIFEST_FIELDS)]).alias("leaf")
    )


def _get_vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
