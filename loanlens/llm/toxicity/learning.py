"""Learn a lexicon's terms, weights, exceptions and score calibration from labeled documents."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrays import split_batches
from loanlens.llm.texts import text_or_empty
from loanlens.llm.toxicity.folding import WORD, decode_leetspeak
from loanlens.llm.toxicity.lexicon import Lexicon, Matcher, fold_texts, with_toxicity
from loanlens.operators.columns import aggregate, derive_columns
from loanlens.operators.ordering import first_rows
from loanlens.runtime import checkpoint
from loanlens.sources.files import materialize_to_parquet

_MAX_WORD_LENGTH = 40
_BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class LexiconSettings:
    """Settings for learning a lexicon.

    Attributes:
        max_examples: Maximum number of labeled ids to train on. Those with the lowest hashes are sampled.
        max_entries: Maximum number of terms and, separately, of exceptions. The most significant are kept.
        min_lift: Minimum ratio of a term's probability in toxic texts to its probability in clean texts.
        min_evidence: Minimum log-likelihood ratio statistic of an entry; 10.83 corresponds to p = 0.001.
    """

    max_examples: int = 200_000
    max_entries: int = 20_000
    min_lift: float = 8.0
    min_evidence: float = 10.83

    def __post_init__(self) -> None:
        if self.min_lift <= 1:
            raise ValueError("min_lift must be above 1")


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    settings: LexiconSettings = LexiconSettings(),
) -> Lexicon:
    """Learn a lexicon that classifies ``documents`` by the 0/1 ``toxic`` column of ``labels``.

    A term's weight is the log of its lift in toxic texts over clean ones. An exception is a term plus an adjacent word
    whose toxic rate is at most the base rate and significantly below the term's own rate.

    Rows with a null id or any other label are dropped, null text is treated as empty, and other columns are ignored.
    Texts are deduplicated per label, and an id with both labels is toxic. The lexicon is empty if a class is missing.
    """
    examples = _sample_examples(documents, labels, settings.max_examples)
    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    prior = Lexicon(
        {},
        intercept=math.log((class_counts[True] + 1) / (class_counts[False] + 1)),
        slope=0.0,
    )
    if not (class_counts[True] and class_counts[False]):
        return prior
    terms = _learn_terms(examples, class_counts[True], class_counts[False], settings)
    if not terms:
        return prior
    toxic_rates = {term: toxic_rate for term, _, toxic_rate in terms}
    exceptions = _learn_exceptions(
        examples, toxic_rates, class_counts[True] / class_counts.total(), settings
    )
    return _calibrate(
        Lexicon({term: weight for term, weight, _ in terms}, exceptions),
        examples,
        class_counts.total(),
    )


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return distinct (``text``, ``toxic``) pairs for at most ``limit`` ids, which bounds the broadcast size."""
    valid_labels = labels.select("doc_id", "toxic").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    labels_by_id = aggregate(valid_labels, ["doc_id"], {"toxic": "bool_or(toxic = 1)"})
    sampled_labels = first_rows(
        labels_by_id.selectExpr("xxhash64(doc_id) AS draw", "*"), limit
    ).drop("draw")
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize_to_parquet(texts.select("text", "toxic").distinct())


def _count_document_frequencies(
    examples: DataFrame, make_extractor: Callable[[], Callable[[str], Iterable[str]]]
) -> DataFrame:
    """Compute the document frequencies ``n_toxic`` and ``n_clean`` of each ``entry`` extracted from folded texts."""

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = make_extractor()
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            counts_by_label = {False: Counter(), True: Counter()}
            for text, toxic in zip(
                fold_texts(batch["text"]), batch["toxic"].to_pylist()
            ):
                counts_by_label[toxic].update(set(extract(text)))
            for toxic, counts in counts_by_label.items():
                if counts:
                    yield pa.record_batch(
                        {
                            "entry": list(counts),
                            "toxic": [toxic] * len(counts),
                            "n": counts.values(),
                        }
                    )

    texts = examples.select(F.col("text").cast("binary"), "toxic")
    totals = {"n_toxic": "sum(IF(toxic, n, 0))", "n_clean": "sum(IF(toxic, 0, n))"}
    return aggregate(
        texts.mapInArrow(count_entries, "entry string, toxic boolean, n long"),
        ["entry"],
        totals,
    )


def _log_likelihood_ratio(cells: Iterable[tuple[str, str]]) -> str:
    """Build SQL for the log-likelihood ratio statistic (Dunning, 1993) from (observed, expected) count pairs."""
    return " + ".join(
        f"IF({obs} > 0, 2 * ({obs}) * ln(({obs}) / ({expected})), 0)"
        for obs, expected in cells
    )


def _words(text: str) -> Iterator[str]:
    """Yield the words of a folded text, decoding leetspeak as the matcher does and skipping numbers."""
    for word in set(WORD.findall(text)):
        if word.isalpha():
            yield word
        elif not word.isnumeric():
            yield decode_leetspeak(word)[0]


def _learn_terms(
    examples: DataFrame, total_toxic: int, total_clean: int, settings: LexiconSettings
) -> list[tuple[str, float, float]]:
    """Return (term, weight, toxic rate) tuples, smoothed with one pseudo-document at the base rate."""
    base_rate = total_toxic / (total_toxic + total_clean)
    n_without_term = f"({total_toxic + total_clean} - n_toxic - n_clean)"
    cells = [
        ("n_toxic", f"(n_toxic + n_clean) * {base_rate}D"),
        ("n_clean", f"(n_toxic + n_clean) * {1 - base_rate}D"),
        (f"{total_toxic} - n_toxic", f"{n_without_term} * {base_rate}D"),
        (f"{total_clean} - n_clean", f"{n_without_term} * {1 - base_rate}D"),
    ]
    metrics = {
        "evidence": _log_likelihood_ratio(cells),
        "weight": f"ln((n_toxic + {base_rate}D) / {total_toxic}) - ln((n_clean + {1 - base_rate}D) / {total_clean})",
        "toxic_share": f"(n_toxic + {base_rate}D) / (n_toxic + n_clean + 1)",
    }
    counts = _count_document_frequencies(examples, lambda: _words).where(
        f"n_toxic > 1 AND length(entry) <= {_MAX_WORD_LENGTH}"
    )
    candidates = derive_columns(counts, metrics).where(
        F.col("weight") >= math.log(settings.min_lift)
    )
    return [
        (row.entry, row.weight, row.toxic_share)
        for row in _select_top_entries(candidates, settings).collect()
    ]


def _learn_exceptions(
    examples: DataFrame,
    toxic_rates: dict[str, float],
    base_rate: float,
    settings: LexiconSettings,
) -> list[str]:
    """Find phrases in which a term is benign, given each term's toxic rate and the overall ``base_rate``."""

    def make_extractor() -> Callable[[str], Iterator[str]]:
        matcher = Matcher(toxic_rates)

        def extract_phrases(text: str) -> Iterator[str]:
            for start, end, term in matcher.matches(text):
                prev_word = WORD.match(
                    text[max(start - _MAX_WORD_LENGTH - 2, 0) : start][::-1], 1
                )
                next_word = WORD.match(text[end : end + _MAX_WORD_LENGTH + 2], 1)
                for word, left, right in ((prev_word, -1, 0), (next_word, 0, 1)):
                    if (
                        word
                        and word.string[0] == " "
                        and len(word[0]) <= _MAX_WORD_LENGTH
                    ):
                        yield f"{term}\t{decode_leetspeak(text[start + left * word.end() : end + right * word.end()])[0]}"

        return extract_phrases

    columns = {"term": list(toxic_rates), "share": list(toxic_rates.values())}
    terms = F.broadcast(examples.sparkSession.createDataFrame(pa.table(columns)))
    exprs = {
        "term": r"split_part(entry, '\t', 1)",
        "entry": r"split_part(entry, '\t', 2)",
        "n": "n_toxic + n_clean",
    }
    benign = derive_columns(
        _count_document_frequencies(examples, make_extractor), exprs
    ).where(f"n_clean > 2 AND n_toxic <= n * {base_rate}D")
    evidence = {
        "evidence": _log_likelihood_ratio(
            [("n_toxic", "n * share"), ("n_clean", "n * (1 - share)")]
        )
    }
    return sorted(
        {
            row.entry
            for row in _select_top_entries(
                derive_columns(benign.join(terms, "term"), evidence), settings
            ).collect()
        }
    )


def _select_top_entries(entries: DataFrame, settings: LexiconSettings) -> DataFrame:
    significant = entries.where(F.col("evidence") >= settings.min_evidence)
    return significant.orderBy(F.desc("evidence"), "entry").limit(settings.max_entries)


def _calibrate(lexicon: Lexicon, examples: DataFrame, n_examples: int) -> Lexicon:
    """Calibrate scores with logistic regression. Light regularization keeps the slope finite on separable data."""
    features = array_to_vector(F.array(F.log1p("density"))).alias("features")
    train = checkpoint(
        with_toxicity(examples, lexicon).select(
            features, F.col("toxic").cast("double").alias("label")
        )
    )
    model = LogisticRegression(
        regParam=0.1 / n_examples, standardization=False, maxIter=30
    ).fit(train)
    return replace(
        lexicon, intercept=model.intercept, slope=max(float(model.coefficients[0]), 0.0)
    )
