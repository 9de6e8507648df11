"""Assign coarse topics to unlabeled corpora so that a data mixture can be balanced by topic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.llm.texts import let

GENERAL = "general"

# Lowercase phrases that indicate each topic.
TOPIC_PHRASES = {
    "contact": ("@", "phone", "contact us"),
    "finance": ("loan", "mortgage", "credit"),
    "legal": ("license", "copyright", "rights reserved"),
    "software": (" = ", "password", "function("),
}


def keyword_topic(
    text: Column, phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES
) -> Column:
    """Return the topic with the most matching phrases, breaking ties by name, or ``GENERAL`` if none match."""

    def select_topic(lowered: Column) -> Column:
        hits = {
            topic: sum(lowered.contains(term).cast("int") for term in terms)
            for topic, terms in phrases.items()
        }
        scores = {GENERAL: F.lit(0.5), **hits}
        ranked = (
            F.struct((-score).alias("rank"), F.lit(topic).alias("topic"))
            for topic, score in scores.items()
        )
        return F.array_min(F.array(*ranked))["topic"]

    return let(F.lower(F.coalesce(text, F.lit(""))), select_topic)
