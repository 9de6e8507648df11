"""Digests of formatted conversations, used to verify that a training set matches its source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, format_chats


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format conversations with ``format_chats``, parse them back, and compute counts and hashes for each.

    ``turns_sha256`` covers the role and text of all ``n_turns`` turns, each newline-terminated. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text that contributes to the loss. SHA-256 cannot be merged from partial
    results, so a multi-part conversation is concatenated into one row and must fit in it. Single-part conversations
    skip this extra shuffle.
    """
    parts = format_chats(turns, template)
    sorted_segments = F.flatten(
        F.sort_array(F.collect_list(F.struct("part", "segments")))["segments"]
    )
    merged = (
        parts.where("n_parts > 1")
        .groupBy("conv_id", "is_valid")
        .agg(sorted_segments.alias("segments"))
    )
    chats = parts.where("n_parts = 1").select(*merged.columns).unionByName(merged)

    formatted = F.array_join("segments.text", "")
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    parsed = chats.withColumns(
        {
            "turns": template.read_turns(formatted),
            "learned": template.unescape(loss_text),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "is_valid",
    )
