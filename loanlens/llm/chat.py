"""Format conversations as training text with a loss mask, using a declarative template and only built-in functions.

Conversations are split into parts of consecutive turn numbers, so none has to fit in a single task. The state
machine runs over each part from every possible state; the small transition tables are then composed per conversation.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
REJECTED = "rejected"

_TURNS_PER_PART = 256
_LAST_PART = 2**63 - 1


class TurnFormat(NamedTuple):
    """The markers that delimit a turn, and whether its text and closing marker contribute to the loss."""

    opening: str
    closing: str
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn formats and allowed role order for a conversation.

    Attributes:
        begin: The marker that starts a conversation.
        roles: The format of each known role.
        other_role: The fallback format for unknown roles. The role name and ``name_end`` precede the text.
        transitions: Maps each state, beginning with ``START``, to its allowed roles and their next states.

    A marker must not contain another marker or a backslash. Text is escaped by doubling backslashes and inserting
    one after the first character of every marker, which prevents it from injecting extra turns.
    """

    begin: str
    roles: Mapping[str, TurnFormat]
    other_role: TurnFormat
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]

    def __post_init__(self) -> None:
        for marker in self.markers:
            if (
                len(marker) < 2
                or "\\" in marker
                or any(marker in other for other in self.markers if other != marker)
            ):
                raise ValueError(
                    f"The marker {marker!r} is too short, holds a backslash or lies within another"
                )
        if len({fmt.opening for fmt in self.formats}) < len(self.formats):
            raise ValueError("Each role needs an opening marker of its own")

    @property
    def formats(self) -> list[TurnFormat]:
        return [*self.roles.values(), self.other_role]

    @property
    def markers(self) -> list[str]:
        turn_markers = (
            marker for fmt in self.formats for marker in (fmt.opening, fmt.closing)
        )
        return sorted({self.begin, self.name_end, *turn_markers})

    @property
    def states(self) -> list[str]:
        return sorted(
            {
                START,
                REJECTED,
                *(
                    state
                    for edges in self.transitions.values()
                    for state in edges.values()
                ),
            }
        )

    def escape(self, text: Column) -> Column:
        """Escape all markers and backslashes in the text."""
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return F.regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse the ``role`` and ``text`` of each turn from formatted text."""
        openings = "|".join(re.escape(fmt.opening) for fmt in self.roles.values())
        closings = "|".join(re.escape(fmt.closing) for fmt in self.formats)
        first_chars = re.escape("".join(sorted({marker[0] for marker in self.markers})))
        text_pattern = (
            f"(?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, self.markers))}).)*+"
        )
        other_role_pattern = f"{re.escape(self.other_role.opening)}({text_pattern}){re.escape(self.name_end)}"
        turn_pattern = (
            f"(?s)(?:({openings})|{other_role_pattern})({text_pattern})(?:{closings})"
        )
        role_names = {fmt.opening: F.lit(role) for role, fmt in self.roles.items()}

        def parse_turn(turn: Column) -> Column:
            opening, name, text = (
                F.regexp_extract(turn, turn_pattern, group) for group in (1, 2, 3)
            )
            role = _case_when(opening, role_names, self.unescape(name))
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_turn
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", text_loss=True),
    },
    other_role=TurnFormat("[ROLE]", "[/ROLE]"),
    name_end="[SAYS]",
    transitions={
        START: {"system": "awaiting user", "user": "awaiting assistant"},
        "awaiting user": {"user": "awaiting assistant"},
        "awaiting assistant": {"assistant": "awaiting user"},
    },
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = _TURNS_PER_PART,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with ``segments`` containing ``text`` and a ``loss`` flag.

    A conversation consists of ``n_parts`` parts in ascending order; most have only one. ``is_valid`` indicates whether
    the template allows its full role sequence. Invalid conversations are still formatted, so no data is lost.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Null roles and texts
    become empty strings, null turn numbers sort last, and rows with a null id form one conversation. Rows with
    duplicate turn numbers are all kept, ordered by role and text. Empty input returns no rows.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(_LAST_PART)).alias(
        "part"
    )
    # A struct join key also matches null ids, so the join avoids a second shuffle of the text.
    keyed = turns.select(
        F.struct("conv_id", part).alias("key"), "turn", "role", "text"
    ).fillna("", ["role", "text"])
    parts = _collect_sorted_turns(keyed, "turn", "role", "text")
    validated = parts.join(
        _validate(_collect_sorted_turns(keyed, "turn", "role"), template).hint(
            "shuffle_hash"
        ),
        "key",
    )
    segments = F.flatten(
        F.transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    with_begin = F.when(
        F.col("is_first"), F.concat(F.array(_build_segment(template.begin)), segments)
    ).otherwise(segments)
    return validated.select(
        "key.*", "n_parts", with_begin.alias("segments"), "is_valid"
    )


def _collect_sorted_turns(df: DataFrame, *fields: str) -> DataFrame:
    return df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
    )


def _validate(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's ``key`` and ``is_first`` flag, with its conversation's ``n_parts`` and ``is_valid``."""

    def apply_transition(state: Column, turn: Column) -> Column:
        next_states = {
            source: _case_when(
                turn["role"],
                {role: F.lit(target) for role, target in edges.items()},
                F.lit(REJECTED),
            )
            for source, edges in template.transitions.items()
        }
        return _case_when(state, next_states, F.lit(REJECTED))

    states = F.lit(template.states)
    state_map = F.map_from_arrays(
        states,
        F.transform(
            states, lambda start: F.aggregate("turns", start, apply_transition)
        ),
    )
    part_maps = F.collect_list(F.struct("key", state_map.alias("exits")))
    sorted_maps = F.array_sort(
        part_maps, lambda a, b: F.when(a["key"] < b["key"], -1).otherwise(1)
    )
    chats = parts.groupBy("key.conv_id").agg(sorted_maps.alias("chain"))
    final_state = F.aggregate(
        "chain", F.lit(START), lambda state, part: part["exits"][state]
    )
    chat_cols = (
        F.size("chain").alias("n_parts"),
        (final_state != REJECTED).alias("is_valid"),
    )
    exploded = chats.select(*chat_cols, F.col("chain.key").alias("keys")).select(
        "n_parts", "is_valid", F.posexplode("keys")
    )
    return exploded.select(
        F.col("col").alias("key"),
        "n_parts",
        "is_valid",
        (F.col("pos") == 0).alias("is_first"),
    )


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def render_turn(fmt: TurnFormat, *name_segments: Column) -> Column:
        text = _build_segment(template.escape(turn["text"]), fmt.text_loss)
        return F.array(
            _build_segment(fmt.opening),
            *name_segments,
            text,
            _build_segment(fmt.closing, fmt.closing_loss),
        )

    fallback = render_turn(
        template.other_role,
        _build_segment(template.escape(turn["role"])),
        _build_segment(template.name_end),
    )
    return _case_when(
        turn["role"],
        {role: render_turn(fmt) for role, fmt in template.roles.items()},
        fallback,
    )


def _build_segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def _case_when(value: Column, cases: Mapping[str, Column], otherwise: Column) -> Column:
    for case, result in cases.items():
        otherwise = F.when(value == case, result).otherwise(otherwise)
    return otherwise
