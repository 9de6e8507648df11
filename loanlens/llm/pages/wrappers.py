"""Wrappers: union-free regular expressions over a page's tokens, inferred following Crescenzi et al. (2001).

The first page is the initial wrapper, and each subsequent page is aligned with it. A text mismatch creates a slot. A
tag mismatch becomes a repeated group if the tags repeat their siblings, and an optional group otherwise. Tags are
balanced, so an expression is stored as a tree and aligned one level at a time.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np

TEXT, LINK, GROUP = "#text", "#link", "#group"

# Elements that contain running text rather than page structure.
PARAGRAPHS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
) | {TEXT, LINK}

# A host's wrapper has its rarest branches pruned when it exceeds these limits. The page being extracted is not pruned.
MAX_WIDTH = 96
MAX_NODES = 1500
# Branches on more than this share of pages are never pruned; they total at most 8 times the mean nodes per page.
_RARE_SHARE = 1 / 8

_TAKE_LEFT, _TAKE_RIGHT, _TAKE_BOTH = range(3)
_SIMILARITY_THRESHOLD = 0.5


@dataclass(slots=True, eq=False)
class Node:
    """A node in a wrapper tree: an HTML element, a text block, or a group of adjacent siblings.

    Attributes:
        label: The key that must match for two nodes to align: a tag and its name, or ``TEXT``, ``LINK`` or ``GROUP``.
        pages: The number of pages that contain the node.
        digest: The checksum of the node's text if identical in every occurrence; otherwise None, indicating a slot.
        count, chars, link_chars: The number of occurrences, their total characters, and the characters inside links.
        shared: For a slot, the checksums of the texts common to every page that has the slot.
        blocks: The current page's (index, text) pairs at this node; None if that page lacks the node.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    digest: int | None = None
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    shared: frozenset[int] | None = None
    blocks: list[tuple[int, str]] | None = None

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def is_hinted(self) -> bool:
        """Whether the markup identifies this node as boilerplate."""
        return self.label.endswith("!")

    @property
    def is_suspect(self) -> bool:
        """Whether a class only starts with a boilerplate keyword, so it may describe a state or an option instead."""
        return self.label.endswith("?")

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants depth-first, visiting children in reverse document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def __str__(self) -> str:
        """Format the wrapper in regular expression notation, without its statistics."""
        inner = "".join(map(str, self.children))
        body = {TEXT: TEXT, LINK: LINK, GROUP: inner}.get(
            self.label, f"<{self.label}>{inner}</>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def checksum(text: str) -> int:
    return crc32(text.encode())


def build_element(label: str, children: list[Node]) -> Node:
    """Build a node for one occurrence of an element, collapsing its repeated children."""
    digest = hash(tuple([child.digest for child in children])) % 2**32
    node = _build_parent(label, _fold_repeats(children))
    node.digest = digest
    return node


def absorb(wrapper: Node, other: Node) -> Node:
    """Merge ``other`` into ``wrapper`` in place so it matches the pages of both. Do not reuse ``other`` afterwards."""
    if wrapper.children or other.children:
        wrapper.children, other.children = _align(wrapper.children, other.children), []
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    if wrapper.digest != other.digest:
        wrapper.digest = None
    wrapper.shared = (
        wrapper.shared & other.shared if wrapper.shared and other.shared else None
    )
    wrapper.pages += other.pages
    wrapper.count += other.count
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    if wrapper.blocks is None:
        wrapper.blocks = other.blocks
    elif other.blocks:
        wrapper.blocks += other.blocks
    return wrapper


def prune_wrapper(wrapper: Node) -> Node:
    """Prune the rarest optional branches in place where the wrapper exceeds ``MAX_WIDTH`` or ``MAX_NODES``.

    Merging a page that contains a pruned branch adds the branch back, so its texts are still evaluated individually.
    """
    rare_cutoff = int(wrapper.pages * _RARE_SHARE)
    _prune_branches(wrapper, 0, rare_cutoff)
    if size_cutoff := min(
        rare_cutoff, _page_count_cutoff(list(wrapper.walk()), MAX_NODES)
    ):
        _prune_branches(wrapper, size_cutoff, rare_cutoff)
    return wrapper


def dumps(wrapper: Node) -> str:
    """Serialize the wrapper to JSON, excluding page text."""

    def to_list(node: Node) -> list:
        flags = (int(node.optional), int(node.repeated))
        statistics = (
            node.pages,
            node.digest,
            node.count,
            node.chars,
            node.link_chars,
            sorted(node.shared or ()),
        )
        return [node.label, [*map(to_list, node.children)], *flags, *statistics]

    return json.dumps(to_list(wrapper), separators=(",", ":"))


def loads(wrapper_json: str) -> Node:
    """Deserialize a wrapper from the JSON produced by ``dumps``."""

    def build_node(label: str, children: list, *fields: int | list[int] | None) -> Node:
        *scalar_fields, shared = fields
        return Node(
            label,
            [build_node(*child) for child in children],
            *scalar_fields,
            frozenset(shared),
        )

    return build_node(*json.loads(wrapper_json))


def _build_parent(label: str, children: list[Node]) -> Node:
    node = Node(label, children, blocks=[])
    for child in children:
        node.chars += child.chars
        node.link_chars += child.link_chars
    return node


def _build_repeat_group(members: list[Node]) -> Node:
    node = members[0]
    if len(members) > 1:
        node = _build_parent(GROUP, members)
        node.count, node.pages = members[0].count, max(
            member.pages for member in members
        )
    node.repeated = True
    return node


def _page_count_cutoff(nodes: list[Node], limit: int) -> int:
    """Return the page count of the most frequent node outside the top ``limit``, or 0 if there is none."""
    return (
        sorted((node.pages for node in nodes), reverse=True)[limit]
        if len(nodes) > limit
        else 0
    )


def _prune_branches(node: Node, size_cutoff: int, rare_cutoff: int) -> None:
    """Drop optional branches seen on at most ``size_cutoff`` pages, or up to ``rare_cutoff`` if a node is too wide.

    Branches with the same page count are dropped together, which leaves room for those that later pages share.
    """
    cutoff = max(
        size_cutoff, min(rare_cutoff, _page_count_cutoff(node.children, MAX_WIDTH))
    )
    children, node.children = node.children, []
    for child in children:
        node.chars -= child.chars
        node.link_chars -= child.link_chars
        if child.pages > cutoff or not child.optional:
            _prune_branches(child, size_cutoff, rare_cutoff)
            node.children.append(child)
            node.chars += child.chars
            node.link_chars += child.link_chars


def _fold_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse each tandem repeat (adjacent similar runs of nodes, of any width) into one repeated group."""
    width = 1
    while width <= len(nodes) // 2:
        folded, start = [], 0
        while (repeat_start := _find_tandem_repeat(nodes, start, width)) is not None:
            pattern = nodes[repeat_start : repeat_start + width]
            end = repeat_start + width
            while len(next_run := nodes[end : end + width]) == width and all(
                map(_are_similar, pattern, next_run)
            ):
                pattern = [*map(absorb, pattern, next_run)]
                end = end + width
            folded += [*nodes[start:repeat_start], _build_repeat_group(pattern)]
            for node in folded[-1].walk():
                node.pages = 1
            start = end
        nodes = folded + nodes[start:] if folded else nodes
        width = width + 1
    return nodes


def _find_tandem_repeat(nodes: list[Node], start: int, width: int) -> int | None:
    """Return the index of the first tandem repeat at or after ``start``, or None.

    Comparing from right to left lets a single mismatch skip many positions.
    """
    while start + 2 * width <= len(nodes):
        indexes = reversed(range(start, start + width))
        mismatch = next(
            (
                index
                for index in indexes
                if not _are_similar(nodes[index], nodes[index + width])
            ),
            None,
        )
        if mismatch is None:
            return start
        start = mismatch + 1
    return None


def _are_similar(a: Node, b: Node) -> bool:
    return a.label == b.label and (
        a.tag in PARAGRAPHS
        or _jaccard_similarity(_path_hashes(a), _path_hashes(b)) > _SIMILARITY_THRESHOLD
    )


def _path_hashes(node: Node) -> frozenset[int]:
    """Hash every label path starting at a node, to distinguish elements that have the same label."""
    paths, stack = set(), [(0, node)]
    while stack:
        path, current = stack.pop()
        if current.label != GROUP:
            paths.add(path := hash((path, current.label)))
        stack += [(path, child) for child in current.children]
    return frozenset(paths)


def _jaccard_similarity(a: frozenset[int], b: frozenset[int]) -> float:
    return len(a & b) / max(len(a | b), 1)


def _align(left: list[Node], right: list[Node]) -> list[Node]:
    """Merge two node lists using the best order-preserving alignment, marking unmatched nodes as optional."""
    labels = _labels(left)
    if labels == _labels(right) and len(set(labels)) == len(labels):
        return [*map(absorb, left, right)]
    left, right = _match_repeat_groups(right, left), _match_repeat_groups(left, right)
    steps = _compute_alignment_steps(left, right)
    merged, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        if steps[i][j] == _TAKE_BOTH:
            merged.append(absorb(left[i], right[j]))
            i, j = i + 1, j + 1
        elif steps[i][j] == _TAKE_LEFT:
            merged.append(_mark_optional(left[i]))
            i += 1
        else:
            merged.append(_mark_optional(right[j]))
            j += 1
    return merged + [*map(_mark_optional, left[i:] + right[j:])]


def _compute_alignment_steps(left: list[Node], right: list[Node]) -> list[bytes]:
    """Compute the traceback matrix of the best alignment, using one byte per cell since pages can be very wide."""
    right_indexes: dict[str, dict[frozenset[int], list[int]]] = {}
    for index, node in enumerate(right):
        right_indexes.setdefault(node.label, {}).setdefault(
            _path_hashes(node), []
        ).append(index)
    best_scores = np.zeros(len(right) + 1)
    unmatched_steps = bytes([_TAKE_LEFT]) * len(right)
    steps = []
    for node in reversed(left):
        if node.label not in right_indexes:
            steps.append(unmatched_steps)
            continue
        similarities = np.zeros(len(right))
        left_paths = _path_hashes(node)
        for right_paths, columns in right_indexes[node.label].items():
            similarities[columns] = _jaccard_similarity(left_paths, right_paths)
        match_scores = best_scores[1:] + similarities
        skip_scores = best_scores[:-1]
        row_scores = np.maximum.accumulate(np.maximum(match_scores, skip_scores)[::-1])[
            ::-1
        ]
        row_steps = np.where(row_scores == skip_scores, _TAKE_LEFT, _TAKE_RIGHT).astype(
            np.uint8
        )
        row_steps[(similarities > 0) & (row_scores == match_scores)] = _TAKE_BOTH
        steps.append(row_steps.tobytes())
        best_scores[:-1] = row_scores
    return steps[::-1]


def _match_repeat_groups(reference: list[Node], nodes: list[Node]) -> list[Node]:
    """Group the runs in ``nodes`` that are single occurrences of a repeated group in ``reference``."""
    nodes = list(nodes)
    patterns = (
        tuple(_labels(node.children))
        for node in reference
        if node.label == GROUP and len(node.children) > 1
    )
    for pattern in map(list, dict.fromkeys(patterns)):
        for start in range(len(nodes)):
            if _labels(nodes[start : start + len(pattern)]) == pattern:
                nodes[start : start + len(pattern)] = [
                    _build_repeat_group(nodes[start : start + len(pattern)])
                ]
    return nodes


def _labels(nodes: list[Node]) -> list[str]:
    return [node.label for node in nodes]


def _mark_optional(node: Node) -> Node:
    node.optional = True
    return node
