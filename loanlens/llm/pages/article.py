"""Select the wrapper slots that contain the article.

Content that is identical across a host's pages is treated as template, link-heavy content as navigation, and trailing
records with a short first field as comments. The article is the smallest element that contains the headline and the
body text of the remaining slots. Tag, class and id names only resolve cases that these statistics leave ambiguous.
"""

import math
from collections.abc import Iterator
from functools import cache

from loanlens.llm.pages.wrappers import GROUP, LINK, PARAGRAPHS, TEXT, Node, checksum

_LANDMARKS = ("article", "main")
_BOILERPLATE_TAGS = ("aside", "footer", "nav")
_TITLE_TAGS = ("h1", "h2", "h3")
_LIST_TAGS = frozenset({"dl", "ol", "table", "ul"})
_TEXT_BLOCK_TAGS = PARAGRAPHS - {TEXT, LINK}

# Articles may share a heading, a quotation or a table header. Without a class or id, these never count as template.
_ARTICLE_CONTENT_TAGS = _TEXT_BLOCK_TAGS | _LIST_TAGS | {"figure"}
_PROSE_START_TAGS = (PARAGRAPHS | _ARTICLE_CONTENT_TAGS | {"td", "th", "tr"}) - {
    "h4",
    "h5",
    "h6",
}

# The current page is counted twice. A standalone element counts as template once a second page has the same text in it.
# Articles may share a paragraph by chance, so one among other paragraphs must appear on all pages, and on at least five.
_TWO_PAGE_COUNT = 3
_FIVE_PAGE_COUNT = 6
# The share of its parent's prose that an element needs to be the article body, without and with the headline in it.
_MIN_CONTENT_SHARE = 0.6
_MIN_CONTENT_SHARE_WITH_HEADLINE = 0.25
# A commenter's name or a date is shorter than this on average.
_SHORT_FIELD_CHARS = 40


def extract_article_text(wrapper: Node) -> str:
    """Return the article blocks of the page just merged into the wrapper, in order and separated by blank lines."""
    return "\n\n".join(text for _, text in sorted(_Page(wrapper).article_blocks()))


class _Page:
    """A single page aligned with its wrapper."""

    def __init__(self, root: Node) -> None:
        self._root, self._pardoned = root, set()
        self._parts, self._prose = cache(self._find_parts), cache(self._measure_prose)
        self._headline = self._find_headline()
        if (
            not (self._headline or self._has_landmark(root))
            or self._prose(root) == self._headline_prose()
        ):
            self._pardon_misnamed_prose()

    def article_blocks(self) -> Iterator[tuple[int, str]]:
        region = self._unless_copied(self._root)
        intro = []
        while region.tag != "article" and (inner := self._inner_region(region)):
            intro = self._opening(intro, region, inner)
            region = self._unless_copied(inner)
        for node in (*intro, region):
            yield from self._blocks(node, max(_TWO_PAGE_COUNT, region.count // 2 + 1))

    def _unless_copied(self, region: Node) -> Node:
        """Disable template detection in a region with no varying prose, since the host's pages are then duplicates."""
        if not self._prose(region):
            for node in region.walk():
                node.digest = node.shared = None
            self._reconsider()
        return region

    def _reconsider(self) -> None:
        self._parts.cache_clear()
        self._prose.cache_clear()
        self._headline = self._find_headline()

    def _pardon_misnamed_prose(self) -> None:
        """Exempt elements with nearly all the prose from boilerplate checks, as a fallback if no article is found."""
        node, min_chars = self._root, (
            1 - _MIN_CONTENT_SHARE_WITH_HEADLINE
        ) * _count_varying_chars(self._root)
        while children := [
            child
            for child in node.children
            if child.blocks is not None and not child.repeated
        ]:
            node = max(children, key=_count_varying_chars)
            if node.tag in _BOILERPLATE_TAGS or _count_varying_chars(node) <= min_chars:
                break
            self._pardoned.add(node)
        self._reconsider()

    def _find_headline(self) -> Node | None:
        """Return the highest-level varying heading, breaking ties by most surrounding prose, then document order."""
        stack, headings = [(self._root, [])], {}
        while stack:
            node, ancestor_prose = stack.pop()
            if node.tag in _TITLE_TAGS and (own_prose := self._prose(node)):
                headings[node] = (
                    node.tag,
                    -next(
                        (prose for prose in ancestor_prose if prose > own_prose),
                        own_prose,
                    ),
                )
            elif node.children:
                stack += [
                    (part, [self._prose(node), *ancestor_prose])
                    for part in reversed(self._parts(node))
                ]
        return min(headings, key=headings.get, default=None)

    def _inner_region(self, node: Node) -> Node | None:
        """Return the child that contains the article body, or None if the body appears to span its siblings too."""
        weights = {
            child: self._prose(child) * _record_share(child, node)
            for child in self._parts(node)
        }
        with_landmark = [child for child in weights if self._has_landmark(child)]
        with_headline = [child for child in weights if self._has_headline(child)]
        best = max(
            with_landmark + with_headline or weights, key=weights.get, default=None
        )
        if best in with_landmark:
            return best
        if (
            best is None
            or best.repeated
            or any(_is_body_text(child) and weights[child] for child in weights)
        ):
            return None
        # Without a headline, treat siblings that both contain paragraphs as parts of the same body.
        bodies = [
            child
            for child in weights
            if weights[child] and any(map(_is_body_text, self._parts(child)))
        ]
        if not self._headline and best in bodies and len(bodies) > 1:
            return None
        body_weight = weights[best] - (self._headline_prose() if with_headline else 0)
        return (
            best
            if body_weight
            > (
                _MIN_CONTENT_SHARE_WITH_HEADLINE
                if with_headline
                else _MIN_CONTENT_SHARE
            )
            * sum(weights.values())
            else None
        )

    def _opening(self, outer_intro: list[Node], parent: Node, body: Node) -> list[Node]:
        """Return the nodes from the headline up to the body or, with no headline, its varying preceding siblings."""
        parts = self._parts(parent)
        preceding = [
            part
            for part in parts[: parts.index(body)]
            if self._prose(part) and not _is_record(part)
        ]
        if self._headline is None:
            return [] if self._has_landmark(body) else preceding or outer_intro
        candidates = outer_intro + preceding
        return next(
            (
                candidates[index:]
                for index, part in enumerate(candidates)
                if self._has_headline(part)
            ),
            [],
        )

    def _find_parts(self, node: Node) -> list[Node]:
        """Return the children that are present on this page and are not boilerplate."""
        parts, in_prose = [], False
        for child in node.children:
            if child.blocks is not None and not self._is_furniture(
                child, node, in_prose
            ):
                parts.append(child)
                in_prose |= _is_body_text(child)
        return parts

    def _is_furniture(self, node: Node, parent: Node, in_prose: bool) -> bool:
        """Return whether a node is boilerplate, based on markup hints and link density.

        Containing the article or its headline overrides both signals, e.g. when a form wraps the whole page.
        """
        is_text = (
            node.tag in PARAGRAPHS
            or node.label == GROUP
            or (in_prose and node.tag in _LIST_TAGS)
        )
        is_menu = 2 * node.link_chars > node.chars and not is_text
        is_minor = node.is_suspect and 2 * _count_varying_chars(node) * _record_share(
            node, parent
        ) < _count_varying_chars(parent)
        if not (node.is_hinted or is_minor or is_menu) or node in self._pardoned:
            return False
        if node.tag in _BOILERPLATE_TAGS:
            return True
        if any(
            part.tag in (("main",) if node.is_hinted else _LANDMARKS)
            for part in node.walk()
        ):
            return False
        if parent.tag in _LANDMARKS:
            return not _has_varying_heading(
                node, ("h1",) if in_prose else _TITLE_TAGS[:2]
            )
        # On a single-page host, a heading in a small header is more likely to be the site name.
        is_reliable = node.count >= _TWO_PAGE_COUNT or 2 * node.chars > parent.chars
        return not (
            is_reliable
            and _has_varying_heading(
                node, _TITLE_TAGS[:2] if node.tag == "header" else ("h1",)
            )
        )

    def _has_landmark(self, node: Node) -> bool:
        return node.tag in _LANDMARKS or any(map(self._has_landmark, self._parts(node)))

    def _headline_prose(self) -> float:
        return self._prose(self._headline) if self._headline else 0

    def _has_headline(self, node: Node) -> bool:
        return self._headline in node.walk()

    def _measure_prose(self, node: Node) -> float:
        """Count the non-link characters in the slots under a node, across all of the host's pages."""
        if _is_constant(node, _TWO_PAGE_COUNT):
            return 0
        if not node.children:
            return node.chars - node.link_chars
        return sum(
            self._prose(child) * _record_share(child, node)
            for child in self._parts(node)
        )

    def _is_discussion(
        self, node: Node, preceding_prose: float, has_own_container: bool = False
    ) -> bool:
        """Return whether a node contains only comments on the preceding prose.

        Comments are nested articles, or records with a short first field that are each clearly shorter than that
        prose. Unlike the steps of a guide, such records also have their own container or are missing on some pages.
        """
        if node.tag == "article":
            return True
        if _is_record(node):
            fields = [part for part in node.walk() if not part.children and part.chars]
            has_byline = (
                len(fields) > 1
                and fields[-1].chars < _SHORT_FIELD_CHARS * fields[-1].count
            )
            is_small = node.chars < _MIN_CONTENT_SHARE * preceding_prose * node.count
            is_section = any(
                part.tag in _TITLE_TAGS or part.tag == "section" for part in node.walk()
            )
            return (
                has_byline
                and is_small
                and not is_section
                and (has_own_container or bool(node.optional))
            )
        contents = [
            part
            for part in self._parts(node)
            if self._prose(part) and not part.tag.startswith("h")
        ]
        is_container = bool(contents) and node.tag not in _ARTICLE_CONTENT_TAGS
        return is_container and all(
            self._is_discussion(part, preceding_prose, True) for part in contents
        )

    def _without_discussion(self, node: Node) -> list[Node]:
        parts = list(self._parts(node))
        while (
            len(parts) > 1
            and node.tag not in _ARTICLE_CONTENT_TAGS
            and parts[-1].tag not in PARAGRAPHS
        ):
            preceding_prose = sum(map(self._prose, parts[:-1])) / node.count
            if not (
                self._is_discussion(parts[-1], preceding_prose)
                and any(map(_has_paragraphs, parts[:-1]))
            ):
                break
            parts.pop()
        return parts

    def _notices(self, slot: Node) -> frozenset[int]:
        """Return checksums of the slot's paragraphs that appear on every page, if they are a minority of the prose."""
        if not slot.shared or slot.pages < _FIVE_PAGE_COUNT:
            return frozenset()
        shared_chars = slot.chars * len(slot.shared) * slot.pages / slot.count
        return (
            slot.shared if 2 * shared_chars <= self._prose(self._root) else frozenset()
        )

    def _blocks(
        self, node: Node, min_template_count: float
    ) -> Iterator[tuple[int, str]]:
        # Text repeated within one page is not evidence that other pages share it.
        if node.repeated or node.tag == "h1" or node.label in _ARTICLE_CONTENT_TAGS:
            min_template_count = math.inf
        if _is_constant(node, min_template_count):
            return
        yield from node.blocks
        for part in self._without_discussion(node):
            blocks, boilerplate = self._blocks(
                part, min_template_count
            ), node.tag == "p" and self._notices(part)
            yield from (
                (block for block in blocks if checksum(block[1]) not in boilerplate)
                if boilerplate
                else blocks
            )


def _members(node: Node) -> list[Node]:
    return node.children if node.label == GROUP else [node]


def _is_body_text(node: Node) -> bool:
    return not _is_record(node) and any(
        member.tag in _TEXT_BLOCK_TAGS for member in _members(node)
    )


def _has_paragraphs(node: Node) -> bool:
    return any(part.tag == "p" and part.blocks is not None for part in node.walk())


def _is_record(node: Node) -> bool:
    """Return whether a node repeats and does not start with article content such as a paragraph, list item or row."""
    return bool(node.repeated) and _members(node)[0].tag not in _PROSE_START_TAGS


def _record_share(node: Node, parent: Node) -> float:
    """Return the weight that makes a list of records, such as comments or teasers, count as a single record."""
    return min(parent.count / node.count, 1.0) if _is_record(node) else 1.0


def _is_constant(node: Node, min_count: float) -> bool:
    return node.digest is not None and not node.repeated and node.count >= min_count


def _count_varying_chars(node: Node) -> float:
    """Count the varying non-link characters under a node, without filtering out boilerplate elements."""
    if not node.children:
        return (
            0 if _is_constant(node, _TWO_PAGE_COUNT) else node.chars - node.link_chars
        )
    return sum(
        _count_varying_chars(child) * _record_share(child, node)
        for child in node.children
    )


def _has_varying_heading(node: Node, heading_tags: tuple[str, ...]) -> bool:
    return any(
        part.tag in heading_tags and _count_varying_chars(part) for part in node.walk()
    )
