"""Parse a page into a tree of block elements and text nodes, forming a wrapper that matches only that page."""

import re
from html import unescape

from loanlens.llm.pages.wrappers import (
    LINK,
    PARAGRAPHS,
    TEXT,
    Node,
    checksum,
    build_element,
)

# Matches a comment, an element whose content is never rendered as text, a tag, or a declaration. Any may be truncated.
_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?
    |[!?][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MAY_HOLD_HINT = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Block-level elements end a run of text; other and unknown elements do not. Void elements have no content.
_BLOCKS = frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre search section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Controls and embedded media, which may appear in the middle of a sentence without being part of it.
_EMBEDDED = frozenset(
    "audio button canvas input label noscript object select svg template video".split()
)

# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in classes, ids and roles, that mark an element as boilerplate.
_HINT_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = "ad advert advertisement promo sponsor sponsored".split()
_BOILERPLATE_WORDS = """alert banner breadcrumb comment complementary consent contentinfo cookie footer header masthead
    menu modal nav navbar navigation newsletter notice pagination popup related replies share sidebar social subscribe
    widget""".split()
# Keywords that are too common as article topics to suggest boilerplate as a class prefix alone.
_TOPICAL_WORDS = ("related", "social")
# Position and container words. A name with any other word, such as "related-work" or "has-sidebar", is not a hint.
_LAYOUT_WORDS = """area article bar block bottom box button container entry form global icon inline inner item left
    link list main outer page panel post primary reader right secondary section site slot story top unit user wrap
    wrapper""".split()


def _compile_name_pattern(keywords: list[str]) -> re.Pattern:
    """Compile a regex for names with at least one keyword and otherwise only layout words, singular or plural."""
    keyword_regex = "|".join(keywords)
    layout_regex = "|".join(_LAYOUT_WORDS)
    return re.compile(
        f"(?:(?:{layout_regex})s?)*(?:{keyword_regex})s?(?:(?:{keyword_regex}|{layout_regex})s?){{0,8}}"
    )


_ADVERT_NAME = _compile_name_pattern(_ADVERT_WORDS)
_FURNITURE_NAME = _compile_name_pattern(_ADVERT_WORDS + _BOILERPLATE_WORDS)
_BOILERPLATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?i:{})s?(?![a-z])".format(
        "|".join(sorted({*_ADVERT_WORDS, *_BOILERPLATE_WORDS} - {*_TOPICAL_WORDS}))
    )
)

# To limit tree depth, intermediate containers in deeply nested markup are flattened into their parent. The outermost
# and innermost levels are kept, as are the first elements between them that have a boilerplate hint or an article tag.
_MAX_DEPTH = 32
_MAX_MARKED_ELEMENTS = 32
_ARTICLE_TAGS = ("article", "h1", "main")
# A longer name is replaced by its checksum, which keeps wrappers small.
_MAX_NAME_LENGTH = 48


def read_page(html: str) -> Node:
    """Parse a page into a wrapper whose slots hold its text. Tags are closed where a browser would close them."""
    builder = _TreeBuilder()
    text, *tokens = _TOKEN.split(html)
    builder.add_text(text)
    for slash, tag, attributes, text in zip(
        tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    """Builds a page tree, tracking the stack of open elements, their children and the current text block."""

    def __init__(self) -> None:
        self._tags = [""]
        self._labels = ["page"]
        self._children = [[]]
        # For each open element, its subtree height and the number of marked elements on the path to it.
        self._heights, self._marks = [0], [0]
        # The inline element whose content is being skipped, and the elements open within it.
        self._muted: list[str] = []
        self._pieces: list[str] = []
        self._link_chars = self._n_blocks = 0
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        if self._muted:
            return
        self._pieces.append(unescape(text))
        self._after_break &= text.isspace()
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        has_content = tag not in _VOID and not attributes.endswith("/")
        # A skipped element that is never closed ends with its paragraph.
        if tag in PARAGRAPHS and self._tags[-1] in PARAGRAPHS:
            self._muted.clear()
        if self._muted or _is_excluded(tag, attributes):
            if has_content:
                self._muted.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._break_line()
        elif tag in _BLOCKS:
            self._end_block()
            if not has_content:
                return
            while self._tags[-1] == "p" or self._tags[
                -1
            ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._end_element()
            label = _label(tag, attributes)
            self._marks.append(
                self._marks[-1] + (len(self._tags) > _MAX_DEPTH and _is_marked(label))
            )
            self._tags.append(tag)
            self._labels.append(label)
            self._children.append([])
            self._heights.append(0)

    def close(self, tag: str) -> None:
        if tag in self._muted:
            while self._muted.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in self._tags or (tag in _BLOCKS and not self._muted):
            self._muted.clear()
            self._end_block()
            if tag in self._tags:
                while self._end_element() != tag:
                    pass

    def finish(self) -> Node:
        self._end_block()
        while len(self._tags) > 1:
            self._end_element()
        page = build_element(self._labels[0], self._children[0])
        for slot in page.walk():
            if slot.blocks:
                slot.shared = frozenset(checksum(text) for _, text in slot.blocks)
        return page

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a paragraph boundary."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            label = LINK if 2 * link_chars > len(text) else TEXT
            blocks = [(self._n_blocks, text)]
            self._children[-1].append(
                Node(
                    label,
                    digest=checksum(text),
                    chars=len(text),
                    link_chars=link_chars,
                    blocks=blocks,
                )
            )
            self._n_blocks += 1
            # Prevent an unclosed link from extending over the rest of the page.
            self._in_link = False
        self._pieces, self._link_chars = [], 0

    def _end_element(self) -> str:
        label = self._labels.pop()
        children = self._children.pop()
        height = self._heights.pop()
        n_marked = self._marks.pop()
        if (
            min(height, len(self._labels) - 1) < _MAX_DEPTH
            or self._marks[-1] < n_marked <= _MAX_MARKED_ELEMENTS
        ):
            children = [build_element(label, children)]
        self._children[-1] += children
        self._heights[-1] = max(self._heights[-1], height + 1)
        return self._tags.pop()


def _is_marked(label: str) -> bool:
    node = Node(label)
    return node.is_hinted or node.tag in _ARTICLE_TAGS


def _is_excluded(tag: str, attributes: str) -> bool:
    """Return whether to skip an inline element because it is embedded content, hidden or an ad.

    Other boilerplate names are ignored within a sentence, since a span with the class "comment" may be source code.
    """
    if tag in _EMBEDDED:
        return True
    if (
        tag in _BLOCKS
        or tag in ("html", "body")
        or not _MAY_HOLD_HINT.search(attributes)
    ):
        return False
    return _is_hinted(_parse_attributes(attributes), _ADVERT_NAME)


def _label(tag: str, attributes: str) -> str:
    """Build a label from the tag, its first class or id without page-specific digits, and a suffix for any hint."""
    if not attributes:
        return f"{tag}.!" if tag in _HINT_TAGS else tag
    attrs = _parse_attributes(attributes)
    is_hinted = tag in _HINT_TAGS or _is_hinted(attrs, _FURNITURE_NAME)
    effective_tag = "main" if attrs.get("role") == "main" else tag
    name = "-".join(
        word.lower()
        for first in _names(attrs)[:1]
        for word in _NAME_WORD.findall(first)
    )
    if len(name) > _MAX_NAME_LENGTH:
        name = str(checksum(name))
    suffix = (
        "!"
        if is_hinted
        else "?" * bool(_BOILERPLATE_CLASS_PATTERN.search(attrs.get("class", "")))
    )
    return f"{effective_tag}.{name}{suffix}" if name or suffix else effective_tag


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _names(attrs: dict[str, str]) -> list[str]:
    return [
        name
        for attribute in ("class", "id", "role")
        for name in attrs.get(attribute, "").split()
    ]


def _is_hinted(attrs: dict[str, str], pattern: re.Pattern) -> bool:
    """Return whether the element is hidden or has a class, id or role whose letters match the pattern."""
    is_hidden = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")
    return is_hidden or any(
        pattern.fullmatch("".join(_NAME_WORD.findall(name)).lower())
        for name in _names(attrs)
    )
