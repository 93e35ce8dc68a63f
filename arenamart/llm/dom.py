"""A lenient HTML parser that builds the layout tree of a page.

Internal nodes are container elements such as `div` and `article`. Body text is not part of a site's template, so any
number of consecutive paragraphs, subheadings and list items in a container collapse into a single leaf.
"""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple, Self

TEXT_TAG = "#text"

# Elements nested deeper than this are flattened into their parents, as in browsers. Their text is preserved.
MAX_DEPTH = 200

# HTML elements grouped by layout role.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div dl fieldset footer form h1 header main menu nav ol section table td ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dt figcaption figure h2 h3 h4 h5 h6 li p pre summary th tr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINE_BREAK_TAGS = frozenset("br hr".split())
_CONTENTLESS_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog footer header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget
    """.split())

# The open elements that each start tag implicitly closes, unless there is a container in between.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NAME_TOKEN_PATTERN = re.compile(
    r"(?:(?<![A-Za-z0-9])(?:[a-z]+|[A-Z]+)|[A-Z][a-z]+)(?=[0-9]*(?![a-z0-9]))"
)
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]")
_NUMBERED_NAME_PATTERN = re.compile(
    r"(article|entry|item|node|page|post|story)[-_]?[0-9]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Node:
    """A container with `children`, or a leaf with text `blocks` of which `link_chars` characters are link text."""

    tag: str
    label: str
    is_furniture: bool = False
    children: list[Self] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0

    def walk(self) -> Iterator[Self]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def chars(self) -> int:
        return sum(len(block) for node in self.walk() for block in node.blocks)

    def find_all(self, tag: str) -> list[Self]:
        return [node for node in self.walk() if node.tag == tag]

    def landmark(self) -> Self | None:
        """Return the largest `article` node, preferring those with an `h1`, or fall back to the largest `main` node.

        An `article` with no `h1` and at most a quarter of the text is treated as a teaser and skipped.
        """
        articles = self.find_all("article")
        candidates = [article for article in articles if article.find_all("h1")]
        if not candidates:
            max_teaser_chars = self.chars() / 4
            candidates = [
                article for article in articles if article.chars() > max_teaser_chars
            ] or self.find_all("main")
        return max(candidates, key=Node.chars, default=None)


class _OpenElement(NamedTuple):
    """An open element, the container that receives its text, and whether that text is hidden or inside a link."""

    tag: str
    container: Node
    is_hidden: bool
    is_link: bool


def parse(page: str) -> Node:
    """Parse any string into a layout tree. Unclosed elements end with their parents; unmatched end tags are ignored."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(page, pos):
        if markup.start() > pos:
            builder.text(page[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
            )
        else:
            builder.start(tag, attributes)
    builder.text(page[pos:])
    builder.end_block()
    return builder.root


class _TreeBuilder:
    def __init__(self):
        self.root = Node("html", "html")
        self._open = [_OpenElement("", self.root, False, False)]
        self._pieces: list[str] = []
        self._link_chars = 0

    def text(self, fragment: str) -> None:
        current = self._open[-1]
        if not current.is_hidden:
            if "&" in fragment:
                fragment = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", fragment))
            self._pieces.append(fragment)
            self._link_chars += len(fragment.strip()) if current.is_link else 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS
        if is_block or tag in _LINE_BREAK_TAGS:
            self.end_block()
        if is_block:
            self._end_implied(tag)
        elif (
            tag in _LINE_BREAK_TAGS
            or tag in _CONTENTLESS_TAGS
            or (tag != "a" and attributes.endswith("/"))
        ):
            return
        if len(self._open) > MAX_DEPTH:
            return
        _, container, is_hidden, is_link = self._open[-1]
        role, label, is_boilerplate, is_invisible = _parse_attributes(tag, attributes)
        if tag in _CONTAINER_TAGS:
            container.children.append(Node(role, label, is_boilerplate))
            container = container.children[-1]
        elif is_boilerplate and tag not in _HEADING_TAGS:
            is_hidden = True
        self._open.append(
            _OpenElement(
                tag, container, is_hidden or is_invisible, is_link or role == "link"
            )
        )

    def end(self, tag: str) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS
        if is_block:
            self.end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth].tag
            if open_tag == tag or (open_tag in _HEADING_TAGS and tag in _HEADING_TAGS):
                del self._open[depth:]
                return
            if open_tag in _CONTAINER_TAGS and tag not in _CONTAINER_TAGS:
                return

    def end_block(self) -> None:
        if not self._pieces:
            return
        if block := " ".join("".join(self._pieces).split()):
            siblings = self._open[-1].container.children
            if not siblings or siblings[-1].tag != TEXT_TAG:
                siblings.append(Node(TEXT_TAG, TEXT_TAG))
            siblings[-1].blocks.append(block)
            siblings[-1].link_chars += self._link_chars
        self._pieces, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        """Close any open paragraph, heading, list item or table cell that a block start tag implicitly ends."""
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth].tag
            if (
                open_tag == "p"
                or open_tag in _HEADING_TAGS
                or open_tag in implied_end_tags
            ):
                del self._open[depth:]
            elif open_tag in _CONTAINER_TAGS or open_tag in _PARAGRAPH_TAGS:
                return


@lru_cache(maxsize=1024)
def _parse_attributes(tag: str, source: str) -> tuple[str, str, bool, bool]:
    """Return an element's role, its tree alignment label, whether it is boilerplate, and whether it is invisible."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    names = [name for name in names if not _MODIFIER_CLASS_PATTERN.match(name)]
    if attributes.get("role") in ("article", "main"):
        role = attributes["role"]
    else:
        role = "link" if tag == "a" and "href" in attributes else tag
    name_tokens = map(str.lower, _NAME_TOKEN_PATTERN.findall(" ".join(names)))
    is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(
        name_tokens
    )
    is_invisible = (
        tag in _IGNORED_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    label = _NUMBERED_NAME_PATTERN.sub(r"\1", ".".join([tag, *names[:1]]))
    return role, label, is_boilerplate and tag != "h1", is_invisible
