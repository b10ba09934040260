"""A lenient HTML parser that keeps only what text extraction needs: elements and their text."""

import re
from html import unescape

# Tag names grouped by their parsing and layout rules in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to (tags it implicitly closes, scope boundary tags). An open element is not
# closed if a scope boundary is still open inside it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits, and no code point needs more than seven.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """A DOM node whose children are elements and decoded strings, in document order."""

    def __init__(
        self, number: int, tag: str, attributes: str, parent: "Element | None"
    ):
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []


class _TreeBuilder:
    """Builds the DOM tree in linear time, even for deeply nested or malformed HTML."""

    def __init__(self):
        self.elements = [Element(0, "body", "", None)]
        self.stack = self.elements[:]
        self.depths: dict[str, list[int]] = {}

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self.stack[-1].children.append(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end(("p",))
        if tag in IMPLIED_END_TAGS:
            self.end(*IMPLIED_END_TAGS[tag])
        element = Element(len(self.elements), tag, attributes, self.stack[-1])
        self.stack[-1].children.append(element)
        self.elements.append(element)
        is_self_closing = (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        )
        if tag not in VOID_TAGS and not is_self_closing:
            self.depths.setdefault(tag, []).append(len(self.stack))
            self.stack.append(element)

    def end(self, tags, scope_tags=()) -> None:
        """Close the innermost open element matching ``tags`` and its descendants, if in scope."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self.stack) > depth:
                self.depths[self.stack.pop().tag].pop()

    def _innermost(self, tags) -> int:
        depth = 0
        for tag in tags:
            if open_depths := self.depths.get(tag):
                depth = max(depth, open_depths[-1])
        return depth


def parse(html: str) -> list[Element]:
    """Parse HTML into elements in document order, starting with the body. Accepts any string.

    Comments, scripts, styles and the title are dropped. Unmatched end tags are ignored.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.end(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        elif tag in RAW_TEXT_TAGS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            )
        elif tag not in ("", "html", "head", "body"):
            builder.start(tag, attributes)
    if pos < len(html):
        builder.text(html[pos:])
    return builder.elements
