"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its number of characters per tag, penalized for links. Its *density sum* is
the total density of its children, and is highest where many dense blocks are siblings. That subtree
is selected as the article. The minimum density on the path from the body to the article is the
threshold for including content outside the subtree and for dropping link lists inside it.

Elements identified as boilerplate by tag, role, class or id are counted entirely as link text and
are always excluded from the result.
"""

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from batchspectra.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, parse
from batchspectra.llm.tasks import map_rows

# Tags, and keywords in a role, class or id, that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer label menu nav object search select svg
    template video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond responses share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Block elements that contain text rather than nested blocks.
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
# Without this boost, a long, unlabeled comment section would outscore a short article.
HEADLINE_WEIGHT = 16

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" or "tag-social" describe an article and do not indicate boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` of each page's ``html``, and its ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are trimmed and joined with newlines in document order. A ``<br>`` ends a block.

    Each row is parsed independently, in full and without a shuffle, so duplicate rows and null ids
    are preserved. Null or boilerplate-only pages produce empty text. Empty input returns no rows.
    """

    def extract_batch(documents: pa.Array) -> tuple[list[str], list[int]]:
        raw_pages = documents.cast(pa.binary()).fill_null(b"").to_pylist()
        texts = [
            extract_page_text(raw_page.decode(errors="replace"))
            for raw_page in raw_pages
        ]
        return texts, list(map(len, texts))

    return map_rows(pages, ["html"], extract_batch, "text string, n_chars long", keep)


def extract_page_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = _Page(parse(html.removeprefix("\ufeff")))
    return "\n".join(page.blocks())


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled by a log factor that grows as the link ratio falls.

    ``page_link_ratio`` is the fraction of the page's text in links. Counts of 0 are treated as 1.
    """
    if chars <= link_chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = chars / (chars - link_chars) * link_chars + page_link_ratio * chars
    base = math.log(max(link_penalty, 1) + math.e)
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


def _collapse_whitespace(text: str) -> str:
    """Trim and collapse HTML whitespace, which unlike Python's is ASCII only."""
    return b" ".join(text.encode().split()).decode()


def _parse_attributes(attributes: str) -> tuple[set[str], str, bool]:
    """Return the words in an element's role, class and id; its class; and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("role", "class", "id"))
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _DESCRIPTIVE_CLASS_PATTERN.sub("", names)
        )
    }
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    return words, values.get("class", ""), is_hidden


class _Node:
    """A DOM element with character, tag and link counts for its subtree."""

    words, style_class, is_hidden = frozenset(), "", False
    chars = tags = link_chars = links = 0
    density = density_sum = 0.0
    is_furniture = has_headline = has_blocks = False

    def __init__(self, element: Element, parent: "_Node | None"):
        self.element = element
        self.tag = element.tag
        self.parent = parent
        if element.attributes and (
            self.tag != "a" or element.attributes.count("=") > 1
        ):
            self.words, self.style_class, self.is_hidden = _parse_attributes(
                element.attributes
            )
        self.in_link = self.tag == "a" and "href" in element.attributes.lower()
        self.in_article = self.tag in ("article", "main") or bool(
            self.words & ARTICLE_WORDS
        )
        if parent:
            self.in_link |= parent.in_link
            self.in_article |= parent.in_article
        texts = (child for child in element.children if isinstance(child, str))
        self.own_chars = len(_collapse_whitespace(" ".join(texts)))

    def is_container(self) -> bool:
        return self.tag not in PARAGRAPH_TAGS and (
            self.tag in BLOCK_TAGS or self.has_blocks
        )

    def path(self) -> Iterator["_Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


class _Page:
    def __init__(self, elements: list[Element]):
        self.nodes: list[_Node] = []
        for element in elements:
            self.nodes.append(
                _Node(element, element.parent and self.nodes[element.parent.number])
            )
        self.body = self.nodes[0]
        self._count_characters()
        self._mark_furniture()
        self._count_links()
        self._measure_densities()

    def _count_characters(self) -> None:
        for node in reversed(self.nodes):
            node.chars += node.own_chars
            node.has_headline |= node.tag in ("h1", "main")
            if parent := node.parent:
                parent.chars += node.chars
                # Skip inline formatting tags so they do not lower a block's text density.
                parent.tags += node.tags + (node.tag in BLOCK_TAGS or node.tag == "a")
                parent.has_headline |= node.has_headline
                parent.has_blocks |= node.has_blocks or node.tag in BLOCK_TAGS

    def _mark_furniture(self) -> None:
        for node in self.nodes[1:]:
            is_header = (node.tag == "header" or "header" in node.words) and not (
                node.in_article and node.has_headline
            )
            is_candidate = (
                is_header or node.tag == "form" or bool(node.words & BOILERPLATE_WORDS)
            )
            # Some sites wrap the whole page in a form, or in an element named after its sidebar.
            is_wrapper = (
                node.has_headline and 2 * node.chars > self.body.chars and not is_header
            )
            is_definite = (
                node.parent.is_furniture
                or node.is_hidden
                or node.tag in BOILERPLATE_TAGS
            )
            node.is_furniture = is_definite or (is_candidate and not is_wrapper)

    def _count_links(self) -> None:
        for node in reversed(self.nodes):
            node.link_chars += node.own_chars * (node.in_link or node.is_furniture)
            if parent := node.parent:
                parent.link_chars += node.link_chars
                parent.links += node.links + (node.tag == "a")

    def _measure_densities(self) -> None:
        page_link_ratio = self.body.link_chars / max(self.body.chars, 1)
        for node in self.nodes:
            if node.is_furniture or node.in_link:
                continue
            counts = node.chars, node.tags, node.link_chars, node.links
            node.density = composite_density(*counts, page_link_ratio)
            node.density_sum += composite_density(
                node.own_chars, 0, 0, 0, page_link_ratio
            )
            if node.parent:
                node.parent.density_sum += node.density

    def _article(self) -> _Node:
        """Return the container with the highest density sum, or its enclosing ``<article>``.

        A container with no direct paragraphs is treated as a layout wrapper. The search descends
        into its densest child if that child contains the headline.
        """
        densest = max(filter(_Node.is_container, self.nodes), key=self._weighted_sum)
        while not any(
            node.tag == "p" and node.density for node in self._parts(densest)
        ):
            child = max(self._parts(densest), key=self._weighted_sum, default=None)
            if densest.own_chars or not (
                child and child.is_container() and child.has_headline
            ):
                break
            densest = child
        return next((node for node in densest.path() if node.tag == "article"), densest)

    def _weighted_sum(self, node: _Node) -> float:
        """Return the density sum, boosted if the node has both headline and paragraph children."""
        tags = (
            {child.tag for child in self._parts(node) if child.density}
            if node.has_headline
            else ()
        )
        should_boost = (
            node.parent and "p" in tags and ("h1" in tags or "header" in tags)
        )
        return node.density_sum * (HEADLINE_WEIGHT if should_boost else 1)

    def _parts(self, node: _Node) -> list[_Node]:
        return [child for child in self._children(node) if not isinstance(child, str)]

    def _children(self, node: _Node) -> list["_Node | str"]:
        children = node.element.children
        return [
            child if isinstance(child, str) else self.nodes[child.number]
            for child in children
        ]

    def _with_continuations(self, article: _Node, threshold: float) -> list[_Node]:
        """Return the article and the nodes that continue it, in document order.

        A sibling of the article or of an ancestor is included if it is a dense node with the same
        CSS class, a preceding headline, or a paragraph that is dense or not a child of the body.
        """
        content_nodes = [article]
        for current in article.path():
            if not current.parent or current.tag in ("article", "main"):
                break
            for node in self._parts(current.parent):
                if node is current or node.is_furniture:
                    continue
                is_dense = node.density >= threshold
                has_same_class = (
                    current.style_class and node.style_class == current.style_class
                )
                is_headline = (
                    node.has_headline and node.element.number < current.element.number
                )
                is_paragraph = node.tag in PARAGRAPH_TAGS and (
                    is_dense or current.parent.parent
                )
                is_missing_content = not current.has_headline and (
                    is_headline or is_paragraph
                )
                if (has_same_class and is_dense) or is_missing_content:
                    content_nodes.append(node)
            if current.parent.has_headline:
                break
        return sorted(content_nodes, key=lambda node: node.element.number)

    def blocks(self) -> Iterator[str]:
        """Yield the text of each block in the article."""
        article = self._article()
        threshold = min(node.density for node in article.path())
        content_nodes = self._with_continuations(article, threshold)
        stack = [item for node in reversed(content_nodes) for item in (None, node)]
        fragments = []
        while stack:
            item = stack.pop()
            if item is None:
                if block := _collapse_whitespace("".join(fragments)):
                    yield block
                fragments = []
            elif isinstance(item, str):
                fragments.append(item)
            else:
                is_link_list = (
                    item.has_blocks and 2 * item.link_chars > item.chars and item.links
                )
                is_dropped = item.is_furniture or (
                    is_link_list and item.density < threshold
                )
                children = [] if is_dropped else self._children(item)[::-1]
                ends_block = item.tag in BLOCK_TAGS or item.tag == "br"
                stack += [None, *children, None] if ends_block else children
