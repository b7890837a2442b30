"""Parse a web page into leaf blocks: runs of text that contain no block-level tag."""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# The page region that a block belongs to, as inferred from the markup.
UNMARKED, CONTENT, ARTICLE, CHROME = range(4)

PATH_BITS = 96

# Block-level tags, void tags (no end tag), and tags whose contents are never rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main "
    "menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta source track wbr".split()
)
_NON_RENDERED_TAGS = "iframe noscript script style svg template textarea title".split()
# The open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role keywords used to classify page regions.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup recommended related replies reply "
    "search share side sidebar signup social subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = frozenset("content main".split())

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.I)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as `has-sidebar` describe an element's surroundings, not the element itself.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


class Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    `is_inset` flags an inline advert or hidden element within the text of a block.
    """

    tag: str
    path: int
    region: int
    is_link: bool
    is_inset: bool
    block_level: int
    serial: int


class Block(NamedTuple):
    """A leaf block of text.

    `path` is a bitmask of the hashed tags and attribute keywords of its enclosing elements.
    `shared_depth` is the depth of its lowest common ancestor with the previous block.
    """

    text: str
    link_share: float
    tag: str
    path: int
    region: int
    depth: int
    shared_depth: int
    parent: int


def parse_leaf_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed.

    Missing end tags are inferred and unmatched ones ignored, in time linear in the page length. A
    block's insets (inline adverts and hidden elements) are emitted after it as a separate block, so
    that they can be labelled independently.
    """
    parser = _BlockParser()
    position = 0
    html = html or ""
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag not in _NON_RENDERED_END_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _NON_RENDERED_END_PATTERNS[tag].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element("", 0, UNMARKED, False, False, 0, 0)]
        self._open_tags: Counter[tuple[str, int]] = Counter()
        self._pieces: list[str] = []
        self._inset_pieces: list[str] = []
        self._holder = self._inset = self._stack[0]
        self._link_length = self._serial = self._shared_depth = self._lowest = 0

    def add_text(self, text: str) -> None:
        if self._stack[-1].is_inset:
            self._inset = self._stack[-1]
            self._inset_pieces.append(unescape(text))
            return
        if not text or text.isspace():
            if self._pieces:
                self._pieces.append(text)
            return
        if not self._pieces:
            self._shared_depth, self._lowest = self._lowest, len(self._stack) - 1
        # Track the innermost element that contains all of the block's text so far.
        self._holder = self._stack[self._lowest]
        self._link_length += len(text) * self._stack[-1].is_link
        self._pieces.append(unescape(text))

    def open(self, tag: str, attributes: str) -> None:
        is_block, stack = tag in _BLOCK_TAGS, self._stack
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and stack[stack[-1].block_level].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop_to(stack[-1].block_level)
        parent = stack[-1]
        # Classes on `<html>` and `<body>` apply to the whole page, so they don't identify a region.
        use_attributes = attributes and tag not in ("html", "body")
        keywords, is_hidden = (
            _parse_attributes(attributes) if use_attributes else ([], False)
        )
        path = parent.path
        for token in (f"<{tag}", *keywords):
            path |= 1 << zlib.crc32(token.encode()) % PATH_BITS
        region = CHROME if is_hidden else _classify_region(tag, keywords, parent)
        level = len(stack) if is_block else parent.block_level
        is_link = parent.is_link or tag == "a"
        is_ad_or_hidden = (
            parent.is_inset or is_hidden or not ADVERT_WORDS.isdisjoint(keywords)
        )
        is_inset = is_ad_or_hidden and not is_block
        self._serial += 1
        stack.append(Element(tag, path, region, is_link, is_inset, level, self._serial))
        self._open_tags[_tag_scope_key(tag, level)] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[_tag_scope_key(tag, self._stack[-1].block_level)]:
            level = len(self._stack) - 1
            while self._stack[level].tag != tag:
                level -= 1
            self._pop_to(level)

    def end_block(self) -> None:
        if self._pieces:
            self._add(
                "".join(self._pieces),
                self._holder,
                self._link_length,
                self._shared_depth,
            )
            self._pieces, self._link_length = [], 0
        if self._inset_pieces:
            raw_text = " ".join(self._inset_pieces)
            self._add(
                raw_text, self._inset, len(raw_text) * self._inset.is_link, self._lowest
            )
            self._inset_pieces = []

    def _add(
        self, raw_text: str, container: Element, link_length: int, shared_depth: int
    ) -> None:
        if text := " ".join(raw_text.split()):
            level = container.block_level
            link_density = min(link_length / len(raw_text), 1)
            tag = self._stack[level].tag
            parent_id = self._stack[max(level - 1, 0)].serial
            dom_fields = (
                container.path,
                container.region,
                level,
                min(shared_depth, level),
                parent_id,
            )
            self.blocks.append(Block(text, link_density, tag, *dom_fields))

    def _pop_to(self, level: int) -> None:
        for element in self._stack[level:]:
            self._open_tags[_tag_scope_key(element.tag, element.block_level)] -= 1
        del self._stack[level:]
        self._lowest = min(self._lowest, level - 1)


def _tag_scope_key(tag: str, block_level: int) -> tuple[str, int]:
    """Return an open-tag key, scoped so inline end tags only close elements in the same block."""
    return tag, 0 if tag in _BLOCK_TAGS else block_level


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    keyword_text = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return [
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", keyword_text))
    ], is_hidden


def _classify_region(tag: str, keywords: list[str], parent: Element) -> int:
    if tag == "main":
        return ARTICLE if parent.region == ARTICLE else CONTENT
    boilerplate_hints = BOILERPLATE_WORDS.intersection(
        keywords
    ) | BOILERPLATE_TAGS.intersection((tag,))
    # A header inside an article contains its title, so it is not boilerplate.
    if boilerplate_hints and not (
        boilerplate_hints == {"header"} and parent.region == ARTICLE
    ):
        return CHROME
    if tag == "article" or not ARTICLE_WORDS.isdisjoint(keywords):
        # Some sites wrap the whole page in a form.
        return ARTICLE if parent.tag == "form" else max(parent.region, ARTICLE)
    return (
        parent.region
        if CONTENT_WORDS.isdisjoint(keywords)
        else max(parent.region, CONTENT)
    )
