"""Parse HTML into a tree of block elements with text leaves, handling malformed markup as browsers do."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT_TAG = "#text"

# Elements nested deeper than this are flattened. Their text is preserved.
_MAX_DEPTH = 80

# HTML elements grouped by how they are parsed: block, void (no end tag) and skipped (content is not prose).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Node:
    """An element or text node. `label` is the tag plus the first word of its class, id or role."""

    tag: str
    label: str
    is_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_html(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing and trimming whitespace in its text."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_text()
    return builder.root


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether its attributes mark it as boilerplate or hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words = [
        word.lower()
        for name in ("class", "id", "role")
        for word in _WORD.findall(values.get(name, ""))
    ]
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return ".".join([tag, *words[:1]]), is_hidden or not _BOILERPLATE_WORDS.isdisjoint(
        words
    )


class _TreeBuilder:
    def __init__(self):
        self.root = Node("#page", "#page")
        self._open = [self.root]
        self._flattened = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Stack of an open inline boilerplate element and nested elements with the same tag. Text inside is dropped.
        self._muting: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muting:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._link_chars += len(self._pieces[-1]) if self._in_link else 0

    def end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1].children.append(
                    Node(
                        TEXT_TAG,
                        TEXT_TAG,
                        text=text,
                        link_chars=min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_text()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in self._muting:
            self._muting.append(tag)
        elif (
            not self._muting
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            if tag in _BOILERPLATE_TAGS or (
                attributes and _classify_element(tag, attributes)[1]
            ):
                self._muting.append(tag)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_block(tag)
        elif tag == "a":
            self._in_link = False
        elif tag in self._muting:
            self._muting.pop()

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_text()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._open.pop()
        if len(self._open) >= _MAX_DEPTH:
            self._flattened += 1
            return
        label, has_boilerplate_attrs = _classify_element(tag, attributes)
        is_article_header = tag == "header" and any(
            node.tag == "article" for node in self._open
        )
        node = Node(
            tag,
            label,
            has_boilerplate_attrs
            or (tag in _BOILERPLATE_TAGS and not is_article_header),
        )
        self._open[-1].children.append(node)
        self._open.append(node)

    def _close_block(self, tag: str) -> None:
        self.end_text()
        self._in_link, self._muting = False, []
        if self._flattened:
            self._flattened -= 1
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
