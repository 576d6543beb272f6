"""Parse a web page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by layout. Unlisted tags are treated as inline within running text and as block-level elsewhere.
_BLOCK_LEVEL = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RUNNING_TEXT = _HEADINGS | {"p", "pre"}
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q
    ruby s samp source small span strike strong sub sup time tt u var wbr""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROOTS = frozenset({"html", "head", "body"})
_INVISIBLE_TAGS = frozenset(
    """annotation audio button canvas datalist iframe noembed noframes noscript object rp script select style svg
    template textarea title video""".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Attributes that describe an element's purpose.
_NAME_ATTRIBUTES = (
    "class",
    "id",
    "role",
    "itemprop",
    "aria-label",
    "data-component",
    "data-testid",
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STEM_LENGTH = 6
_UNFINISHED_MARKUP = re.compile("<[A-Za-z/!?]")
_LONG_REFERENCE = re.compile("(?<=&#)[0-9]{9,}")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `marks` holds its feature tokens: `<tag`, `.word` per name word, `=word` per one-word name."""

    tag: str
    parent: "Element | None"
    depth: int
    marks: tuple[str, ...]


@dataclass(slots=True)
class Block:
    """A run of text. `element` is its innermost enclosing element; `box` is the container shared with its siblings."""

    text: str
    link_share: float
    element: Element
    box: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    Accepts any string. Unclosed elements are closed at end of input, unmatched or truncated tags are ignored,
    malformed declarations are treated as comments, and references outside the Unicode range become U+FFFD.
    """
    parser = _BlockParser()
    parser.feed(
        _LONG_REFERENCE.sub(lambda match: match[0].lstrip("0")[:8] or "0", html)
    )
    parser.close()
    return parser.blocks


def tokenize_name(name: str) -> tuple[str, ...]:
    """Split a class name or id into stemmed feature tokens for `Element.marks`."""
    stems = [
        word.lower().removesuffix("s")[:_STEM_LENGTH]
        for word in _NAME_WORD.findall(name)
    ]
    return tuple(
        f"{prefix}{stem}"
        for stem in stems
        for prefix in (".=" if len(stems) == 1 else ".")
    )


def _marks(tag: str, attributes: dict[str, str | None]) -> tuple[str, ...]:
    # Treat a custom element such as <side-bar> as a <div> with that class name.
    tokens = ["<div", *tokenize_name(tag)] if "-" in tag else [f"<{tag}"]
    for name in (
        " ".join(attributes.get(attr) or "" for attr in _NAME_ATTRIBUTES).split()
        if attributes
        else ()
    ):
        tokens += tokenize_name(name)
    return tuple(tokens)


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements. `around` is the nearest visible block-level ancestor-or-self.

    `scope` is the same but includes hidden elements; it is what the next start tag may implicitly close.
    """

    element: Element
    around: Element
    scope: Element
    is_unseen: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        root = Element("", None, 0, ("<",))
        self._open = [_OpenElement(root, root, root, False)]
        self._depths = defaultdict(list)
        self._parts: list[str] = []
        self._is_linked, self._link_chars = False, 0
        # The lowest common ancestor of the current block's text, and the minimum depth since that text began.
        self._holder, self._least_depth = None, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = dict(attrs)
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "a":
            self._is_linked = "href" in attributes
        if tag in _VOID or tag in _ROOTS:
            return

        if is_block := self._is_block(tag):
            while (
                scope := self._open[-1].scope
            ).tag == "p" or scope.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(scope.depth)
        parent, enclosing_block, scope, is_parent_hidden = self._open[-1]
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
        )
        # Ignore heading ids, which just repeat the text, and names inside <pre>, which are only syntax highlighting.
        if tag in _HEADINGS or scope.tag in _HEADINGS:
            attributes.pop("id", None)
        element = Element(
            tag,
            parent,
            len(self._open),
            _marks(tag, {} if self._depths["pre"] else attributes),
        )
        if is_block and not (is_hidden or is_parent_hidden):
            self._end_block()
            enclosing_block = element
        self._depths[tag].append(element.depth)
        self._open.append(
            _OpenElement(
                element,
                enclosing_block,
                element if is_block or is_hidden else scope,
                is_hidden or is_parent_hidden,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        self._is_linked &= tag != "a"
        if self._depths[tag]:
            matched = self._open[self._depths[tag][-1]]
            # An inline end tag does not close a block that was opened inside the inline element.
            if matched.around in (matched.element, self._open[-1].around):
                self._close(matched.element.depth)
        elif tag in ("br", "p"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        element, _, _, is_hidden = self._open[-1]
        if is_hidden or not data:
            return
        self._parts.append(data)
        self._link_chars += len(data) if self._is_linked and self._depths["a"] else 0
        if not data.isspace():
            self._holder = (
                self._open[self._least_depth].element if self._holder else element
            )
            self._least_depth = self._holder.depth

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![` as the start of a comment that ends at the next `>`, as browsers do."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            super().close()
        self._end_block()
        # Bare text between paragraphs shares their container. Other blocks use the parent of their block-level element.
        parents = {block.box.parent for block in self.blocks}
        for block in self.blocks:
            if block.box not in parents:
                block.box = block.box.parent or block.box

    def _is_block(self, tag: str) -> bool:
        if tag in _INLINE or tag in _INVISIBLE_TAGS:
            return False
        return tag in _BLOCK_LEVEL or not (
            self._holder or self._open[-1].scope.tag in _RUNNING_TEXT
        )

    def _close(self, depth: int) -> None:
        if self._open[depth - 1].around is not self._open[-1].around:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().element.tag].pop()
        self._least_depth = min(self._least_depth, depth - 1)

    def _end_block(self) -> None:
        if self._holder:
            raw_text = "".join(self._parts)
            enclosing_block = self._open[-1].around
            text = " ".join(raw_text.split())
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / len(raw_text),
                    self._holder,
                    enclosing_block,
                )
            )
        self._parts, self._link_chars, self._holder = [], 0, None
