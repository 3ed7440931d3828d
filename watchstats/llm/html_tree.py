"""Parse real-world HTML into an element tree, inferring omitted start and end tags."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li listing main nav p plaintext pre search section summary table xmp""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
_FOREIGN_TAGS = frozenset("math svg".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}

# Scope boundaries: the search for an open element to close stops at these tags.
_TABLE_SCOPE = frozenset("table template".split())
_DEFAULT_SCOPE = (
    _TABLE_SCOPE | CELL_TAGS | frozenset("applet button caption marquee object".split())
)
_LIST_ITEM_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS - {"address", "div", "p"}

# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE),
    "a": ({"a"}, _DEFAULT_SCOPE | BLOCK_TAGS),
    "option": ({"option"}, _DEFAULT_SCOPE | {"select"}),
    "optgroup": ({"optgroup", "option"}, _DEFAULT_SCOPE | {"select"}),
    "tr": (CELL_TAGS | {"caption", "colgroup", "tr"}, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _DEFAULT_SCOPE | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _DEFAULT_SCOPE | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS | {"colgroup"}, _TABLE_SCOPE)
    ),
}


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    children: list["Element | str"] = field(default_factory=list)
    # True for cells, rows and row groups, and for any element inside the table that wraps them, such as a `form`.
    holds_table_parts: bool = False


def parse_html(html: str) -> tuple[Element, list[Element]]:
    """Parse a page or fragment and return its root and its `style` elements. Malformed markup never raises."""
    builder = _TreeBuilder()
    # The standard library rejects unknown marked sections, which browsers treat as comments.
    builder.feed(
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .replace("<![", "<! [")
    )
    # If the page is truncated inside a tag or comment, discard the incomplete markup.
    if not re.match("<[A-Za-z/!?]", builder.rawdata):
        builder.close()
    return builder.root, builder.styles


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root, self.styles = Element("html", {}), []
        self._open = [self.root]
        # Stack depths of the open elements, indexed by tag to avoid scanning the stack on deeply nested pages.
        self._open_tags: dict[str, list[int]] = {}

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which this parser does not use."""
        return end

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self._pop_to(len(self._open) - 1)
        self._open[-1].children.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD_TAGS:
            self._end({"head"}, _TABLE_SCOPE | {"noscript"})
        if (
            tag in ("html", "body")
            or tag in _TABLE_PART_TAGS
            and "table" not in self._open_tags
        ):
            return
        if tag in BLOCK_TAGS:
            self._end({"p"}, _DEFAULT_SCOPE)
        while tag in _IMPLIED_END_TAGS and self._end(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELL_TAGS and self._find({"tr"}, _TABLE_SCOPE) is None:
            self.handle_starttag("tr", [])

        element = Element(tag, dict(reversed(attrs)))
        self._open[-1].children.append(element)
        if tag == "style" and self._open_tags.keys().isdisjoint(
            ("noscript", "template")
        ):
            self.styles.append(element)
        if tag not in _VOID_TAGS:
            self._open_tags.setdefault(tag, []).append(len(self._open))
            self._open.append(element)
        if tag in _TABLE_PART_TAGS and tag != "caption":
            for open_element in reversed(self._open):
                if open_element.holds_table_parts or open_element.tag == "table":
                    break
                open_element.holds_table_parts = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _HEAD_TAGS or not self._open_tags.keys().isdisjoint(_FOREIGN_TAGS):
            self._end({tag}, _DEFAULT_SCOPE)

    def handle_endtag(self, tag: str) -> None:
        if tag == self._open[-1].tag != "html":
            self._pop_to(len(self._open) - 1)
        elif tag == "br":
            self.handle_starttag(tag, [])
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._end({tag}, _TABLE_SCOPE)
        elif (
            not self._end(
                {tag}, _DEFAULT_SCOPE | LIST_TAGS if tag == "li" else _DEFAULT_SCOPE
            )
            and tag == "p"
        ):
            self._open[-1].children.append(Element("p", {}))

    def _find(self, tags: set[str], scope: set[str]) -> int | None:
        """Return the depth of the innermost open element in `tags`, or None if absent or a `scope` tag is deeper."""
        if self._open_tags.keys().isdisjoint(tags):
            return None
        depth = self._innermost(tags)
        return (
            depth
            if depth == len(self._open) - 1 or depth >= self._innermost(scope)
            else None
        )

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._open_tags[tag][-1] for tag in tags if tag in self._open_tags),
            default=0,
        )

    def _end(self, tags: set[str], scope: set[str]) -> bool:
        depth = self._find(tags, scope)
        if depth is not None:
            self._pop_to(depth)
        return depth is not None

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._open_tags[tag].pop()
            if not self._open_tags[tag]:
                self._open_tags.pop(tag)
