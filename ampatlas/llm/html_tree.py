"""Parse an HTML page into a tree of its visible content, inferring omitted optional tags.

Accepts any input and runs in linear time. Follows the HTML standard's parsing and rendering rules where they determine
which text is visible and which block contains it. Style sheets and scripts are not applied.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Elements nested beyond this depth are flattened, as in browsers.
MAX_DEPTH = 128

# Element categories of the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp".split()
)
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("thead", "tbody", "tfoot"))
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
    "xmp",
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)

# Groups for looking up open elements. "scope" is a boundary for closing outer elements; "block" only for inline tags.
_TAG_GROUPS = {
    "heading": HEADINGS,
    "term": {"dd", "dt"},
    "list": {"dir", "dl", "menu", "ol", "ul"},
    "rows": ROW_GROUPS,
    "ruby text": {"rp", "rt"},
    "foreign": {"math", "svg"},
    "scope": CELLS | {"button", "caption", "object", "table", "template"},
    "block": BLOCKS | _TABLE_PARTS,
}
_NAMES_BY_TAG = {
    tag: (tag, *(group for group, tags in _TAG_GROUPS.items() if tag in tags))
    for tag in set().union(*_TAG_GROUPS.values())
}
# Maps a start tag to the open element it implicitly closes, unless a list or scope has been opened inside that element.
_IMPLIED_END_TAGS = {
    "a": "a",
    "dd": "term",
    "dt": "term",
    "li": "li",
    "option": "option",
    "rp": "ruby text",
    "rt": "ruby text",
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^=>]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )?+ )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_LAYOUT_ATTRIBUTE = re.compile(
    "hidden|style|open|span|align|start|value", re.IGNORECASE
)
_STYLE = re.compile(
    r"(?:\A|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([\w-]+)"
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT
}
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element(NamedTuple):
    """An HTML element: its tag, its attributes merged with its inline styles, and its child elements and text nodes."""

    tag: str
    properties: dict[str, str]
    children: list


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements: the list that receives its children, and whether its text is visible."""

    tag: str
    children: list
    visible: bool
    folded: bool = False


def _parse_properties(attributes: str) -> dict[str, str]:
    if not attributes or not _LAYOUT_ATTRIBUTE.search(attributes):
        return {}
    properties = {
        name: "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes.lower()))
    }
    return properties | dict(_STYLE.findall(properties.get("style", "")))


class _TreeBuilder:
    def __init__(self):
        self.root = Element("body", {}, [])
        self._stack = [_OpenElement("", self.root.children, True)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def _depth(self, name: str) -> int:
        """Return the stack depth of the innermost open element with this tag or group name, or 0 if there is none."""
        return self._depths[name][-1]

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag = self._stack.pop().tag
            for name in _NAMES_BY_TAG.get(tag) or (tag,):
                self._depths[name].pop()

    def _close(self, name: str, *boundaries: str) -> bool:
        depth = self._depth(name)
        if not depth or any(self._depth(boundary) > depth for boundary in boundaries):
            return False
        self._close_from(depth)
        return True

    def _open(
        self, tag: str, properties: dict[str, str], is_empty: bool = False
    ) -> None:
        parent = self._stack[-1]
        children = []
        depth = len(self._stack)
        hidden = "hidden" in properties or (
            tag == "dialog" and "open" not in properties
        )
        is_display_none = properties.get("display", "none" if hidden else "") == "none"
        if not (
            is_display_none
            or tag in _HIDDEN_TAGS
            or (parent.folded and tag != "summary")
        ):
            parent.children.append(Element(tag, properties, children))
            children = children if depth < MAX_DEPTH else parent.children
        if not is_empty:
            visibility = properties.get("visibility")
            visible = visibility == "visible" or (
                parent.visible and visibility not in ("hidden", "collapse")
            )
            self._stack.append(
                _OpenElement(
                    tag,
                    children,
                    visible,
                    tag == "details" and "open" not in properties,
                )
            )
            for name in _NAMES_BY_TAG.get(tag) or (tag,):
                self._depths[name].append(depth)

    def _make_room_in_table(self, tag: str) -> None:
        table_depth = self._depth("table")
        row_depth = self._depth("tr")
        if tag in CELLS and row_depth > table_depth:
            self._close_from(row_depth + 1)
        elif tag in CELLS or tag == "tr":
            self._close_from(max(table_depth, self._depth("rows")) + 1)
            if tag in CELLS:
                self._open("tr", {})
        else:
            self._close_from(table_depth + 1)

    def start(self, tag: str, attributes: str) -> bool:
        """Apply any implied end tags, then open the element. Return whether it can have content."""
        if tag in ("head", "html") or (
            tag in _TABLE_PARTS and not self._depth("table")
        ):
            return False
        if tag in _TABLE_PARTS:
            self._make_room_in_table(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close(
                _IMPLIED_END_TAGS[tag], "scope", "list" if tag in BLOCKS else "block"
            )
        if tag in BLOCKS:
            self._close("p", "scope")
            if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
                self._close("heading")
        is_self_closing = attributes.endswith("/") and (
            tag in _TAG_GROUPS["foreign"] or self._depth("foreign") > 0
        )
        self._open(tag, _parse_properties(attributes), tag in _VOID or is_self_closing)
        return not (tag in _VOID or is_self_closing)

    def end(self, tag: str) -> None:
        if tag == "body":
            return
        if self._stack[-1].tag == tag:
            self._close_from(len(self._stack) - 1)
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close(tag, "table")
        elif tag in BLOCKS or tag in _HIDDEN_TAGS or tag in _TAG_GROUPS["scope"]:
            if (
                not self._close("heading" if tag in HEADINGS else tag, "scope")
                and tag == "p"
            ):
                self._open("p", {}, is_empty=True)
        elif tag == "br":
            self._open("br", {}, is_empty=True)
        else:
            self._close(tag, "block")

    def text(self, text: str, references: bool = True) -> None:
        parent = self._stack[-1]
        if text and parent.visible and not parent.folded:
            decoded = (
                unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", text))
                if references and "&" in text
                else text
            )
            parent.children.append(decoded)


def parse_visible_tree(html: str) -> Element:
    """Parse `html` into a tree of the elements and text nodes that a browser would display."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position, (closing, tag, attributes) = markup.end(), markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in _RAW_TEXT_ENDS:
            end = _RAW_TEXT_ENDS[tag].search(html, position).start()
            builder.text(html[position:end], references=tag == "textarea")
            position = end
    builder.text(html[position:])
    return builder.root
