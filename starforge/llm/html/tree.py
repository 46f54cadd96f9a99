"""A lenient HTML tree builder that infers omitted tags and drops hidden content."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Element categories from the parsing and rendering sections of the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
# These tags can be ignored: head content is never rendered, and anything else implicitly opens the body.
_IMPLIED_TAGS = frozenset({"body", "colgroup", "head", "html"})
# A start tag closes the nearest open element in the first set, unless one in the second set is nearer.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, LIST_TAGS),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes and inline style declarations."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


@dataclass(slots=True)
class _OpenElement:
    """An open element, with the stack depths of the nearest block and scope elements (itself included)."""

    element: Element
    visible: bool = True
    folded: bool = False
    block: int = 0
    scope: int = 0


def parse_visible_tree(html: str) -> Element:
    """Parse HTML and return its body without hidden content. Accepts any string and runs in linear time."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.text(unescape(html[pos : markup.start()]))
        pos = markup.end()
        closing, name, raw_attributes = markup.groups()
        if not name or (tag := name.lower()) in _IMPLIED_TAGS:
            continue
        if closing:
            builder.end(tag)
        elif builder.start(tag, raw_attributes) and tag in _RAW_TEXT_TAGS:
            raw_text = html[pos : _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()]
            builder.text(unescape(raw_text) if tag == "textarea" else raw_text)
            pos += len(raw_text)
    builder.text(unescape(html[pos:]))
    return builder.body


class _TreeBuilder:
    def __init__(self):
        self.body = Element("body")
        self._stack = [_OpenElement(self.body)]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        top = self._stack[-1]
        if text and top.visible and not top.folded:
            top.element.children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Handle a start tag, applying implied end tags first. Return whether the element stays open."""
        if tag in _TABLE_PART_TAGS and not self._make_room_in_table(tag):
            return False
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, boundary_tags = _IMPLICIT_CLOSE_RULES[tag]
            if (depth := self._nearest(tags_to_close)) and depth > self._nearest(
                boundary_tags
            ):
                self._end_in_scope(depth)
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._end_in_scope(self._depths["p"][-1])
        if tag in HEADING_TAGS and self._stack[-1].element.tag in HEADING_TAGS:
            self._close(len(self._stack) - 1)
        self._open(_parse_element(tag, raw_attributes))
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and self._nearest(("math", "svg"))
        ):
            self._close(len(self._stack) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        """Handle an end tag by closing the nearest matching open element, if it is in scope."""
        depth = self._nearest(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag == "br" or tag == "p" and not depth:
            self.start(tag)
        elif depth and (tag in _TABLE_PART_TAGS or tag in _SCOPE_TAGS):
            if tag == "template" or depth >= self._nearest(("table", "template")):
                self._close(depth)
        elif depth and (
            tag in BLOCK_TAGS or tag in _HIDDEN_TAGS or depth > self._stack[-1].block
        ):
            self._end_in_scope(depth)

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the previous cell, row or row group and add any missing row. Return False outside a table."""
        table_depth = self._nearest(("table", "template"))
        if not table_depth:
            return False
        if tag in CELL_TAGS and self._nearest(("tr",)) < table_depth:
            self.start("tr")
        parent_tags = (
            ("tr",) if tag in CELL_TAGS else ROW_GROUP_TAGS if tag == "tr" else ()
        )
        self._close(max(table_depth, self._nearest(parent_tags)) + 1)
        return True

    def _open(self, element: Element) -> None:
        tag = element.tag
        parent = self._stack[-1]
        depth = len(self._stack)
        if _is_displayed(element) and (not parent.folded or tag == "summary"):
            parent.element.children.append(element)
        visibility = element.style.get("visibility")
        self._depths[tag].append(depth)
        self._stack.append(
            _OpenElement(
                element,
                visible=visibility == "visible"
                or (parent.visible and visibility not in ("hidden", "collapse")),
                folded=tag == "details" and "open" not in element.attributes,
                block=depth if tag in BLOCK_TAGS else parent.block,
                scope=depth if tag in _SCOPE_TAGS else parent.scope,
            )
        )

    def _nearest(self, tags) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _end_in_scope(self, depth: int) -> None:
        if depth >= self._stack[-1].scope:
            self._close(depth)

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().element.tag].pop()


def _parse_element(tag: str, raw_attributes: str) -> Element:
    element = Element(tag)
    if raw_attributes:
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes):
            element.attributes.setdefault(name.lower(), "".join(value))
    if style := element.attributes.get("style"):
        for declaration in style.lower().split(";"):
            name, _, value = declaration.partition(":")
            element.style[name.strip()] = value.partition("!")[0].strip()
    return element


def _is_displayed(element: Element) -> bool:
    return not (
        element.tag in _HIDDEN_TAGS
        or "hidden" in element.attributes
        or element.style.get("display") == "none"
        or (element.tag == "dialog" and "open" not in element.attributes)
    )
