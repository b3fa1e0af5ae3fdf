"""Parse real-world HTML into a tree of its visible content.

Omitted optional tags are inferred and unmatched end tags are ignored, much as in a browser.
Hidden elements and their descendants are excluded from the tree. Each tag is processed in constant
time without recursion, so there is no limit on page length or nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, from the parsing and rendering sections of the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu dir")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
BLOCKS = (
    HEADINGS
    | LISTS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
        " figure footer form header hgroup hr legend li listing main nav p pre search section summary"
        " table xmp"
    )
)
_VOID = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = _tag_set("script style title textarea xmp iframe noembed noframes noscript")
_HIDDEN_TAGS = _tag_set(
    "script style title template iframe noembed noframes noscript datalist rp audio video canvas"
    " desc defs metadata"
)
_FOREIGN = _tag_set("svg math")
_IMPLIED_ROOTS = _tag_set("html head body")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("tr caption colgroup")
_SCOPE = CELLS | _tag_set("table caption template object button")

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), LISTS | _SCOPE),
    "dd": (_tag_set("dd dt"), _tag_set("dl") | _SCOPE),
    "dt": (_tag_set("dd dt"), _tag_set("dl") | _SCOPE),
    "option": (_tag_set("option"), _tag_set("select datalist")),
    "optgroup": (_tag_set("optgroup"), _tag_set("select")),
    "rt": (_tag_set("rt rp"), _tag_set("ruby")),
    "rp": (_tag_set("rt rp"), _tag_set("ruby")),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_LAYOUT_ATTRIBUTE = re.compile(
    "hidden|style|span|align|start|value|open|type", re.IGNORECASE
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_STYLE = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([\w-]+)"
)

_ANY_BLOCK = "any block"


class Element:
    """An HTML element whose ``children`` are elements and text strings.

    ``traits`` holds its attributes and the inline style properties that affect layout.
    """

    def __init__(
        self, tag: str, traits: dict[str, str], shows_text: bool = True
    ) -> None:
        self.tag = tag
        self.traits = traits
        self.shows_text = shows_text
        self.children: list[Element | str] = []


def parse_html(html: str) -> Element:
    """Parse a page into a tree of its visible content and return the root element."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in _RAW_TEXT:
            stop = _RAW_TEXT_END[tag].search(html, position).start()
            builder.text(
                _decode_entities(html[position:stop])
                if tag == "textarea"
                else html[position:stop]
            )
            position = stop
        elif tag in ("pre", "listing") and html.startswith("\n", position):
            position += 1
    builder.text(_decode_entities(html[position:]))
    return builder.root


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references: they can exceed Python's integer conversion limit and are
    # not valid code points anyway.
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _parse_attributes(attributes: str) -> dict[str, str]:
    if not _LAYOUT_ATTRIBUTE.search(attributes):
        return {}
    matches = reversed(_ATTRIBUTE.findall(attributes))
    traits = {name.lower(): "".join(values) for name, *values in matches}
    return traits | dict(_STYLE.findall(traits.get("style", "").lower()))


def _is_hidden(element: Element, parent: Element) -> bool:
    tag, traits = element.tag, element.traits
    return (
        tag in _HIDDEN_TAGS
        or traits.get("display", "none" if "hidden" in traits else None) == "none"
        or (tag == "dialog" and "open" not in traits)
        or (tag != "summary" and _is_collapsed(parent))
    )


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.traits


class _TreeBuilder:
    """Builds the tree using a stack of open elements and a per-tag index of their depths."""

    def __init__(self) -> None:
        self.root = Element("body", {})
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        """Append text to the current element if its text is visible."""
        current = self._stack[-1]
        if text and current.shows_text and not _is_collapsed(current):
            current.children.append(text)

    def start(self, tag: str, attributes: str = "") -> bool:
        """Open an element after applying implied start and end tags; return whether it stays open."""
        if tag in _IMPLIED_ROOTS:
            return False
        if tag in _TABLE_PARTS:
            self._make_room_in_table(tag)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(["p"], _SCOPE)
        if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
            self._close(HEADINGS, ())

        parent = self._stack[-1]
        traits = _parse_attributes(attributes)
        visibility = traits.get("visibility", "inherit")
        shows_text = (
            parent.shows_text if visibility == "inherit" else visibility == "visible"
        )
        element = Element(tag, traits, shows_text)
        if not _is_hidden(element, parent):
            parent.children.append(element)
        is_self_closing = attributes.endswith("/") and (
            tag in _FOREIGN or self._depth(_FOREIGN)
        )
        if tag in _VOID or is_self_closing:
            return False
        for name in self._names(tag):
            self._depths[name].append(len(self._stack))
        self._stack.append(element)
        return True

    def end(self, tag: str) -> None:
        """Close the innermost matching element and its descendants, if one is in scope."""
        if tag == "br" or (tag == "p" and not self._depths["p"]):
            self.start(tag)
        if tag == "template":
            self._close([tag], ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close([tag], ["table", "template"])
        elif tag in BLOCKS:
            self._close(HEADINGS if tag in HEADINGS else [tag], _SCOPE)
        elif self._depths[tag]:
            # An inline end tag leaves a nested block open, unless the inline element hides it.
            depth = self._depths[tag][-1]
            element = self._stack[depth]
            is_hidden = not element.shows_text or _is_hidden(
                element, self._stack[depth - 1]
            )
            self._close(
                [tag], _SCOPE if is_hidden or tag in _SCOPE else [_ANY_BLOCK, *_SCOPE]
            )

    def _make_room_in_table(self, tag: str) -> None:
        if self._depth(["table"]) <= self._depth(["template"]):
            self.start("table")
        table_depth = self._depth(["table"])
        parent_depth = self._depth(
            ["tr"] if tag in CELLS else ROW_GROUPS if tag == "tr" else ["table"]
        )
        if parent_depth >= table_depth:
            self._pop_to(parent_depth + 1)
        else:
            self.start("tr" if tag in CELLS else "tbody")

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        depth = self._depth(tags)
        if depth and (
            depth == len(self._stack) - 1 or depth >= self._depth(scope_tags)
        ):
            self._pop_to(depth)

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _pop_to(self, size: int) -> None:
        while len(self._stack) > size:
            for name in self._names(self._stack.pop().tag):
                self._depths[name].pop()

    @staticmethod
    def _names(tag: str) -> tuple[str, ...]:
        return (tag, _ANY_BLOCK) if tag in BLOCKS else (tag,)
