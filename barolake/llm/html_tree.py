"""A lenient HTML tree builder that infers omitted optional tags."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements nested beyond this depth become siblings, as in browsers; their text is preserved.
MAX_DEPTH = 128


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
METADATA_TAGS = _tag_set("base link meta noscript script style template title")
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset"
    )
    | _tag_set(
        "figcaption figure footer form header hgroup hr legend li main nav p pre section"
    )
    | _tag_set("summary table xmp")
)
_FORMATTING_TAGS = _tag_set(
    "a b big code em font i label s small span strike strong tt u"
)
_SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")
_TABLE_SCOPE_TAGS = _tag_set("table template")

# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(ROW_GROUP_TAGS, (TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes and children (elements or text)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    depth: int = 0


def parse_html(html: str) -> tuple[Element, list[str]]:
    """Parse a page and return its tree, rooted at a ``body`` element, and its style sheets."""
    builder = _OpenElementStack()
    stylesheets = []
    position = 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        (is_end_tag, tag, raw_attributes), position = markup.groups(), markup.end()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif (element := builder.start(tag, raw_attributes)) and tag in RAW_TEXT_TAGS:
            end = _RAW_TEXT_END[tag].search(html, position).start()
            text, position = html[position:end], end
            element.children.append(
                _decode_entities(text) if tag == "textarea" else text
            )
            if tag == "style" and element.attributes.get("media") != "print":
                stylesheets.append(text)
    builder.add_text(html[position:])
    return builder.stack[0], stylesheets


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _OpenElementStack:
    """The stack of open elements, from the root to the current insertion point."""

    def __init__(self):
        self.stack = [Element("body")]

    def add_text(self, text: str) -> None:
        if self.stack[-1].tag == "head" and text.strip():
            self.stack.pop()
        self.stack[-1].children.append(_decode_entities(text))

    def start(self, tag: str, raw_attributes: str) -> Element | None:
        """Apply implied end tags, then insert an element. Return it if it remains open."""
        stack = self.stack
        if stack[-1].tag == "head" and tag not in METADATA_TAGS:
            stack.pop()
        if tag in ("html", "body") or (
            tag in TABLE_PART_TAGS and not self._find({"table"}, ())
        ):
            return None
        while tag in _IMPLIED_END_TAGS and (
            depth := self._find(*_IMPLIED_END_TAGS[tag])
        ):
            del stack[depth:]
        if tag in BLOCK_TAGS and (depth := self._find({"p"}, _SCOPE_TAGS)):
            del stack[depth:]
        if tag in CELL_TAGS and not self._find({"tr"}, _TABLE_SCOPE_TAGS):
            self.start("tr", "")

        element = Element(tag)
        for name, *values in (
            _ATTRIBUTE.findall(raw_attributes) if raw_attributes else ()
        ):
            element.attributes.setdefault(name.lower(), "".join(values))
        if tag in VOID_TAGS or (raw_attributes.endswith("/") and self._is_foreign(tag)):
            stack[-1].children.append(element)
            return None
        while stack[-1].depth >= MAX_DEPTH:
            stack.pop()
        element.depth = stack[-1].depth + 1
        stack[-1].children.append(element)
        stack.append(element)
        return element

    def end(self, tag: str) -> None:
        """Close an open element. Unmatched end tags are ignored, except for ``p`` and ``br``."""
        stack = self.stack
        scope = (
            _TABLE_SCOPE_TAGS
            if tag in TABLE_PART_TAGS or tag == "table"
            else _SCOPE_TAGS
        )
        if not (
            depth := self._find(HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope)
        ):
            if tag in ("p", "br"):
                stack[-1].children.append(Element(tag))
        elif tag in _FORMATTING_TAGS:
            # Close a misnested formatting element, but keep blocks that started inside it open.
            stack[depth:] = [
                element for element in stack[depth:] if element.tag in BLOCK_TAGS
            ]
        else:
            del stack[depth:]

    def _find(self, tags, scope) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.stack) - 1, 0, -1):
            if (tag := self.stack[depth].tag) in tags:
                return depth
            if tag in scope:
                break
        return 0

    def _is_foreign(self, tag: str) -> bool:
        return tag in ("svg", "math") or self._find(("svg", "math"), ()) > 0
