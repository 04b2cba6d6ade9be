"""Parse an HTML page into a tree of its visible elements, inferring the optional tags that HTML lets authors omit."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from tickerlake.llm.html_styles import StyleSheet

# Elements nested beyond this depth are flattened into siblings, as in browsers.
MAX_DEPTH = 120


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("ul ol menu dir")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("thead tbody tfoot")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
        "hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("tr caption colgroup")
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "script style title textarea xmp iframe noembed noframes noscript"
)
_NON_RENDERED_TAGS = _tag_set(
    "script style title template noscript iframe noembed noframes datalist rp audio video canvas desc defs metadata"
)
_SKIP_FIRST_LINE_FEED = _tag_set("pre listing textarea")
_SCOPE_TAGS = CELL_TAGS | _tag_set("table caption template object button")
_ROOT_TAGS = _tag_set("html body")

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, LIST_TAGS | _SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"} | _SCOPE_TAGS)),
    **dict.fromkeys(["rt", "rp"], ({"rt", "rp"}, {"ruby"} | _SCOPE_TAGS)),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS | _SCOPE_TAGS)),
    "option": ({"option"}, {"select"} | _SCOPE_TAGS),
    "optgroup": ({"optgroup"}, {"select"} | _SCOPE_TAGS),
    "a": ({"a"}, BLOCK_TAGS | _SCOPE_TAGS),
}

_MARKUP = re.compile(
    r"""<(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LAYOUT_ATTRIBUTE = re.compile(
    "hidden|style|open|span|align|start|value", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


@dataclass(slots=True)
class Element:
    """An HTML element. `properties` holds its lowercased attributes and styles; `names` holds its CSS selector names."""

    tag: str
    properties: dict[str, str] = field(default_factory=dict)
    is_displayed: bool = True
    is_visible: bool = True
    names: frozenset[str] = frozenset()
    children: list["Element | str"] = field(default_factory=list)


def build_tree(page: str) -> Element:
    """Parse the page's visible content and return the root. Accepts any string; a truncated tag ends with the input."""
    builder = _TreeBuilder(StyleSheet(page))
    position = 0
    while match := _MARKUP.search(page, position):
        builder.add_text(page[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        position += tag in _SKIP_FIRST_LINE_FEED and page.startswith("\n", position)
        if tag in _RAW_TEXT_TAGS and builder.open[-1].tag == tag:
            end_match = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                page, position
            )
            builder.add_text(page[position : end_match.start()])
            position = end_match.start()
    builder.add_text(page[position:])
    return builder.open[0]


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(attributes))
    }


def _selector_names(tag: str, attributes: str) -> frozenset[str]:
    parsed = _parse_attributes(attributes)
    return frozenset(
        [
            tag,
            f"#{parsed.get('id', '')}",
            *(f".{name}" for name in parsed.get("class", "").split()),
        ]
    )


def _parse_properties(attributes: str) -> dict[str, str]:
    if not _LAYOUT_ATTRIBUTE.search(attributes):
        return {}
    parsed = _parse_attributes(attributes.lower())
    declarations = (
        declaration.partition(":") for declaration in parsed.get("style", "").split(";")
    )
    return parsed | {
        name.strip(): value.partition("!")[0].strip()
        for name, _, value in declarations
        if value
    }


class _TreeBuilder:
    def __init__(self, stylesheet: StyleSheet) -> None:
        self.open = [Element("", names=_ROOT_TAGS)]
        self._sheet = stylesheet
        self._open_tags: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if text and self.open[-1].is_visible and self._shows(""):
            self._attach(
                unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
                if "&" in text
                else text
            )

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PART_TAGS:
            if not self._open_tags["table"]:
                return
            self._enter_table_part(tag)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS and self._open_tags["p"]:
            self._close({"p"}, _SCOPE_TAGS)

        properties = _parse_properties(attributes)
        selector_names = frozenset()
        if self._sheet.rules:
            selector_names = _selector_names(tag, attributes)
            # Skip root elements: a stylesheet that hides the whole page only does so until a script has run.
            if tag not in _ROOT_TAGS:
                path = [
                    *(element.names for element in self.open[-MAX_DEPTH:]),
                    selector_names,
                ]
                properties = self._sheet.cascade(path, properties)
        is_hidden = "hidden" in properties or properties.get("display") == "none"
        is_closed_dialog = tag == "dialog" and "open" not in properties
        is_displayed = self._shows(tag) and not (
            tag in _NON_RENDERED_TAGS or is_hidden or is_closed_dialog
        )
        visibility = properties.get("visibility")
        is_visible = visibility == "visible" or (
            self.open[-1].is_visible and visibility not in ("hidden", "collapse")
        )
        element = Element(tag, properties, is_displayed, is_visible, selector_names)
        if is_displayed:
            self._attach(element)
        is_self_closing = attributes.endswith("/") and any(
            tag == name or self._open_tags[name] for name in ("svg", "math")
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self.open.append(element)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag:
            self._pop_to(len(self.open) - 1)
        elif tag == "br":
            self.start(tag)
        elif tag in _TABLE_PART_TAGS or tag in ("table", "template"):
            self._close({tag}, set() if tag == "template" else {"table", "template"})
        elif tag in BLOCK_TAGS or tag in _NON_RENDERED_TAGS or tag in _SCOPE_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS
                )
                and tag == "p"
            ):
                self.start(tag)
                self.end(tag)
        elif self._open_tags[tag]:
            self._close({tag}, _SCOPE_TAGS, outlived_by=BLOCK_TAGS)

    def _enter_table_part(self, tag: str) -> None:
        """Close any cell, row or row group that cannot contain `tag`, and open an implied row if a cell needs one."""
        valid_parents = (
            ROW_GROUP_TAGS | {"tr"}
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else set()
        )
        while self.open[-1].tag not in valid_parents | {"table", "template"}:
            self._pop_to(len(self.open) - 1)
        if tag in CELL_TAGS and self.open[-1].tag != "tr":
            self.start("tr")

    def _close(
        self, tags: set[str], scope: set[str], outlived_by: frozenset[str] = frozenset()
    ) -> bool:
        """Close the innermost in-scope element in `tags` and its open descendants, except those in `outlived_by`."""
        for depth in range(len(self.open) - 1, max(len(self.open) - MAX_DEPTH, 0), -1):
            if self.open[depth].tag in tags:
                to_reopen = [
                    element
                    for element in self.open[depth + 1 :]
                    if element.tag in outlived_by
                ]
                self._pop_to(depth)
                self.open += to_reopen
                self._open_tags.update(element.tag for element in to_reopen)
                return True
            if self.open[depth].tag in scope:
                break
        return False

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self._open_tags[self.open.pop().tag] -= 1

    def _shows(self, child_tag: str) -> bool:
        parent = self.open[-1]
        is_collapsed = parent.tag == "details" and "open" not in parent.properties
        return parent.is_displayed and (not is_collapsed or child_tag == "summary")

    def _attach(self, child: Element | str) -> None:
        self.open[min(len(self.open) - 1, MAX_DEPTH)].children.append(child)
