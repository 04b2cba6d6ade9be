"""Parse and apply the rules in a page's embedded style sheets that control visibility and line layout.

Tag, class and ID selectors are supported, along with descendant and child combinators. A rule that depends on anything
else, such as a media query, a pseudo-class or a sibling, is treated as uncertain. An uncertain rule cannot hide content
or change layout, but it can override a lower-priority rule that hides content, so potentially visible text is kept.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# The values of `display` and `visibility` that hide an element.
HIDDEN_VALUES = frozenset({"none", "hidden", "collapse"})

# Matches style elements, as well as the comments and elements inside which a style element has no effect.
_STYLESHEET_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(style|script|noscript|template|textarea)(?=[\s/>])([^>]*+)>?(.*?)(?:</\1|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_OTHER_MEDIA = re.compile(
    r"""media\s*+=\s*+["']?+(?!(?:all|screen)\s*+(?:["']|$))""", re.IGNORECASE
)
_IGNORED = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?|<!--|-->""", re.DOTALL
)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!?)"
)
_NAME = re.compile(r"[.#]?(?:[\w-]|\\.)++")
_CONDITION = re.compile(r"(?<!\\)(?:\[[^\]]*+\]?|\([^)]*+\)*+|:[\w-]++)")
_GENERATED_CONTENT = re.compile("::|:(?:before|after|first-l)", re.IGNORECASE)


class _SelectorPart(NamedTuple):
    """A compound selector: the names an element must have, and whether it must be the next part's direct parent."""

    names: frozenset[str]
    is_parent: bool


class _Rule(NamedTuple):
    is_important: bool
    specificity: tuple[int, int, int]
    number: int
    steps: list[_SelectorPart]
    is_certain: bool
    name: str
    value: str


class StyleSheet:
    """The rules from all `style` elements anywhere in a page. Elements are matched by tag, `.classes` and `#id`."""

    def __init__(self, page: str) -> None:
        self.rules: dict[str, list[_Rule]] = defaultdict(list)
        for rule in _parse_rules(page):
            self.rules[min(rule.steps[-1].names, default="*")].append(rule)

    def cascade(
        self, path: Sequence[frozenset[str]], inline_properties: dict[str, str]
    ) -> dict[str, str]:
        """Resolve the properties of the last element in `path`. Only `!important` rules override inline properties."""
        properties = dict(inline_properties)
        candidates = (
            rule for name in (*path[-1], "*") for rule in self.rules.get(name, ())
        )
        for rule in sorted(
            (rule for rule in candidates if _matches_selector(rule.steps, path)),
            key=lambda rule: rule[:3],
        ):
            has_effect = rule.is_certain or properties.get(rule.name) in HIDDEN_VALUES
            if has_effect and (rule.is_important or rule.name not in inline_properties):
                properties[rule.name] = rule.value
        return properties


def _parse_rules(page: str) -> Iterator[_Rule]:
    sheets = (
        (css, attributes)
        for tag, attributes, css in _STYLESHEET_PATTERN.findall(page)
        if tag.lower() == "style"
    )
    blocks = (
        block
        for css, attributes in sheets
        for block in _parse_blocks(css, not _OTHER_MEDIA.search(attributes))
    )
    for source_order, (selectors, body, always_applies) in enumerate(blocks):
        if not (declarations := _DECLARATION.findall(body.lower())):
            continue
        # Replace each condition with "?", which also removes any commas inside it before the split.
        for selector in _CONDITION.sub(
            "?", _GENERATED_CONTENT.sub("!", selectors)
        ).split(","):
            if "!" in selector or not (steps := _parse_selector(selector)):
                continue
            specificity = (
                selector.count("#"),
                selector.count(".") + selector.count("?"),
                len(_NAME.findall(selector)),
            )
            is_certain = always_applies and not re.search("[?+~]", selector)
            for name, value, important in declarations:
                yield _Rule(
                    bool(important),
                    specificity,
                    source_order,
                    steps,
                    is_certain,
                    name,
                    value,
                )


def _parse_blocks(css: str, always_applies: bool) -> Iterator[tuple[str, str, bool]]:
    """Yield each block's selectors and declarations, and whether it applies unconditionally."""
    parts = re.split("([{}])", _IGNORED.sub("", css))
    prelude_stack = []
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{":
            prelude_stack.append(text.rpartition(";")[2].strip())
        elif prelude_stack and not (selectors := prelude_stack.pop()).startswith("@"):
            yield selectors, text, always_applies and not prelude_stack


def _parse_selector(selector: str) -> list[_SelectorPart]:
    """Split a selector into parts, outermost first, skipping those followed by a sibling combinator."""
    return [
        _SelectorPart(
            frozenset(
                name if name[0] in ".#" else name.lower()
                for name in _NAME.findall(part)
            ),
            combinator == ">",
        )
        for part, combinator in re.findall(r"([^\s>+~]++)\s*+([>+~]?)", selector)
        if combinator in ("", ">")
    ]


def _matches_selector(
    steps: list[_SelectorPart], path: Sequence[frozenset[str]]
) -> bool:
    depths = [len(path) - 1] if steps[-1].names <= path[-1] else []
    for names, is_parent in reversed(steps[:-1]):
        ancestor_depths = (
            [depth - 1 for depth in depths if depth]
            if is_parent
            else range(max(depths, default=0))
        )
        depths = [depth for depth in ancestor_depths if names <= path[depth]]
    return bool(depths)
