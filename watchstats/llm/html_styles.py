"""Resolve the CSS properties that determine whether and how an element is rendered."""

import re

from watchstats.llm.html_tree import Element

# Elements whose content is not rendered by a browser with scripting enabled.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas colgroup datalist desc head iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"([A-Za-z][\w-]*)?([.#][\w-]+)?")
_SPECIFICITY = {"": 0, ".": 2, "#": 4}
_INLINE_SPECIFICITY = 6


class Styles:
    """The `display`, `visibility` and `white-space` rules of a page.

    Supports single tag, class and id selectors, as well as `p.note` and `p#note`. Rules with other selectors or inside
    a media query are ignored, so text is only treated as hidden when that is certain.
    """

    def __init__(self, stylesheets: list[Element]) -> None:
        self._rules: dict[str, dict[str, tuple]] = {}
        css_texts = [
            text
            for stylesheet in stylesheets
            if stylesheet.attributes.get("media") in (None, "all", "screen")
            for text in stylesheet.children
            if isinstance(text, str)
        ]
        for order, (selectors, body) in enumerate(
            _parse_top_level_rules(_COMMENT_PATTERN.sub("", "".join(css_texts)))
        ):
            for selector in selectors.split(","):
                if match := _SIMPLE_SELECTOR_PATTERN.fullmatch(selector.strip()):
                    tag, qualifier = match.groups("")
                    specificity = bool(tag) + _SPECIFICITY[qualifier[:1]]
                    _apply_cascade(
                        self._rules.setdefault(tag.lower() + qualifier, {}),
                        _parse_declarations(body, specificity, order),
                    )
        self._rules = {selector: rule for selector, rule in self._rules.items() if rule}

    def of(self, element: Element) -> dict[str, str]:
        """Return the properties set on an element by stylesheet rules and its attributes, excluding inherited ones."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or tag == "dialog"
            and "open" not in attributes
        ):
            return {"display": "none"}
        if not self._rules and "style" not in attributes:
            return {}
        qualifiers = [
            f"#{attributes.get('id') or ''}",
            *(f".{name}" for name in (attributes.get("class") or "").split()),
        ]
        resolved = _parse_declarations(
            attributes.get("style") or "", _INLINE_SPECIFICITY, 0
        )
        for selector in (
            tag,
            *qualifiers,
            *(tag + qualifier for qualifier in qualifiers),
        ):
            _apply_cascade(resolved, self._rules.get(selector, {}))
        return {name: value for name, (*_, value) in resolved.items()}


def _parse_top_level_rules(css: str) -> list[tuple[str, str]]:
    rules = []
    depth = 0
    tokens = re.split(r"([{}])", css)
    for i in range(1, len(tokens), 2):
        if tokens[i] == "{" and depth == 0:
            rules.append((tokens[i - 1].rpartition(";")[2], tokens[i + 1]))
        depth = depth + 1 if tokens[i] == "{" else max(depth - 1, 0)
    return rules


def _parse_declarations(body: str, specificity: int, order: int) -> dict[str, tuple]:
    """Map each property to an `(important, specificity, order, value)` tuple, which sorts by cascade precedence."""
    matches = _DECLARATION_PATTERN.findall(body.lower())
    return {
        name: (bool(important), specificity, order, value)
        for name, value, important in matches
    }


def _apply_cascade(resolved: dict[str, tuple], declarations: dict[str, tuple]) -> None:
    for name, declaration in declarations.items():
        resolved[name] = max(declaration, resolved.get(name, declaration))
