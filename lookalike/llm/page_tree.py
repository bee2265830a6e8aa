"""Reads web pages into trees of their block elements, as forgiving of broken markup as browsers are."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

#: Comments, declarations and tags. Whatever is not closed reaches to the end of the page, so each character is read once.
_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?].*?(?:>|\Z)|/[^a-zA-Z].*?(?:>|\Z)
    |(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z))""",
    re.S | re.X,
)
_WORDS = {
    #: Elements within a line of text; all others start a new block.
    "inline": """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label map mark nobr picture q rp rt ruby s
        samp small source span strike strong sub sup time tt u var wbr""",
    "void": "area base br col embed frame hr input link meta param track",
    #: Elements whose content is no text of the page, and is no markup either.
    "raw": "iframe noembed noframes noscript script style template textarea title xmp",
}
INLINE, VOID, RAW = (frozenset(_WORDS[k].split()) for k in ("inline", "void", "raw"))
#: Start tags that end open elements of the same kind, up to the list or table that they belong to.
_ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tr": ("tr", "table"),
    "tbody": ("thead tbody", "table"),
    "tfoot": ("thead tbody", "table"),
}
_ENDS = {tag: tuple(frozenset(x.split()) for x in both) for tag, both in _ENDS.items()}
#: Stray end tags inside these don't end anything outside.
_CELLS = frozenset(("td", "th", "caption"))


@dataclass
class Page:
    """Elements in page order with their parents, and pieces of text: (element, block, whether in a link, text)."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    texts: list[tuple[int, int, bool, str]] = field(default_factory=list)


def _top_of(stack: list[tuple[str, int, bool]], wanted: frozenset[str], shields: frozenset[str]) -> int | None:
    """Where the innermost open element of ``wanted`` lies, if no shield encloses the current place more closely."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] in wanted:
            return i
        if stack[i][0] in shields:
            return None
    return None


def read_page(html: str) -> Page:
    page, stack, link, block, at = Page(), [("html", 0, False)], False, 0, 0
    open_tags: Counter[str] = Counter()

    def add(text: str) -> None:
        if text:
            page.texts.append((stack[-1][1], block, link, unescape(text)))

    while found := _TAG.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if name == "a":
            link = not found["end"]
        elif name == "br":
            add(" ")
        if not name or name in INLINE or name in ("br", "html", "body"):
            if name == "body" and not found["end"]:
                page.attributes[0] = found["attributes"]
            continue
        block += 1
        if found["end"]:
            cut = open_tags[name] and _top_of(stack, frozenset((name,)), _CELLS if name not in ("table", "tr", "tbody", "thead", "tfoot") else frozenset())
        else:
            if stack[-1][0] == "p":
                open_tags["p"] -= 1
                link = stack.pop()[2]
            cut = _top_of(stack, *_ENDS[name]) if name in _ENDS else None
        if cut:
            link = stack[cut][2]
            open_tags.subtract(x[0] for x in stack[cut:])
            del stack[cut:]
        if found["end"] or name in VOID:
            continue
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        page.tags.append(name)
        page.attributes.append(found["attributes"])
        page.parents.append(stack[-1][1])
        stack.append((name, len(page.tags) - 1, link))
        open_tags[name] += 1
        link = False
    add(html[at:])
    return page
