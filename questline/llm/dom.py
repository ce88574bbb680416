"""A small tolerant reader of HTML: elements as a tree, and visible text in blocks."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""",
    re.S)
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PART = re.compile(r"[a-z]+|[A-Z][a-z]*")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is never running text.
HIDDEN = {"head", "script", "style", "template", "noscript", "svg", "iframe", "object", "select", "textarea",
          "button", "title", "canvas", "audio", "video"}
RAW = {"script", "style", "textarea", "title", "iframe"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul"}
# An element that starts ends the nearest open one of these, unless one of the fences lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
PARAGRAPH_FENCES = {"table", "td", "th", "button"}
# All that can stand in a head; anything else ends it, as its end tag may be left out.
HEAD_PARTS = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style",
              "template", "title"}


@dataclass
class Element:
    """One element: its place in the tree, the words of its class, id and role, and its text runs."""

    tag: str
    parent: int
    depth: int
    names: list[str] = field(default_factory=list)
    runs: list[tuple[int, int, str]] = field(default_factory=list)  # (block number, place in the page, text)


def read_html(page: str) -> list[Element]:
    """The elements of a page in page order, after a root; each text run bears the number of its block.

    Runs with the same number belong to one block and follow each other there.
    Missing and stray end tags are tolerated, and a tag cut off at the end of
    the page is no text.
    """
    elements = [Element("", -1, 0)]
    open_now, block, hidden, at = [0], 0, 0, 0
    page = CUT_TAG.sub("", page)

    def close(wanted: set[str], fences: set[str] = frozenset()) -> None:
        nonlocal hidden
        for k in range(len(open_now) - 1, 0, -1):
            tag = elements[open_now[k]].tag
            if tag in wanted:
                hidden -= sum(elements[i].tag in HIDDEN for i in open_now[k:])
                del open_now[k:]
                return
            if tag in fences:
                return

    def end_head() -> None:
        if elements[open_now[-1]].tag == "head":
            close({"head"})

    def add(text: str) -> None:
        if text.strip():
            end_head()
        if text and not hidden:
            elements[open_now[-1]].runs.append((block, at, html.unescape(text)))

    while True:
        token = TOKEN.search(page, at)
        add(page[at:token.start() if token else len(page)])
        if not token:
            return elements
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in BLOCKS:
            block += 1
        if token["close"]:
            close({tag})
            continue
        if tag not in HEAD_PARTS:
            end_head()
        if tag == "br":
            add(" ")
        if tag in BLOCKS:
            close({"p"}, PARAGRAPH_FENCES)
        if tag in ENDS:
            close(*ENDS[tag])
        if tag in VOID or token["attrs"].endswith("/") and tag not in BLOCKS and tag not in HIDDEN:
            continue
        names = [p.lower() for m in NAMES.finditer(token["attrs"]) for p in PART.findall(m[1] or m[2] or m[3] or "")]
        elements.append(Element(tag, open_now[-1], len(open_now), names))
        open_now.append(len(elements) - 1)
        if tag in HIDDEN:
            hidden += 1
        if tag in RAW:
            end = re.compile(f"</{tag}\\b", re.I).search(page, at)
            at = end.start() if end else len(page)
