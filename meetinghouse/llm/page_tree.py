"""HTML pages as trees of block elements whose leaves are runs of text."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that begin a new block of text; all others flow within one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol "
    "p pre search section summary table tbody td tfoot th thead tr ul".split())

# Elements whose text is not part of what a reader reads.
SILENT = frozenset("audio button canvas datalist math noscript object select svg template video".split())

# Elements that can't hold others.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# A new element of these kinds ends an open one of the kinds named first, unless
# one of the kinds named second lies between them.
ENDS = {"li": ("li", "ul ol menu dir"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
        "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
        "tbody": ("thead tbody tfoot", "table"), "tfoot": ("thead tbody tfoot", "table")}
ENDS = {tag: (frozenset(ended.split()), frozenset(walls.split())) for tag, (ended, walls) in ENDS.items()}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|xmp)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s>]+))", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(NamedTuple):
    """Nodes in page order: each parent's place (-1 for the root), the features, and
    the text of leaves (None for elements)."""

    parents: list[int]
    features: list[tuple[str, ...]]
    texts: list[str | None]


@lru_cache(1 << 14)
def element_features(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag, and the words in the element's class, id and role with their beginnings."""
    words = {w.lower() for found in NAMES.findall(attributes) for w in NAME_WORD.findall("".join(found))}
    return ("any element", f"<{tag}>", *(f"named {w}" for w in words), *{f"begins {w[:5]}" for w in words})


def text_features(text: str, linked: int, tag: str) -> tuple[str, ...]:
    """Length, share of link text, form of the end, and the element around a run of text."""
    links = min(linked * 4 // len(text), 4)
    return ("any text", f"size {len(text).bit_length()}", f"links {links}", f"inside <{tag}>",
            f"inside <{tag}> links {links}", "sentence" if text[-1] in ".!?…。！？\"”»" else "no sentence",
            "copyright" if "©" in text else "no copyright")


def parse_page(html: str) -> PageTree:
    """Read any text as a page; unclosed and misplaced tags are put right as browsers
    do for common cases, and a tag cut off at the end is left out."""
    parents, features, texts, tags = [-1], [("any element", "<root>")], [None], ["root"]
    at, run, linked, link, silent = 0, [], 0, False, None

    def finish_text() -> None:
        nonlocal linked
        if run:
            if text := " ".join("".join(run).split()):
                parents.append(at)
                features.append(text_features(text, linked, tags[at]))
                texts.append(text)
                tags.append("")
            run.clear()
        linked = 0

    def add_text(text: str) -> None:
        nonlocal linked
        if text and not silent:
            text = unescape(text) if "&" in text else text
            run.append(text)
            linked += len(text.strip()) * link

    def leave(kinds: frozenset[str], walls: frozenset[str]) -> None:
        """Go to above the innermost open element of ``kinds``, if there is one."""
        nonlocal at, silent
        node = at
        while node > 0 and tags[node] not in kinds:
            if tags[node] in walls:
                return
            node = parents[node]
        if node > 0:
            finish_text()
            at, silent = parents[node], None

    end = 0
    for token in TOKEN.finditer(html):
        add_text(html[end:token.start()])
        end = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            add_text(" ")
        elif tag in SILENT:
            if not token["end"] and not token["attributes"].endswith("/"):
                silent = silent or tag
            elif tag == silent:
                silent = None
        elif tag == "a":
            link = not token["end"]
        elif tag in BLOCKS and token["end"]:
            leave(frozenset([tag]), frozenset())
        elif tag in BLOCKS:
            finish_text()
            leave(frozenset(["p"]), BLOCKS - {"p"})
            if tag in ENDS:
                leave(*ENDS[tag])
            if tag not in VOID:
                parents.append(at)
                features.append(element_features(tag, token["attributes"]))
                texts.append(None)
                tags.append(tag)
                at = len(parents) - 1
    add_text(html[end:])
    finish_text()
    return PageTree(parents, features, texts)
