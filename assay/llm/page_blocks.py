"""Leaf blocks of an HTML page in page order, with features of their ancestors and their text."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_START = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
# The same where quotes mean nothing.
_PLAIN_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARKED = re.compile(r'\bdata-main="([01])"')
_UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "title", "textarea", "select", "object"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
_CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


@dataclass
class Block:
    text: str
    features: list[str]
    is_main: bool  # only marked pages tell


def _size_class(n: int) -> str:
    return "short" if n < 25 else "line" if n < 80 else "sentence" if n < 250 else "long"


def page_blocks(page: str) -> list[Block]:
    """The blocks that have text. Scripts, styles and markup have none; unclosed tags are closed by the
    next block that can't stand inside them. Character references are decoded and white space is one space.

    Elements marked data-main="1" or "0" say whether their text belongs to the main text; the inmost
    mark counts. Only training pages carry such marks.

    A tag that is never closed is text. Where a quote in a tag hides every later ">", quotes mean
    nothing from that tag on. Time grows with the length of the page, however broken it is.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, list[str], bool]] = []
    pieces: list[str] = []
    linked = link_depth = 0
    path: Counter[str] = Counter()  # features of the open elements
    token = _TOKEN
    at, end = 0, len(page)

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tag = stack[-1][0] if stack else "body"
            share = "links" if linked * 2 > len(text) else "text"
            last = "stop" if text[-1] in ".!?:;…\"'»”" else "open"
            blocks.append(Block(text, [*path, f"own:{tag}", _size_class(len(text)), share, last, f"{share} {_size_class(len(text))}",
                                       *(["sign"] if "©" in text[:40] else [])], bool(stack and stack[-1][2])))
        pieces.clear()
        linked = 0

    def leave(depth: int) -> None:
        while len(stack) > depth:
            for name in stack.pop()[1]:
                path[name] -= 1
                if not path[name]:
                    del path[name]

    while at < end:
        start = _START.search(page, at)
        found = start and token.match(page, start.start())
        if start and not found:
            token = _PLAIN_TOKEN
            found = token.match(page, start.start())
        if start and not found:  # no tag ends after this one starts; a comment may still hide the rest
            hidden = page.find("<!--", at)
            end = hidden if hidden >= 0 else end
        text = page[at : found.start() if found else end]
        if text:
            pieces.append(text)
            linked += len(text) if link_depth else 0
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag, closing = found[2].lower(), found[1]
        if tag in _UNSEEN:
            if not closing and not found[3].endswith("/"):
                stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = stop.end() if stop else end
            continue
        if tag in _INLINE:
            link_depth = (not closing) if tag == "a" else link_depth
            if tag == "br":
                pieces.append(" ")
            continue
        close()
        link_depth = 0
        if closing:
            if f"in:{tag}" in path:
                leave(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
        elif tag not in _VOID and tag not in ("html", "body"):
            if tag in _CLOSES_ITSELF and stack and stack[-1][0] == tag or stack and stack[-1][0] == "p":
                leave(len(stack) - 1)
            words = {w for m in _NAMES.finditer(found[3]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w}
            mark = _MARKED.search(found[3])
            names = [f"in:{tag}", *[f"name:{w}" for w in words]]
            path.update(names)
            stack.append((tag, names, mark[1] == "1" if mark else bool(stack and stack[-1][2])))
    close()
    return blocks
