"""Cut HTML into text blocks with their tag paths, whatever the state of the markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: The rest of a tag.  A quoted value may hold ">"; a tag that never ends takes all that follows, as in browsers.
#: The possessive repeats keep damaged tags from being tried in many ways.
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*"|'[^']*'|["'])*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b{_ATTRIBUTES}(?:>|\Z)"
    r"(?P<inner>.*?)(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements nested deeper than this belong to the last level.
DEEPEST = 500
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br img input".split()
)
VOID = frozenset("area base col embed hr link meta param source track".split())
#: An opening tag ends open elements of these names, up to the nearest list or table.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
LISTS = frozenset("ul ol dl table select".split())


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block-level tags; each path step is a tag with its class, id and role words."""

    path: tuple[str, ...]
    text: str
    link_chars: int


@dataclass(slots=True)
class Page:
    """What one pass over a page's markup finds."""

    title: str = ""
    links: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def _clean(text: str) -> str:
    return " ".join((unescape(text) if "&" in text else text).split())


def _value(match: re.Match) -> str:
    return next(filter(None, match.groups()), "")


def _open(stack: list[str], tag: str, attributes: str) -> None:
    """Put a block-level tag on the stack, after the elements that it ends."""
    if stack and stack[-1].partition(" ")[0] == "p":
        stack.pop()
    if ended := ENDS.get(tag):
        for i in range(len(stack) - 1, -1, -1):
            name = stack[i].partition(" ")[0]
            if name in LISTS:
                break
            if name in ended:
                del stack[i:]
                break
    words = " ".join(map(_value, LABEL.finditer(attributes))) if attributes else ""
    if len(stack) < DEEPEST:
        stack.append(f"{tag} {words.lower()}" if words else tag)


def _close(stack: list[str], tag: str) -> None:
    """Leave the innermost open element of this name and all within it."""
    for i in range(len(stack) - 1, -1, -1):
        if stack[i].partition(" ")[0] == tag:
            del stack[i:]
            break


def parse_page(html: str) -> Page:
    """The title, link targets and non-empty text blocks of a page, in page order.

    Scripts, styles and comments are left out, character references decoded,
    and white space within a block is one space.
    """
    page, stack, paths = Page(), [], {}
    pieces, link_chars, in_link = [], 0, False
    for token in TOKEN.finditer(html):
        kind = token.lastgroup
        if kind == "text":
            pieces.append(token["text"])
            if in_link:
                link_chars += len(pieces[-1])
            continue
        if kind == "inner":
            if token["raw"].lower() == "title" and not page.title:
                page.title = _clean(token["inner"])
            continue
        if kind is None:
            continue
        tag, attributes = token["tag"].lower(), token["attributes"]
        if tag in INLINE:
            if tag == "a":
                in_link = not token["end"]
                if in_link and (target := HREF.search(attributes)):
                    page.links.append(unescape(_value(target)))
            elif tag == "br":
                pieces.append(" ")
            continue
        if pieces:
            if text := _clean("".join(pieces)):
                path = tuple(stack)
                page.blocks.append(Block(paths.setdefault(path, path), text, link_chars))
            pieces, link_chars = [], 0
        in_link = False
        if token["end"]:
            _close(stack, tag)
        elif tag not in VOID:
            _open(stack, tag, attributes)
    if text := _clean("".join(pieces)):
        page.blocks.append(Block(tuple(stack), text, link_chars))
    return page
