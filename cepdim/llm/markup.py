"""Blocks of text of a web page, with the part of the page that each one lies in."""

from __future__ import annotations

import re
from html import unescape

# Where a block lies: in the article, outside of it, or in a part that is named as no article.
ARTICLE, OUTSIDE, NAMED = 0, 1, 2

# Quotes count only after an equals sign; one that never closes is an ordinary character.
_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>)""",
    re.S,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that never hold text of a page, those whose content is not markup, and those without content.
_HIDDEN = frozenset(
    "head script style noscript template svg math iframe object audio video canvas select textarea button dialog".split()
)
_RAW = frozenset("script style textarea title iframe noscript".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# An element that opens ends an open one of the second group, unless one of the third lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Words in a class, id or role that name a part as something else than the article.
_COMMENTS_AND_ADVERTS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner comment comments "
    "respond replies disqus related recommended cookie cookies consent gdpr notice newsletter subscribe subscription "
    "signup popup modal overlay share sharing social".split()
)
_FRAME = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs sidebar header footer masthead toolbar search searchform "
    "login pagination pager widget widgets complementary contentinfo skip".split()
)
# Words before such a name that say something about the page as a whole, as in "has-sidebar".
_ABOUT = frozenset("has with no without".split())

# How far a part is ruled out: not at all, unless an article begins in it, with all that it holds, or as no text.
_OPEN, _UNLESS_ARTICLE, _CLOSED, _NO_TEXT = 0, 1, 2, 3


def text_blocks_of(html: str) -> list[tuple[int, str]]:
    """(place, text) of every block of a page in its order, without scripts, styles and markup.

    ``place`` is ``ARTICLE``, ``OUTSIDE`` or ``NAMED``.  The article is what lies in ``article``
    elements, or else in ``main``.  Menus, headers, footers, sidebars, forms, adverts, notices and
    comments are recognised by their elements and by words in ``class``, ``id`` and ``role``.
    Character references are decoded and white space is one space.  Elements may be left open or
    closed in the wrong order, and a tag that never ends is no text.
    """
    page = _Page()
    at, end = 0, html.rfind(">") + 1
    while (tag := _TAG.search(html, at, end)) is not None:
        page.text(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.close(name)
            continue
        page.open(name, tag[3])
        if name in _RAW:
            closing = re.compile(f"</{name}", re.I).search(html, at)
            at = closing.start() if closing else len(html)
            if at > end:
                break
    rest = html[at:]
    unfinished = re.search(r"<[a-zA-Z/!?]", rest)
    page.text(rest[: unfinished.start()] if unfinished else rest)
    return page.blocks()


class _Page:
    """The open elements, and the text found so far."""

    def __init__(self) -> None:
        # For each open element: its name, how far it is ruled out, and whether it lies in an article or in main.
        self.elements: list[tuple[str, int, bool, bool]] = [("", _OPEN, False, False)]
        self.count: dict[str, int] = {}
        self.pieces: dict[tuple[bool, bool, bool], list[str]] = {}
        self.found: list[tuple[bool, bool, bool, str]] = []

    def text(self, text: str) -> None:
        _, ruled_out, article, main = self.elements[-1]
        if text and ruled_out != _NO_TEXT:
            self.pieces.setdefault((article, main, ruled_out > _OPEN), []).append(unescape(text) if "&" in text else text)

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            self._end_block()
            if self.count.get("p"):
                self.close("p")
        elif name in ("br", "td", "th"):
            self.text(" ")
        if name in _VOID:
            return
        if name in _ENDS:
            self._end_previous(*_ENDS[name])
        _, ruled_out, article, main = self.elements[-1]
        if name in ("article", "main") and ruled_out == _UNLESS_ARTICLE:
            ruled_out = _OPEN
        ruled_out = max(ruled_out, _ruled_out(name, attributes, article))
        self.elements.append((name, ruled_out, article or name == "article", main or name == "main"))
        self.count[name] = self.count.get(name, 0) + 1

    def close(self, name: str) -> None:
        if name in _BLOCKS:
            self._end_block()
        if self.count.get(name):
            while self._pop() != name:
                pass

    def _pop(self) -> str:
        name = self.elements.pop()[0]
        self.count[name] -= 1
        return name

    def _end_previous(self, names: set[str], limits: set[str]) -> None:
        if not any(self.count.get(name) for name in names):
            return
        for name, *_ in reversed(self.elements):
            if name in limits:
                return
            if name in names:
                self.close(name)
                return

    def _end_block(self) -> None:
        for place, pieces in self.pieces.items():
            text = " ".join("".join(pieces).split())
            if text:
                self.found.append((*place, text))
        self.pieces = {}

    def blocks(self) -> list[tuple[int, str]]:
        self._end_block()
        which = 0 if any(article and not named for article, _, named, _ in self.found) else 1
        return [
            (NAMED if block[2] else ARTICLE if block[which] else OUTSIDE, block[3]) for block in self.found
        ]


def _ruled_out(name: str, attributes: str, in_article: bool) -> int:
    """What an element by itself says about the text in it."""
    if name in _HIDDEN:
        return _NO_TEXT
    if name in ("nav", "aside", "footer"):
        return _CLOSED
    if name in ("html", "body"):
        return _OPEN
    if name == "form" or (name == "header" and not in_article):
        return _UNLESS_ARTICLE
    found = _OPEN
    for match in _NAMES.finditer(attributes) if attributes else ():
        for label in (match[1] or match[2] or match[3] or "").lower().split():
            words = re.split("[-_]+", label)
            ends = {label} if name in ("article", "main") or words[0] in _ABOUT else {words[0], words[-1]}
            if ends & _COMMENTS_AND_ADVERTS:
                return _CLOSED
            if ends & _FRAME and not in_article:
                found = _UNLESS_ARTICLE
    return found
