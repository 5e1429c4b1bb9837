"""Cutting an HTML page into its blocks of text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that do not interrupt a line of text, formulas and their parts included.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark object param q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover "
    "semantics annotation annotation-xml".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("head title script style noscript template textarea select iframe svg audio video canvas".split())
#: Elements that do not begin a page's body.
BEFORE_BODY = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: A new one of these ends an open one of the same group, up to the given containers.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_name_parts = re.compile(r"[a-z]+")


class Place:
    """An element on a page: its tag and names, and the element around it.

    Elements share what is around them, so deep nesting takes no more room than the page.
    ``vector`` is for readers that work something out once for each element.
    """

    __slots__ = ("outer", "names", "vector")

    def __init__(self, outer: Place | None, names: tuple[str, ...]):
        self.outer, self.names, self.vector = outer, names, None

    def __iter__(self) -> Iterator[str]:
        """All names from the outside in."""
        chain, place = [], self
        while place is not None:
            chain.append(place.names)
            place = place.outer
        return (name for names in reversed(chain) for name in names)


class Block(NamedTuple):
    """A run of text between block elements: where it stands, and how much of it is links."""

    path: Place
    text: str
    linked: float


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self._open: list[tuple[str, Place]] = []
        self._tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._hidden = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.found.append(Block(self._place() or Place(None, ("",)), text, min(1.0, self._linked / len(text))))
        self._parts, self._linked = [], 0

    def _place(self) -> Place | None:
        return self._open[-1][1] if self._open else None

    def _push(self, tag: str, *names: str) -> None:
        outer = self._place()
        self._open.append((tag, outer if tag in INLINE and outer else Place(outer, (tag, *names))))
        self._tags[tag] += 1
        self._hidden += tag in HIDDEN

    def _close_from(self, place: int) -> None:
        if any(tag not in INLINE and tag not in HIDDEN for tag, _ in self._open[place:]):
            self._end_block()
        for tag, _ in self._open[place:]:
            self._hidden -= tag in HIDDEN
            self._tags[tag] -= 1
        del self._open[place:]

    def _close_last(self, tags, limits=frozenset()) -> None:
        if not any(self._tags[tag] for tag in tags):
            return None
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] in tags:
                return self._close_from(place)
            if self._open[place][0] in limits:
                return None

    def _begin_body(self) -> None:
        """Ends an open head and opens the body, for pages that leave out the tags that would."""
        if not self._open or self._open[-1][0] in ("html", "head"):
            self._close_last({"head"})
            if not self._open:
                self._push("html")
            self._push("body")

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._close_last({"head"})
        elif tag not in BEFORE_BODY:
            self._begin_body()
        if tag == "br":
            self._parts.append(" ")
        if tag not in INLINE and tag not in HIDDEN:
            self._end_block()
            if not self._hidden:
                self._close_last({"p"}, {"table", "td", "th", "button", "object"})
            if tag in SIBLINGS:
                self._close_last(*SIBLINGS[tag])
        if tag not in VOID:
            named = [part for name, value in attrs if name in ("class", "id", "role") for part in _name_parts.findall((value or "").lower())]
            self._push(tag, *(f".{part}" for part in named))

    def handle_endtag(self, tag):
        self._close_last({tag})

    def handle_data(self, data):
        if not data.isspace():
            self._begin_body()
        if not self._hidden:
            self._parts.append(data)
            if self._tags["a"]:
                self._linked += len(data)

    def unknown_decl(self, data):
        """CDATA and other declarations hold no text of the page."""


def html_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space as single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._close_from(0)
    parser._end_block()
    return parser.found
