"""Per-page extraction of event-card anchors from listing HTML.

This is the one step that runs Python: Spark hands whole pages to it in
Arrow batches (``mapInArrow``) and every later step is a native column
expression over its output. Pages of plain markup (quoted attributes, closed
comments, no stray ``<``) are cut into tags by one regular expression. All
others go through the standard library's lenient ``html.parser``, which finds
the same tags in plain markup but takes several times as long. Both feed a
stack of open elements:

* void elements (``br``, ``img``, ...) never open, ``<x/>`` closes at once;
* an end tag closes up to the nearest open element of that name, and a stray
  end tag with no open match is ignored;
* entities are decoded; comments, doctype, and ``script``/``style``/
  ``template`` text never count as element text.

A card is an ``<a>`` whose ``href`` starts with ``/evento/``. Inside it, the
first element (in document order) matching each field rule is captured:

=========  ==========================================  =================
field      rule                                        text nodes joined
=========  ==========================================  =================
name       ``h2.h5, h2.h6``                            with a space
year       ``.card-header span``                       with nothing
day        ``.card-body span.fw-bold.fs-5``            with nothing
month      ``.card-body span.fw-bold.fs-6``            with nothing
info       ``p.h6.mb-1.small``                         with a space
kms        every ``div.kms``                           with a space
=========  ==========================================  =================

The ``.card-header``/``.card-body`` ancestor may lie inside the anchor, be the
anchor itself, or enclose it. A field with no element is ``None``; an empty
element gives ``''``.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
    "command", "frame", "image", "isindex", "nextid", "spacer",
})
HIDDEN_TEXT = frozenset({"script", "style", "template"})
#: Elements in whose text some versions of the standard parser find no tags, or no entities.
TEXT_ONLY = frozenset({"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "noscript", "xmp", "plaintext"})

_SPACE = r"[\t\n\r\f\x20]"
_NAME = "[a-zA-Z][a-zA-Z0-9]*+"
_ATTRIBUTE = _SPACE + r"""++[a-zA-Z][-a-zA-Z0-9]*+(?:="[^"&]*+(?:&amp;[^"&]*+)*+"|='[^'&]*+(?:&amp;[^'&]*+)*+')?"""
#: Text, and the end tag, start tag, comment or document type after it.
PLAIN_MARKUP = re.compile(rf"""([^<]*+)<(?:
    /({_NAME}){_SPACE}*+>
  | ({_NAME})((?:{_ATTRIBUTE})*+){_SPACE}*+(/?)>
  | !--(?!-?>)(?:[^-]++|-(?!-))*+-->
  | !(?:doctype|DOCTYPE)\x20[a-zA-Z]++>
)""", re.VERBOSE)
PLAIN_ATTRIBUTE = re.compile(r"""([a-zA-Z][-a-zA-Z0-9]*+)(?:="([^"]*+)"|='([^']*+)')?""")

SINGLE_FIELDS = ("name", "year", "day", "month", "info")
SPACE_JOINED = {"name": " ", "year": "", "day": "", "month": "", "info": " ", "kms": " "}


class _Capture:
    __slots__ = ("parts", "sep")

    def __init__(self, sep: str):
        self.parts: list[str] = []
        self.sep = sep

    def text(self) -> str:
        return self.sep.join(self.parts)


class _Card:
    __slots__ = ("href", "fields", "kms")

    def __init__(self, href: str):
        self.href = href
        self.fields: dict[str, _Capture] = {}
        self.kms: list[_Capture] = []


class _Element:
    __slots__ = ("tag", "classes", "card", "captures")

    def __init__(self, tag: str, classes: frozenset, card):
        self.tag = tag
        self.classes = classes
        self.card = card
        self.captures: list[_Capture] = []


class _CardParser(HTMLParser):
    def __init__(self, link_prefix: str):
        super().__init__(convert_charrefs=True)
        self.link_prefix = link_prefix
        self.stack: list[_Element] = []
        self.cards: list[_Card] = []
        self.open_cards: list[_Card] = []
        self.active: list[_Capture] = []
        self.pending: list[str] = []
        self.hidden = 0
        self.headers = 0
        self.bodies = 0

    # -- text -----------------------------------------------------------
    def _flush(self) -> None:
        if self.pending:
            s = "".join(self.pending)
            self.pending = []
            for cap in self.active:
                cap.parts.append(s)

    def handle_data(self, data: str) -> None:
        if not self.hidden and self.active:
            self.pending.append(data)

    def unknown_decl(self, data: str) -> None:
        if data.startswith("CDATA["):
            self._flush()
            self.handle_data(data[6:])
            self._flush()

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    # -- tags -----------------------------------------------------------
    def handle_starttag(self, tag: str, attrs) -> None:
        self._flush()
        attr = {}
        for k, v in attrs:
            attr[k] = v if v is not None else ""
        self.start(tag, frozenset(attr.get("class", "").split()), attr.get("href"))

    def start(self, tag: str, classes: frozenset, href: str | None) -> None:
        el = _Element(tag, classes, None)
        if not self.hidden:
            for card in self.open_cards:
                self._match(card, el)
        if tag == "a" and href is not None and href.startswith(self.link_prefix):
            card = _Card(href)
            self.cards.append(card)
            el.card = card
        if tag in VOID_ELEMENTS:
            self._open(el)
            self._close_top()
            return
        self._open(el)

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        self.close_at_once(tag)

    def close_at_once(self, tag: str) -> None:
        if tag not in VOID_ELEMENTS and self.stack and self.stack[-1].tag == tag:
            self._close_top()

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close_top()
                return

    def _open(self, el: _Element) -> None:
        self.stack.append(el)
        if el.tag in HIDDEN_TEXT:
            self.hidden += 1
        if "card-header" in el.classes:
            self.headers += 1
        if "card-body" in el.classes:
            self.bodies += 1
        if el.card is not None:
            self.open_cards.append(el.card)
        self.active.extend(el.captures)

    def _close_top(self) -> None:
        self._flush()
        el = self.stack.pop()
        if el.tag in HIDDEN_TEXT:
            self.hidden -= 1
        if "card-header" in el.classes:
            self.headers -= 1
        if "card-body" in el.classes:
            self.bodies -= 1
        if el.card is not None:
            self.open_cards.remove(el.card)
        for cap in el.captures:
            self.active.remove(cap)

    def _match(self, card: _Card, el: _Element) -> None:
        tag, cls = el.tag, el.classes
        f = card.fields
        if tag == "h2" and ("h5" in cls or "h6" in cls) and "name" not in f:
            self._capture(card, el, "name")
        if tag == "span":
            if self.headers and "year" not in f:
                self._capture(card, el, "year")
            if self.bodies and "fw-bold" in cls:
                if "fs-5" in cls and "day" not in f:
                    self._capture(card, el, "day")
                if "fs-6" in cls and "month" not in f:
                    self._capture(card, el, "month")
        if tag == "p" and "h6" in cls and "mb-1" in cls and "small" in cls and "info" not in f:
            self._capture(card, el, "info")
        if tag == "div" and "kms" in cls:
            cap = _Capture(SPACE_JOINED["kms"])
            card.kms.append(cap)
            el.captures.append(cap)

    @staticmethod
    def _capture(card: _Card, el: _Element, field: str) -> None:
        cap = _Capture(SPACE_JOINED[field])
        card.fields[field] = cap
        el.captures.append(cap)

    def finish(self) -> list[_Card]:
        self.close()
        self._flush()
        return self.cards


def _attributes(text: str) -> tuple[frozenset, str | None]:
    """The classes and the ``href`` in the attributes of a plain start tag."""
    attr = {name.lower(): unescape(double or single) for name, double, single in PLAIN_ATTRIBUTE.findall(text)}
    return frozenset(attr.get("class", "").split()), attr.get("href")


def _cards_of_plain(html: str, link_prefix: str) -> list[_Card] | None:
    """The cards of a page of plain markup; ``None`` if some of it is not plain."""
    parser, known, at, text_only = _CardParser(link_prefix), {"": (frozenset(), None)}, 0, None
    for m in PLAIN_MARKUP.finditer(html):
        if m.start() != at:
            return None
        at = m.end()
        text, end, tag, attributes, closed = m.groups()
        if text and parser.active and not parser.hidden:
            parser.pending.append(unescape(text))
        if text_only and (end is None or end.lower() != text_only):
            return None
        text_only = None
        if end is not None:
            parser.handle_endtag(end.lower())
        elif tag is None:
            parser._flush()
        else:
            tag = tag.lower()
            if tag in TEXT_ONLY:
                if closed:
                    return None
                text_only = tag
            found = known.get(attributes)
            if found is None:
                found = known[attributes] = _attributes(attributes)
            parser._flush()
            parser.start(tag, *found)
            if closed:
                parser.close_at_once(tag)
    rest = html[at:]
    if text_only or "<" in rest:
        return None
    if rest:
        parser.handle_data(unescape(rest))
    parser._flush()
    return parser.cards


def _cards_of_any(html: str, link_prefix: str) -> list[_Card]:
    parser = _CardParser(link_prefix)
    parser.feed(html)
    return parser.finish()


def parse_cards(html: str | None, base_url: str, link_prefix: str = "/evento/") -> list[dict]:
    """Every event anchor of one page, in document order.

    Each entry has ``card_pos`` (from 1), ``href``, ``url`` (href resolved
    against ``base_url``), ``first_link`` (no earlier anchor on the page has
    the same url), the raw field texts and ``kms_texts``.
    """
    if html is None:
        return []
    cards = _cards_of_plain(html, link_prefix)
    if cards is None:
        cards = _cards_of_any(html, link_prefix)
    out = []
    seen: set[str] = set()
    for pos, card in enumerate(cards, start=1):
        url = urljoin(base_url, card.href)
        first = url not in seen
        seen.add(url)
        fields = {k: (card.fields[k].text() if k in card.fields else None) for k in SINGLE_FIELDS}
        out.append({
            "card_pos": pos,
            "href": card.href,
            "url": url,
            "first_link": first,
            "name_text": fields["name"],
            "year_text": fields["year"],
            "day_text": fields["day"],
            "month_text": fields["month"],
            "info_text": fields["info"],
            "kms_texts": [k.text() for k in card.kms],
        })
    return out


#: Pages that are parsed before their anchors are handed on. An Arrow batch can hold thousands.
PARSED_AT_ONCE = 50


def few_pages(batches):
    """The batches in parts of few pages, so that a worker never holds the texts and anchors of a whole batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, PARSED_AT_ONCE):
            yield batch.slice(at, PARSED_AT_ONCE)
