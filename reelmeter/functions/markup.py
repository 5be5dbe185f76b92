"""Extract links from grid pages and text fields from title pages, tolerating malformed HTML.

Spark's XML functions reject ordinary HTML, so this runs in Python, one page at a time. A single
regular expression tokenizes a page into tags and text nodes. That is several times faster than
`html.parser`, whose handling of truncated pages also differs between Python releases.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.entities import html5

from reelmeter.functions.urls import resolve_url

# CSS classes and ids of the elements that contain the site's data.
GRID_ITEM_CLASS = "title-list-grid__item"
TITLE_CLASS = "title-detail-hero__details__title"
YEAR_CLASS = "release-year"
DETAIL_CLASS = "title-detail-hero-details__item"
RATING_CLASS = "imdb-score"
AGE_RATING_ID = "age-rating-popover"
SYNOPSIS_ID = "synopsis"

TITLE_FIELDS = (
    "title",
    "year_text",
    "runtime_text",
    "rating_text",
    "age_rating",
    "synopsis",
)

# From the HTML standard: void elements, and elements that implicitly close an open paragraph.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote dd details div dl dt fieldset figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)

# Matches a text node and the markup that follows it. End of input terminates any open token.
_TOKEN_PATTERN = re.compile(
    r"""
    ( (?: [^<]++ | <(?![a-z!?/]) )*+ )
    (?: <!-- (?: -?> | .*? (?: --!?> | \Z ) )
      | <(script|style) (?=[\s/>]) .*? (?: </\2 (?=[\s/>]) [^>]*+ >? | \Z )
      | <(/?) ([a-z][^\s/>]*+) ( (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) (>?)
      | <[^>]*+ >?
      | \Z
    )
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Named entities in attributes require a semicolon, so query strings like `?a=1&copy=2` stay intact.
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&(?:#\w+;?|\w+;)")
_CLASS_NAME_PATTERN = re.compile(r"[^\t\n\f\r ]+")


def _decode_entity(found: re.Match) -> str:
    entity = found[0]
    return unescape(entity) if entity[1] == "#" or entity[1:] in html5 else entity


class _Element:
    __slots__ = ("tag", "attributes", "parent")

    def __init__(self, tag: str, attributes: str, parent: "_Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent

    def get(self, name: str) -> str:
        for key, *value_groups in _ATTRIBUTE_PATTERN.findall(self.attributes):
            if key.lower() == name:
                return _ATTRIBUTE_ENTITY_PATTERN.sub(
                    _decode_entity, "".join(value_groups)
                )
        return ""

    def has(self, name: str, value: str) -> bool:
        return self._may_hold(value) and self.get(name) == value

    def is_a(self, tag: str, class_name: str) -> bool:
        if self.tag != tag or not self._may_hold(class_name):
            return False
        return class_name in _CLASS_NAME_PATTERN.findall(self.get("class"))

    def _may_hold(self, value: str) -> bool:
        return value in self.attributes or "&" in self.attributes

    def ancestors(self) -> "Iterator[_Element]":
        element = self.parent
        while element is not None:
            yield element
            element = element.parent


def _parse_html(html: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """Return a page's elements and its (parent, undecoded text) pairs, in document order."""
    elements = []
    text_nodes = []
    open_counts = defaultdict(int)
    current = _Element("", "", None)
    for (
        text,
        _,
        closing_slash,
        tag,
        attributes,
        closing_bracket,
    ) in _TOKEN_PATTERN.findall(html):
        if text:
            text_nodes.append((current, text))
        if not closing_bracket:
            continue
        tag = tag.lower()
        if closing_slash:
            current = (
                _close_element(tag, current, open_counts)
                if open_counts[tag]
                else current
            )
            continue
        if tag in _BLOCK_TAGS and open_counts["p"]:
            current = _close_element("p", current, open_counts)
        element = _Element(tag, attributes, current)
        elements.append(element)
        if tag not in _VOID_TAGS and attributes[-2:] not in ("/", " /", '"/', "'/"):
            current = element
            open_counts[tag] += 1
    return elements, text_nodes


def _close_element(
    tag: str, current: _Element, open_counts: dict[str, int]
) -> _Element:
    """Close the innermost open `tag` and its open descendants, and return its parent."""
    while current.tag != tag:
        open_counts[current.tag] -= 1
        current = current.parent
    open_counts[tag] -= 1
    return current.parent


def parse_grid_links(html: str | None, page_url: str) -> Iterator[tuple[int, str]]:
    """Yield the position and absolute URL of each grid item whose first link has a non-empty href."""
    elements, _ = _parse_html(html or "")
    first_link = {}
    for link in (element for element in elements if element.tag == "a"):
        for ancestor in link.ancestors():
            if first_link.setdefault(ancestor, link) is not link:
                break
    items = (element for element in elements if element.is_a("div", GRID_ITEM_CLASS))
    for position, item in enumerate(items):
        if item in first_link and (href := first_link[item].get("href")):
            yield position, resolve_url(page_url, href)


def parse_title_fields(html: str | None) -> list[str | None]:
    """Extract `TITLE_FIELDS` from a title page, decoded but untrimmed. Missing fields are None."""
    elements, text_nodes = _parse_html(html or "")

    def find_texts(tag: str, class_name: str) -> list[str]:
        return [
            text
            for parent, text in text_nodes
            if parent.tag == tag and parent.is_a(tag, class_name)
        ]

    age_rating_containers = {
        ancestor
        for element in elements
        if element.has("id", AGE_RATING_ID)
        for ancestor in element.ancestors()
        if ancestor.tag == "div" and ancestor.has("class", DETAIL_CLASS)
    }
    synopsis = [
        text
        for parent, text in text_nodes
        if parent.tag == "p"
        and any(
            ancestor.tag == "div" and ancestor.has("id", SYNOPSIS_ID)
            for ancestor in parent.ancestors()
        )
    ]
    fields = (
        find_texts("h1", TITLE_CLASS),
        find_texts("span", YEAR_CLASS),
        find_texts("div", DETAIL_CLASS)[-1:],
        find_texts("span", RATING_CLASS),
        [text for parent, text in text_nodes if parent in age_rating_containers],
        synopsis,
    )
    return [unescape(matches[0]) if matches else None for matches in fields]
