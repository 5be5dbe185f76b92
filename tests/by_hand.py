"""Independent pure-Python reference implementations of the extractors and loaders."""

import json
import math
import re
from datetime import datetime
from decimal import Decimal
from html.parser import HTMLParser
from urllib.parse import urljoin

LOADED_AT = datetime(2025, 5, 1)
HTML_TEXT_FIELDS = (
    "title",
    "year_text",
    "runtime_text",
    "rating_text",
    "age_rating",
    "synopsis",
)
COLUMNS = (
    *(
        "provider_id",
        "category",
        "title",
        "release_year",
        "runtime_text",
        "runtime_min",
    ),
    *("rating", "votes", "age_rating", "synopsis", "url"),
)


class ParsedPage(HTMLParser):
    """Standard-library HTML parser that records each element and text node with its ancestors."""

    def __init__(self, html):
        super().__init__()
        self.open = []
        self.elements = []
        self.texts = []
        self.in_text = False
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "div"):
            self.handle_endtag("p")
        self.in_text = False
        element = {**dict(attrs), "<tag>": tag, "<number>": len(self.elements)}
        self.elements.append((element, list(self.open)))
        if tag not in ("br", "img", "input", "link", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [
            depth for depth, element in enumerate(self.open) if element["<tag>"] == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        if self.in_text:
            self.texts[-1][0] += data
        elif self.open:
            self.texts.append([data, self.open[-1], self.open[:-1]])
            self.in_text = True


def _has_tag_and_class(element, tag, class_name):
    return (
        element["<tag>"] == tag and class_name in (element.get("class") or "").split()
    )


def extract_links(grid_page):
    page = ParsedPage(grid_page["html"])
    items = [
        element
        for element, _ in page.elements
        if _has_tag_and_class(element, "div", "title-list-grid__item")
    ]
    anchors = [
        (a, {e["<number>"] for e in ancestors})
        for a, ancestors in page.elements
        if a["<tag>"] == "a"
    ]
    for position, item in enumerate(items):
        first_anchor = next(
            (a for a, ancestor_ids in anchors if item["<number>"] in ancestor_ids), {}
        )
        if first_anchor.get("href"):
            yield position, urljoin(grid_page["url"], first_anchor["href"])


def parse_page_item(raw_page):
    page = ParsedPage(raw_page["html"])
    detail_class = "title-detail-hero-details__item"
    popover_ancestors = [
        e
        for x, ancestors in page.elements
        if x.get("id") == "age-rating-popover"
        for e in ancestors
    ]

    def find_text(predicate, texts=page.texts):
        return next(
            (text for text, parent, ancestors in texts if predicate(parent, ancestors)),
            None,
        )

    return raw_page | {
        "title": find_text(
            lambda e, _: _has_tag_and_class(
                e, "h1", "title-detail-hero__details__title"
            )
        ),
        "year_text": find_text(
            lambda e, _: _has_tag_and_class(e, "span", "release-year")
        ),
        "runtime_text": find_text(
            lambda e, _: _has_tag_and_class(e, "div", detail_class), page.texts[::-1]
        ),
        "rating_text": find_text(
            lambda e, _: _has_tag_and_class(e, "span", "imdb-score")
        ),
        "age_rating": find_text(
            lambda e, _: e in popover_ancestors and e.get("class") == detail_class
        ),
        "synopsis": find_text(
            lambda e, ancestors: e["<tag>"] == "p"
            and any(x.get("id") == "synopsis" for x in ancestors)
        ),
    }


def strip_text(text):
    return text and text.strip()


def expected_html_listing(item, providers):
    """Return the expected listing for an HTML item, without its id, or None if rejected."""
    row = item | {name: strip_text(item[name]) for name in HTML_TEXT_FIELDS}
    provider_ids = {
        provider["provider"]: provider["provider_id"] for provider in providers
    }
    year = re.fullmatch("[0-9]+", re.sub("[()]", "", row["year_text"] or ""))
    rating = re.fullmatch(
        r"[0-9]+(\.[0-9]+)?", (row["rating_text"] or "").split(" ")[0]
    )
    parenthesized = re.search(r"\(([^)]*)\)", row["rating_text"] or "")
    votes = parenthesized and re.fullmatch(
        r"([0-9]+(?:\.[0-9]+)?)([km]?)", parenthesized[1].lower()
    )
    patterns = (r"([0-9]+)h\s*([0-9]*)min", "()([0-9]+)min", "^([0-9]+)h()$")
    runtime = next(
        filter(None, (re.search(p, row["runtime_text"] or "") for p in patterns)), None
    )
    return _validate_listing(
        row,
        provider_id=provider_ids.get(row["provider_id"], row["provider_id"]),
        release_year=year and int(year[0]),
        rating=rating and float(rating[0]),
        votes=votes
        and int(Decimal(votes[1]) * {"": 1, "k": 10**3, "m": 10**6}[votes[2]]),
        runtime_min=runtime and 60 * int(runtime[1] or 0) + int(runtime[2] or 0),
    )


def expected_api_listing(item):
    """Return the expected listing for an API item, without its id, or None if rejected."""
    row = {
        name: None if value == "" or value != value else value
        for name, value in item.items()
    }
    for name in ("release_year", "runtime_min", "votes"):
        row[name] = None if row[name] is None else math.trunc(row[name])
    if row["runtime_min"] is None:
        return _validate_listing(row, runtime_text=None)
    parts = zip(divmod(row["runtime_min"], 60), ("h", "min"))
    return _validate_listing(
        row, runtime_text=" ".join(f"{n}{unit}" for n, unit in parts if n > 0) or "0min"
    )


def expected_response_listing(response):
    """Return the expected listing for a detail response, without its id, or None if rejected."""
    nodes = [document(response["body"])]
    for key in ("data", "urlV2", "node", "content", "scoring"):
        nodes.append(nodes[-1].get(key, {}) if isinstance(nodes[-1], dict) else None)
    _, _, title, _, content, scoring = nodes
    if not isinstance(scoring, dict):
        return None

    def get_typed_field(node, key, *types):
        return node.get(key) if type(node.get(key)) in types else None

    item = {
        "title": get_typed_field(title, "heading1", str),
        "release_year": get_typed_field(content, "originalReleaseYear", int, float),
        "runtime_min": get_typed_field(content, "runtime", int, float),
        "rating": get_typed_field(scoring, "imdbScore", int, float),
        "votes": get_typed_field(scoring, "imdbVotes", int, float),
        "age_rating": get_typed_field(content, "ageCertification", str),
        "synopsis": get_typed_field(content, "shortDescription", str),
        "url": "https://catalog.example" + response["path"],
    }
    return expected_api_listing(response | item)


def document(body):
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def _validate_listing(row, **overrides):
    row = row | overrides
    max_lengths = {"provider_id": 50, "category": 20, "title": 200}
    max_lengths |= {"runtime_text": 50, "age_rating": 20, "url": 500}
    int_values = (row[name] or 0 for name in ("release_year", "runtime_min", "votes"))
    if (
        None in (row["provider_id"], row["category"])
        or any(len(row[name] or "") > limit for name, limit in max_lengths.items())
        or any(not -(2**31) <= value < 2**31 for value in int_values)
    ):
        return None
    return (*(row[name] for name in COLUMNS), LOADED_AT)
