"""Extract the readable text, title and links from an HTML page.

As in a browser, an unclosed comment, script or tag extends to the end of the page. This prevents a regex from
failing after a long scan, so malformed pages parse as quickly as well-formed ones.
"""

import re
from html import unescape
from typing import NamedTuple

# Elements that introduce a line break, and the URL attribute of each linking element.
BLOCK_ELEMENTS = (
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table title tr ul"
).split()
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|template|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_BLOCK_SEPARATOR = "\0"
_SEPARATORS = {
    slash + name: _BLOCK_SEPARATOR for name in BLOCK_ELEMENTS for slash in ("", "/")
} | {"td": " ", "th": " "}


class Page(NamedTuple):
    """A parsed page. ``text`` has one line per block, including the title. Relative URLs are not resolved."""

    title: str | None
    text: str
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Extract the title, text, meta tags and links in a single pass over the markup."""
    parts = _MARKUP_PATTERN.split(
        html.replace(_BLOCK_SEPARATOR, "\N{REPLACEMENT CHARACTER}")
    )
    title = None
    fragments = [parts[0]]
    metas = []
    links = []
    for tag, attributes, trailing_text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        name = tag.lower() if tag else ""
        fragments += _SEPARATORS.get(name, ""), trailing_text
        if name in LINK_ATTRIBUTES:
            url_attribute = LINK_ATTRIBUTES[name]
            if url := _parse_attributes(attributes).get(url_attribute):
                anchor_text = _normalize_text(trailing_text) if name == "a" else ""
                links.append(
                    {"path": f"{name.upper()}@/{url_attribute}", "url": url}
                    | ({"text": anchor_text} if anchor_text else {})
                )
        elif name == "meta":
            metas.append(_parse_attributes(attributes))
        elif name == "title" and title is None:
            title = _normalize_text(trailing_text)
    lines = map(
        _normalize_text, filter(None, "".join(fragments).split(_BLOCK_SEPARATOR))
    )
    return Page(title, "\n".join(filter(None, lines)), metas, links)


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict, keeping the first value of any duplicate."""
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(source):
        attributes.setdefault(name.lower(), _safe_unescape("".join(value_groups)))
    return attributes


def _normalize_text(source: str) -> str:
    return " ".join(_safe_unescape(source).split())


def _safe_unescape(source: str) -> str:
    try:
        return unescape(source)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's integer string conversion limit.
        return source
