"""URL resolution according to RFC 3986.

`urllib.parse.urljoin` comes close, but it drops an empty query or fragment, merges slashes and
fails on a malformed host.
"""

import re

# Captures scheme, authority, path, query and fragment, each with its delimiter.
_URL_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def resolve_url(base_url: str, href: str) -> str:
    """Resolve `href` against `base_url` and return the absolute URL."""
    scheme, host, path, query, fragment = _URL_PATTERN.match(href).groups("")
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.match(
        base_url
    ).groups("")
    if not scheme and not host:
        host = base_host
        if not path:
            path, query = base_path, query or base_query
        elif not path.startswith("/"):
            path = f"{base_path.rpartition('/')[0]}/{path}"
    return f"{scheme or base_scheme}{host}{_remove_dot_segments(path)}{query}{fragment}"


def _remove_dot_segments(path: str) -> str:
    if "/." not in path:
        return path
    root, *segments = path.split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return "/".join([root, *resolved_segments])
