"""Link extraction from HTML directory listings, using linear-time regular expressions."""

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name with an optional double-quoted, single-quoted or unquoted value. Possessive quantifiers prevent backtracking.
_ATTRIBUTE = (
    r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))?+"""
)
_TAG_BODY = rf"(?:{_ATTRIBUTE})*+[\s/]*+"
# Also match comments, scripts and other tags, so their contents are not mistaken for anchors.
_MARKUP = (
    "(?is)<(?:"
    + "|".join(
        (
            r"!--.*?(?:-->|\z)",
            rf"script(?=[\s/>]){_TAG_BODY}.*?(?:</script[\s/>]|\z)",
            rf"a(?=[\s/>])({_TAG_BODY}>)",
            rf"[a-z][^\s/>]*+{_TAG_BODY}",
        )
    )
    + ")"
)
# Skips whole attributes up to the first one named href, and captures its value without the quotes.
_HREF = (
    rf"(?i)\A(?:(?![\s/]*+href[\s/>=]){_ATTRIBUTE})*+"
    r"""[\s/]*+href\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
)
# Tokenizes text for decoding: a numeric entity, a named entity, or plain text up to the next "&".
# A name followed by "=" is a query parameter, as in "?a=1&copy=2", so the "=" stays part of the token.
_ENTITY_OR_TEXT = r"&#\d++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}*+[;=]?|[^&]++"
_NAMED_ENTITIES = json.dumps({f"&{name}": text for name, text in html5.items()})
_ORIGIN = r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+"


def hrefs(html: Column | str) -> Column:
    """Extract each anchor's unescaped ``href`` into an array in document order, using '' where it is missing."""
    anchors = F.array_remove(F.regexp_extract_all(html, F.lit(_MARKUP), 1), "")
    return F.transform(
        F.transform(anchors, lambda anchor: F.regexp_extract(anchor, _HREF, 1)),
        _unescape_html,
    )


def resolve_link(page_url: str, href: Column | str) -> Column:
    """Resolve a link to an absolute URL. Relative links are appended to the page URL without normalizing ``../``."""
    link = F.col(href) if isinstance(href, str) else href
    return (
        F.when(link.rlike(r"\Ahttps?://"), link)
        .when(
            link.startswith("/"), F.concat(F.regexp_extract(page_url, _ORIGIN, 0), link)
        )
        .otherwise(F.concat(page_url, link))
    )


def is_portal_root(url: Column | str, start_path: str = "/") -> Column:
    """Check whether a URL is exactly ``scheme://host`` followed by the start path."""
    return F.regexp_like(
        url, F.lit(_ORIGIN + re.escape(normalize_folder_path(start_path)) + r"\z")
    )


def normalize_folder_path(path: str) -> str:
    """Return the path with exactly one leading and one trailing slash."""
    return f"/{path.strip('/')}/" if path.strip("/") else "/"


def _unescape_html(text: Column) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0)
    return F.when(
        text.contains("&"), F.array_join(F.transform(tokens, _unescape_token), "")
    ).otherwise(text)


def _unescape_token(piece: Column) -> Column:
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")
    return F.when(piece.startswith("&#"), _decode_numeric_entity(piece)).otherwise(
        F.coalesce(
            F.when(piece.startswith("&"), F.try_element_at(entity_map, piece)), piece
        )
    )


def _decode_numeric_entity(piece: Column) -> Column:
    """Decode an entity such as ``&#233;`` or ``&#xE9;``. Invalid code points become the replacement character."""
    code_point = F.coalesce(
        F.conv(F.regexp_extract(piece, r"[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10),
        F.regexp_extract(piece, r"#(\d+)", 1),
    ).try_cast("int")
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    character = F.format_string("%c", F.when(is_valid, code_point).otherwise(0xFFFD))
    # HTML interprets code points 128 to 159 as Windows-1252 rather than as control characters.
    cp1252_bytes = bytes(
        byte for byte in range(128, 160) if bytes([byte]).decode("cp1252", "ignore")
    )
    return F.translate(
        character, cp1252_bytes.decode("latin-1"), cp1252_bytes.decode("cp1252")
    )
