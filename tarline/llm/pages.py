"""Column expressions that extract the host and visible text of a web page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"

# HTML elements that start or end a line.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]"
    "|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
_HIDDEN_CONTENT_PATTERN = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
_BLOCK_TAG_PATTERN = rf"(?:{_BLOCK_TAGS})[\s/>]"

# The most common HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if absent."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit("."))
    return F.nullif(host, F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Return the page text with one line per block element and no scripts, styles or comments."""
    blocks = F.regexp_replace(
        html,
        rf"<(?is:{_HIDDEN_CONTENT_PATTERN}|/?+(?!{_BLOCK_TAG_PATTERN})[a-z!?][^<>]*+>)",
        "",
    )
    text = F.btrim(
        F.regexp_replace(blocks, r"(?:</?[A-Za-z][^<>]*+>\s*+)++", "\n"), F.lit(" \n")
    )
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
