"""Column expressions that extract URLs from free text and visible text from HTML."""

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    str_to_map,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

# A URL ends at whitespace or at list or Markdown link punctuation, and excludes any trailing full stop.
_URL_DELIMITERS = r"""\s,;'"()\[\]"""
_URL = rf"https?://(?:[^{_URL_DELIMITERS}]*[^{_URL_DELIMITERS}.])?"

_HIDDEN_HTML = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_TAG_REST = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>"""
# Closing tags are often omitted, so opening tags also count as block boundaries.
_BLOCK_TAG_NAMES = r"p|li|tr|div|h\d|title|table|caption|ul|ol|dl|dt|dd|section|article|aside|nav|header|footer|blockquote|pre"
_BLOCK_TAG = rf"(?i)</?(?:{_BLOCK_TAG_NAMES})\b{_TAG_REST}"
_INLINE_TAG = (
    rf"(?i)</?(?:a|b|i|u|em|strong|span|font|small|sub|sup|mark|abbr|wbr)\b{_TAG_REST}"
)
_HTML_REPLACEMENTS = {
    _HIDDEN_HTML: "",
    r"\s+|&#(?:10|x0?[aA]);": " ",
    _BLOCK_TAG: "\n",
    _INLINE_TAG: "",
    f"<{_TAG_REST}": " ",
}
_HTML_ENTITIES = ",".join(
    f"&{name};:{code}" for name, code in {**name2codepoint, "apos": 39}.items()
)


def extract_urls(text: Column) -> Column:
    """Extract distinct URLs in order of appearance."""
    return array_distinct(regexp_extract_all(text, lit(_URL), 0))


def url_host(url: Column) -> Column:
    """Return the URL's lowercase host with one leading ``www.`` removed. The result may be empty."""
    return regexp_replace(
        lower(regexp_extract(url, r"://([^/:?#]*)", 1)), r"\Awww\.", ""
    )


def _unescape_html(text: Column) -> Column:
    """Decode HTML character references such as ``&uuml;``, ``&#252;`` and ``&#xFC;``."""

    def decode_entity(segment: Column) -> Column:
        entity = regexp_extract(segment, r"\A&#?\w+;", 0)
        code_point = coalesce(
            try_element_at(str_to_map(lit(_HTML_ENTITIES)), entity),
            regexp_substr(entity, lit(r"(?<=#)\d{1,6}(?=;)")),
            conv(regexp_substr(entity, lit(r"(?i)(?<=#x)[0-9a-f]{1,5}(?=;)")), 16, 10),
        ).cast("int")
        character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
        remainder = substr(segment, length(entity) + 1)
        return when(
            ~code_point.between(0xD800, 0xDFFF), concat(character, remainder)
        ).otherwise(segment)

    return array_join(transform(split(text, "(?=&)"), decode_entity), "")


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text from HTML, with one line per paragraph, list item, table row or other block."""
    text = html
    for pattern, replacement in _HTML_REPLACEMENTS.items():
        text = regexp_replace(text, pattern, replacement)
    return regexp_replace(_unescape_html(text), r"\h+", " ")
