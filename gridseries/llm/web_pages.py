"""Extract text, declared language and host from raw web pages."""

from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

_SCRIPT_STYLE_OR_COMMENT = (
    r"<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
)
_BOILERPLATE = r"<(nav|footer|aside)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>"
_NOT_PROSE = rf"(?is){_SCRIPT_STYLE_OR_COMMENT}|{_BOILERPLATE}|<[^<>]*>"
_HTML_LANGUAGE = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_META_LANGUAGE = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"


def extract_prose(html_col: str) -> Column:
    """Extract a page's text, stripping markup, scripts, navigation and footers and decoding HTML entities.

    As in a browser, an unclosed script or comment extends to the end of the page, while text after an unclosed
    navigation element is kept.
    """

    def unescape_html(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and unescape(text) for text in texts.to_pylist()], texts.type
        )

    return arrow_udf(unescape_html, "string")(regexp_replace(html_col, _NOT_PROSE, " "))


def extract_declared_language(html_col: str) -> Column:
    """Extract the lowercase language code, without region, from the ``html`` or ``meta`` tag; null if absent."""
    codes = (
        get(regexp_extract_all(html_col, lit(pattern), 1), 0)
        for pattern in (_HTML_LANGUAGE, _META_LANGUAGE)
    )
    return lower(coalesce(*codes))


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL; null if absent."""
    return lower(get(regexp_extract_all(url_col, lit(_HOST), 1), 0))
