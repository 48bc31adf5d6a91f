"""Parse the items of an HTML page's first list and the rows of its first table.

Nested elements require a stack, so parsing runs in Python UDFs; items and rows are filtered in
Spark. An element ends at its own end tag, an ancestor's end tag or the end of the page.
Comments, scripts, styles, unmatched end tags and a truncated final tag are ignored.
"""

import re
from collections import defaultdict
from functools import cache
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from glossmill.schemas import STRING, build_schema

_TABLE_ROWS_TYPE = ArrayType(
    build_schema(align=STRING, first_cell=STRING, second_cell=STRING)
)

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ATTRIBUTES_PATTERN = r"""[^>=]*(?:=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*)[^>=]*)*"""
_TEXT_AND_TAG_RE = re.compile(
    rf"""([^<]*(?:<(?![a-z/!?]|\Z)[^<]*)*)
    (?: <(script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\2(?=[\s/>])[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(>?)
      | <!(?=--).*?(?:-->|\Z)
      | <[^>]*>?
      | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_RE = re.compile(r"&(#?[A-Za-z0-9]+[;=]?)")


def parse_list_links_column(html: Column | str, list_tag: str) -> Column:
    """Apply ``parse_list_links`` to a column of HTML pages."""

    @arrow_udf(ArrayType(STRING))
    def item_links(pages: pa.Array) -> pa.Array:
        links = [
            parse_list_links(page.as_py() or "", list_tag.lower()) for page in pages
        ]
        return pa.array(links, pa.list_(pa.string()))

    return item_links(html)


@arrow_udf(_TABLE_ROWS_TYPE)
def parse_table_rows_column(pages: pa.Array) -> pa.Array:
    """Apply ``parse_table_rows`` to a column of HTML pages."""
    return pa.array(
        [parse_table_rows(page.as_py() or "") for page in pages],
        to_arrow_type(_TABLE_ROWS_TYPE),
    )


def parse_list_links(html: str, list_tag: str) -> list[str | None]:
    """Return the link of every item in the first list, or ``None`` for an item without one."""
    items, _ = _scan_container(html, list_tag, "li", "a")
    return [
        _get_attribute(links[0][0], "href") if links else None for links in items or ()
    ]


def parse_table_rows(html: str) -> list[tuple] | None:
    """Return ``(align, first_cell, second_cell)`` for every row of the first table.

    ``align`` comes from the first cell. Missing values are ``None``. Returns ``None`` if the page
    has no table.
    """
    rows, text_nodes = _scan_container(html, "table", "tr", "td")
    if rows is None:
        return None
    table = []
    get_cached_attribute = cache(_get_attribute)
    for cells in rows:
        align = get_cached_attribute(cells[0][0], "align") if cells else None
        cell_texts = ["".join(text_nodes[start:end]) for _, start, end in cells]
        table.append((align, *cell_texts, None, None)[:3])
    return table


def _scan_container(
    html: str, container_tag: str, item_tag: str, descendant_tag: str
) -> tuple[list | None, list[str]]:
    """Find the first two ``descendant_tag`` elements of every item in the first container.

    Returns the items (``None`` if there is no container) and the container's text nodes. Each
    descendant is ``[attributes, start, end]``, where ``start:end`` is its slice of the text nodes.
    """
    items, text_nodes = None, []
    stack, open_tag_counts = [], defaultdict(int)
    pending_items, container_depth = [], 0
    for match in _TEXT_AND_TAG_RE.finditer(html):
        text, _, is_end_tag, tag, attributes, is_complete_tag = match.groups()
        if text and container_depth:
            text_nodes.append(unescape(text))
        if not is_complete_tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            while open_tag_counts[tag]:
                closed_tag, element = stack.pop()
                open_tag_counts[closed_tag] -= 1
                if closed_tag == descendant_tag and element:
                    element[2] = len(text_nodes)
                elif pending_items and element is pending_items[-1]:
                    pending_items.pop()
                if closed_tag == tag:
                    break
            if len(stack) < container_depth:
                break
        elif tag not in _VOID_TAGS:
            element = None
            if not container_depth:
                if tag == container_tag:
                    items, container_depth = [], len(stack) + 1
            elif tag == item_tag:
                element = []
                items.append(element)
                pending_items.append(element)
            elif tag == descendant_tag:
                element = [attributes, len(text_nodes), None]
                for descendants in pending_items:
                    descendants.append(element)
                pending_items = [
                    descendants for descendants in pending_items if len(descendants) < 2
                ]
            stack.append((tag, element))
            open_tag_counts[tag] += 1
    return items, text_nodes


def _get_attribute(attributes: str, wanted: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE_RE.findall(attributes)
    ):
        if name.lower() == wanted:
            return _ENTITY_RE.sub(
                _decode_entity, double_quoted or single_quoted or unquoted
            )
    return None


def _decode_entity(entity: re.Match) -> str:
    """Decode only numeric or exact named entities, preserving queries like ``?a=1&copy=2``."""
    return (
        unescape(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )
