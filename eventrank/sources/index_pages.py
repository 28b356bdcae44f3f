"""Links listed on fetched HTML index pages.

A link counts when it is an ``a`` element with an ``href`` whose parent is an
``li`` whose parent is a ``ul``; links under ``ol`` or wrapped in another
element inside the ``li`` do not.  Pages are not XML, so the built-in XPath
functions cannot read them; each page is parsed by Python's ``html.parser``
with a tag stack, inside ``mapInPandas`` so pages are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The functions of this module run in Python workers.  They are shipped by value
# with each task, so workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK_SCHEMA = "page_id long, link_no int, href string"

# Elements that never have content or an end tag in HTML.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def list_links(html: str) -> list[str]:
    """The hrefs of ``ul > li > a[href]`` in document order; tag names are case-insensitive."""
    from html.parser import HTMLParser

    found: list[str] = []

    class _Links(HTMLParser):
        def __init__(self) -> None:
            super().__init__(convert_charrefs=True)
            self.stack: list[str] = []

        def handle_starttag(self, tag, attrs):
            tag = tag.lower()
            if tag == "li":
                # A new item closes an open item of the same list (</li> is optional).
                for i in range(len(self.stack) - 1, -1, -1):
                    if self.stack[i] in ("ul", "ol", "menu"):
                        break
                    if self.stack[i] == "li":
                        del self.stack[i:]
                        break
            if tag == "a" and len(self.stack) >= 2 and self.stack[-1] == "li" and self.stack[-2] == "ul":
                for name, value in attrs:
                    if name.lower() == "href":
                        found.append(value if value is not None else "")
                        break
            if tag not in _VOID:
                self.stack.append(tag)

        def handle_startendtag(self, tag, attrs):
            self.handle_starttag(tag, attrs)
            if tag.lower() not in _VOID and self.stack:
                self.stack.pop()

        def handle_endtag(self, tag):
            tag = tag.lower()
            if tag in self.stack:
                while self.stack:
                    if self.stack.pop() == tag:
                        break

    parser = _Links()
    parser.feed(html or "")
    parser.close()
    return found


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for i, href in enumerate(list_links(html), start=1):
                rows.append((page_id, i, href))
        yield pd.DataFrame(rows, columns=["page_id", "link_no", "href"])


def extract_index_links(pages: DataFrame) -> DataFrame:
    """``(page_id, link_no, href)`` for every listed link of every page; ``link_no`` is one-based."""
    return pages.select("page_id", "html").mapInPandas(_links, LINK_SCHEMA)
