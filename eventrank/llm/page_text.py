"""Main text of HTML pages by line-block distribution.

A page is laid out as lines: one per block element (paragraph, heading, list
item, cell).  Markup goes, and lines of menus, adverts, forms and the like count
as blank.  The text lengths of a few consecutive lines are summed at every line.
Where the sum rises, the text surges; where it falls to nothing, it dives; what
lies between a surge and its dive is kept.

If the page marks its content with ``article`` or ``main``, only lines inside
count and any text makes a surge.  Otherwise lines made of links count as blank,
and a surge must reach a share of the page's largest sum, so that stray lines
far from the text stay out.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from eventrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines summed at each point, and the share of the page's largest sum that makes
# a surge where no element marks the content.
WINDOW = 3
SURGE_SHARE = 0.2

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never part of an article.
DROPPED = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea iframe object svg dialog menu".split()
)
BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | DROPPED
# Words that name such parts when they begin or end a class or id.
PART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notices popup modal newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
    "header masthead comment comments disqus respond replies share sharing social related recommended widget widgets toolbar "
    "pagination pager".split()
)
PART_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Elements that an open paragraph cannot reach out of.
PARAGRAPH_SCOPE = frozenset("div article section td th li aside main blockquote button".split())
# An open element of the first kind ends where one of the second kind starts.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


def _names_part(attrs: list[tuple[str, str | None]]) -> bool:
    for key, value in attrs:
        if key == "role" and (value or "").strip().lower() in PART_ROLES:
            return True
        if key in ("class", "id"):
            for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", value or "").lower().split():
                words = re.split(r"[-_]+", name)
                if words[0] not in ("has", "with", "no", "without") and (words[0] in PART_NAMES or words[-1] in PART_NAMES):
                    return True
    return False


# A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


class _Lines(HTMLParser):
    """Collects ``[text pieces, linked characters, blank, in marked content]`` per line."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = []
        self.open: list[tuple[str, bool, bool]] = []  # tag, inside a dropped part, inside marked content
        self.links = 0
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "hr":
                self.fresh = True
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag in BLOCKS:
            self.fresh = True
            self._end(("p",), PARAGRAPH_SCOPE)
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])
        dropped, marked = self.open[-1][1:] if self.open else (False, False)
        content = tag in ("article", "main")
        heading = tag == "header" and marked  # that of the article, not of the page
        dropped = dropped or (not heading and (tag in DROPPED or (tag not in ("html", "body") and not content and _names_part(attrs))))
        self.open.append((tag, dropped, marked or content))
        self.links += tag == "a"

    def _end(self, tags, within) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                self._cut(at)
                return
            if self.open[at][0] in within:
                return

    def _cut(self, at: int) -> None:
        self.links -= sum(tag == "a" for tag, _, _ in self.open[at:])
        del self.open[at:]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.fresh = True
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._cut(at)
                return

    def handle_data(self, data):
        dropped, marked = self.open[-1][1:] if self.open else (False, False)
        if self.fresh or not self.lines or self.lines[-1][2:] != [dropped, marked]:
            if not data.strip():
                return
            self.lines.append([[], 0, dropped, marked])
            self.fresh = False
        self.lines[-1][0].append(data)
        if self.links:
            self.lines[-1][1] += len(data.strip())


def main_text(html: str | None) -> str:
    """The page's article: blocks in page order, joined by an empty line; empty if there is none."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(CUT_TAG.sub("", html))
    parser.close()
    texts = [" ".join("".join(pieces).split()) for pieces, *_ in parser.lines]
    marked = any(text and inside and not dropped for text, (_, _, dropped, inside) in zip(texts, parser.lines))
    sizes = []
    for text, (_, linked, dropped, inside) in zip(texts, parser.lines):
        counts = not dropped and (inside if marked else 2 * linked <= len(text))
        sizes.append(len(text) if counts else 0)
    sums = [sum(sizes[i : i + WINDOW]) for i in range(len(sizes))]
    surge = 1 if marked else SURGE_SHARE * max(sums, default=0)
    kept, inside = [], False
    for text, size, total in zip(texts, sizes, sums):
        inside = total > 0 and (inside or total >= surge)
        if inside and size:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A null or empty page has an empty text.  Rows are independent: repeated rows
    give repeated results, and other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [main_text(html) for html in pdf["html"]]
            yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    pages = pages.select("page_id", "url", "html")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return pages.mapInPandas(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
