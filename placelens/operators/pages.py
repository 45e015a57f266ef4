"""Extraction jobs over landed HTML pages.

Review-site search pages, review pages, inspection-registry search pages and
registry business pages are parsed on the executors with the standard library's
``html.parser`` inside ``mapInPandas``: each task parses its own rows, so the work
spreads over the page table's partitions and nothing is gathered. Only the
columns a job needs are sent to Python, and the output goes back as Arrow batches.

The small tree built here supports exactly what the extractors need: classes,
attributes, document order, direct text and full text. It tolerates unclosed
tags, void elements and an optional ``tbody``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.runtime import ship_package

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# End tags that HTML lets a page leave out: these start tags end the listed open parts of the same table.
_CELLS = {"td", "th"}
_ROWS = _CELLS | {"tr"}
_SECTIONS = _ROWS | {"tbody", "thead", "tfoot"}
_ENDED_BY = {"td": _CELLS, "th": _CELLS, "tr": _ROWS, "tbody": _SECTIONS, "thead": _SECTIONS, "tfoot": _SECTIONS}


class Node:
    """An element: tag, attributes and children (nodes or text strings) in document order."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self) -> Iterator[Node]:
        """Descendant elements in document order (not including self)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list[Node]:
        return [
            n for n in self.elements() if (tag is None or n.tag == tag) and (cls is None or cls in n.classes())
        ]

    def find(self, tag: str | None = None, cls: str | None = None) -> Node | None:
        for n in self.elements():
            if (tag is None or n.tag == tag) and (cls is None or cls in n.classes()):
                return n
        return None

    def direct_texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def _end_open_parts(self, tag: str) -> None:
        ended = _ENDED_BY.get(tag, ())
        for i in range(len(self.stack) - 1, 0, -1) if ended else ():
            if self.stack[i].tag == "table":
                return
            if self.stack[i].tag in ended:
                del self.stack[i:]

    def handle_starttag(self, tag, attrs):
        self._end_open_parts(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data
        else:
            parent.children.append(data)


def parse_html(html: str | None) -> Node:
    """Parse a page into a tree; ``None`` gives an empty document."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def _rows_of(table: Node) -> list[Node]:
    """Rows of a table, with or without ``tbody``/``thead``, not descending into nested tables."""
    rows: list[Node] = []
    for child in table.children:
        if not isinstance(child, Node):
            continue
        if child.tag == "tr":
            rows.append(child)
        elif child.tag in ("tbody", "thead", "tfoot"):
            rows.extend(c for c in child.children if isinstance(c, Node) and c.tag == "tr")
    return rows


def _cells_of(row: Node) -> list[Node]:
    return [c for c in row.children if isinstance(c, Node) and c.tag in ("td", "th")]


# ---------------------------------------------------------------- extractors


def search_hits(html: str | None) -> list[tuple[int, str, str | None]]:
    """(pos, name, href) of every element with both classes ``notranslate`` and ``title_url``."""
    doc = parse_html(html)
    hits = [n for n in doc.elements() if {"notranslate", "title_url"} <= set(n.classes())]
    return [(i, n.text(), n.attrs.get("href")) for i, n in enumerate(hits)]


def registry_items(html: str | None) -> list[tuple[int, str | None, str | None, str]]:
    """(pos, url, name, address) of each ``Item`` in the first ``ResultGroup``."""
    doc = parse_html(html)
    group = doc.find(cls="ResultGroup")
    if group is None:
        return []
    out = []
    for i, item in enumerate(group.find_all(cls="Item")):
        link = item.find("a")
        lines = [n.text() for n in (item.find(cls="addr1"), item.find(cls="addr2")) if n is not None]
        out.append(
            (i, link.attrs.get("href") if link else None, link.attrs.get("title") if link else None, ", ".join(lines))
        )
    return out


_GRADE = re.compile(r"(?<=PublishingImages/)(1|2|3|4|Elite)(?=Smiley)")


class _Missing(Exception):
    """A required element of a registry page is absent."""


def _cvr_text(doc: Node) -> str:
    tables = doc.find_all("table")
    if len(tables) < 2:
        raise _Missing
    rows = _rows_of(tables[1])
    if len(rows) < 5:
        raise _Missing
    cells = _cells_of(rows[4])
    if len(cells) < 2:
        raise _Missing
    return cells[1].text().strip()


def _as_number(text: str) -> int | None:
    """The number, or None where the text is none or does not fit a bigint."""
    return int(text) if re.fullmatch(r"[+-]?[0-9]{1,18}", text) else None


def company_number(html: str | None) -> int | None:
    """Company number from row 5, cell 2 of the second table; blank, absent or non-numeric is None."""
    try:
        return _as_number(_cvr_text(parse_html(html)))
    except _Missing:
        return None


def inspection_result(html: str | None) -> tuple[list[str] | None, int | None]:
    """(grades, company number) of a registry business page.

    The Elite mark or a grade in the first image of the second cell is the whole list;
    otherwise the linked image of each span in the third cell is read in order, stopping
    at the first pending-inspection image and skipping images without a numeric grade.
    An empty list is None. A missing image, link or company-number cell gives (None, None).
    """
    doc = parse_html(html)
    try:
        tables = doc.find_all("table")
        if not tables:
            raise _Missing
        rows = _rows_of(tables[0])
        cells = _cells_of(rows[0]) if rows else []
        if len(cells) < 2:
            raise _Missing
        first_img = cells[1].find("img")
        if first_img is None:
            raise _Missing
        grades: list[str] = []
        m = _GRADE.search(first_img.attrs.get("src", ""))
        if m:
            grades.append(m.group(0))
        else:
            if len(cells) < 3:
                raise _Missing
            for span in cells[2].find_all("span"):
                link = span.find("a")
                img = link.find("img") if link is not None else None
                if img is None:
                    raise _Missing
                src = img.attrs.get("src", "")
                if "kontrolpaaVej" in src:
                    break
                g = _GRADE.search(src)
                if g and g.group(0) != "Elite":
                    grades.append(g.group(0))
        cvr = _as_number(_cvr_text(doc))
    except _Missing:
        return None, None
    return (grades or None), cvr


def _first_attr(node: Node, name: str) -> str | None:
    if name in node.attrs:
        return node.attrs[name]
    for n in node.elements():
        if name in n.attrs:
            return n.attrs[name]
    return None


def _first_direct_text(nodes: list[Node]) -> str | None:
    for n in nodes:
        texts = n.direct_texts()
        if texts:
            return texts[0]
    return None


def _first_text(nodes: list[Node]) -> str | None:
    """The whole text of the first element that has any, nested elements included."""
    return next((text for text in (n.text() for n in nodes) if text), None)


def page_reviews(html: str | None) -> list[tuple]:
    """(name, text, rating, lang, source, listing_name) of each ``o_review`` block."""
    doc = parse_html(html)
    title = doc.find(cls="title_container")
    listing_name = _first_text(title.find_all("a")) if title is not None else None
    out = []
    for block in doc.find_all(cls="o_review"):
        name = _first_direct_text(block.find_all("a"))
        text = _first_direct_text(block.find_all(cls="text_full"))
        rating = _first_attr(block, "data-score")
        lang = _first_attr(block, "data-lang_id")
        source = None
        greys = [g for info in block.find_all(cls="user_info") for g in info.find_all(cls="grey")]
        byline = _first_text(greys)
        if byline is not None and byline.split():
            source = byline.split()[-1]
        out.append((name, text, _to_float(rating), _to_int(lang), source, listing_name))
    return out


def _to_float(v: str | None) -> float | None:
    try:
        return float(v) if v is not None else None
    except ValueError:
        return None


def _to_int(v: str | None) -> int | None:
    try:
        n = int(v.strip()) if v is not None and len(v) < 100 else None
    except ValueError:
        return None
    return n if n is not None and abs(n) < 2**31 else None


# ---------------------------------------------------------------- Spark jobs


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give CPU-bound Python parsing at least one partition per core.

    A large page table already arrives in many scan partitions and is left as it is;
    only an input with fewer partitions than the default parallelism (a table stored
    as a few large row groups) is spread round-robin, which cannot skew.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def listing_hits(pages: DataFrame) -> DataFrame:
    """One row per review-site search hit: ref, pos, name, url, plus the page's fetch keys."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [
                (ref, url, fetched, pos, name, href)
                for ref, url, fetched, html in zip(b["ref"], b["url"], b["fetched_at"], b["html"])
                for pos, name, href in search_hits(html)
            ]
            yield pd.DataFrame(rows, columns=["ref", "page_url", "fetched_at", "pos", "name", "url"])

    schema = "ref string, page_url string, fetched_at timestamp, pos int, name string, url string"
    return spread_for_python(pages.select("ref", "url", "fetched_at", "html")).mapInPandas(run, schema)


def registry_candidates(pages: DataFrame) -> DataFrame:
    """One row per item of the first result group on each registry search page."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [
                (ref, fetched, pos, url, name, addr)
                for ref, fetched, html in zip(b["ref"], b["fetched_at"], b["html"])
                for pos, url, name, addr in registry_items(html)
            ]
            yield pd.DataFrame(
                rows, columns=["ref", "fetched_at", "pos", "url", "candidate_name", "candidate_address"]
            )

    schema = "ref string, fetched_at timestamp, pos int, url string, candidate_name string, candidate_address string"
    return spread_for_python(pages.select("ref", "fetched_at", "html")).mapInPandas(run, schema)


def registry_entries(pages: DataFrame) -> DataFrame:
    """One row per registry search page (also of a stream), with the items of its first result group in ``entries``."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [[{"pos": p, "url": u, "candidate_name": n, "candidate_address": a} for p, u, n, a in registry_items(html)] for html in b["html"]]
            yield pd.DataFrame({"ref": b["ref"], "entries": found})

    schema = "ref string, entries array<struct<pos: int, url: string, candidate_name: string, candidate_address: string>>"
    return pages.select("ref", "html").mapInPandas(run, schema)


def inspection_grades(pages: DataFrame) -> DataFrame:
    """Grades and company number of every registry business page row."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parsed = [inspection_result(h) for h in b["html"]]
            yield pd.DataFrame(
                {
                    "url": b["url"],
                    "fetched_at": b["fetched_at"],
                    "smileys": [p[0] for p in parsed],
                    "cvr_number": pd.array([p[1] for p in parsed], dtype="Int64"),
                }
            )

    schema = "url string, fetched_at timestamp, smileys array<string>, cvr_number bigint"
    return spread_for_python(pages.select("url", "fetched_at", "html")).mapInPandas(run, schema)


def company_numbers(pages: DataFrame) -> DataFrame:
    """Company number of every registry business page row."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame(
                {
                    "url": b["url"],
                    "fetched_at": b["fetched_at"],
                    "cvr_number": pd.array([company_number(h) for h in b["html"]], dtype="Int64"),
                }
            )

    schema = "url string, fetched_at timestamp, cvr_number bigint"
    return spread_for_python(pages.select("url", "fetched_at", "html")).mapInPandas(run, schema)


def review_blocks(pages: DataFrame) -> DataFrame:
    """One row per review block on every review page row (repeats kept)."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["ref", "url", "name", "text", "rating", "lang", "source", "listing_name"]
        for b in batches:
            rows = [(ref, url, *r) for ref, url, html in zip(b["ref"], b["url"], b["html"]) for r in page_reviews(html)]
            out = pd.DataFrame(rows, columns=cols)
            out["lang"] = pd.array(out["lang"].tolist(), dtype="Int32")
            out["rating"] = pd.array(out["rating"].tolist(), dtype="Float64")
            yield out

    schema = (
        "ref string, url string, name string, text string, rating double, lang int, "
        "source string, listing_name string"
    )
    return spread_for_python(pages.select("ref", "url", "html")).mapInPandas(run, schema)


def with_language_code(reviews: DataFrame, languages: DataFrame) -> DataFrame:
    """Add ``lang_code`` from the language table; unknown ids pass through as their decimal text."""
    joined = reviews.join(languages.select("lang", "lang_code"), "lang", "left")
    return joined.withColumn(
        "lang_code", F.when(F.col("lang").isNotNull(), F.coalesce("lang_code", F.col("lang").cast("string")))
    )


def language_summary(feed: DataFrame) -> DataFrame:
    """Per ``lang_code`` of a review feed (NULL codes form one group): reviews, distinct
    listings reviewed (by ``ref``), reviews without text, and the mean of the known scores.

    One language can hold most reviews; the counts and sums are combined on every task
    before the shuffle, and the distinct listings are counted after a partial de-duplication.
    """
    return feed.groupBy("lang_code").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("ref").alias("n_listings"),
        F.count_if(F.col("text").isNull()).alias("no_text"),
        F.avg("rating").alias("mean_rating"),
    )
