"""Catalogue pages to file manifests.

A catalogue page lists the monthly trip files in one answers ``div`` per
year (class token ``faq-answers``, id ``faq20YY``), each headed by a
question ``div`` (``data-answer="faq20YY"``). Pages arrive as a table
``page_id, url, fetched_at, http_status, html``.

Parsing is the only step Spark has no built-in for (the pages are not XML,
and a regular expression cannot follow nested ``div`` elements), so
``mapInPandas`` runs the standard library's ``html.parser`` over each batch
of pages and emits one row per year section, heading and anchor. Everything
after that -- filtering by title and year, numbering links, deriving file
names and years, auditing, comparing snapshots -- is ordinary DataFrame
work on those rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.session import materialized

# The anchor title that marks a high-volume for-hire trip file.
TRIP_TITLE = "High Volume For-Hire Vehicle Trip Records"
# The class string that marks a section heading.
HEADING_CLASS = "faq-questions collapsed"

ELEMENTS_SCHEMA = (
    "page_id bigint, kind string, section_year int, section_pos int, doc_pos int, "
    "title string, href string, url string, label string, classes string"
)


def _link_resolver():
    # Built in a closure so that Python workers receive it by value.
    def resolve_href(href: str | None, page_url: str | None) -> str | None:
        """The absolute URL of a link: trimmed, scheme lower-cased, relative links resolved against the page; None if malformed."""
        if href is None:
            return None
        href = href.strip()
        match = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*):", href)
        if match:
            return match.group(1).lower() + href[match.end(1):]
        try:
            return urljoin(page_url or "", href)
        except ValueError:  # such as "//[menu", which opens an address that never closes
            return None

    return resolve_href


resolve_href = _link_resolver()


def _page_parser_batches():
    """Build the ``mapInPandas`` function that parses pages.

    Everything it uses is defined in this closure, so Spark ships it to the
    Python workers by value and they need no installed copy of the package.
    """
    section_id = re.compile(r"faq20(\d\d)")
    resolve = resolve_href

    class PageParser(HTMLParser):
        """Collects year sections, headings and anchors of one page, tracking open ``div`` elements."""

        def __init__(self, page_url: str | None) -> None:
            super().__init__(convert_charrefs=True)
            self.page_url = page_url
            self.divs: list[int | None] = []  # section year of each open div, None if not a section
            self.rows: list[tuple] = []
            self.sections = 0
            self.anchors = 0
            self.heading: list | None = None  # [year, classes, text parts, depth]

        def section(self) -> int | None:
            for year in reversed(self.divs):
                if year is not None:
                    return year
            return None

        def handle_starttag(self, tag, attrs):
            a = dict(attrs)
            if tag == "div":
                year = None
                classes = (a.get("class") or "").split()
                match = section_id.fullmatch(a.get("id") or "")
                if "faq-answers" in classes and match:
                    year = 2000 + int(match.group(1))
                    self.rows.append(("section", year, self.sections, None, None, None, None, None, a.get("class")))
                    self.sections += 1
                self.divs.append(year)
                answer = section_id.fullmatch(a.get("data-answer") or "")
                if answer and self.heading is None:
                    self.heading = [2000 + int(answer.group(1)), a.get("class"), [], len(self.divs)]
            elif tag == "a":
                href = a.get("href")
                self.rows.append(
                    ("anchor", self.section(), None, self.anchors, a.get("title"), href, resolve(href, self.page_url), None, None)
                )
                self.anchors += 1

        def handle_endtag(self, tag):
            if tag == "div" and self.divs:
                if self.heading is not None and self.heading[3] == len(self.divs):
                    year, classes, parts, _ = self.heading
                    self.rows.append(("heading", year, None, None, None, None, None, "".join(parts), classes))
                    self.heading = None
                self.divs.pop()

        def handle_data(self, data):
            if self.heading is not None:
                self.heading[2].append(data)

    columns = ["page_id", "kind", "section_year", "section_pos", "doc_pos", "title", "href", "url", "label", "classes"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            out: list[tuple] = []
            for page_id, page_url, html in zip(pages["page_id"], pages["url"], pages["html"]):
                if html is None:
                    continue
                parser = PageParser(page_url)
                parser.feed(html)
                parser.close()
                out.extend((page_id, *row) for row in parser.rows)
            frame = pd.DataFrame(out, columns=columns)
            for c in ("section_year", "section_pos", "doc_pos"):
                frame[c] = frame[c].astype("Int32")
            yield frame

    return parse


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per year section, section heading and anchor of each page with HTML.

    ``kind`` is ``section``, ``heading`` or ``anchor``; anchors carry the
    year of the section holding them (NULL outside every section), their
    document position, raw ``href`` and resolved ``url``.
    """
    return (
        pages.where(F.col("html").isNotNull())
        .select("page_id", "url", "html")
        .mapInPandas(_page_parser_batches(), ELEMENTS_SCHEMA)
    )


def file_name_of(url) -> F.Column:
    """Last path segment of a URL, ignoring query and fragment."""
    return F.regexp_extract(url, r"([^/?#]*)(?:[?#].*)?$", 1)


def file_year_of(name) -> F.Column:
    """Year of a file name shaped ``<a>_<b>_<YYYY>-...``, else NULL."""
    return F.nullif(F.regexp_extract(name, r"^[^_]*_[^_]*_([0-9]{4})-", 1), F.lit("")).cast("int")


def page_links(pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Every anchor of every page: ``page_id, section_year, doc_pos, title, href, url``; repeats kept."""
    e = elements if elements is not None else page_elements(pages)
    return e.where(F.col("kind") == "anchor").select("page_id", "section_year", "doc_pos", "title", "href", "url")


def year_sections(pages: DataFrame, lo: int = 2019, hi: int = 2023, elements: DataFrame | None = None) -> DataFrame:
    """Year sections of each page within ``lo..hi``: ``page_id, section_year, section_pos``."""
    e = elements if elements is not None else page_elements(pages)
    return e.where((F.col("kind") == "section") & F.col("section_year").between(lo, hi)).select(
        "page_id", "section_year", "section_pos"
    )


def section_labels(pages: DataFrame, lo: int = 2019, hi: int = 2023, elements: DataFrame | None = None) -> DataFrame:
    """Heading text of each year with the exact heading class, newlines removed."""
    e = elements if elements is not None else page_elements(pages)
    return e.where(
        (F.col("kind") == "heading") & (F.col("classes") == HEADING_CLASS) & F.col("section_year").between(lo, hi)
    ).select("page_id", "section_year", F.translate("label", "\n", "").alias("label"))


def file_manifest(
    pages: DataFrame,
    lo: int = 2019,
    hi: int = 2023,
    title: str = TRIP_TITLE,
    elements: DataFrame | None = None,
) -> DataFrame:
    """One row per anchor titled ``title`` inside a year section ``lo..hi``.

    Columns ``page_id, section_year, link_pos, url, file_name, file_year,
    error``; ``error`` is set exactly when the link has no href or its file
    name carries no year. Rows come newest year first.
    """
    e = elements if elements is not None else page_elements(pages)
    links = e.where(
        (F.col("kind") == "anchor") & (F.col("title") == F.lit(title)) & F.col("section_year").between(lo, hi)
    )
    # Numbering is per page and year: a window of at most one page's links.
    pos = F.row_number().over(Window.partitionBy("page_id", "section_year").orderBy("doc_pos")) - 1
    with_url = links.select("page_id", "section_year", pos.cast("int").alias("link_pos"), "href", "url")
    named = with_url.withColumn("file_name", F.when(F.col("url").isNotNull(), file_name_of(F.col("url"))))
    named = named.withColumn("file_year", file_year_of(F.col("file_name")))
    error = F.when(F.col("href").isNull(), F.lit("missing href")).when(
        F.col("file_year").isNull(), F.lit("no year in file name")
    )
    return named.select(
        "page_id", "section_year", "link_pos", "url", "file_name", "file_year", error.alias("error")
    ).orderBy(F.desc("section_year"), "page_id", "link_pos")


def catalog_page_audit(pages: DataFrame, title: str = TRIP_TITLE) -> DataFrame:
    """Per page: year sections, trip links, broken trip links, trip links outside sections, cut-off flag."""
    e = page_elements(pages)
    trip = (F.col("kind") == "anchor") & (F.col("title") == F.lit(title))
    bad = F.col("href").isNull() | file_year_of(file_name_of(F.col("url"))).isNull()
    counts = e.groupBy("page_id").agg(
        F.count_if(F.col("kind") == "section").alias("sections"),
        F.count_if(trip & F.col("section_year").isNotNull()).alias("trip_links"),
        F.count_if(trip & F.col("section_year").isNotNull() & bad).alias("bad_links"),
        F.count_if(trip & F.col("section_year").isNull()).alias("outside_links"),
    )
    zero = F.lit(0).cast("bigint")
    truncated = F.when(F.col("html").isNotNull(), ~F.lower(F.col("html")).contains("</html>"))
    return pages.select("page_id", "http_status", truncated.alias("truncated")).join(counts, "page_id", "left").select(
        "page_id",
        "http_status",
        *[F.coalesce(c, zero).alias(c) for c in ("sections", "trip_links", "bad_links", "outside_links")],
        "truncated",
    )


def manifest_across_snapshots(pages: DataFrame, lo: int = 2019, hi: int = 2023) -> DataFrame:
    """One row per distinct file URL over all snapshots, with the first and last sighting."""
    links = file_manifest(pages, lo, hi).where(F.col("error").isNull())
    seen = links.join(pages.select("page_id", "fetched_at"), "page_id")
    return seen.groupBy("url").agg(
        F.first("file_name").alias("file_name"),
        F.first("file_year").alias("file_year"),
        F.count_distinct("page_id").alias("snapshots"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def manifest_diff(pages: DataFrame, lo: int = 2019, hi: int = 2023) -> DataFrame:
    """File names added or removed between consecutive snapshots of the same catalogue URL."""
    fetched = pages.where(F.col("html").isNotNull()).select("page_id", "url", "fetched_at")
    # One window per catalogue URL, as long as its number of snapshots.
    previous = F.lag("page_id").over(Window.partitionBy("url").orderBy("fetched_at", "page_id"))
    pairs = fetched.select("url", "page_id", previous.alias("previous_page_id")).where(F.col("previous_page_id").isNotNull())
    # File names per page, read twice: parsed once.
    names = materialized(file_manifest(pages, lo, hi).where(F.col("error").isNull()).select("page_id", "file_name").distinct())
    current = pairs.join(names, "page_id")
    earlier = pairs.join(names.withColumnRenamed("page_id", "previous_page_id"), "previous_page_id")
    added = current.join(earlier, ["page_id", "file_name"], "left_anti").withColumn("change", F.lit("added"))
    removed = earlier.join(current, ["page_id", "file_name"], "left_anti").withColumn("change", F.lit("removed"))
    cols = ["url", "page_id", "previous_page_id", "file_name", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def archive_gap_report(pages: DataFrame, trips: DataFrame, lo: int = 2019, hi: int = 2023) -> DataFrame:
    """Monthly files that the catalogue lists against those the archive holds: one row per file name in either."""
    links = file_manifest(pages, lo, hi).where("error is null").select("page_id", "file_name")
    listed = (
        links.join(pages.select("page_id", "fetched_at"), "page_id")
        .groupBy("file_name")
        .agg(F.min("fetched_at").alias("first_listed"), F.max("fetched_at").alias("last_listed"), F.lit(True).alias("listed"))
    )
    loaded = trips.where("source_file is not null").groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("trip_rows"))
    return listed.join(loaded, "file_name", "full").select(
        "file_name",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.col("trip_rows").isNotNull().alias("loaded"),
        "first_listed",
        "last_listed",
        F.coalesce("trip_rows", F.lit(0)).cast("bigint").alias("trip_rows"),
    )
