"""Catalogue parsing on a hand-made page.

The page and its URLs are made up for the test; it holds a decoy link, a
link after a nested div, a link with a trailing space, an extra class token,
a link without a year, an out-of-range year and a link outside every
section.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tripcraft.operators import catalog

TITLE = "High Volume For-Hire Vehicle Trip Records"

PAGE = f"""<html><body>
<div class="faq-questions collapsed" data-answer="faq2019">
<p>2019</p>
</div>
<div class="faq-answers" id="faq2019">
  <div><a title="Yellow Taxi Trip Records" href="https://files.example.com/trip-data/yellow_tripdata_2019-02.parquet">decoy</a></div>
  <a title="{TITLE}" href="https://files.example.com/trip-data/fhvhv_tripdata_2019-02.parquet">after a nested div</a>
  <a href='https://files.example.com/trip-data/fhvhv_tripdata_2019-03.parquet ' title='{TITLE}'>trailing space</a>
</div>
<div class="faq-questions" data-answer="faq2020">2020</div>
<div class="faq-answers open" id="faq2020">
  <a title="{TITLE}" href="HTTPS://files.example.com/trip-data/fhvhv_tripdata_2020-01.parquet">extra class token</a>
  <a title="{TITLE}" href="https://files.example.com/trip-data/notes.pdf">no year</a>
  <a title="{TITLE}">no href</a>
</div>
<div class="faq-answers" id="faq2018">
  <a title="{TITLE}" href="https://files.example.com/trip-data/fhvhv_tripdata_2018-12.parquet">out of range</a>
</div>
<a title="{TITLE}" href="/trip-data/fhvhv_tripdata_2021-01.parquet">outside every section</a>
</body></html>"""

CUT = PAGE[: PAGE.index("extra class token") + 5]


@pytest.fixture(scope="module")
def pages(spark):
    fetched = dt.datetime(2024, 1, 1)
    rows = [
        (1, "https://portal.example.com/data/trips.page", fetched, 200, PAGE),
        (2, "https://portal.example.com/data/trips.page", fetched + dt.timedelta(days=1), 200, CUT),
        (3, "https://portal.example.com/data/trips.page", fetched + dt.timedelta(days=2), 503, None),
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string")


def test_manifest_of_one_page(pages):
    rows = [
        (r.section_year, r.link_pos, r.file_name, r.file_year, r.error is None)
        for r in catalog.file_manifest(pages.where("page_id = 1")).collect()
    ]
    assert rows == [
        (2020, 0, "fhvhv_tripdata_2020-01.parquet", 2020, True),
        (2020, 1, "notes.pdf", None, False),
        (2020, 2, None, None, False),
        (2019, 0, "fhvhv_tripdata_2019-02.parquet", 2019, True),
        (2019, 1, "fhvhv_tripdata_2019-03.parquet", 2019, True),
    ]


def test_urls_are_trimmed_and_scheme_lowered(pages):
    urls = [r.url for r in catalog.file_manifest(pages.where("page_id = 1")).collect()]
    assert "https://files.example.com/trip-data/fhvhv_tripdata_2019-03.parquet" in urls
    assert "https://files.example.com/trip-data/fhvhv_tripdata_2020-01.parquet" in urls
    assert None in urls


def test_relative_links_resolve_against_the_page():
    assert catalog.resolve_href(" /a/b.parquet ", "https://x.example/site/p.page") == "https://x.example/a/b.parquet"
    assert catalog.resolve_href("b.parquet", "https://x.example/site/p.page") == "https://x.example/site/b.parquet"
    assert catalog.resolve_href("FILE:///tmp/x", None) == "file:///tmp/x"
    assert catalog.resolve_href(None, "https://x.example/") is None


def test_malformed_links_change_nothing_else(spark, pages):
    """The links that never close their address are made up; the rest of the page gives its usual manifest."""
    broken = PAGE.replace("</body>", f'<a href="//[menu">menu</a><a title="{TITLE}" href="//[x/fhvhv_tripdata_2021-02.parquet">outside</a></body>')
    row = pages.where("page_id = 1").first().asDict() | {"html": broken}
    page = spark.createDataFrame([row], pages.schema)
    usual = catalog.file_manifest(pages.where("page_id = 1")).collect()
    assert catalog.file_manifest(page).collect() == usual and usual
    assert {r.url for r in catalog.page_links(page).collect() if (r.href or "").startswith("//")} == {None}
    assert catalog.year_sections(page).count() == 2 and catalog.section_labels(page).count() == 1


def test_cut_page_keeps_complete_anchors(pages):
    rows = catalog.file_manifest(pages.where("page_id = 2")).collect()
    assert [(r.section_year, r.file_name) for r in rows] == [
        (2020, "fhvhv_tripdata_2020-01.parquet"),
        (2019, "fhvhv_tripdata_2019-02.parquet"),
        (2019, "fhvhv_tripdata_2019-03.parquet"),
    ]


def test_sections_and_labels(pages):
    one = pages.where("page_id = 1")
    assert sorted(r.section_year for r in catalog.year_sections(one).collect()) == [2019, 2020]
    assert [(r.section_year, r.label) for r in catalog.section_labels(one).collect()] == [(2019, "2019")]


def test_page_audit(pages):
    rows = {r.page_id: r for r in catalog.catalog_page_audit(pages).collect()}
    assert (rows[1].sections, rows[1].trip_links, rows[1].bad_links, rows[1].outside_links, rows[1].truncated) == (3, 6, 2, 1, False)
    assert rows[2].truncated is True
    assert (rows[3].sections, rows[3].trip_links, rows[3].truncated) == (0, 0, None)


def test_snapshots_and_diff(pages):
    seen = {r.file_name: r.snapshots for r in catalog.manifest_across_snapshots(pages).collect()}
    assert seen["fhvhv_tripdata_2019-02.parquet"] == 2
    diff = catalog.manifest_diff(pages).collect()
    assert diff == []


def test_manifest_on_the_catalogue_table(spark, sf001):
    from tripcraft.plans.trip_reports import file_manifest

    rows = file_manifest(spark, sf001).collect()
    assert rows, "the catalogue pages list trip files"
    years = [r.section_year for r in rows]
    assert years == sorted(years, reverse=True)
    assert all((r.error is None) == (r.url is not None and r.file_year is not None) for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_audit_agrees_with_a_tag_count(spark, request, folder):
    """Trip links inside and outside sections add up to the anchors a plain tag scan finds."""
    import re

    from tripcraft.plans.trip_reports import catalog_page_audit, page_table

    root = request.getfixturevalue(folder)
    anchor = re.compile(r"<a\s[^>]*>", re.IGNORECASE)
    titled = re.compile(r"""title\s*=\s*(?:"([^"]*)"|'([^']*)')""", re.IGNORECASE)
    expected = {}
    for page in page_table(spark, root).select("page_id", "html").collect():
        if page.html is None:
            expected[page.page_id] = 0
            continue
        count = 0
        for tag in anchor.findall(page.html):
            m = titled.search(tag)
            if m and (m.group(1) if m.group(1) is not None else m.group(2)) == TITLE:
                count += 1
        expected[page.page_id] = count
    audit = {r.page_id: r.trip_links + r.outside_links for r in catalog_page_audit(spark, root).collect()}
    assert audit == expected


def test_manifest_over_all_years_matches_the_audit(spark, sf001):
    from tripcraft.plans.trip_reports import page_table

    pages = page_table(spark, sf001)
    every_year = catalog.file_manifest(pages, 2000, 2099).groupBy("page_id").count().collect()
    audit = {r.page_id: r.trip_links for r in catalog.catalog_page_audit(pages).collect()}
    assert {r.page_id: r["count"] for r in every_year} == {k: v for k, v in audit.items() if v}
