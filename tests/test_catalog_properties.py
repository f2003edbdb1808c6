"""The page parser against pages generated from a known structure.

Hypothesis builds a tree of divs (some of them year sections) and anchors
(some titled as trip files), renders it with varied attribute order,
quoting, class tokens and padded hrefs, and the manifest must list exactly
the titled anchors of in-range sections, numbered in document order. All
pages and URLs are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripcraft.operators import catalog

TITLE = "High Volume For-Hire Vehicle Trip Records"
PAGE_URL = "https://portal.example.com/data/trips.page"

anchor = st.fixed_dictionaries(
    {
        "kind": st.just("a"),
        "titled": st.booleans(),
        "month": st.integers(min_value=1, max_value=12),
        "quote": st.sampled_from(['"', "'"]),
        "pad": st.sampled_from(["", " ", "  "]),
        "title_first": st.booleans(),
    }
)


def divs(children):
    return st.fixed_dictionaries(
        {
            "kind": st.just("div"),
            "year": st.one_of(st.none(), st.integers(min_value=2017, max_value=2025)),
            "extra_class": st.booleans(),
            "children": st.lists(children, max_size=4),
        }
    )


tree = st.lists(st.recursive(anchor, divs, max_leaves=12), max_size=5)


def render(nodes, out):
    for node in nodes:
        if node["kind"] == "a":
            q = node["quote"]
            year = 2020
            href = f"{node['pad']}https://files.example.com/trip-data/fhvhv_tripdata_{year}-{node['month']:02d}.parquet{node['pad']}"
            title = TITLE if node["titled"] else "Yellow Taxi Trip Records"
            attrs = [f"title={q}{title}{q}", f"href={q}{href}{q}"]
            if not node["title_first"]:
                attrs.reverse()
            out.append(f"<a {' '.join(attrs)}>link</a>")
        else:
            if node["year"] is None:
                out.append('<div class="box">')
            else:
                classes = "open faq-answers" if node["extra_class"] else "faq-answers"
                out.append(f'<div class="{classes}" id="faq20{node["year"] % 100:02d}">')
            render(node["children"], out)
            out.append("</div>")


def expected(nodes, section, out):
    for node in nodes:
        if node["kind"] == "a":
            if node["titled"] and section is not None and 2019 <= section <= 2023:
                out.append((section, f"fhvhv_tripdata_2020-{node['month']:02d}.parquet"))
        else:
            expected(node["children"], node["year"] if node["year"] is not None else section, out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(nodes=tree)
def test_manifest_follows_the_page_structure(spark, nodes):
    html = []
    render(nodes, html)
    page = "<html><body>" + "\n".join(html) + "</body></html>"
    pages = spark.createDataFrame(
        [(1, PAGE_URL, dt.datetime(2024, 1, 1), 200, page)],
        "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
    )
    want = []
    expected(nodes, None, want)
    rows = catalog.file_manifest(pages).collect()
    got = sorted((r.section_year, r.link_pos, r.file_name) for r in rows)
    by_year: dict[int, list[str]] = {}
    for year, name in want:
        by_year.setdefault(year, []).append(name)
    assert got == sorted((y, i, n) for y, names in by_year.items() for i, n in enumerate(names))
    assert all(r.error is None and r.file_year == 2020 for r in rows)
