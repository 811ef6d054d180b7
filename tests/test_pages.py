"""Page jobs against reference SQL, and script-safety of the excerpts."""

from __future__ import annotations

import pytest

from tessera.operators import pages as pg
from tests.conftest import assert_matches_sql


def test_script_text_never_reaches_excerpt(spark):
    # Made-up page: a script holding a closing tag, a style block, a comment and odd casing.
    html = ('<HTML lang="FR"><head><TITLE>  A <b>b</b>  </TITLE><Script type="x">var t="</p>";</SCRIPT>'
            '<style>p{}</style></head><body><!-- hidden --><p>One &amp;\n two</p><p>three</p></body></html>')
    df = spark.createDataFrame([(1, "https://User@Host.Example.org:8080/fr/x/index.html?q=1#f", html),
                                (2, "http://h.example.com/about/", "<p></p>")], "page_id long, url string, html string")
    ex = {r["page_id"]: r for r in pg.page_excerpts(df, 2).collect()}
    assert ex[1]["excerpt"] == "A b" and ex[1]["words"] == 5
    assert ex[2]["words"] == 0 and ex[2]["excerpt"] == ""
    meta = {r["page_id"]: r for r in pg.page_metadata(df).collect()}
    assert meta[1]["canonical_url"] == "https://User@Host.Example.org:8080/fr/x/"
    assert meta[1]["host"] == "host.example.org" and meta[1]["lang"] == "fr" and meta[1]["title"] == "A b"
    assert meta[2]["lang"] == "en" and meta[2]["title"] == "about"


def test_latest_limits_before_filter(spark):
    # Made-up dated documents, every second one a draft.
    rows = [(i, f"2026-01-{i:02d}", i % 2 == 0) for i in range(1, 11)]
    df = spark.createDataFrame(rows, "page_id long, date string, draft boolean")
    got = [r["page_id"] for r in pg.latest_documents(df, n=4).collect()]
    assert sorted(got) == [7, 9]
