"""Main text of pages made of nested containers without an article element. All pages are made up for the test."""

import pytest

from eventide.llm.extraction import extract_main_text

BODY = "<div class=text><p>" + "long body " * 40 + "</p></div>"


@pytest.mark.parametrize(
    "top", ["<h1>Title</h1><p>Lead</p>", "<div class=top><h1>Title</h1><p>Lead</p></div>", "<div class=share>Send</div><h1>Title</h1><p>Lead</p>"]
)
def test_title_and_lead_beside_the_body_are_kept(spark, top):
    html = f"<body><nav>Home</nav><div class=page><div class=post>{top}{BODY}</div><div class=more><p>Other posts</p></div></div></body>"
    pages = spark.createDataFrame([(i, "http://n.example/", html) for i in range(3)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages).collect()} == {"Title\n\nLead\n\n" + ("long body " * 40).strip()}
