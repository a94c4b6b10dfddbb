"""Main text of web pages and linked tool calls. All pages and chats here are made up for the test."""

from __future__ import annotations

import json

from eventide.llm.extraction import extract_main_text
from eventide.llm.tool_calls import link_tool_calls

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="layout"><div class="post-{n} body"><h1>A &amp; B</h1><p>First<br>line&nbsp;here <b>bold<p>Second   one {text}
</div><aside>Also</aside><div id="comments"><p>Nice!</p></div></div><form>Mail <input></form><footer>(c)</footer></body></html>"""


def _texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in extract_main_text(pages).collect()}


def test_article_without_what_surrounds_it(spark):
    rows = [(i, "https://a.example/x", PAGE.replace("{n}", str(i)).replace("{text}", "x" * i)) for i in range(5)]
    found = _texts(spark, [*rows, (5, None, None), (6, "no url", ""), (7, "http://b.example", "<p>just this"), (8, None, "a < b & c")])
    assert found[3] == "A & B\n\nFirst line here bold\n\nSecond one xxx"
    assert (found[5], found[6], found[7], found[8]) == ("", "", "just this", "a < b & c")


def test_pages_of_a_host_share_their_container(spark):
    usual = "<body><div class=main><p>{0}</p></div><div class=extra><p>{1}</p></div></body>"
    rows = [(i, "http://h.example/", usual.format("long text " * 20, "tiny")) for i in range(4)]
    assert _texts(spark, [*rows, (9, "http://h.example/", usual.format("little", "many words of no interest " * 9))])[9] == "little"


def test_tool_calls(spark):
    calls = [
        (1, 5, "b", "add", '{"y": 2, "x": 1}', "a"),
        (1, 3, "a", "add", '{"x": 1.5}', None),
        (1, 7, "c", "add", '{"x": 1, "x": 2}', "b"),
        (1, 9, "d", "fly", "{}", "gone"),
        (2, 1, "e", "add", '{"x": 1}', "f"),
        (2, 2, "f", "add", '{"x": 1}', "e"),
        (2, 3, None, None, None, None),
    ]
    calls = [(*call, need and [need]) for *call, need in calls]
    results = [(1, "a", 4, "é\n"), (1, "b", 6, "3"), (1, "b", 8, "late"), (2, "e", 2, "1"), (2, "f", 3, "1"), (2, "z", 1, "lost"), (1, "c", 8, None)]
    schema = '{"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}'
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("add", schema)], "tool string, schema string"),
    )
    rows = linked.collect()
    assert [(r.call_id, r.turn, json.loads(r.result)["content"]) for r in rows if r.problem == "another result"] == [("b", 8, "late")]
    found = {r.call_id: r for r in rows if r.problem != "another result"}
    assert len(rows) == len(found) + 1
    assert [found[c].level for c in "abcdef"] == [0, 1, 2, 0, None, None]
    assert found["b"].message == '{"arguments":{"x":1,"y":2},"id":"b","name":"add"}'
    assert json.loads(found["b"].result) == {"content": "3", "id": "b"}
    assert {c: r.problem for c, r in found.items()} == {
        "a": "arguments.x: not of type integer",
        "b": None,
        "c": "arguments: not JSON",
        "d": "unknown tool",
        "e": "circular needs",
        "f": "circular needs",
        "z": "result without a call",
        None: "arguments: not JSON",
    }


def test_conversations_may_reuse_call_ids(spark):
    needs = {"call_1": [], "call_2": ["call_1"], "call_3": ["call_1", "call_2"]}
    calls = [(conv, turn, name, "add", "{}", needs[name]) for conv in (1, 2, None) for turn, name in enumerate(needs)]
    results = [(conv, name, 5, f"{name} of {conv}") for conv in (1, 2, None) for name in needs]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("add", "{}")], "tool string, schema string"),
    ).collect()
    assert len(linked) == len(calls)
    for r in linked:
        assert json.loads(r.result)["content"] == f"{r.call_id} of {r.conv_id}"
        assert (r.level, r.problem) == (list(needs).index(r.call_id), None)
