"""Pages with tags left out and classes of common layouts, and schemas and arguments that are unusual. All are made up."""

import pytest

from eventide.llm.extraction import extract_main_text
from eventide.llm.tool_calls import _message, schema_problem

BODY = "<p>" + "long body " * 40 + "</p>"
TEXT = ("long body " * 40).strip()


@pytest.mark.parametrize(
    "html,text",
    [
        ("<html><head><title>Site</title><body><article><h1>T</h1>{}</article>", "T\n\n{}"),
        ("<title>Site</title><meta charset=utf-8><article><h1>T</h1>{}</article>", "T\n\n{}"),
        ("<head><title>Site</title><article><h1>T</h1>{}</article>", "T\n\n{}"),
        ("<article><header class='entry-header'><h1>T</h1></header>{}<div class=share>Send</div></article>", "T\n\n{}"),
        ("<article><h2 class='section-header'>T</h2>{}<p class='market share'>Up</p><p class=ad>Buy</p></article>", "T\n\n{}\n\nUp"),
        ("<article>{}<p>So <math><mi>x</mi></math> holds</p></article>", "{}\n\nSo x holds"),
        ("<header class=header>Site</header><article>{}</article><div class=comments>First!</div>", "{}"),
    ],
)
def test_whole_article(spark, html, text):
    pages = spark.createDataFrame([(1, "http://n.example/", html.format(BODY))], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).collect()] == [text.format(TEXT)]


@pytest.mark.parametrize(
    "value,schema,fits",
    [
        ({"n": 1}, {"properties": {"n": True}}, True),
        ({"n": 1}, {"properties": {"n": False}}, False),
        (1, {"type": "any"}, False),
        (1.0, {"type": "integer"}, True),
        (True, {"enum": [0, 1]}, False),
        (1, {"enum": [1.0]}, True),
        (4, {"minimum": 5}, False),
        ("abc", {"maxLength": 3, "description": "three letters"}, True),
        ([1, "a"], {"items": {"type": "integer"}}, False),
        ({"a": 1}, {"additionalProperties": {"type": "string"}}, False),
        (1, {"multipleOf": 2}, False),
        (1, [], False),
    ],
)
def test_schemas(value, schema, fits):
    assert (schema_problem(value, schema) is None) == fits


@pytest.mark.parametrize(
    "arguments,schema",
    [('{"a":"\\ud83d"}', "true"), ("1", '{"minimum":"x"}'), ("1", '{"type":{}}'), ("1", "{"), ("{}", '{"required":5}'), ("[" * 99999, "true"), ("1e999", '{"type":"integer"}')],
)
def test_no_value_ends_the_job(arguments, schema):
    message, problem = _message("1", "tool", arguments, schema)
    assert message is None and problem.encode()
