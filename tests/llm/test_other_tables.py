"""Operators on vectors, web pages and conversations, on small rows made up for the tests."""

import json

import numpy as np
import pytest
from stockwave.llm.html_text import extract_text
from stockwave.llm.tool_calls import format_tool_chats


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p>First  part\n of it.</p>"
            "<p>Second part, a little longer than the first.</p></article><section class='comments'><p>Nice one, "
            "thank you for it.</p></section><footer>&copy; Someone</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<script>x")], "page_id int, html string")
    found = {r.page_id: r.text for r in extract_text(rows).collect()}
    assert found[1] == "A & B\n\nFirst part of it.\n\nSecond part, a little longer than the first."
    assert [found[i] for i in (2, 3, 5)] == ["", "", ""]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    def call(i, name="f", **arguments):
        return {"id": i, "name": name, "arguments": arguments}

    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", json.dumps({"tool_calls": [call("b", x="$a"), call("a", x=1)]})),
             (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": "1"})),
             (1, 3, "tool", json.dumps({"tool_call_id": "b", "content": "2"})),
             (2, 0, "assistant", json.dumps({"tool_calls": [call("c", x="text"), call("d", "g"), call("e", x="$e")]})),
             (2, 1, "tool", json.dumps({"tool_call_id": "z", "content": "?"})), (None, 5, "user", None)]
    chats = format_tool_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                              spark.createDataFrame([("f", "x", "integer", True)],
                                                    "name string, parameter string, type string, required boolean"))
    rows = sorted(chats.collect(), key=lambda r: (r.conv_id or 0, r.place, r.level, r.turn, r["index"]))
    assert [r.call_id for r in rows if r.conv_id == 1] == [None, "a", "b"]
    assert json.loads(rows[2].message) == {"arguments": '{"x":1}', "id": "a", "name": "f", "result": "1"}
    problems = {r.call_id: r.problems for r in rows if r.conv_id == 2}
    assert problems == {"c": ["no result", "wrong type of x"], "d": ["no result", "unknown tool"],
                        "e": ["no result", "uses a cycle or an unknown call"], "z": ["result without a call"]}


def test_tool_calls_lose_and_repeat_nothing(spark):
    def said(turn, role, **content):
        return 1, turn, role, json.dumps(content)

    call = {"id": "a", "name": "now", "arguments": {}}
    turns = [said(0, "assistant", tool_calls=[call, call], content="Let me look."), said(1, "tool", tool_call_id="a", content="1"),
             said(2, "tool", tool_call_id="a", content="2"), said(3, "tool", tool_call_id="a", content="3"),
             said(4, "assistant", tool_calls=[], content="Done."), said(5, "assistant", tool_calls=[])]
    chats = format_tool_chats(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([("now", None, None, None)], "name string, parameter string, type string, required boolean"))
    rows = sorted(chats.collect(), key=lambda r: (r.place, r.level, r.turn, r["index"]))
    found = [(json.loads(r.message).get("content", json.loads(r.message).get("result")), r.problems) for r in rows]
    assert found == [("Let me look.", []), ("1", []), ("2", []), ("3", ["result without a call"]), ("Done.", []), ("", [])]
