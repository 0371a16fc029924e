"""Tool-call linking on made-up conversations."""

import json

from pointstream.llm.tool_calls import canonical, format_tool_chats, order_calls

TOOLS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                 "properties": {"a": {"type": "integer", "minimum": 0}, "b": {"type": "string"},
                                "c": {"type": "array", "items": {"enum": [1, 2]}}}}}


def call(name, arguments, tool="add"):
    return {"id": name, "name": tool, "arguments": arguments}


def test_canonical_json():
    assert canonical({"b": 1.0, "a": [None, "é\n", 0.5], "c": {"z": 1e300, "y": True}}) == (
        '{"a":[null,"é\\n",0.5],"b":1,"c":{"y":true,"z":' + str(int(1e300)) + "}}")


def test_order_and_errors():
    found = order_calls([call("3", '{"a": 1, "b": "$2"}'), call("2", '{"a": -1, "b": "$1"}'),
                         call("1", '{"d": true, "c": [1, 3]}'), call("4", "{"), call("5", None, "sub"),
                         call("6", '{"a": true, "b": "$7"}'), call("7", '{"a": 1, "b": "$6"}')], TOOLS)
    assert [c["id"] for c in found] == ["1", "4", "5", "2", "3", "6", "7"]
    assert {c["id"]: c["errors"] for c in found} == {
        "1": ["arguments.a: missing", "arguments.d: unknown", "arguments.c[1]: not a listed value"],
        "2": ["arguments.a: out of range"], "3": [], "4": ["arguments: not JSON"], "5": ["unknown tool"],
        "6": ["arguments.a: not of type integer", "circular reference"], "7": ["circular reference"]}


def test_arguments_that_no_json_line_can_hold(spark):
    texts = {"[" * 100_000: "nested too deeply", '{"a":' * 150 + "1" + "}" * 150: "nested too deeply",
             r'{"b": "\ud800"}': "half a character", '{"a": NaN}': "not JSON", '{"a": 1e999}': "not JSON",
             "9" * 5000: "not JSON"}
    found = order_calls([call(str(i), text) for i, text in enumerate(texts)], TOOLS)
    assert [c["errors"] for c in found] == [[f"arguments: {e}"] for e in texts.values()]
    assert [json.loads(c["arguments"]) for c in found] == list(texts)
    rows = [(1, 0, "assistant", "", [(str(i), "add", text) for i, text in enumerate(texts)], None)]
    chats = format_tool_chats(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, "
              "calls array<struct<id:string,name:string,arguments:string>>, call_id string"), TOOLS)
    assert [json.loads(r.line)["arguments"] for r in chats.filter("step > 0").orderBy("step").collect()] == list(texts)


def test_calls_meet_their_results(spark):
    schema = ("conv_id long, turn long, role string, text string, "
              "calls array<struct<id:string,name:string,arguments:string>>, call_id string, line int")
    rows = [(1, 0, "user", "hi", None, None, 0),
            (1, 1, "assistant", None, [("y", "add", '{"b":"$x","a":2}'), ("x", "add", '{"a":1.0}')], None, 0),
            (1, 3, "tool", "late", None, "x", 0), (1, 2, "tool", "one", None, "x", 0),
            (1, 4, "assistant", "", [("z", "add", '{"a":3,"b":"$w"}'), None], None, 0),
            (2, 0, "tool", "stray", None, "x", 0), (None, None, None, None, None, None, None),
            (3, 0, "user", "long " * 50_000, [], None, 0)]
    messages = spark.createDataFrame(rows, schema)
    found = sorted(format_tool_chats(messages, TOOLS).collect(), key=lambda r: (r[0] or 0, r[1] or 0, r[2]))
    assert [(r.conv_id, r.turn, r.step, r.call_id) for r in found] == [
        (None, None, 0, None), (1, 0, 0, None), (1, 1, 0, None), (1, 1, 1, "x"), (1, 1, 2, "y"),
        (1, 4, 0, None), (1, 4, 1, "z"), (2, 0, 0, "x"), (3, 0, 0, None)]
    lines = [json.loads(r.line) for r in found]
    assert lines[3] == {"role": "tool", "id": "x", "name": "add", "arguments": {"a": 1}, "result": "one"}
    assert all(r.line == canonical(x) for r, x in zip(found, lines, strict=True))
    assert found[3].errors == []
    assert [r.errors for r in (found[4], found[6], found[7])] == [
        ["no result"], ["no earlier call w", "no result"], ["result without a call"]]
    assert format_tool_chats(messages.limit(0), TOOLS).count() == 0
