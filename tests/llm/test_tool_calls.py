import random

import pytest

from keyflow.llm import tool_calls as C

SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "integer"}, "b": {"type": "array", "items": {"type": "number"}}}}}

# Made-up calls: (conversation, turn, id, tool, arguments, needs) and the status they should get.
CALLS = [
    (1, 4, "c", "add", '{"b": [1.0, 2.5], "a": 3}', ["b"], "ok", 2), (1, 2, "a", "add", '{"a":1}', [], "ok", 0),
    (1, 3, "b", "add", '{"a":1}', ["a", "elsewhere"], "ok", 1), (2, 1, "a", "add", '{"a":"1"}', None, "arguments.a: not of type integer", 0),
    (2, 2, "b", "add", "{", [], "arguments: not JSON", 0), (2, 3, "x", "add", '{"a":1}', ["y"], "needs itself", None),
    (2, 4, "y", "add", '{"a":1}', ["x"], "needs itself", None), (2, 5, "z", "sub", "{}", [], "unknown tool", 0),
    (2, 6, "n", "add", '{"a":2}', [], "no result", 0), (2, 7, None, "add", '{"a":2}', [], "no result", None),
    (2, 8, "e", "add", None, [], "arguments: not of type object", 0)]


def test_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([c[:6] for c in CALLS], "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = [(c, t + 9, i, f"r{i}") for c, t, i, *_ in CALLS if i not in ("n", None)] + [(1, 99, "c", "later"), (3, 1, "q", None), (3, 1, None, "lost")]
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    rows = C.link_tool_calls(calls, results, SCHEMAS).collect()
    got = sorted((str((r.conv_id, r.turn, r.call_id)), r.status, r.level) for r in rows if r.status != "result without call")
    assert got == sorted((str((c, t, i)), status, level) for c, t, i, _, _, _, status, level in CALLS)
    assert len(rows) == len(CALLS) + 2
    assert next(r.line for r in rows if (r.conv_id, r.call_id) == (1, "c")) == '{"arguments":{"a":3,"b":[1,2.5]},"id":"c","name":"add","result":"rc"}'
    assert C.link_tool_calls(calls.limit(0), results.limit(0), SCHEMAS).count() == 0


@pytest.mark.parametrize(("a", "b"), [({"x": 1, "é": [1.0]}, {"é": [1], "x": 1.0}), ([], []), (None, None)])
def test_equal_values_have_one_spelling(a, b):
    assert C.canonical_json(a) == C.canonical_json(b)


# Made-up arguments that are odd or broken, the schema, the fault they have, and how they are written.
ODD = [
    ('{"a": "\\ud800"}', {}, None, '{"a":"\\ud800"}'), ('{"\\udc00": 1}', {"additionalProperties": False}, "arguments.\\udc00: unknown", '{"\\udc00":1}'),
    ("[" * 5000 + "]" * 5000, {}, "arguments: nested too deeply", None), ("[" * 100_000, {}, "arguments: nested too deeply", None),
    ("[" * 101 + "]" * 101, {}, "arguments: nested too deeply", None), ("[" * 100 + "]" * 100, {}, None, "[" * 100 + "]" * 100),
    ('{"a": NaN}', {}, "arguments: not JSON", None), ("[1e999]", {}, "arguments: number out of range", None),
    ("[" + "9" * 5000 + "]", {}, "arguments: number out of range", None), ("1.0", {"type": "integer"}, None, "1"),
    ("1.5", {"type": ["integer", "null"]}, "arguments: not of type integer or null", "1.5"), ("[null, 2]", {"items": {"type": ["integer", "null"]}}, None, "[null,2]"),
    ("true", {"enum": [1]}, "arguments: not an allowed value", "true"), ("[1]", {"items": False}, "arguments[0]: not allowed", "[1]"),
    ('{"x": "1"}', {"additionalProperties": {"type": "number"}}, "arguments.x: not of type number", '{"x":"1"}'), ("1", {"type": "date"}, "arguments: not of type date", "1")]


def test_odd_arguments_have_a_status(spark):
    calls = spark.createDataFrame([(1, i, str(i), str(i), a, []) for i, (a, *_) in enumerate(ODD)],
                                  "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = calls.selectExpr("conv_id", "turn", "call_id", "'done' content")
    rows = {int(r.call_id): r for r in C.link_tool_calls(calls, results, {str(i): o[1] for i, o in enumerate(ODD)}).collect()}
    assert [rows[i].status for i in range(len(ODD))] == [fault or "ok" for _, _, fault, _ in ODD]
    for i, (text, _, _, written) in enumerate(ODD):
        assert rows[i].line.startswith('{"arguments":' + (C.canonical_json(text) if written is None else written) + ',"id"')


def test_levels_of_chains_branches_and_circles(spark):
    """Made-up needs: a long chain, calls with several needs, and circles, against a plain walk."""
    rng = random.Random(5)
    needs = {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(70)}
    needs |= {f"b{i}": rng.sample([*needs, *(f"b{j}" for j in range(i))], rng.choice([0, 1, 1, 2, 3])) for i in range(60)}
    needs |= {"x": ["y"], "y": ["z"], "z": ["x"], "own": ["own"], "after": ["x", "c1"], "then": ["after"]}
    want = {}
    while ready := {c: 1 + max((want[n] for n in ns), default=-1) for c, ns in needs.items() if c not in want and all(n in want for n in ns)}:
        want |= ready
    calls = spark.createDataFrame([(k, c, ns) for k in (1, None, 2) for c, ns in needs.items()], "conv_id long, call_id string, needs array<string>")
    got = C.call_levels(calls).collect()
    assert sorted((r.conv_id, r.call_id, r.level) for r in got) == sorted((k, c, n) for k in (1, 2) for c, n in want.items())
