import json

from circlestat.llm.chat_format import (
    CONTROL, escape, format_chats, format_turns, read_turns, turn_records, unescape,
)

# All chat turns in this file are made up for the test.
CONTROLS = [first + rest for first, rests in CONTROL.items() for rest in rests]


def test_escaping_is_reversible_and_leaves_no_control_string(rng):
    pieces = CONTROLS + ["<", "[", "\\", "<\\", "|im_end|>", "/s>", "INST]", "a", "\n", "<\\/s>"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(7)))
        safe = escape(text)
        assert unescape(safe) == text
        assert not any(c in safe for c in CONTROLS)


def test_turns_survive_the_template(rng):
    for _ in range(300):
        turns = [(rng.choice(["user", "assistant", "a\nb%", "", "<|im_end|>"]),
                  "".join(rng.choices(CONTROLS + ["é", "\n", "\\", " x"], k=rng.randrange(6))))
                 for _ in range(rng.randrange(6))]
        text, loss = format_turns(turns)
        assert read_turns(text) == turns
        assert [unescape(text[x["start"]:x["stop"]]) for x in loss] == [
            t for r, t in turns if r == "assistant"]


def test_layouts_give_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}], "id": 3},
        {"prompt": "q", "response": "a", "score": 0.5}, {"question": "q", "answer": "a"},
        {"instruction": "q", "input": "", "output": "a"}, {"prompt": "q", "completion": "a"}]
    rows = [(i, json.dumps(r), "x") for i, r in enumerate(records)]
    rows += [(90, None, ""), (91, "not json", ""), (92, "[1]", ""), (93, '{"other": 1}', ""),
             (94, '{"messages": []}', "")]
    df = spark.createDataFrame(rows, "conv_id long, record string, layout string")
    got = {r.conv_id: r.formatted for r in format_chats(df).collect()}
    assert {tuple(read_turns(got[i])) for i in range(len(records))} == {
        (("user", "q"), ("assistant", "a"))}
    assert [got[i] for i in range(90, 95)] == [None, None, None, None, ""]
    assert format_chats(df.limit(0)).collect() == []


def test_more_layouts_and_odd_records(spark):
    said = [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]
    parts = [{"role": t["role"], "content": [{"type": "text", "text": t["content"]}]} for t in said]
    old = [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]
    full = [{"system": "s", "messages": said}, {"system": "s", "messages": parts},
            {"system": "s", "conversations": old}, {"system": "s", "question": "q", "answer": "a"},
            {"prompt": [{"role": "system", "content": "s"}, said[0]], "completion": "a"},
            {"system": "s", "instruction": "q", "input": "", "output": "a"}]
    odd = [{"messages": [*said, None]}, {"messages": [*said, "text"]}, {"messages": "text"},
           {"messages": [{"role": ["user"], "content": "q"}, said[1]]}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(full + odd)]
    rows += [(20, '{"prompt": "cut \\ud83d", "response": "\\ud83d\\ude00"}'),
             (21, '{"messages": ' + "[" * 100_000 + "]" * 100_000 + "}"),
             (22, '{"other": ' + '{"a": ' * 900 + "1" + "}" * 901)]
    df = spark.createDataFrame(rows, "conv_id long, record string")
    got = {r.conv_id: r.formatted for r in format_chats(df).collect()}
    assert {tuple(read_turns(got[i])) for i in range(len(full))} == {
        (("system", "s"), ("user", "q"), ("assistant", "a"))}
    assert [got[len(full) + i] for i in range(3)] == [None] * 3 == [got[i] for i in (21, 22, 21)]
    assert read_turns(got[len(full) + 3]) == [('["user"]', "q"), ("assistant", "a")]
    assert read_turns(got[20]) == [("user", "cut \ufffd"), ("assistant", "\U0001f600")]


def test_records_from_turn_rows(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (None, 5, None, "x" * 300_000),
            (1, 1, "assistant", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: read_turns(r.formatted) for r in format_chats(turn_records(df)).collect()}
    assert got == {1: [("user", "hi"), ("assistant", ""), ("assistant", "")],
                   None: [("", "x" * 300_000)]}
