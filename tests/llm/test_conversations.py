"""Only the last log of a growing chat is rendered. All chats here are made up for the test."""

from starforge.llm.conversations import render_conversations


def test_snapshots_collapse_into_the_longest_log(spark):
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "<|end|>"), ("user", "bye")]
    logs = {1: chat[:2], 2: chat[:4], 3: chat, 4: chat, 5: chat[:3] + [("user", "else")], 6: chat[1:2], 7: chat[:1]}
    rows = [(i, t, role, text, "x") for i, turns in logs.items() for t, (role, text) in enumerate(turns)] + [(3, 0, "user", "hi", "x"), (None, 0, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, hash string")
    out = {r.conv_id: r for r in render_conversations(table).collect()}
    assert {i: (r.turns, r.logged) for i, r in out.items()} == {3: (5, 2), 5: (4, 1), 6: (1, 1)}
    assert out[3].text == (
        "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n<|unknown|>\n< |end|><|end|>\n<|user|>\nbye<|end|>\n"
    )
    assert render_conversations(table.limit(0)).count() == 0
