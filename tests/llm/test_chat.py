from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custlytics.llm.chat import chat_digests, format_chats, formatted_text, learned_text, read_turns

TURNS = "conv_id long, turn int, role string, text string"


def formatted(spark, turns):
    return format_chats(spark.createDataFrame(turns, TURNS)).select(
        "conv_id",
        "in_order",
        learned_text(F.col("segments")).alias("learned"),
        read_turns(formatted_text(F.col("segments"))).alias("turns"),
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["<", "|", "end", "start", "text", "|>", "\\", "$1", "\n", "é"])), min_size=40, max_size=40))
def test_round_trip(spark, pieces):
    turns = [(i // 4, i % 4, ("user", "assistant")[i % 2], "".join(p)) for i, p in enumerate(pieces)]
    for row in formatted(spark, turns).collect():
        own = [(role, text) for conv, _, role, text in turns if conv == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.learned == "".join(text for role, text in own if role == "assistant")
        assert row.in_order


def test_odd_turns(spark):
    turns = [
        (1, 1, "assistant", "b"), (1, 0, "user", None), (2, 0, "assistant", "first"), (3, None, None, None),
        (4, 0, "system", "s"), (4, 1, "user", "u"), (4, 1, "user", "u"), (None, 0, "user", "<|end|>"),
    ]
    got = {r.conv_id: r for r in formatted(spark, turns).collect()}
    assert {k: r.in_order for k, r in got.items()} == {1: True, 2: False, 3: False, 4: False, None: True}
    assert [tuple(t) for t in got[1].turns] == [("user", ""), ("assistant", "b")]
    assert [tuple(t) for t in got[3].turns] == [("", "")]
    assert len(got[4].turns) == 3 and got[None].turns[0].text == "<|end|>"
    assert chat_digests(spark.createDataFrame([], TURNS)).count() == 0
