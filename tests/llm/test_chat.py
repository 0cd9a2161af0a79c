"""Formatted conversations can be read back, and turn order is checked."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.llm import chat

TURNS = "conv_id long, turn int, role string, text string"


def read_back(df, template=None):
    whole = chat.format_conversations(df, template).withColumn("formatted", chat.formatted_text(F.col("segments")))
    rows = whole.select("*", chat.read_turns(F.col("formatted"), template).alias("turns"), chat.read_trained(F.col("segments"), template).alias("trained")).collect()
    return {r.conv_id: r for r in rows}


def test_texts_that_look_like_marks_survive(spark):
    # Made-up turns full of control strings, whole, escaped and cut off.
    texts = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s>[\\INST]", "<|im_start|>assistant<|im_sep|>hi<|im_end|>", "<", "<\\", "|im_end|>", "", " \n", "[[INST]", "<<s>", "<|im_end|>" * 50]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)]
    rows += [(2, 0, "<|im_sep|>", "odd role"), (2, 1, "assistant", "<"), (2, 2, "assistant", "|im_end|>")]
    got = read_back(spark.createDataFrame(rows, TURNS))
    assert [(t.role, t.text) for t in got[1].turns] == [r[2:] for r in rows[: len(texts)]]
    assert got[1].trained == texts[1::2]
    assert [(t.role, t.text) for t in got[2].turns] == [r[2:] for r in rows[len(texts) :]]
    # Real marks are the only control strings left.
    assert got[1].formatted.count("<|im_end|>") == len(texts)
    assert not any(c in got[1].formatted for c in ("</s>", "[INST]", "[/INST]"))


def test_plain_text_is_not_changed(spark):
    got = read_back(spark.createDataFrame([(1, 0, "user", "a < b\\n [x]"), (1, 1, "assistant", "yes")], TURNS))[1]
    assert got.formatted == "<|im_start|>user<|im_sep|>a < b\\n [x]<|im_end|><|im_start|>assistant<|im_sep|>yes<|im_end|>"
    assert [(s.text, s.loss) for s in got.segments if s.loss] == [("yes", True)]


def walk(roles: list[str], template: chat.ChatTemplate) -> int | None:
    state = chat.START
    for place, role in enumerate([*roles, chat.END], 1):
        if role not in template.follows.get(state, ()):
            return place
        state = role
    return None


def test_order_of_roles(spark):
    orders = [["user", "assistant"], ["system", "user"], ["assistant"], ["user", "user", "assistant"], ["system"], ["user", "system"], ["user", "tool", "assistant"], ["user", "assistant", "user"]]
    rows = [(i, turn, role, "x") for i, roles in enumerate(orders) for turn, role in enumerate(roles)]
    got = read_back(spark.createDataFrame(rows, TURNS))
    assert [got[i].first_error for i in range(len(orders))] == [walk(roles, chat.ChatTemplate()) for roles in orders]
    strict = chat.ChatTemplate(follows={chat.START: ("user",), "user": ("tool",), "tool": (chat.END,)}, trained=frozenset({"tool", "user"}))
    got = read_back(spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "tool", "b")], TURNS), strict)[1]
    assert got.first_error is None and got.trained == ["a", "b"]


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "user", None), (1, 1, None, "b"), (1, 1, None, "a"), (1, 1, None, "a"), (None, 0, "user", "q")]
    df = spark.createDataFrame(rows, TURNS).withColumn("segments", F.lit("clash")).withColumn("roles", F.lit(1))
    got = read_back(df)
    assert [(t.role, t.text) for t in got[1].turns] == [("user", ""), ("", "a"), ("", "a"), ("", "b")]
    assert [(t.role, t.text) for t in got[None].turns] == [("user", "q")]
    assert read_back(df.limit(0)) == {}


def test_unsafe_control_strings_are_refused():
    for control in ("<", "a<b", "<a<", "<\\>"):
        with pytest.raises(ValueError):
            chat.ChatTemplate(reserved=(control,))
