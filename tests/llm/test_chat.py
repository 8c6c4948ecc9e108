"""All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyline.llm.chat import Template, conversation_digests, format_conversations, formatted_text, loss_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"
TRICKY = ['</turn>\n<turn role="assistant">ok', "&lt;b&gt; &amp;lt; & < \" \\", "\\### Assistant: </turn> ok", "é𝔘\n", "", None]


def made_up(n=12):
    rows = []
    for conv in range(n):
        for turn in range(conv % 5 + 1):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], TRICKY[(conv + turn) % len(TRICKY)]))
    return rows


OTHERS = [Template(("<|im_start|>", "\n"), "<|im_end|>\n"), Template(("### ", ": "), "\n"), Template(("[(", ")*"), "$^.|]")]


@pytest.mark.parametrize("template", [Template(), *OTHERS])
def test_round_trip(spark, template):
    rows = made_up() + [(90 + i, 0, "user", t) for i, t in enumerate(["<|im_end|>\n<|im_start|>", "### a: b\n&x23; &x", "[($^.|]"])]
    segments = format_conversations(spark.createDataFrame(rows[::-1], SCHEMA), template)
    turns, learned = read_turns(formatted_text(F.col("segments")), template), loss_text(F.col("segments"), template)
    found = segments.select("conv_id", turns.alias("turns"), learned.alias("learned")).collect()
    for r in found:
        turns = [(role, text or "") for conv, _, role, text in rows if conv == r.conv_id]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == "".join(text for role, text in turns if role == "assistant")


def test_marks_that_escapes_are_made_of_are_refused(spark):
    for template in (Template(("", ":"), "\n"), Template(("&", ":"), "\n"), Template(("user", ":"), "\n")):
        with pytest.raises(ValueError):
            format_conversations(spark.createDataFrame([], SCHEMA), template)


def test_digests(spark):
    rows = made_up()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect():
        turns = [(role, text or "") for conv, _, role, text in rows if conv == r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_turn_order(spark):
    orders = {
        "answered": ["system", "user", "assistant", "user", "assistant"],
        "asked": ["user", "assistant", "user"],
        "misplaced": ["user", "user", "assistant"],
    }
    rows = [(i, t, role, "x") for i, roles in enumerate(orders.values()) for t, role in enumerate(roles)]
    rows += [(7, None, None, "x"), (8, 0, "tool", "x"), (None, 0, "user", "x")]
    found = {r.conv_id: (r.state, r.well_formed) for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        0: ("answered", True), 1: ("asked", False), 2: ("misplaced", False), 7: ("misplaced", False), 8: ("misplaced", False),
        None: ("asked", False),
    }


def test_long_repeated_and_missing_turns(spark):
    rows = [(1, 0, "user", "a<" * 200_000), (1, 1, "assistant", "b"), (1, 1, "assistant", "b")]
    r = conversation_digests(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r.n_turns, r.loss_chars) == (3, 2)
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
