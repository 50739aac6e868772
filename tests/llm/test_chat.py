import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterlink.llm import chat
from rosterlink.llm.chat import Turn

texts = st.text(st.sampled_from(list("<|\\>im_start\nok")), max_size=20)


@given(st.lists(st.builds(Turn, st.sampled_from(["user", "assistant", "a\n<|", ""]), texts), max_size=6))
def test_round_trip(turns):
    rendered, parts = chat.locate_turns(turns, chat.marked_turns)
    assert list(chat.parse_turns(rendered)) == turns
    assert [chat.unescape(rendered[p.text_begin:p.text_end]) for p in parts] == [t.text for t in turns]


def test_long_conversations_and_headers():
    turns = [Turn("assistant" if i % 2 else "user", f"text {i}") for i in range(300)]
    rendered, parts = chat.locate_turns(turns, lambda turns: "<s>" + chat.marked_turns(turns))
    assert [rendered[p.text_begin:p.text_end] for p in parts] == [t.text for t in turns]


@pytest.mark.parametrize("at", [2, 20, 40])
def test_templates_that_rewrite_history(at):
    # made-up template: once a conversation has so many turns, the first is left out
    turns = [Turn("user", str(i)) for i in range(50)]
    with pytest.raises(chat.RewritesHistory, match=f"turn {at - 1} "):
        chat.locate_turns(turns, lambda turns: chat.marked_turns(turns[len(turns) >= at:]))


def test_odd_rows(spark):
    # made-up turns: repeated, null and out of order
    rows = [(1, 2, "assistant", "<|im_end|>"), (1, 1, "user", None), (1, 2, "assistant", "<|im_end|>"), (None, 1, None, "x"),
            (2, None, "assistant", ""), (3, 0, "assistant", "y" * 100_000)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns, "conv_id", "turn"), "conv_id").collect()}
    said = "user\n\n" + "assistant\n<|im_end|>\n" * 2
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (3, 20)
    assert (got[None].n_turns, got[2].loss_chars, got[3].loss_chars) == (1, 0, 100_000)
    assert chat.format_conversations(turns.limit(0), "conv_id", "turn").count() == 0
