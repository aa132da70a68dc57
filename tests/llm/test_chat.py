import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from strata.llm import chat


@given(st.text(st.sampled_from("\\<|/s>[INST]e") | st.characters(codec="utf-8")) | st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "x"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    out = chat.escape(text)
    assert chat.unescape(out) == text
    assert not any(c in out for c in chat.CONTROLS)


def test_constants_are_folded_and_generation_is_marked():
    write = chat.compile_template("{% if 'a' == 'a' %}{{ 'x' | upper }}{% else %}no{% endif %}{% generation %}{{ who + '!' }}{% endgeneration %}")
    assert list(write({"who": "me"})) == [("X", False), ("me!", True)]


@pytest.mark.parametrize("bad", ["{{ x.__class__.y }}", "{{ f() }}", "{{ x[0] }}", "{% import os %}", "{% if x %}", "{{ 1 + 1 }}"])
def test_templates_are_sandboxed(bad):
    with pytest.raises((ValueError, KeyError)):
        list(chat.compile_template(bad)({"x": {}}))


def test_round_trip_of_whole_conversations(spark, monkeypatch):
    # Made-up turns: control strings, nulls, repeated rows, shared turn numbers.
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (2, 0, None, None), (2, 0, "user", "é\\"),
        (2, 0, "user", "é\\"), (None, None, "assistant", "lost"), (3, 0, "assistant", "a" * 3_000_000), (3, 1, "assistant", "b"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    for conv_id in {r[0] for r in rows}:
        own = sorted((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id)
        learned = "".join(t for _, role, t in own if role == "assistant")
        r = got[conv_id]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.format_conversations(df.limit(0)).collect() == []
