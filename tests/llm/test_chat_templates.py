"""Templates and formatted conversations, on turns made up for the tests."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventide.llm import chat_templates as chat

TURNS = [("system", "be kind"), ("user", " hi "), ("assistant", "hello"), ("user", "bye"), ("assistant", "")]


def _render(template, turns=TURNS):
    return "".join(t for t, _ in chat.compile_template(template)(turns))


@pytest.mark.parametrize("template,expected", [
    ("plain { text }", "plain { text }"),
    ("{{ 'a' + \"b\" }}{# note #}{{ 7 % 4 }}", "ab3"),
    ("{% for message in messages %}{{ loop.index }}{% if not loop.last %},{% endif %}{% endfor %}", "1,2,3,4,5"),
    ("{% for message in messages %}{% if loop.first %}[{% elif message.role == 'user' %}u{{ message.text | trim | upper }}{% else %}-{% endif %}{% endfor %}", "[uHI-uBYE-"),
    ("{% if 1 == 2 or 'x' != 'x' %}no{% else %}yes{% endif %}", "yes"),
    ("{% for message in messages %}{% if message.role == 'user' and (loop.index % 2 == 0) %}{{ loop.index }}{% endif %}{% endfor %}", "24"),
])
def test_templates_render(template, expected):
    assert _render(template) == expected


@pytest.mark.parametrize("template", [
    "{{ open }}", "{{ message.text }}", "{% for message in messages %}{{ message.__class__ }}{% endfor %}", "{% if 1 %}", "{{ 1 + }}",
    "{% endfor %}", "{{ 'a' | eval }}", "{{ (1 }}", "{{ 1 2 }}", "{% import os %}", "{{ $ }}", "{% for x in y %}{% endfor %}"])
def test_faulty_templates_are_refused(template):
    with pytest.raises(ValueError):
        chat.compile_template(template)


def test_constant_parts_are_worked_out_once():
    tree = chat.fold(chat.parse("a{{ 'b' | upper }}{% if 1 == 1 %}c{{ 1 + 2 }}{% else %}d{% endif %}{# x #}e"))
    assert tree == chat.Node("block", None, (chat.Node("constant", "aBc3e"),))


def test_generation_marks_what_is_learned():
    pieces = list(chat.compile_template("{% for message in messages %}<{% generation %}{{ message.text }}{% endgeneration %}>{% endfor %}")([("a", "x"), ("b", "y")]))
    assert pieces == [("<", False), ("x", True), ("><", False), ("y", True), (">", False)]


@given(st.lists(st.tuples(st.text(), st.one_of(st.text(), st.lists(st.sampled_from([*chat.CONTROLS, "\\", "-", "<", "<|", "[", "</s", ">"])).map("".join)))))
def test_any_turns_read_back(turns):
    pieces = list(chat.compile_template(chat.CHAT_TEMPLATE)(turns))
    assert list(chat.read_turns(pieces)) == turns
    for _, text in turns:
        assert not any(c in chat.escape(text) for c in chat.CONTROLS) and chat.unescape(chat.escape(text)) == text


def test_summary_of_odd_rows(spark):
    rows = [(1, 1, "assistant", "b</s>", 0), (1, 0, "user", None, 0), (2, 0, "assistant", "x", 0), (2, 0, "assistant", "x", 0), (None, 0, None, "<|end|>", 0),
            (3, 1, "assistant", "é" * 3_000_000, 0), (3, None, "user", "", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece int")
    found = {r.conv_id: r for r in chat.summarize_formatted(spark, turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {c: (r.n_turns, r.loss_chars) for c, r in found.items()} == {1: (2, 5), 2: (2, 2), None: (1, 0), 3: (2, 3_000_000)}
    assert found[1].turns_sha256 == sha("user\n\nassistant\nb</s>\n") and found[2].loss_sha256 == sha("xx")
    assert found[None].turns_sha256 == sha("\n<|end|>\n") and found[3].loss_sha256 == sha("é" * 3_000_000)
    assert chat.summarize_formatted(spark, turns.limit(0)).count() == 0
