"""Format conversations for training with compiled chat templates.

A template is plain text with a few tags:

* ``{{ value }}`` puts a value in; ``{# note #}`` is left out.
* ``{% for message in messages %} ... {% endfor %}`` goes through the turns.
* ``{% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}`` chooses.
* ``{% generation %} ... {% endgeneration %}`` marks what the model learns to write.

Values are names, text in quotes, whole numbers, ``message.role``, ``message.text``,
``loop.index`` (from 1), ``loop.first`` and ``loop.last``, joined by ``+ % == != and or
not`` and parentheses, and changed by filters (``| escape``). Nothing else can be
reached, so a template cannot run code. Unknown names are errors when it is compiled.

A template becomes a syntax tree, whose constant parts are worked out once, and
then nested Python closures. These take the turns as a stream and give pieces of
text as a stream, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import workspace

# Strings that steer a model or a reader of the output.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
CHAT_TEMPLATE = (
    "{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>{% endfor %}"
)
_PIECE_CHARS = 1 << 20

_CONTROL_START = re.compile("(?=" + "|".join(map(re.escape, CONTROLS)) + ").", re.S)
_ESCAPED = re.compile(r"\\([\\-])")


def escape(text: str) -> str:
    """Break up control strings inside a text; :func:`unescape` mends them."""
    return _CONTROL_START.sub(lambda c: c[0] + "\\-", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda e: "\\" if e[1] == "\\" else "", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "lower": str.lower, "upper": str.upper}
_FIELDS = {"message": ("role", "text"), "loop": ("index", "first", "last")}


@dataclass(frozen=True)
class Node:
    """Part of a syntax tree: its kind, a value and the parts below it."""

    kind: str
    value: object = None
    parts: tuple["Node", ...] = ()


_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}|\{#.*?#\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(\d+)|'([^']*)'|"([^"]*)"|([A-Za-z_][\w.]*)|(==|!=|[()+%|]))""")
_BINARY = {"or": 1, "and": 2, "==": 4, "!=": 4, "+": 5, "%": 6}
_WORK = {"==": operator.eq, "!=": operator.ne, "+": operator.add, "%": operator.mod}


class _Expression:
    """Reads one expression by the binding strength of its operators."""

    def __init__(self, source: str, names: frozenset[str]):
        self.source, self.names, self.tokens, at = source, names, [], 0
        while at < len(source.rstrip()):
            found = _TOKEN.match(source, at)
            if not found:
                raise ValueError(f"cannot read {source[at:]!r} in {source!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()

    def take(self) -> tuple[int, str]:
        if not self.tokens:
            raise ValueError(f"{self.source!r} ends too early")
        return self.tokens.pop(0)

    def next_is(self, *symbols: str) -> bool:
        return bool(self.tokens) and self.tokens[0][0] in (4, 5) and self.tokens[0][1] in symbols

    def read(self, least: int = 1) -> Node:
        left = Node("not", None, (self.read(3),)) if self.next_is("not") and self.take() else self.operand()
        while self.next_is(*_BINARY) and _BINARY[self.tokens[0][1]] >= least:
            symbol = self.take()[1]
            left = Node(symbol, None, (left, self.read(_BINARY[symbol] + 1)))
        return left

    def operand(self) -> Node:
        group, token = self.take()
        if group == 5:
            if token != "(":
                raise ValueError(f"unexpected {token!r} in {self.source!r}")
            found = self.read()
            if not self.next_is(")"):
                raise ValueError(f"a parenthesis is open in {self.source!r}")
            self.take()
        elif group == 4:
            owner, _, field = token.partition(".")
            if owner not in self.names or field not in _FIELDS[owner]:
                raise ValueError(f"unknown name {token!r}")
            found = Node("name", token)
        else:
            found = Node("constant", int(token) if group == 1 else token)
        while self.next_is("|"):
            self.take()
            name = self.take()[1]
            if name not in FILTERS:
                raise ValueError(f"unknown filter {name!r}")
            found = Node("filter", name, (found,))
        return found

    def whole(self) -> Node:
        found = self.read()
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return found


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    items: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(template):
        items.append(("text", template[at : tag.start()]))
        if tag.lastindex:
            items.append((("value", "tag")[tag.lastindex - 1], tag[tag.lastindex].strip()))
        at = tag.end()
    items.append(("text", template[at:]))
    items.reverse()

    def block(names: frozenset[str], *ends: str) -> tuple[Node, str]:
        parts: list[Node] = []
        while items:
            kind, body = items.pop()
            if kind == "text":
                parts.append(Node("constant", body))
            elif kind == "value":
                parts.append(_Expression(body, names).whole())
            elif body.split()[:1] and body.split()[0] in ends:
                return Node("block", None, tuple(parts)), body
            elif body.split() == ["for", "message", "in", "messages"] and not names:
                parts.append(Node("turns", None, (block(frozenset(_FIELDS), "endfor")[0],)))
            elif body == "generation":
                parts.append(Node("generation", None, (block(names, "endgeneration")[0],)))
            elif body.startswith("if "):
                parts.append(choice(body[3:], names))
            else:
                raise ValueError(f"unexpected tag {body!r}")
        if ends:
            raise ValueError(f"{ends[-1]!r} is missing")
        return Node("block", None, tuple(parts)), ""

    def choice(condition: str, names: frozenset[str]) -> Node:
        then, end = block(names, "elif", "else", "endif")
        if end.startswith("elif "):
            other = choice(end[5:], names)
        else:
            other = block(names, "endif")[0] if end == "else" else Node("block")
        return Node("if", None, (_Expression(condition, names).whole(), then, other))

    return block(frozenset())[0]


def fold(node: Node) -> Node:
    """The same tree with its constant parts worked out."""
    parts = tuple(map(fold, node.parts))
    constant = [p.value for p in parts if p.kind == "constant"]
    if node.kind == "block":
        merged: list[Node] = []
        for part in parts:
            for p in part.parts if part.kind == "block" else (part,):
                if p.kind == "constant" and merged and merged[-1].kind == "constant":
                    p = Node("constant", f"{merged.pop().value}{p.value}")
                if p.kind != "constant" or p.value != "":
                    merged.append(p)
        return Node("block", None, tuple(merged))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind in ("and", "or") and parts[0].kind == "constant":
        return parts[1] if bool(parts[0].value) == (node.kind == "and") else parts[0]
    if parts and len(constant) == len(parts) and node.kind in ("not", "filter", *_WORK):
        return Node("constant", _value(Node(node.kind, node.value, parts))({}))
    return Node(node.kind, node.value, parts)


def _value(node: Node) -> Callable[[dict], object]:
    """A closure that works out an expression."""
    if node.kind == "constant":
        return lambda scope: node.value
    if node.kind == "name":
        return operator.itemgetter(node.value)
    first, *rest = map(_value, node.parts)
    if node.kind == "not":
        return lambda scope: not first(scope)
    if node.kind == "filter":
        change = FILTERS[node.value]
        return lambda scope: change(str(first(scope)))
    second = rest[0]
    if node.kind == "and":
        return lambda scope: first(scope) and second(scope)
    if node.kind == "or":
        return lambda scope: first(scope) or second(scope)
    work = _WORK[node.kind]
    return lambda scope: work(first(scope), second(scope))


Pieces = Iterator[tuple[str, bool]]


def _writer(node: Node, learned: bool = False) -> Callable[[dict], Pieces]:
    """A closure that gives the text of a block, piece by piece, with its mark."""
    if node.kind == "block":
        writers = [_writer(p, learned) for p in node.parts]

        def write_all(scope: dict) -> Pieces:
            for write in writers:
                yield from write(scope)
        return write_all
    if node.kind == "generation":
        return _writer(node.parts[0], True)
    if node.kind == "if":
        test, then, other = _value(node.parts[0]), _writer(node.parts[1], learned), _writer(node.parts[2], learned)
        return lambda scope: then(scope) if test(scope) else other(scope)
    if node.kind == "turns":
        write = _writer(node.parts[0], learned)

        def write_turns(scope: dict) -> Pieces:
            turns, index = iter(scope["messages"]), 0
            following = next(turns, None)
            while following is not None:
                (role, text), following, index = following, next(turns, None), index + 1
                yield from write({
                    "message.role": role, "message.text": text, "loop.index": index, "loop.first": index == 1, "loop.last": following is None})
        return write_turns
    value = _value(node)
    return lambda scope: iter(((str(value(scope)), learned),))


@lru_cache(maxsize=16)
def compile_template(template: str) -> Callable[[Iterable[tuple[str, str]]], Pieces]:
    """A function from turns (role, text) to pieces (text, learned); neighbours
    with the same mark are joined while they are short."""
    write = _writer(fold(parse(template)))

    def render(messages: Iterable[tuple[str, str]]) -> Pieces:
        held, size, mark = [], 0, False
        for text, learned in write({"messages": messages}):
            if held and (learned != mark or size + len(text) > _PIECE_CHARS):
                yield "".join(held), mark
                held, size = [], 0
            if text:
                held.append(text)
                size, mark = size + len(text), learned
        if held:
            yield "".join(held), mark

    return render


def _conversations(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Conversations of sorted rows, each as a stream of its rows."""
    rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in columns]))
    return groupby(rows, key=operator.itemgetter(0))


def _batched(rows: Iterable[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches with a bounded amount of text."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text] or "") + 50
        if size > 4 * _PIECE_CHARS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def format_conversations(
    turns: DataFrame, template: str = CHAT_TEMPLATE, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Format every conversation: conv_id, piece, text and learned.

    The texts of a conversation's pieces, in order, are the formatted
    conversation; ``learned`` tells those the model is trained to write. Rows
    are ordered by turn, ties by role and text. Null texts and roles are empty,
    rows without a conversation id form one of their own, and other columns are
    ignored. A conversation is read and written as a stream, whatever its length.
    """
    compile_template(template)  # faults show before the job starts
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["conv_id"], T.StructField("piece", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("learned", T.BooleanType())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        first = next(batches, None)
        if first is None:
            return
        arrow = pa.schema([("conv_id", first.schema.field("conv_id").type), ("piece", pa.int64()), ("text", pa.string()), ("learned", pa.bool_())])
        found = _conversations((b for part in ([first], batches) for b in part), ["conv_id", "role", "text"])
        yield from _batched(((c, i, *piece) for c, rows in found for i, piece in enumerate(write(r[1:] for r in rows))), arrow, 2)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(render, schema)


_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>", re.S)


def read_turns(pieces: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, str]]:
    """Roles and texts of a conversation that :data:`CHAT_TEMPLATE` formatted."""
    held = ""
    for text, _ in pieces:
        held += text
        *whole, held = held.split("<|end|>") if "<|end|>" in text else [held]
        for turn in whole:
            role = _TURN.match(turn)
            yield unescape(role[1]), unescape(turn[role.end():])


def summarize_formatted(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Write all conversations formatted, read them back and return, for each,
    its turns, digests of the turns and of the learned text, and its length."""
    path = workspace.sub(workspace.run_folder(spark, "formatted-conversations"), "pieces")
    format_conversations(turns).write.parquet(path)
    pieces = spark.read.parquet(path)
    schema = T.StructType([
        pieces.schema["conv_id"], *[T.StructField(name, kind) for name, kind in (
            ("n_turns", T.LongType()), ("turns_sha256", T.StringType()), ("loss_chars", T.LongType()), ("loss_sha256", T.StringType()),
            ("formatted_chars", T.LongType()))]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        arrow = pa.schema([("conv_id", first.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                           ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

        def summary(conversation: object, rows: Iterator[tuple]) -> tuple:
            loss, turns, chars, learned, n = hashlib.sha256(), hashlib.sha256(), 0, 0, 0

            def seen() -> Iterator[tuple[str, bool]]:
                nonlocal chars, learned
                for _, text, marked in rows:
                    chars += len(text)
                    if marked:
                        plain = unescape(text)
                        learned += len(plain)
                        loss.update(plain.encode())
                    yield text, marked

            for role, text in read_turns(seen()):
                turns.update(f"{role}\n{text}\n".encode())
                n += 1
            return conversation, n, turns.hexdigest(), learned, loss.hexdigest(), chars

        found = _conversations((b for part in ([first], batches) for b in part), ["conv_id", "text", "learned"])
        yield from _batched((summary(c, rows) for c, rows in found), arrow, 2)

    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(read, schema)
