"""Chat formatting by compiled templates.

A template is text with ``{{ expression }}`` and ``{% statement %}`` marks:

    {% for turn in turns %} ... {% endfor %}
    {% if turn.role == "system" %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}      (text the model learns to write)

Expressions are strings, names, fields (``turn.text``), ``+``, ``==``, ``!=``,
``and``, ``or``, ``not`` and filters (``turn.text | escape``). Nothing else
parses, so a template can neither call functions nor reach Python objects.
``compile_template`` turns the syntax tree, its constant parts folded, into
closures that yield text piece by piece; a conversation of any length is
therefore rendered as its turns stream past.
"""

from __future__ import annotations

import ast
import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TEMPLATE = (
    "{% for turn in turns %}" + TURN + "{{ turn.role | escape }}" + TEXT
    + "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    + "{% else %}{{ turn.text | escape }}{% endif %}" + END + "{% endfor %}"
)
# Strings that control this format or common others; never left intact inside a turn's text.
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
PART_CHARS = 1 << 20  # a formatted conversation is stored in parts of about this size

_BREAK = re.compile(r"\\|(?=%s)." % "|".join(map(re.escape, CONTROLS)), re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, and double backslashes."""
    return _BREAK.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class Constant:
    """A folded expression."""

    def __init__(self, value):
        self.value = value

    def __call__(self, names):
        return self.value


def _fold(operation: Callable, *parts: Callable) -> Callable:
    """Apply now when all parts are constant, else for each rendering."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(operation(*(p.value for p in parts)))
    return lambda names: operation(*(p(names) for p in parts))


def _expression(node: ast.AST) -> Callable:
    match node:
        case ast.Constant(value=str() | bool() as value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=ast.Name(id=name), attr=field):
            return lambda names: names[name][field]
        case ast.BinOp(left=value, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _fold(FILTERS[name], _expression(value))
        case ast.BinOp(left=a, op=ast.Add(), right=b):
            return _fold(lambda x, y: x + y, _expression(a), _expression(b))
        case ast.Compare(left=a, ops=[ast.Eq() | ast.NotEq() as op], comparators=[b]):
            same = isinstance(op, ast.Eq)
            return _fold(lambda x, y: (x == y) == same, _expression(a), _expression(b))
        case ast.BoolOp(op=op, values=values):
            every = all if isinstance(op, ast.And) else any
            return _fold(lambda *x: every(x), *map(_expression, values))
        case ast.UnaryOp(op=ast.Not(), operand=a):
            return _fold(lambda x: not x, _expression(a))
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def _parse(source: str) -> Callable:
    return _expression(ast.parse(source.strip(), mode="eval").body)


def _tree(marks: Iterator[str], ends: tuple[str, ...] = ()) -> tuple[list, str]:
    """Nodes up to one of the statements ``ends``, and that statement."""
    nodes = []
    for mark in marks:
        if mark.startswith("{{"):
            value = _parse(mark[2:-2])
            nodes.append(("text", value.value) if isinstance(value, Constant) else ("value", value))
        elif not mark.startswith("{%"):
            nodes.append(("text", mark))
        else:
            statement = mark[2:-2].strip()
            word, _, rest = statement.partition(" ")
            if word in ends:
                return nodes, statement
            if word == "generation":
                nodes.append(("generation", _tree(marks, ("endgeneration",))[0]))
            elif word == "for" and (m := re.fullmatch(r"(\w+) in (\w+)", rest.strip())):
                nodes.append(("for", m[1], m[2], _tree(marks, ("endfor",))[0]))
            elif word == "if":
                branches, condition = [], _parse(rest)
                while True:
                    body, end = _tree(marks, ("elif", "else", "endif"))
                    branches.append((condition, body))
                    if end == "endif":
                        break
                    condition = _parse(end[4:]) if end.startswith("elif") else Constant(True)
                nodes.append(("if", branches))
            else:
                raise ValueError(f"unknown statement: {statement}")
    if ends:
        raise ValueError(f"missing {' or '.join(ends)}")
    return nodes, ""


def _block(nodes: list, generated: bool = False) -> Callable:
    """A closure that yields (text, generated) for the nodes in order."""
    steps, fixed = [], ""

    def text_step(text):
        return lambda names: iter(((text, generated),))

    for node in [*nodes, None]:
        if node and node[0] == "text":
            fixed += node[1]
            continue
        if fixed:
            steps.append(text_step(fixed))
            fixed = ""
        match node:
            case ("value", value):
                steps.append(lambda names, value=value: iter(((value(names), generated),)))
            case ("generation", body):
                steps.append(_block(body, True))
            case ("if", branches):
                compiled = [(condition, _block(body, generated)) for condition, body in branches]
                steps.append(lambda names, c=compiled: next((b(names) for test, b in c if test(names)), iter(())))
            case ("for", name, items, body):
                inner = _block(body, generated)
                steps.append(lambda names, n=name, i=items, b=inner: (x for item in names[i] for x in b(names | {n: item})))
    return lambda names: (piece for step in steps for piece in step(names))


def compile_template(template: str) -> Callable[[dict], Iterator[tuple[str, bool]]]:
    """A function from names to pieces of text, each with whether it is generated."""
    return _block(_tree(x for x in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL) if x)[0])


def _stream(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _arrow(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(dict(zip(schema.names, row)))
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Conversations as training text with a loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``part`` (from 0; several only for a very long
    conversation), ``text`` and ``generated``: start and length, in
    characters of the part, of every stretch under a generation marker.

    Turns are ordered by ``turn``; those that share a number by role and
    text, and repeated rows stay. A null role or text is empty. Turns
    without a conversation id form one conversation. An empty table gives
    no rows.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
        ("generated", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
    ])

    def render(batches):
        write = compile_template(template)

        def parts():
            for conv_id, rows in groupby(_stream(batches), itemgetter(0)):
                part, text, spans, size = 0, [], [], 0
                for piece, generated in write({"turns": ({"role": r[2], "text": r[3]} for r in rows)}):
                    if size >= PART_CHARS:
                        yield conv_id, part, "".join(text), spans
                        part, text, spans, size = part + 1, [], [], 0
                    if generated:
                        spans.append({"start": size, "length": len(piece)})
                    text.append(piece)
                    size += len(piece)
                yield conv_id, part, "".join(text), spans

        return _arrow(parts(), schema)

    empty = F.lit("")
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, "conv_id long, part int, text string, generated array<struct<start: int, length: int>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a formatted table says, one row per conversation: the number and a
    digest of its turns (role, line break, text, line break), and the length
    and a digest of the unescaped text under the loss mask."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])
    turn = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

    def digests(batches):
        def conversations():
            for conv_id, parts in groupby(_stream(batches), itemgetter(0)):
                told, loss, n, learned, size, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
                for _, _, text, spans in parts:
                    for span in spans:
                        own = unescape(text[span["start"] : span["start"] + span["length"]])
                        loss.update(own.encode())
                        learned += len(own)
                    size += len(text)
                    rest, end = rest + text, 0
                    for m in turn.finditer(rest):
                        told.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                        n, end = n + 1, m.end()
                    rest = rest[end:]
                yield conv_id, n, told.hexdigest(), learned, loss.hexdigest(), size

        return _arrow(conversations(), schema)

    ordered = formatted.select("conv_id", "part", "text", "generated").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
