"""A small template language for chat formats, compiled to Python closures.

``{{ expression }}`` prints, and ``{% for m in messages %}``, ``{% if … %}``, ``{% elif … %}``,
``{% else %}`` and ``{% generation %}`` (text a model is trained to write) enclose parts up to
their ``end`` tag.  Expressions know names, ``m.key``, strings, whole numbers, ``+``,
comparisons, ``and``, ``or``, ``not`` and filters (``m.text | escape``).  They cannot call
anything or reach attributes of Python objects, so a template from elsewhere is safe to run.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

Piece = tuple[str, bool]
Render = Callable[[dict], Iterator[Piece]]
Value = Callable[[dict], object]

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
LOOP = re.compile(r"(\w+)\s+in\s+(.+)", re.S)
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt}


class TemplateError(ValueError):
    """The template has a tag or expression outside the language."""


@dataclass
class Text:
    text: str


@dataclass
class Output:
    value: ast.expr


@dataclass
class Loop:
    name: str
    items: ast.expr
    body: list = field(default_factory=list)


@dataclass
class Choice:
    branches: list[tuple[ast.expr, list]] = field(default_factory=list)


@dataclass
class Generation:
    body: list = field(default_factory=list)


def parse_expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as exc:
        raise TemplateError(f"not an expression: {source.strip()!r}") from exc


def parse(template: str) -> list:
    """The syntax tree of a template: a list of nodes."""
    root: list = []
    body, around = root, []
    at = 0
    for tag in TAG.finditer(template):
        if tag.start() > at:
            body.append(Text(template[at : tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            body.append(Output(parse_expression(tag[1])))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for" and (loop := LOOP.fullmatch(rest.strip())):
            node, inner = (x := Loop(loop[1], parse_expression(loop[2]))), x.body
        elif word == "generation":
            node, inner = (x := Generation()), x.body
        elif word == "if":
            inner = []
            node = Choice([(parse_expression(rest), inner)])
        elif word in ("elif", "else") and around and isinstance(around[-1][1], Choice):
            body = []
            around[-1][1].branches.append((parse_expression(rest if word == "elif" else "True"), body))
            continue
        elif around and word == around[-1][2]:
            body = around.pop()[0]
            continue
        else:
            raise TemplateError(f"unexpected tag: {tag[0]}")
        body.append(node)
        around.append((body, node, f"end{word}"))
        body = inner
    if around:
        raise TemplateError(f"missing {around[-1][2]}")
    if at < len(template):
        body.append(Text(template[at:]))
    return root


def compile_expression(node: ast.expr, filters: dict[str, Callable[[str], str]]) -> tuple[Value, bool]:
    """A function of the variables, and whether its value is constant (then it is worked out once)."""

    def part(x: ast.expr) -> tuple[Value, bool]:
        return compile_expression(x, filters)

    match node:
        case ast.Constant(value=str() | int() as value):
            return (lambda _: value), True
        case ast.Name(id=name):
            return (lambda names: names.get(name, "")), False
        case ast.Attribute(value=inner, attr=key) | ast.Subscript(value=inner, slice=ast.Constant(value=str() as key)):
            of, _ = part(inner)

            def look_up(names: dict) -> object:
                found = of(names)
                return found.get(key, "") if isinstance(found, dict) else ""

            return look_up, False
        case ast.BinOp(left=inner, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            (of, constant), use = part(inner), filters[name]
            value = lambda names: use(str(of(names)))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            (a, x), (b, y) = part(left), part(right)
            constant, value = x and y, lambda names: str(a(names)) + str(b(names))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARISONS:
            (a, x), (b, y), test = part(left), part(right), COMPARISONS[type(op)]
            constant, value = x and y, lambda names: test(a(names), b(names))
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            of, constant = part(inner)
            value = lambda names: not of(names)
        case ast.BoolOp(op=op, values=values):
            parts = [part(x) for x in values]
            constant = all(c for _, c in parts)
            some = any if isinstance(op, ast.Or) else all
            value = lambda names: some(f(names) for f, _ in parts)
        case _:
            raise TemplateError(f"not allowed: {ast.unparse(node)}")
    if constant:
        known = value({})
        return (lambda _: known), True
    return value, False


def fold(nodes: list, filters: dict[str, Callable[[str], str]]) -> list:
    """Nodes with constant outputs as text, constant choices decided, and neighbouring texts joined."""
    out: list = []
    for node in nodes:
        if isinstance(node, Output) and (found := compile_expression(node.value, filters))[1]:
            node = Text(str(found[0]({})))
        elif isinstance(node, Loop):
            node = Loop(node.name, node.items, fold(node.body, filters))
        elif isinstance(node, Generation):
            node = Generation(fold(node.body, filters))
        elif isinstance(node, Choice):
            branches = []
            for test, body in node.branches:
                value, constant = compile_expression(test, filters)
                if not constant or value({}):
                    branches.append((test, fold(body, filters)))
                if constant and value({}):
                    break
            node = Choice(branches)
            if not branches or compile_expression(branches[0][0], filters)[1]:
                for inner in branches[0][1] if branches else []:
                    _append(out, inner)
                continue
        _append(out, node)
    return out


def _append(nodes: list, node: object) -> None:
    if isinstance(node, Text) and nodes and isinstance(nodes[-1], Text):
        nodes[-1] = Text(nodes[-1].text + node.text)
    else:
        nodes.append(node)


def _compile(nodes: list, filters: dict[str, Callable[[str], str]], trained: bool) -> Render:
    parts: list[Render] = [_compile_node(node, filters, trained) for node in nodes]

    def render(names: dict) -> Iterator[Piece]:
        for part in parts:
            yield from part(names)

    return parts[0] if len(parts) == 1 else render


def _compile_node(node: object, filters: dict[str, Callable[[str], str]], trained: bool) -> Render:
    match node:
        case Text(text=text):
            return lambda _: iter([(text, trained)])
        case Output(value=source):
            value, _ = compile_expression(source, filters)
            return lambda names: iter([(str(value(names)), trained)])
        case Generation(body=body):
            return _compile(body, filters, True)
        case Loop(name=name, items=source, body=body):
            items, inner = compile_expression(source, filters)[0], _compile(body, filters, trained)

            def repeat(names: dict) -> Iterator[Piece]:
                for item in items(names):
                    yield from inner({**names, name: item})

            return repeat
        case Choice(branches=branches):
            choices = [(compile_expression(test, filters)[0], _compile(body, filters, trained)) for test, body in branches]

            def choose(names: dict) -> Iterator[Piece]:
                for test, body in choices:
                    if test(names):
                        yield from body(names)
                        return

            return choose
    raise TemplateError(f"unknown node: {node!r}")


def compile_template(template: str, filters: dict[str, Callable[[str], str]]) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages to pieces of text, each with whether a model is trained on it.

    Messages are read one by one as the pieces are, so a conversation of any length can be
    rendered in little memory.
    """
    render = _compile(fold(parse(template), filters), filters, False)
    return lambda messages: render({"messages": messages})
