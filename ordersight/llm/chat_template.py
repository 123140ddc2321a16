"""Chat formatting: a small template language compiled to Python closures.

A template has text, `{{ expression }}`, and the blocks `{% for name in
expression %}`, `{% if %}`, `{% elif %}`, `{% else %}`, `{% set name =
expression %}` and `{% generation %}`, each but `set` closed by its own `end`.
Expressions have names, fields (`message.role` or `message['role']`), items
(`messages[0]`, `messages[1:]`), strings, whole numbers, `true`, `false`,
`none`, comparisons, `in`, `is defined`, `not`, `and`, `or`, `+`, `%`, `~`
(join as text), parentheses and the filters `trim`, `upper`, `lower` and
`escape`. Loops know `loop.index`, `loop.index0`, `loop.first` and `loop.last`.
A minus sign inside a tag (`{%- ... -%}`) removes the white space on that side.
There are no calls and no other attributes, so a template can't reach anything
that it isn't given. Text inside `generation` is marked as the model's own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain, islice
from typing import Any

Scope = dict[str, Any]
Piece = tuple[str, bool]
Renderer = Callable[[Scope, bool], Iterator[Piece]]
Value = Callable[[Scope], Any]


class TemplateError(ValueError):
    """A template that can't be compiled, or that asks for what isn't there."""


@dataclass
class Node:
    """A node of the syntax tree: its kind, its own value and its parts."""

    kind: str
    value: Any = None
    parts: list[Any] = field(default_factory=list)


TAG = re.compile(r"\{%(-?)\s*(.*?)\s*(-?)%\}|\{\{(-?)\s*(.*?)\s*(-?)\}\}|\{#(-?)(.*?)(-?)#\}", re.DOTALL)
#: What a tag is, by the number of its last group in `TAG`.
TAG_KINDS = {3: "block", 6: "output", 9: "comment"}
LEXEME = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>[0-9]+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|<=|>=|[<>+~|().%:\[\]]))""")
ESCAPES = {"n": "\n", "t": "\t"}
COMPARE = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    ">": lambda a, b: a > b,
    "<=": lambda a, b: a <= b,
    ">=": lambda a, b: a >= b,
    "in": lambda a, b: a in b,
}
JOIN = {"+": lambda a, b: a + b, "~": lambda a, b: f"{a}{b}"}
WORDS = ("and", "or", "not", "in", "is")
CONSTANTS = {"true": True, "false": False, "none": None}


class _Expression:
    """Reads one expression into a tree, the loosest operators first."""

    def __init__(self, text: str) -> None:
        self.items: list[tuple[str, str]] = []
        at = 0
        while text[at:].strip():
            found = LEXEME.match(text, at)
            if not found:
                raise TemplateError(f"can't read {text[at:]!r}")
            self.items.append((found.lastgroup or "", found[found.lastgroup]))
            at = found.end()
        self.items.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        kind, text = self.items[0]
        if text in wanted and kind in ("sign", "name"):
            self.items.pop(0)
            return text
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.items[0][0] != "end":
            raise TemplateError(f"unexpected {self.items[0][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", parts=[node, self.both()])
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", parts=[node, self.negated()])
        return node

    def negated(self) -> Node:
        return Node("not", parts=[self.negated()]) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        if self.take("is"):
            absent = self.take("not")
            if node.kind != "name" or self.name() != "defined":
                raise TemplateError("only `name is defined` can be asked")
            node = Node("defined", node.value)
            return Node("not", parts=[node]) if absent else node
        sign = self.take(*COMPARE)
        return Node("call", COMPARE[sign], [node, self.joined()]) if sign else node

    def joined(self) -> Node:
        node = self.remainder()
        while sign := self.take(*JOIN):
            node = Node("call", JOIN[sign], [node, self.remainder()])
        return node

    def remainder(self) -> Node:
        node = self.filtered()
        while self.take("%"):
            node = Node("call", lambda a, b: a % b, [node, self.filtered()])
        return node

    def filtered(self) -> Node:
        node = self.single()
        while True:
            if self.take("."):
                node = Node("field", self.name(), [node])
            elif self.take("|"):
                node = Node("filter", self.name(), [node])
            elif self.take("["):
                key = self.either()
                node = Node("rest" if self.take(":") else "item", parts=[node, key])
                if not self.take("]"):
                    raise TemplateError("a bracket isn't closed")
            else:
                return node

    def name(self) -> str:
        kind, text = self.items.pop(0)
        if kind != "name" or text in WORDS:
            raise TemplateError(f"expected a name, not {text!r}")
        return text

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a parenthesis isn't closed")
            return node
        kind, text = self.items[0]
        if kind == "string":
            self.items.pop(0)
            return Node("constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        if kind == "number":
            self.items.pop(0)
            return Node("constant", int(text))
        name = self.name()
        return Node("constant", CONSTANTS[name]) if name in CONSTANTS else Node("name", name)


def _split(template: str, whole_lines: bool) -> Iterator[tuple[str, str]]:
    """The texts and tags of a template in order, white space removed where its tags ask for it."""
    at, trim, new_line = 0, "", False
    for tag in [*TAG.finditer(template), None]:
        start = tag.start() if tag else len(template)
        text = template[at:start]
        text = text.lstrip() if trim else text[text.startswith("\n") :] if new_line else text
        if not tag:
            yield "text", text
            yield "end", ""
            return
        kind = TAG_KINDS[tag.lastindex]
        before, inside, trim = tag.group(*range(tag.lastindex - 2, tag.lastindex + 1))
        new_line = whole_lines and kind != "output"
        line = template[template.rfind("\n", 0, start) + 1 : start]
        yield "text", text.rstrip() if before else text.rstrip(" \t") if new_line and not line.strip(" \t") else text
        if kind != "comment":
            yield kind, inside
        at = tag.end()


def parse(template: str, whole_lines: bool = False) -> Node:
    """The syntax tree of a template.

    With `whole_lines`, a block tag takes the spaces before it on its line and
    the line break after it along, as templates of published chat models expect.
    """
    items = list(_split(template, whole_lines))

    def body(*ends: str) -> tuple[Node, str]:
        node = Node("body")
        while True:
            kind, text = items.pop(0)
            word, _, rest = text.partition(" ")
            if kind == "end":
                if ends:
                    raise TemplateError(f"{ends[-1]} is missing")
                return node, ""
            if kind == "text":
                node.parts += [Node("constant", text)] if text else []
            elif kind == "output":
                node.parts.append(Node("output", parts=[_Expression(text).whole()]))
            elif word in ends:
                return node, text
            elif word == "if":
                node.parts.append(choice(rest))
            elif word == "generation":
                node.parts.append(Node("generation", parts=[body("endgeneration")[0]]))
            elif word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
                node.parts.append(Node("for", m[1], [_Expression(m[2]).whole(), body("endfor")[0]]))
            elif word == "set" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s*=(?!=)(.+)", rest, re.DOTALL)):
                node.parts.append(Node("set", m[1], [_Expression(m[2]).whole()]))
            else:
                raise TemplateError(f"unknown block {text!r}")

    def choice(condition: str) -> Node:
        then, end = body("elif", "else", "endif")
        word, _, rest = end.partition(" ")
        other = choice(rest) if word == "elif" else body("endif")[0] if word == "else" else Node("body")
        return Node("if", parts=[_Expression(condition).whole(), then, other])

    return body()[0]


def _call(function: Callable[[Any, Any], Any], a: Any, b: Any) -> Any:
    try:
        return function(a, b)
    except (TypeError, ZeroDivisionError) as wrong:
        raise TemplateError(str(wrong)) from wrong


class _Messages:
    """Messages that are read one at a time, of which the first `kept` stay at hand."""

    def __init__(self, source: Iterable[Any], kept: int) -> None:
        self.coming, self.kept, self.used = iter(source), kept, False
        self.head = list(islice(self.coming, kept))

    def __bool__(self) -> bool:
        return bool(self.head)

    def __iter__(self) -> Iterator[Any]:
        if self.used:
            raise TemplateError("messages can be gone through only once")
        self.used = True
        return chain(self.head, self.coming)

    def after(self, start: int) -> _Messages:
        return _Messages(islice(self, start, None), self.kept)


def _item(owner: Any, key: Any) -> Any:
    """A field of a message, or one of the first messages."""
    if isinstance(owner, dict) and key in owner:
        return owner[key]
    if isinstance(owner, _Messages) and type(key) is int and key < len(owner.head):
        return owner.head[key]
    raise TemplateError(f"there is no {key!r}")


def _rest(owner: Any, start: Any) -> _Messages:
    if not isinstance(owner, _Messages) or type(start) is not int:
        raise TemplateError("only messages can be cut, at a whole number")
    return owner.after(start)


def _first_messages(node: Node) -> int:
    """How many messages a template reads by their number; one at least, to tell whether there are any."""
    own = node.parts[1].value if node.kind == "item" and node.parts[1].kind == "constant" else 0
    return max([own + 1 if type(own) is int else 1, *map(_first_messages, node.parts)])


def fold(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Node:
    """Work out what doesn't depend on the conversation, and join neighbouring texts."""
    node.parts = [fold(p, filters) for p in node.parts]
    known = bool(node.parts) and all(p.kind == "constant" for p in node.parts)
    values = [p.value for p in node.parts]
    if node.kind == "call" and known:
        return Node("constant", _call(node.value, *values))
    if node.kind == "filter":
        if node.value not in filters:
            raise TemplateError(f"unknown filter {node.value!r}")
        return Node("constant", filters[node.value](str(values[0]))) if known else node
    if node.kind == "not" and known:
        return Node("constant", not values[0])
    if node.kind in ("and", "or") and node.parts[0].kind == "constant":
        return node.parts[0] if bool(values[0]) == (node.kind == "or") else node.parts[1]
    if node.kind == "output" and known:
        return Node("constant", str(values[0]))
    if node.kind == "if" and node.parts[0].kind == "constant":
        return node.parts[1] if values[0] else node.parts[2]
    if node.kind == "body":
        joined: list[Node] = []
        for part in node.parts:
            for p in part.parts if part.kind == "body" else [part]:
                if p.kind == "constant" and joined and joined[-1].kind == "constant":
                    joined[-1] = Node("constant", joined[-1].value + p.value)
                else:
                    joined.append(p)
        node.parts = joined
    return node


def _value(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Value:
    """A closure that works out an expression."""
    parts = [_value(p, filters) for p in node.parts]
    what = node.value
    if node.kind == "constant":
        return lambda scope: what
    if node.kind == "name":

        def look_up(scope: Scope) -> Any:
            if what not in scope:
                raise TemplateError(f"{what!r} isn't defined")
            return scope[what]

        return look_up
    if node.kind == "defined":
        return lambda scope: what in scope
    first, second = parts[0], parts[-1]
    if node.kind == "field":

        def read(scope: Scope) -> Any:
            owner = first(scope)
            if not isinstance(owner, dict) or what not in owner:
                raise TemplateError(f"there is no field {what!r}")
            return owner[what]

        return read
    return {
        "call": lambda scope: _call(what, first(scope), second(scope)),
        "item": lambda scope: _item(first(scope), second(scope)),
        "rest": lambda scope: _rest(first(scope), second(scope)),
        "filter": lambda scope: filters[what](str(first(scope))),
        "not": lambda scope: not first(scope),
        "and": lambda scope: first(scope) and second(scope),
        "or": lambda scope: first(scope) or second(scope),
    }[node.kind]


def _renderer(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Renderer:
    """A closure that yields pieces of text, each with whether the model wrote it."""
    if node.kind == "constant":
        text = str(node.value)
        return lambda scope, own: iter([(text, own)] if text else [])
    if node.kind == "output":
        value = _value(node.parts[0], filters)
        return lambda scope, own: iter([(str(value(scope)), own)])
    if node.kind == "generation":
        inner = _renderer(node.parts[0], filters)
        return lambda scope, own: inner(scope, True)
    if node.kind == "set":
        new, name = _value(node.parts[0], filters), node.value

        def assign(scope: Scope, own: bool) -> Iterator[Piece]:
            scope[name] = new(scope)
            return iter(())

        return assign
    if node.kind == "if":
        test, then, other = _value(node.parts[0], filters), *(_renderer(p, filters) for p in node.parts[1:])
        return lambda scope, own: (then if test(scope) else other)(scope, own)
    if node.kind == "for":
        items, each, name = _value(node.parts[0], filters), _renderer(node.parts[1], filters), node.value

        def repeat(scope: Scope, own: bool) -> Iterator[Piece]:
            coming, end = iter(items(scope)), object()
            item, index = next(coming, end), 0
            while item is not end:
                following = next(coming, end)
                loop = {"index0": index, "index": index + 1, "first": index == 0, "last": following is end}
                yield from each({**scope, name: item, "loop": loop}, own)
                item, index = following, index + 1

        return repeat
    inner_all = [_renderer(p, filters) for p in node.parts]

    def body(scope: Scope, own: bool) -> Iterator[Piece]:
        for inner in inner_all:
            yield from inner(scope, own)

    return body


def compile_template(
    template: str, escape: Callable[[str], str], names: Mapping[str, Any] | None = None, whole_lines: bool = False
) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """Compile a template into a function from messages to pieces of text.

    `names` are further values that the template may use, such as `bos_token`;
    `whole_lines` is explained at `parse`. The messages are read one at a time
    as the text is taken, so a conversation of any length needs the memory of
    two messages, and of those that the template reads by their number.
    """
    filters = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "escape": escape}
    tree = fold(parse(template, whole_lines), filters)
    render, kept = _renderer(tree, filters), _first_messages(tree)
    return lambda messages: render({**(names or {}), "messages": _Messages(messages, kept)}, False)
