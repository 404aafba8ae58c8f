"""A small template language for chat formats, compiled to Python closures.

A template has text, `{{ expression }}` and the tags `for … in`, `if`, `elif`, `else` and `generation`. What stands
between `generation` and `endgeneration` is marked as written by the model. `-` inside a bracket strips the white
space beside it. Expressions have strings, integers, names, `.field`, `+`, `==`, `!=`, `in`, `not`, `and`, `or` and the
filters in `FILTERS`. They see the values they are given and nothing else: fields are looked up in mappings only, and
nothing can be called. Within a loop, `loop.index`, `loop.first` and `loop.last` tell the place.

Compiling parses the template into a tree, computes all that does not depend on the input, joins neighbouring texts,
and makes one closure for each node. Loops read their input one item ahead, so it may be longer than memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

Piece = tuple[str, bool]  # a text, and whether the model writes it

FILTERS: dict[str, Callable] = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}
INFIX: tuple[dict[str, Callable], ...] = (  # the loosest first
    {"or": lambda a, b: a or b},
    {"and": lambda a, b: a and b},
    {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in b},
    {"+": lambda a, b: a + b},
)

_TAG = re.compile(r"\{(?:%|\{)-?.*?-?(?:%|\})\}", re.S)
_WORD = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|(\w+)|(==|!=|[+|.()]))""")


class TemplateError(ValueError):
    """The template breaks the rules of the language."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function of the language over the values of its arguments."""

    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Print:
    value: object


@dataclass(frozen=True)
class Choose:
    condition: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _field(owner: object, name: str) -> object:
    if not isinstance(owner, dict):
        raise TemplateError(f"only mappings have fields, such as {name!r}")
    return owner[name]


class _Expression:
    """Parses one expression; each operator binds tighter than those before it in `INFIX`."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.strip()
        while at < len(source):
            found = _WORD.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.words.append(found)
            at = found.end()

    def peek(self) -> str:
        return self.words[0].group().strip() if self.words else ""

    def take(self, wanted: str | None = None) -> str:
        word = self.peek()
        if not word or wanted not in (None, word):
            raise TemplateError(f"{wanted or 'a value'} expected instead of {word or 'the end'!r}")
        self.words.pop(0)
        return word

    def whole(self) -> object:
        value = self.infix(0)
        if self.words:
            raise TemplateError(f"unexpected {self.peek()!r}")
        return value

    def infix(self, level: int) -> object:
        if level == len(INFIX):
            return self.filtered()
        if level == 2 and self.peek() == "not":
            self.take()
            return fold(Apply(lambda a: not a, (self.infix(level),)))
        left = self.infix(level + 1)
        while self.peek() in INFIX[level]:
            left = fold(Apply(INFIX[level][self.take()], (left, self.infix(level + 1))))
        return left

    def filtered(self) -> object:
        value = self.value()
        while self.peek() in ("|", "."):
            if self.take() == ".":
                value = fold(Apply(_field, (value, Constant(self.take()))))
            elif self.peek() in FILTERS:
                value = fold(Apply(FILTERS[self.take()], (value,)))
            else:
                raise TemplateError(f"no filter {self.peek()!r}")
        return value

    def value(self) -> object:
        if self.peek() == "(":
            self.take()
            value = self.infix(0)
            self.take(")")
            return value
        text, number, name, _ = self.words[0].groups() if self.words else (None,) * 4
        self.take()
        if text:
            return Constant(text[1:-1])
        if number:
            return Constant(int(number))
        if not name:
            raise TemplateError("a value expected")
        return Name(name)


def fold(node: object) -> object:
    """Compute a node now if all its arguments are constants."""
    if isinstance(node, Apply) and all(isinstance(a, Constant) for a in node.arguments):
        return Constant(node.function(*[a.value for a in node.arguments]))
    return node


def parse(source: str) -> tuple:
    """The template's tree, with everything constant already computed."""
    parts, at, strip = [], 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[at:tag.start() if tag else len(source)]
        text = text.lstrip() if strip else text
        parts.append(("text", text.rstrip() if tag and tag.group()[2] == "-" else text))
        if tag:
            inner = tag.group()[2:-2]
            strip = inner.endswith("-")
            parts.append((tag.group()[:2], inner.strip("-").strip()))
            at = tag.end()
    body, end = _body(parts)
    if end:
        raise TemplateError(f"unexpected {end!r}")
    return body


def _body(parts: list[tuple[str, str]]) -> tuple[tuple, str]:
    """Nodes up to a tag that ends them, and that tag."""
    nodes: list = []
    while parts:
        kind, inner = parts.pop(0)
        if kind == "text":
            nodes.append(Print(Constant(inner)))
        elif kind == "{{":
            nodes.append(Print(_Expression(inner).whole()))
        elif inner.split(" ")[0] in ("elif", "else", "endif", "endfor", "endgeneration"):
            return _joined(nodes), inner
        else:
            nodes.extend(_tag(inner, parts))
    return _joined(nodes), ""


def _tag(inner: str, parts: list) -> tuple:
    word, _, rest = inner.partition(" ")
    if word == "if":
        return _choice(rest, parts)
    if word not in ("for", "generation"):
        raise TemplateError(f"no tag {word!r}")
    body, end = _body(parts)
    if end != f"end{word}":
        raise TemplateError(f"{word!r} ends with {end or 'the template'!r}")
    if word == "generation":
        return (Generation(body),)
    name, found, items = rest.partition(" in ")
    if not found or not name.strip().isidentifier():
        raise TemplateError(f"cannot loop over {rest!r}")
    return (Loop(name.strip(), _Expression(items).whole(), body),)


def _choice(condition: str, parts: list) -> tuple:
    test = _Expression(condition).whole()
    then, end = _body(parts)
    otherwise: tuple = ()
    if end.startswith("elif "):
        otherwise = _choice(end[5:], parts)
    elif end == "else":
        otherwise, end = _body(parts)
    if end != "endif" and not end.startswith("elif "):
        raise TemplateError(f"'if' ends with {end or 'the template'!r}")
    if isinstance(test, Constant):
        return then if test.value else otherwise
    return (Choose(test, then, otherwise),)


def _joined(nodes: list) -> tuple:
    """Neighbouring constant texts as one, empty ones left out."""
    out: list = []
    for node in nodes:
        if isinstance(node, Print) and isinstance(node.value, Constant):
            text = str(node.value.value)
            if out and isinstance(out[-1], Print) and isinstance(out[-1].value, Constant):
                out[-1] = replace(out[-1], value=Constant(out[-1].value.value + text))
            elif text:
                out.append(Print(Constant(text)))
        else:
            out.append(node)
    return tuple(out)


def _value_of(node: object) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda names: node.value
    if isinstance(node, Name):
        return lambda names: names[node.name]
    arguments = [_value_of(a) for a in node.arguments]
    return lambda names: node.function(*[a(names) for a in arguments])


def _writer(nodes: tuple) -> Callable[[dict, bool], Iterator[Piece]]:
    writers = [_node_writer(node) for node in nodes]

    def write(names: dict, generated: bool) -> Iterator[Piece]:
        for writer in writers:
            yield from writer(names, generated)
    return write


def _node_writer(node: object) -> Callable[[dict, bool], Iterator[Piece]]:
    if isinstance(node, Print):
        value = _value_of(node.value)
        return lambda names, generated: iter([(str(value(names)), generated)])
    if isinstance(node, Generation):
        marked = _writer(node.body)
        return lambda names, generated: marked(names, True)
    if isinstance(node, Choose):
        test, then, otherwise = _value_of(node.condition), _writer(node.then), _writer(node.otherwise)
        return lambda names, generated: (then if test(names) else otherwise)(names, generated)
    items, body = _value_of(node.items), _writer(node.body)

    def repeat(names: dict, generated: bool) -> Iterator[Piece]:
        rest, index = iter(items(names)), 0
        following = next(rest, rest)  # `rest` itself stands for the end
        while following is not rest:
            item, following, index = following, next(rest, rest), index + 1
            place = {"index": index, "first": index == 1, "last": following is rest}
            yield from body({**names, node.name: item, "loop": place}, generated)
    return repeat


def compile_template(source: str) -> Callable[[dict], Iterator[Piece]]:
    """A function from named values to the pieces of the filled-in template, one after another."""
    write = _writer(parse(source))
    return lambda names: write(names, False)
