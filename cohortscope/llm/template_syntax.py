"""Parse chat templates written in a restricted subset of Jinja.

Supported statements are ``{{ value }}``, ``if``/``elif``/``else``, ``for``, ``set`` and ``generation``, which marks
the text a model is trained to produce. Expressions are literals, names, fields, subscripts and slices, combined with
operators, ``a if b else c`` and ``value | filter``. Function calls are not supported. ``{# ... #}`` is a comment,
and a ``-`` inside a tag's delimiter strips the adjacent whitespace.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` holds a constant, name or operator, depending on ``kind``."""

    kind: str
    value: object = None
    children: tuple[Node, ...] = ()


_STRING = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_TAG = re.compile(
    rf"\{{#(-?).*?(-?)#\}}|\{{([{{%])(-?)((?:{_STRING}|[^'\"])*?)(-?)[}}%]\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|[0-9]+|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {
    "true": True,
    "false": False,
    "none": None,
    "True": True,
    "False": False,
    "None": None,
}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)
_COMPARISON_LEVEL = 2


def _tokenize(source: str) -> Iterator[str | deque[str]]:
    """Yield literal text and each tag's tokens in source order. Output tags start with the token ``{``."""
    position, strip_next = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if strip_next else text
        yield text.rstrip() if tag and (tag[1] or tag[4]) else text
        if tag:
            position = tag.end()
            strip_next = bool(tag[2] or tag[6])
            if tag[3]:
                yield deque(["{"] * (tag[3] == "{") + _TOKEN.findall(tag[5]))


class _Parser:
    def __init__(self, source: str):
        self.pieces = _tokenize(source)
        self.tokens = deque()

    def block(self, *end_tags: str) -> tuple[Node, str | None]:
        """Parse statements up to one of ``end_tags`` and return the block and the matched tag."""
        self.end_of_tag()
        statements = []
        for segment in self.pieces:
            if isinstance(segment, str):
                statements.append(Node("output", children=(Node("constant", segment),)))
                continue
            self.tokens = segment
            if end_tag := self.accept(*end_tags):
                return Node("block", children=tuple(statements)), end_tag
            statements.append(self.statement(self.take()))
            self.end_of_tag()
        if end_tags:
            raise TemplateError(f"The template ends before {end_tags[-1]!r}")
        return Node("block", children=tuple(statements)), None

    def statement(self, keyword: str) -> Node:
        match keyword:
            case "{":
                return Node("output", children=(self.expression(),))
            case "if":
                condition = self.expression()
                body, end_tag = self.block("elif", "else", "endif")
                if end_tag == "elif":
                    return Node("if", children=(condition, body, self.statement("if")))
                return Node(
                    "if",
                    children=(
                        condition,
                        body,
                        self.block("endif")[0] if end_tag == "else" else Node("block"),
                    ),
                )
            case "for":
                name, _ = self.name(), self.expect("in")
                return Node("for", name, (self.expression(), self.block("endfor")[0]))
            case "set":
                name, _ = self.name(), self.expect("=")
                return Node("set", name, (self.expression(),))
            case "generation":
                return Node("generation", children=(self.block("endgeneration")[0],))
        raise TemplateError(f"Unknown or misplaced statement {keyword!r}")

    def expression(self) -> Node:
        node = self.binary(0)
        if not self.accept("if"):
            return node
        condition = self.binary(0)
        return Node(
            "choice",
            children=(
                condition,
                node,
                self.expression() if self.accept("else") else Node("constant"),
            ),
        )

    def binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self.postfix(self.atom())
        if level == _COMPARISON_LEVEL and self.accept("not"):
            return Node("apply", "not", (self.binary(level),))
        node = self.binary(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            operands = node, self.binary(level + 1)
            node = (
                Node(operator, None, operands)
                if operator in ("and", "or")
                else Node("apply", operator, operands)
            )
        return node

    def postfix(self, node: Node) -> Node:
        while operator := self.accept(".", "|", "["):
            if operator == ".":
                node = Node("apply", "item", (node, Node("constant", self.name())))
            elif operator == "|":
                node = Node("apply", f"|{self.name()}", (node,))
            else:
                subscripts = [self.optional_expression()]
                if self.accept(":"):
                    subscripts.append(self.optional_expression())
                self.expect("]")
                node = Node(
                    "apply",
                    "item" if len(subscripts) == 1 else "slice",
                    (node, *subscripts),
                )
        return node

    def optional_expression(self) -> Node:
        return (
            Node("constant")
            if self.tokens and self.tokens[0] in (":", "]")
            else self.expression()
        )

    def atom(self) -> Node:
        token = self.take()
        if token == "(":
            node, _ = self.expression(), self.expect(")")
            return node
        if token == "-":
            return Node("apply", "-", (Node("constant", 0), self.postfix(self.atom())))
        if token in _LITERALS:
            return Node("constant", _LITERALS[token])
        if token[0] in "0123456789":
            return Node("constant", int(token))
        if token[0] in "'\"":
            return Node("constant", ast.literal_eval(token.replace("\n", r"\n")))
        self.tokens.appendleft(token)
        return Node("name", self.name())

    def name(self) -> str:
        token = self.take()
        if not token.isidentifier() or token.startswith("_"):
            raise TemplateError(f"{token!r} is not an allowed name")
        return token

    def take(self) -> str:
        if not self.tokens:
            raise TemplateError("A tag ends too early")
        return self.tokens.popleft()

    def accept(self, *options: str) -> str | None:
        return self.take() if self.tokens and self.tokens[0] in options else None

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise TemplateError(f"Expected {token!r}")

    def end_of_tag(self) -> None:
        if self.tokens:
            raise TemplateError(f"Unexpected {self.tokens[0]!r}")


def parse(source: str) -> Node:
    return _Parser(source).block()[0]
