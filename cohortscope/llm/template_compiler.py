"""Compile a chat template's syntax tree into Python closures.

Templates are sandboxed by construction: source text is never executed, fields are looked up only in
dictionaries, and only the functions in ``OPERATIONS`` can be called. Rendered values are never re-parsed.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import chain

from cohortscope.llm.template_syntax import Node, TemplateError, parse

Scope = dict[str, object]


@dataclass(frozen=True)
class PartialListView:
    """A partially loaded view of a long list, or a slice of it, used to render the list in chunks.

    ``places`` holds the indices the view covers, and ``own`` those of the current chunk. The view keeps the full
    length and indexing, so concatenating the chunk outputs matches rendering the whole list. Only ``items``, keyed
    by original index, are loaded. Accessing any other item raises an error rather than silently changing the output.
    """

    places: range
    own: range
    items: Mapping[int, object]
    is_last: bool

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, key: int | slice) -> object:
        if isinstance(key, slice):
            return replace(self, places=self.places[key])
        if self.places[key] not in self.items:
            raise TemplateError(
                "The template looks at a message in another part; allow larger parts"
            )
        return self.items[self.places[key]]

    def own_indexes(self) -> list[int]:
        return [
            self.places.index(position)
            for position in self.own
            if position in self.places
        ]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    is_index = isinstance(container, (list, str, PartialListView)) and isinstance(
        key, int
    )
    return (
        container[key] if is_index and -len(container) <= key < len(container) else None
    )


OPERATIONS: Mapping[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "item": _get_item,
    "slice": lambda items, start, stop: items[start:stop],
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|trim": lambda value: _to_text(value).strip(),
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
}


@dataclass
class RenderBuffer:
    """Accumulate rendered text and the code point ranges marked by ``generation`` blocks.

    Writes are discarded while ``muted``, when the output belongs to another chunk of a ``PartialListView``.
    """

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    marked: list[tuple[int, int]] = field(default_factory=list)
    muted: bool = False
    has_met_excerpt: bool = False

    def write(self, text: str) -> None:
        if not self.muted:
            self.pieces.append(text)
            self.length += len(text)

    def turns(
        self, items: Collection | PartialListView
    ) -> Iterator[tuple[int, object]]:
        """Yield a loop's (index, item) pairs. Output after a ``PartialListView`` loop belongs to the last chunk."""
        if not isinstance(items, PartialListView):
            yield from enumerate(items)
            return
        if self.has_met_excerpt:
            raise TemplateError(
                "A template that goes through the messages twice cannot be rendered in parts"
            )
        self.has_met_excerpt, self.muted = True, False
        yield from ((index, items[index]) for index in items.own_indexes())
        self.muted = not items.is_last


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)


def _is_literal(statement: Node) -> bool:
    return statement.kind == "output" and statement.children[0].kind == "constant"


def _flatten_statements(statements: tuple[Node, ...]) -> Node:
    """Combine statements into one block, flattening nested blocks and merging adjacent literals."""
    merged: list[Node] = []
    for statement in chain.from_iterable(
        node.children if node.kind == "block" else [node] for node in statements
    ):
        if _is_literal(statement):
            previous_text = (
                merged.pop().children[0].value
                if merged and _is_literal(merged[-1])
                else ""
            )
            if text := previous_text + _to_text(statement.children[0].value):
                merged.append(Node("output", children=(Node("constant", text),)))
        else:
            merged.append(statement)
    return Node("block", children=tuple(merged))


def fold(node: Node, constants: Mapping[str, object]) -> Node:
    """Substitute ``constants``, fold constant expressions and eliminate dead branches."""
    children = tuple(fold(child, constants) for child in node.children)
    is_constant = [child.kind == "constant" for child in children]
    match node.kind:
        case "name" if node.value in constants:
            return Node("constant", constants[node.value])
        case "apply" if all(is_constant):
            try:
                return Node(
                    "constant",
                    OPERATIONS[node.value](*(child.value for child in children)),
                )
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(
                    f"Cannot compute {node.value!r}: {error}"
                ) from error
        case "if" | "choice" if is_constant[0]:
            return children[1] if children[0].value else children[2]
        case "and" | "or" if is_constant[0]:
            return (
                children[1]
                if bool(children[0].value) == (node.kind == "and")
                else children[0]
            )
        case "block":
            return _flatten_statements(children)
    return node._replace(children=children)


def _compile_expression(node: Node) -> Callable[[Scope], object]:
    value = node.value
    match node.kind, [_compile_expression(child) for child in node.children]:
        case "constant", _:
            return lambda scope: value
        case "name", _:
            return lambda scope: scope.get(value)
        case "and", [left, right]:
            return lambda scope: left(scope) and right(scope)
        case "or", [left, right]:
            return lambda scope: left(scope) or right(scope)
        case "choice", [condition, if_true, if_false]:
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
        case _, operands:
            operation = OPERATIONS[value]
            return lambda scope: operation(*[operand(scope) for operand in operands])


def _compile_statement(node: Node) -> Callable[[Scope, RenderBuffer], None]:
    has_expression = node.kind not in ("block", "generation")
    evaluate = _compile_expression(node.children[0]) if has_expression else None
    bodies = [_compile_statement(child) for child in node.children[has_expression:]]

    def render_block(scope: Scope, buffer: RenderBuffer) -> None:
        for body in bodies:
            body(scope, buffer)

    def render_output(scope: Scope, buffer: RenderBuffer) -> None:
        buffer.write(_to_text(evaluate(scope)))

    def render_if(scope: Scope, buffer: RenderBuffer) -> None:
        bodies[0 if evaluate(scope) else 1](scope, buffer)

    def render_for(scope: Scope, buffer: RenderBuffer) -> None:
        items = evaluate(scope) or []
        for index, item in buffer.turns(items):
            loop_context = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == len(items) - 1,
            }
            bodies[0](scope | {node.value: item, "loop": loop_context}, buffer)

    def set_variable(scope: Scope, buffer: RenderBuffer) -> None:
        scope[node.value] = evaluate(scope)

    def render_generation(scope: Scope, buffer: RenderBuffer) -> None:
        start = buffer.length
        n_previous_spans = len(buffer.marked)
        bodies[0](scope, buffer)
        if buffer.length > start or not buffer.muted:
            buffer.marked[n_previous_spans:] = [(start, buffer.length)]

    handlers = {
        "block": render_block,
        "output": render_output,
        "if": render_if,
        "for": render_for,
        "set": set_variable,
        "generation": render_generation,
    }
    return handlers[node.kind]


def compile_template(
    source: str, constants: Mapping[str, object]
) -> Callable[[Scope], RenderBuffer]:
    """Compile ``source`` into a render function. Undefined names and fields render as empty and are falsy."""
    tree = parse(source)
    for node in _walk(tree):
        if node.kind == "apply" and node.value not in OPERATIONS:
            raise TemplateError(f"Unknown filter {node.value[1:]!r}")
    assigned_names = {"loop"} | {
        node.value for node in _walk(tree) if node.kind in ("for", "set")
    }
    render_root = _compile_statement(
        fold(
            tree, {name: constants[name] for name in constants.keys() - assigned_names}
        )
    )

    def render(variables: Scope) -> RenderBuffer:
        buffer = RenderBuffer(
            muted=any(
                isinstance(value, PartialListView) and value.own.start
                for value in variables.values()
            )
        )
        render_root({**constants, **variables}, buffer)
        return buffer

    return render
