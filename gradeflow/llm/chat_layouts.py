"""Declarative mappings from published chat dataset layouts to canonical turns."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeflow.llm.columns import typed_literal, or_empty

# Matches a field name (quoted by Spark unless it is a simple identifier) or a bracket in `schema_of_variant` output.
_SCHEMA_TOKEN = re.compile(r"(`(?:[^`]|``)*`|\w+): |(OBJECT<|ARRAY<|>)")


def _get_string_field(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(or_empty(role).alias("role"), or_empty(text).alias("text"))


@dataclass(frozen=True)
class FixedTurn:
    """Maps the field at `path` to one `role` turn. A non-empty `context` field is appended after a blank line.

    An `optional` turn is omitted if it is empty.
    """

    role: str
    path: str
    context: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> set[str]:
        """The field paths that a record must have."""
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from this part of a record."""
        parts = [
            F.nullif(_get_string_field(record, path), F.lit(""))
            for path in (self.path, self.context)
            if path
        ]
        turns = F.array(_make_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageList:
    """Maps each object in the array at `path` to a turn. Content is a string or a list of parts with a `text` field."""

    path: str
    role_field: str
    text_field: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def required_paths(self) -> set[str]:
        """The field paths that a record must have."""
        return {f"{self.path}[].{name}" for name in (self.role_field, self.text_field)}

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from this part of a record."""

        def convert_message(message: Column) -> Column:
            role = _get_string_field(message, self.role_field)
            mapped_role = F.try_element_at(
                typed_literal(dict(self.role_names), "map<string, string>"), role
            )
            parts = F.try_variant_get(
                message, f"$.{self.text_field}", "array<struct<text: string>>"
            )
            text = F.coalesce(
                F.array_join(parts["text"], ""),
                _get_string_field(message, self.text_field),
            )
            return _make_turn(F.coalesce(mapped_role, role), text)

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"),
            convert_message,
        )


Layout = Sequence[FixedTurn | MessageList]

_SYSTEM_TURN = FixedTurn("system", "system", optional=True)

# Common layouts of public chat and instruction datasets. The first layout that matches a record is used.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM_TURN, MessageList("messages", "role", "content")),
    "authored_messages": (
        _SYSTEM_TURN,
        MessageList("messages", "author.role", "content"),
    ),
    "speakers": (
        _SYSTEM_TURN,
        MessageList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM_TURN,
        FixedTurn("user", "instruction", context="input"),
        FixedTurn("assistant", "output"),
    ),
    "completion": (
        _SYSTEM_TURN,
        FixedTurn("user", "prompt"),
        FixedTurn("assistant", "completion"),
    ),
    "response": (
        _SYSTEM_TURN,
        FixedTurn("user", "prompt"),
        FixedTurn("assistant", "response"),
    ),
    "question": (
        _SYSTEM_TURN,
        FixedTurn("user", "question", context="context"),
        FixedTurn("assistant", "answer"),
    ),
}


def extract_field_paths(schema: str) -> set[str]:
    """Extract nested field paths, such as `messages` and `messages[].role`, from `schema_of_variant` output."""
    paths, parents, current_path = set(), [], ""
    for name, bracket in _SCHEMA_TOKEN.findall(schema):
        if name:
            current_path = f"{parents[-1]}.{name}"
            paths.add(current_path.removeprefix("."))
        elif bracket == ">":
            parents.pop()
        else:
            current_path += "[]" if bracket == "ARRAY<" else ""
            parents.append(current_path)
    return paths


class LayoutSelector:
    """Selects a record's layout by the fingerprint of its field paths. Matches are cached per fingerprint."""

    def __init__(self, layouts: Mapping[str, Layout]):
        self._required = {
            name: {path for part in parts for path in part.required_paths}
            for name, parts in layouts.items()
        }
        self._by_fingerprint: dict[str, str | None] = {}

    def select(self, schema: str) -> tuple[str, str | None]:
        """Return the fingerprint (which ignores field order, types and values) and the matching layout name, if any."""
        paths = extract_field_paths(schema)
        fingerprint = xxhash.xxh64_hexdigest("\n".join(sorted(paths)).encode())
        if fingerprint not in self._by_fingerprint:
            matching_layouts = (
                name for name, required in self._required.items() if required <= paths
            )
            self._by_fingerprint[fingerprint] = next(matching_layouts, None)
        return fingerprint, self._by_fingerprint[fingerprint]
