"""Normalize chat records to canonical turns, detecting each record's layout from its schema."""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.llm.batches import add_computed_columns

TURNS_TYPE = "array<struct<role string, text string>>"

# In a path, "." selects an object field and "[]" selects every element of a list. "$" is the
# record root, so that top-level lists have paths too.
ROOT_PATH = "$"


def field_paths(value: object, prefix: str = ROOT_PATH) -> set[str]:
    """Return the paths to all scalars and empty containers in a parsed record."""
    if isinstance(value, dict) and value:
        return set().union(
            *(field_paths(v, f"{prefix}.{name}") for name, v in value.items())
        )
    if isinstance(value, list) and value:
        return set().union(*(field_paths(element, f"{prefix}[]") for element in value))
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    """Return a short schema hash that is independent of values, list lengths and field order."""
    return hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[:16]


def _values(value: object, path: str) -> list:
    matches = [value]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            matches = [
                element
                for node in matches
                if isinstance(node, list)
                for element in node
            ]
        else:
            matches = [
                node[segment]
                for node in matches
                if isinstance(node, dict) and segment in node
            ]
    return matches


def _extract_text(value: object, paths: Sequence[str]) -> str:
    """Concatenate the non-empty scalars at ``paths``, separated by blank lines."""
    matches = (v for path in paths for v in _values(value, path))
    scalars = (v for v in matches if isinstance(v, str | int | float) and v != "")
    joined = "\n\n".join(v if isinstance(v, str) else json.dumps(v) for v in scalars)
    return joined.encode(errors="replace").decode()


@dataclass(frozen=True)
class FieldMapping:
    """Maps record fields to one turn with a fixed role. An optional turn is omitted when empty."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def fits(self, paths: set[str]) -> bool:
        """Return whether ``paths`` includes the fields this mapping requires."""
        return self.optional or f"{ROOT_PATH}.{self.paths[0]}" in paths

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the turn as ``(role, text)``."""
        text = _extract_text(record, self.paths)
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each element of a list to a turn. Roles not in ``roles`` pass through unchanged."""

    each: str
    role: str
    texts: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def fits(self, paths: set[str]) -> bool:
        """Return whether ``paths`` includes the fields this mapping requires."""
        prefix = f"{ROOT_PATH}.{self.each}.".replace(".[]", "[]")
        return prefix + self.role in paths and any(
            prefix + text_path in paths for text_path in self.texts
        )

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield each turn as ``(role, text)``."""
        for message in _values(record, self.each):
            role = _extract_text(message, [self.role])
            yield self.roles.get(role, role), _extract_text(message, self.texts)


def _prompt_response_layout(
    user_paths: tuple[str, ...], assistant_path: str
) -> tuple[FieldMapping, ...]:
    return (
        _SYSTEM_MAPPING,
        FieldMapping("user", user_paths),
        FieldMapping("assistant", (assistant_path,)),
    )


_SYSTEM_MAPPING = FieldMapping("system", ("system", "system_prompt"), optional=True)
_CONTENT_PATHS = ("content", "content[].text")
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "model": "assistant",
    "bot": "assistant",
}

LAYOUTS = {
    "messages": (
        _SYSTEM_MAPPING,
        MessageListMapping("messages[]", "role", _CONTENT_PATHS),
    ),
    "message_list": (MessageListMapping("[]", "role", _CONTENT_PATHS),),
    "speakers": (
        _SYSTEM_MAPPING,
        MessageListMapping("conversations[]", "from", ("value",), _ROLE_ALIASES),
    ),
    "parts": (
        MessageListMapping("contents[]", "role", ("parts[].text",), _ROLE_ALIASES),
    ),
    "turns": (MessageListMapping("turns[]", "role", ("text",)),),
    "instruction": _prompt_response_layout(("instruction", "input"), "output"),
    "instruction_response": _prompt_response_layout(
        ("instruction", "context"), "response"
    ),
    "prompt": _prompt_response_layout(("prompt",), "completion"),
    "prompt_response": _prompt_response_layout(("prompt",), "response"),
    "question": _prompt_response_layout(("question",), "answer"),
}


def normalize_turns(
    records: DataFrame,
    layouts: Mapping[str, Sequence[FieldMapping | MessageListMapping]] = LAYOUTS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` by parsing the JSON record in ``text``.

    The fingerprint is a hash of the record's nested field paths. It resolves to the first of
    ``layouts`` whose mappings all match those paths, and those mappings produce the turns in
    order. A NULL role or text becomes an empty string. A record that matches no layout keeps its
    fingerprint, with a NULL layout and no turns, so grouping by fingerprint shows which mappings
    are missing. A NULL or malformed record also has a NULL fingerprint. Rows are converted
    independently, without a shuffle, so duplicate rows produce identical results.
    """

    def normalize_chunk(texts: pa.Array) -> dict:
        layout_cache: dict[str | None, str | None] = {None: None}
        schema_hashes, turns = [], []
        for text in texts.to_pylist():
            try:
                record = json.loads(text)
                schema_hash = fingerprint(paths := field_paths(record))
            except (ValueError, RecursionError):
                record, schema_hash = None, None
            if schema_hash not in layout_cache:
                matching_layouts = (
                    name
                    for name in layouts
                    if all(m.fits(paths) for m in layouts[name])
                )
                layout_cache[schema_hash] = next(matching_layouts, None)
            schema_hashes.append(schema_hash)
            mappings = layouts.get(layout_cache[schema_hash], ())
            turns.append(
                [turn for mapping in mappings for turn in mapping.turns(record)]
            )
        return {
            "fingerprint": schema_hashes,
            "layout": [layout_cache[h] for h in schema_hashes],
            "turns": turns,
        }

    fields = f"fingerprint string, layout string, turns {TURNS_TYPE}"
    return add_computed_columns(records, fields, normalize_chunk, keep)
