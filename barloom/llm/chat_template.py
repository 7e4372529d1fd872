"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import SPANS_TYPE, add_computed_columns
from barloom.llm.chat_layouts import TURNS_TYPE


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening + role + divider + text + closing``.

    These delimiters and the ``reserved`` tokens used by other templates never appear in a rendered
    role or text: they are escaped with a backslash after their first character. Tokens that already
    look escaped get an extra backslash, so the round trip is lossless. Other text is unchanged.
    """

    opening: str = "<|turn|>"
    divider: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for token, other in product(self.controls, repeat=2):
            overlaps = other[0] in token[1:] or (
                token != other and token.startswith(other)
            )
            if len(token) < 2 or "\\" in token or overlaps:
                raise ValueError(
                    f"{token!r} beside {other!r} cannot be escaped reversibly"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that must be escaped in roles and message text."""
        return self.opening, self.divider, self.closing, *self.reserved

    def escape(self, text: str) -> str:
        """Escape every control token in ``text``."""
        for token in self.controls:
            if token[0] in text:
                text = re.sub(
                    rf"({re.escape(token[0])})(?={_control_suffix_pattern(token)})",
                    r"\1\\",
                    text,
                )
        return text

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        for token in self.controls if "\\" in text else ():
            text = re.sub(
                rf"({re.escape(token[0])})\\(?={_control_suffix_pattern(token)})",
                r"\1",
                text,
            )
        return text

    def render(self, turns: Sequence[dict]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the loss spans covering messages from ``trained_roles``."""
        rendered_turns, spans, offset = [], [], 0
        for turn in filter(None, turns):
            header = self.opening + self.escape(turn["role"] or "") + self.divider
            body = self.escape(turn["text"] or "")
            if turn["role"] in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered_turns.append(header + body + self.closing)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by :meth:`render` back into ``(role, text)`` pairs."""
        rendered_turns = formatted.split(self.closing)[:-1]
        parts = (
            turn.removeprefix(self.opening).partition(self.divider)
            for turn in rendered_turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, _, text in parts]


def _control_suffix_pattern(token: str) -> str:
    return rf"\\*{re.escape(token[1:])}"


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` into one ``(conv_id, turns)`` row per conversation.

    Turns are sorted by turn number (NULLs last), with ties broken by role, then text. A NULL role
    or text becomes an empty string, duplicate rows are kept, and rows with a NULL ID form one
    conversation. Each conversation becomes a single training text, so it must fit in one row.
    """

    def null_to_empty(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    sortable_turn = F.struct(
        F.isnull("turn"), "turn", null_to_empty("role"), null_to_empty("text")
    )
    sorted_turns = F.sort_array(F.collect_list(sortable_turn))
    turns = F.transform(
        sorted_turns, lambda t: F.struct(*(t[f].alias(f) for f in ("role", "text")))
    )
    return turns_df.groupBy("conv_id").agg(turns.alias("turns"))


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Render ``turns`` into ``text`` and add ``loss_spans`` as half-open code point ranges.

    The loss mask covers message text from the trained roles and excludes delimiters. NULL or empty
    ``turns`` produce an empty string; a NULL role or text is treated as empty.
    """

    def render_chunk(_: pa.Array, turns: pa.Array) -> dict:
        texts, spans = zip(
            *(template.render(conversation.as_py() or []) for conversation in turns)
        )
        return {"text": texts, "loss_spans": spans}

    unformatted_df = chats.withColumn("text", F.lit(""))
    fields = f"text string, loss_spans {SPANS_TYPE}"
    return add_computed_columns(
        unformatted_df, fields, render_chunk, keep, using=["turns"]
    )


def parse_chats(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``turns`` and the unescaped ``loss_text``, using only ``text`` and ``loss_spans``."""

    def parse_chunk(texts: pa.Array, loss_spans: pa.Array) -> dict:
        texts = texts.to_pylist()
        loss_texts = [
            "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in spans or ()
            )
            for text, spans in zip(texts, loss_spans.to_pylist())
        ]
        return {
            "turns": [template.parse(text) for text in texts],
            "loss_text": loss_texts,
        }

    fields = f"turns {TURNS_TYPE}, loss_text string"
    return add_computed_columns(
        formatted_df, fields, parse_chunk, keep, using=["loss_spans"]
    )
