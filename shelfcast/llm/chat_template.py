"""Render conversations as training text with a loss mask, and parse that text back into turns.

A turn is rendered as the opening marker, the role, a newline, the text and the closing marker.
Within roles and texts, the first character of every control string is escaped as a numeric entity,
as in `&#60;/s>`, and so is the `&` of any existing `&#`. This prevents marker injection and keeps
the escaping reversible. Everything runs as built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.llm.expressions import let, running_totals

_ENTITY_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, additional reserved strings to escape, and the role to train on."""

    opening: str = "<s>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls()}
        for control in self._controls():
            overlaps = first_chars & set(f"{control[1:]}0123456789")
            if not control or overlaps or set(control) & set("&#;\n"):
                raise ConfigurationError(
                    f"Cannot escape {control!r}: control strings must be free of '&', '#', ';' and "
                    "new lines, and start with a non-digit that none of them has further on."
                )

    def escape(self, text: Column, *extra_chars: str) -> Column:
        """Escape all control strings and any `extra_chars` in `text`."""
        for raw, escaped in self._escapes(*extra_chars):
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing `escape`."""
        for raw, escaped in reversed(self._escapes("\n")):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into turns, as structs of `role` and `text`."""

        def parse_turn(segment: Column) -> Column:
            parts = F.split(F.substr(segment, F.lit(len(self.opening) + 1)), "\n", 2)
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        segments = F.split(formatted, rf"\Q{self.closing}\E")
        return F.transform(
            F.filter(segments, lambda segment: segment != ""), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text covered by each span of a loss mask."""

        # UTF-32 is fixed-width, so a span can be located without a scan. The slice includes the
        # preceding newline because the decoder would strip a leading byte order mark.
        def extract_span(encoded: Column, span: Column) -> Column:
            span_bytes = F.substring(
                encoded, 4 * span.start - 3, 4 * (span.end - span.start + 1)
            )
            return self.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

        return let(
            F.encode(formatted, "UTF-32"),
            lambda encoded: F.transform(
                loss_mask, lambda span: extract_span(encoded, span)
            ),
        )

    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.closing, *self.reserved)

    def _escapes(self, *extra_chars: str) -> list[tuple[str, str]]:
        raw_strings = (_ENTITY_PREFIX, *self._controls(), *extra_chars)
        return [
            (raw, f"{_ENTITY_PREFIX}{ord(raw[0])};{raw[1:]}") for raw in raw_strings
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    positions_per_part: int | None = None,
) -> DataFrame:
    """Render `normalize_turns` output as `conv_id`, `part`, `formatted` text and its `loss_mask`.

    The mask has the `start` and exclusive `end`, in code points, of each text of the trained role.
    Records are ordered by `position`, with nulls last and ties broken by role and text. Duplicate
    records are kept, and records with a null `conv_id` form one conversation.

    By default each conversation is one row, with part 0. If a conversation may be too long for one
    row, `positions_per_part` splits it by position into parts that separate tasks can render.
    Concatenating the parts gives the full text.
    """
    part = (
        F.floor(F.col("position") / positions_per_part)
        if positions_per_part
        else F.lit(0)
    )
    record = F.struct(F.col("position").isNull(), "position", "turns")
    conversations = turns.groupBy("conv_id", part.cast("long").alias("part")).agg(
        F.flatten(F.sort_array(F.collect_list(record)).turns).alias("turns")
    )

    def escape_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening), template.escape(turn.role, "\n"), F.lit("\n")
        )
        is_trained = (turn.role == template.trained_role).alias("trained")
        return F.struct(
            header.alias("head"), template.escape(turn.text).alias("text"), is_trained
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["head"], turn.text, F.lit(template.closing))

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing)
        start = end - F.length(turn.text)
        return F.when(turn.trained, F.struct(start.alias("start"), end.alias("end")))

    turn_ends = running_totals(
        F.transform("turns", lambda turn: F.length(render_turn(turn)))
    )
    return conversations.withColumn("turns", F.transform("turns", escape_turn)).select(
        "conv_id",
        "part",
        F.array_join(F.transform("turns", render_turn), "").alias("formatted"),
        F.array_compact(F.zip_with("turns", turn_ends, get_loss_span)).alias(
            "loss_mask"
        ),
    )
