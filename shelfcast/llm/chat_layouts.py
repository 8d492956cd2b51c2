"""Normalize chat and instruction records with different JSON layouts into one table of turns.

A record's fingerprint is a hash of all its nested field paths. A corpus has few distinct
fingerprints, so each is matched against the declared layouts only once, and records are joined to
their layout on the hash. Everything runs as built-in functions on Spark's variant type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.scaling.joins import look_up
from shelfcast.scaling.scratch import materialize


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for a single turn, or for one turn per element of the array at `each`.

    `text` lists the fields, as dotted paths, whose values are joined by a blank line. The role is
    read from `role_field` and mapped through `role_names`, falling back to `role`. An `optional`
    turn may be missing, and is dropped if it has no text.
    """

    text: Sequence[str]
    role: str = ""
    role_field: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)
    each: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the paths that a record must have. `[]` denotes the elements of an array."""
        names = [] if self.optional else [self.text[0], self.role_field]
        return [
            f"{self.each}[].{name}" if self.each else name for name in names if name
        ]

    def read(self, record: Column) -> Column:
        """Extract the array of turns from a variant record."""
        sources = F.array(record)
        if self.each:
            sources = F.try_variant_get(record, f"$.{self.each}", "array<variant>")
        turns = F.coalesce(
            F.transform(sources, lambda source: self._turn(source)), F.array()
        )
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns

    def _turn(self, source: Column) -> Column:
        def get_field(path: str) -> Column:
            return F.try_variant_get(source, f"$.{path}", "string")

        raw_role = get_field(self.role_field) if self.role_field else F.lit(None)
        role_cases = (
            F.when(raw_role == name, role) for name, role in self.role_names.items()
        )
        parts = F.filter(F.array(*map(get_field, self.text)), lambda part: part != "")
        role = F.coalesce(*role_cases, raw_role, F.lit(self.role))
        return F.struct(role.alias("role"), F.array_join(parts, "\n\n").alias("text"))


Layouts = Mapping[str, Sequence[TurnSpec]]

_SYSTEM_TURN = TurnSpec(["system"], "system", optional=True)
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant"}

# Common layouts in public chat and instruction datasets. The first match is used.
LAYOUTS: Layouts = {
    "messages": [
        _SYSTEM_TURN,
        TurnSpec(["content"], role_field="role", each="messages"),
    ],
    "speakers": [
        _SYSTEM_TURN,
        TurnSpec(
            ["value"],
            role_field="from",
            role_names=_SPEAKER_ROLES,
            each="conversations",
        ),
    ],
    "instruction_output": [
        _SYSTEM_TURN,
        TurnSpec(["instruction", "input"], "user"),
        TurnSpec(["output"], "assistant"),
    ],
    "instruction_response": [
        _SYSTEM_TURN,
        TurnSpec(["instruction", "context"], "user"),
        TurnSpec(["response"], "assistant"),
    ],
    "prompt_completion": [
        _SYSTEM_TURN,
        TurnSpec(["prompt"], "user"),
        TurnSpec(["completion"], "assistant"),
    ],
    "question_answer": [
        _SYSTEM_TURN,
        TurnSpec(["question"], "user"),
        TurnSpec(["answer"], "assistant"),
    ],
    "role_text": [TurnSpec(["text"], role_field="role")],
    "role_content": [TurnSpec(["content"], role_field="role")],
    "authored_message": [TurnSpec(["message.text"], role_field="message.author.role")],
}


def build_layout_catalog(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return `paths`, `n_records` and `layout` for each `fingerprint` in the JSON column `record`.

    Paths are collected to the maximum depth any layout requires. `layout` is null if none matches.
    """
    by_fingerprint = _with_fingerprints(records, layouts).groupBy(
        "fingerprint", "paths"
    )
    layout_cases = (
        F.when(
            F.size(F.array_except(F.lit(_required_paths(specs)), "paths")) == 0, name
        )
        for name, specs in layouts.items()
    )
    return by_fingerprint.agg(
        F.count("*").alias("n_records"), F.coalesce(*layout_cases).alias("layout")
    )


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return `conv_id`, `position`, the detected `layout` and ordered `turns` per JSON `record`.

    A turn is a struct of `role` and `text`, with nulls replaced by empty strings. A record may
    contain all or part of a conversation, and extra fields are ignored. A record that is null, is
    invalid JSON or matches no layout keeps its row, with a null layout and no turns.

    Duplicate records are kept, other columns are ignored, and empty input returns no rows.
    """
    catalog = materialize(
        build_layout_catalog(records, layouts).select("fingerprint", "layout")
    )
    fingerprinted = _with_fingerprints(records, layouts, "conv_id", "position")
    turn_cases = (
        F.when(
            F.col("layout") == name,
            F.concat(*(spec.read(F.col("parsed")) for spec in specs)),
        )
        for name, specs in layouts.items()
    )
    turns = F.coalesce(*turn_cases, F.array()).alias("turns")
    return look_up(fingerprinted, catalog, "fingerprint").select(
        "conv_id", "position", "layout", turns
    )


def _required_paths(specs: Sequence[TurnSpec]) -> list[str]:
    return [path for spec in specs for path in spec.required_paths()]


def _with_fingerprints(
    records: DataFrame, layouts: Layouts, *passthrough_cols: str
) -> DataFrame:
    required = [path for specs in layouts.values() for path in _required_paths(specs)]
    depth = max(1 + path.count(".") + path.count("[]") for path in required)
    paths = F.transform(
        _paths(F.col("parsed"), depth), lambda path: F.substr(path, F.lit(2))
    )
    return (
        records.select(*passthrough_cols, F.try_parse_json("record").alias("parsed"))
        .withColumn("paths", F.sort_array(paths))
        .withColumn("fingerprint", F.xxhash64("paths"))
    )


def _paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct paths of up to `depth` segments, each `.name` or `[]`."""

    def expand_paths(segment: Column, child: Column) -> Column:
        if depth == 1:
            return F.array(segment)
        subpaths = F.transform(
            _paths(child, depth - 1), lambda suffix: F.concat(segment, suffix)
        )
        return F.array_prepend(subpaths, segment)

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    nested_paths = F.coalesce(
        F.transform(
            fields,
            lambda entry: expand_paths(F.concat(F.lit("."), entry.key), entry.value),
        ),
        F.transform(elements, lambda element: expand_paths(F.lit("[]"), element)),
    )
    return F.coalesce(F.array_distinct(F.flatten(nested_paths)), F.array())
