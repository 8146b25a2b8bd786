"""Vectorized chat template formatting that produces training text and loss masks from batches of conversations."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fraudlens.frames import extend, aggregate_by
from fraudlens.llm.arrays import (
    unflatten_values,
    flat_bytes,
    flatten_values,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from fraudlens.llm.dataflow import limit_arrow_batches, sanitize_text
from fraudlens.operators.ordered import PRECEDING_FRAME, UNBOUNDED_FRAME, over_clause
from fraudlens.operators.skew import BLOCK, find_split_points
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

PART_BYTES = 4 << 20
_BYTES_PER_TURN = 32
_FORMATTED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
)


def _default_role_delimiters() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing delimiters for each role's turns.

    Roles missing from ``frames`` use ``other_role``: opening delimiter, role name, separator, text, closing delimiter.
    Delimiters inside a text or role name are escaped with a backslash after the first character, so ``</s>`` becomes
    ``<\\/s>``, which in turn becomes ``<\\\\/s>``. This prevents turn injection and leaves all other text unchanged.
    """

    frames: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_role_delimiters
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        reserved_chars = {delimiter[:1] for delimiter in self.controls} | {"\\"}
        if any(
            len(delimiter) < 2
            or delimiter[0] == "\\"
            or reserved_chars & set(delimiter[1:])
            for delimiter in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and first characters used only there"
            )
        if any(
            delimiter != other and delimiter.startswith(other)
            for delimiter in self.controls
            for other in self.controls
        ):
            raise ValueError("No control string may begin with another")
        if len({self.other_role[0], *self._roles}) <= len(self.frames):
            raise ValueError("Every role needs an opening string of its own")

    @cached_property
    def controls(self) -> list[str]:
        return sorted(
            {
                *self.other_role,
                *(delimiter for pair in self.frames.values() for delimiter in pair),
            }
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, self._spelled_control(""), r"\1\\\2")

    def unescape(self, text: str) -> str:
        return self._escaped_control.sub(r"\1\2", text)

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into (role, text) pairs."""
        parts, turns = self._control.split(formatted), []
        segments = zip(parts[1::2], map(self.unescape, parts[2::2]))
        for opening, content in segments:
            turns.append(
                (self._roles[opening], content)
                if opening in self._roles
                else (content, next(segments)[1])
            )
            next(segments)
        return turns

    def assemble(self, conversations: pa.Array) -> pa.Array:
        """Format a batch of conversations. Each turn has five segments, copied into one buffer column by column."""
        turns, turn_offsets = flatten_values(conversations)
        roles, texts = turns.flatten()
        role_indices = pc.index_in(roles, pa.array(list(self.frames), roles.type))
        delimiters = [
            *((opening, "", closing) for opening, closing in self.frames.values()),
            self.other_role,
        ]
        opening, separator, closing = (
            pa.array(values).take(role_indices.fill_null(len(self.frames)))
            for values in zip(*delimiters)
        )
        role_names = self.escape(pc.if_else(role_indices.is_null(), roles, ""))
        segments = [opening, role_names, separator, self.escape(texts), closing]

        def compute_offsets(length_fn) -> np.ndarray:
            return lengths_to_offsets(
                np.column_stack(
                    [length_fn(segment).to_numpy() for segment in segments]
                ).ravel()
            )

        byte_offsets = compute_offsets(pc.binary_length)
        char_offsets = compute_offsets(pc.utf8_length)
        stride = len(segments)
        buffer = pa.allocate_buffer(int(byte_offsets[-1]))
        output_bytes = np.frombuffer(buffer, np.uint8)
        for column, (data, offsets) in enumerate(map(flat_bytes, segments)):
            output_bytes[
                concat_ranges(byte_offsets[column:-1:stride], np.diff(offsets))
            ] = data
        offsets_buffer = pa.array(
            byte_offsets[stride * turn_offsets], pa.int32()
        ).buffers()[1]
        formatted = pa.StringArray.from_buffers(
            len(conversations), offsets_buffer, buffer
        )

        loss_turns = np.flatnonzero(
            pc.is_in(roles, pa.array(self.trained_roles, roles.type))
        )
        conversation_starts = char_offsets[
            stride * turn_offsets[offsets_to_segment_ids(turn_offsets)[loss_turns]]
        ]
        start, end = (
            char_offsets[stride * (loss_turns + 1) - from_end] - conversation_starts
            for from_end in (2, 1)
        )
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        loss_spans = unflatten_values(spans, np.searchsorted(loss_turns, turn_offsets))
        return pa.StructArray.from_arrays(
            [formatted, loss_spans], ["text", "loss_spans"]
        )

    def _spelled_control(self, escape: str) -> str:
        first_chars = "|".join(
            sorted({re.escape(delimiter[0]) for delimiter in self.controls})
        )
        suffixes = "|".join(re.escape(delimiter[1:]) for delimiter in self.controls)
        return rf"({first_chars}){escape}(\\*(?:{suffixes}))"

    @cached_property
    def _escaped_control(self) -> re.Pattern:
        return re.compile(self._spelled_control(r"\\"))

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.frames.items()}


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows into each conversation's ``text``, in one shuffle.

    Also returns ``conv_id``, ``part``, ``n_turns`` and ``loss_spans``, the half-open code point ranges covering the
    text of the trained roles. ``part`` is null for an unsplit conversation. Conversations that exceed ``part_bytes`` or
    have too many rows for one task are split at turn boundaries; concatenate in ``part`` order to reconstruct them.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and long texts are not truncated. Rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored, and empty input returns an empty result.
    """
    limit_arrow_batches(turns_df.sparkSession)
    template = template or ChatTemplate()
    df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    df = extend(df, unnumbered="turn IS NULL")
    sort_cols = ["unnumbered", "turn", "role", "text"]
    df = find_split_points(df, ["conv_id"], sort_cols[:2]).assign(df)

    size_expr = f"sum(octet_length(role) + octet_length(text) + {_BYTES_PER_TURN})"
    preceding_bytes, total_bytes = (
        f"{size_expr} {over_clause(['conv_id', BLOCK], sort_cols, frame)}"
        for frame in (PRECEDING_FRAME, UNBOUNDED_FRAME)
    )
    part_expr = f"shiftleft(bigint(coalesce({BLOCK}, 0)), 40) + coalesce({preceding_bytes}, 0) div {part_bytes}"
    parts_df = aggregate_by(
        extend(
            df,
            part=f"IF({BLOCK} IS NULL AND {total_bytes} <= {part_bytes}, NULL, {part_expr})",
        ),
        ["conv_id", BLOCK, "part"],
        n_turns="count(*)",
        turns=f"transform(sort_array(collect_list(struct({', '.join(sort_cols)}))), t -> struct(t.role, t.text))",
    )

    @arrow_udf(_FORMATTED_SCHEMA)
    def apply_template(conversations: pa.Array) -> pa.Array:
        return template.assemble(conversations)

    return parts_df.withColumn("formatted", apply_template("turns")).select(
        "conv_id", "part", "n_turns", "formatted.*"
    )
