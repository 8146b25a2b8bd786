"""Tests for chat formatting. All conversations are synthetic."""

from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm import jobs
from fraudlens.llm.chat import ChatTemplate, format_conversations
from fraudlens.llm.tables import TABLE_SCHEMAS
from tests.llm.support import get_executed_plan, add_decoy_columns
from tests.support import make_df, collect_rows, read_table_rows

TEMPLATE = ChatTemplate()
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*TEMPLATE.controls, "\\", "<", "[", "/s>", "INST]", "é", "🙂", "\n"]
    )
).map("".join)


def get_loss_span_texts(row: dict) -> list[str]:
    return [
        TEMPLATE.unescape(row["text"][span["start"] : span["end"]])
        for span in row["loss_spans"]
    ]


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns = [
        (1, 2, "assistant", "ça </s>"),
        (1, 0, "system", "é"),
        (1, 1, "user", "[INST]"),
        (1, 3, "tool", "42"),
    ]
    (row,) = collect_rows(
        format_conversations(make_df(spark, TABLE_SCHEMAS["conversations"], turns))
    )
    assert row == {
        "conv_id": 1,
        "part": None,
        "n_turns": 4,
        "text": r"[SYS]é[/SYS][INST][\INST][/INST][REPLY]ça <\/s></s>[ROLE]tool[/ROLE]42[/TURN]",
        "loss_spans": [{"start": 39, "end": 47}],
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(
                st.sampled_from(list(TEMPLATE.frames)) | EDGE_CASE_TEXT_STRATEGY,
                EDGE_CASE_TEXT_STRATEGY,
            ),
            max_size=4,
        ),
        max_size=4,
    )
)
def test_text_and_role_cannot_inject_turns(conversations):
    turns = pa.array(
        conversations, pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    )
    for input_turns, row in zip(
        conversations, TEMPLATE.assemble(turns).to_pylist(), strict=True
    ):
        assert TEMPLATE.read_turns(row["text"]) == input_turns
        assert get_loss_span_texts(row) == [
            text for role, text in input_turns if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "x" * 6_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    turns_df = make_df(
        spark,
        TABLE_SCHEMAS["conversations"],
        [*rows, (None, 0, "assistant", None), (2, 0, "assistant", long_text)],
    )
    formatted_df = format_conversations(
        add_decoy_columns(turns_df, "part", "_block", "turns")
    )
    assert {
        row["conv_id"]: (TEMPLATE.read_turns(row["text"]), get_loss_span_texts(row))
        for row in collect_rows(formatted_df)
    } == {
        1: (
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            [],
        ),
        None: ([("assistant", "")], [""]),
        2: ([("assistant", long_text)], [long_text]),
    }
    assert format_conversations(turns_df.filter("false")).collect() == []


def test_splits_large_conversation_losslessly_within_size_limit(spark, any_blocks):
    messages = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(5000)
    ]
    turns_df = make_df(
        spark,
        TABLE_SCHEMAS["conversations"],
        [(1, turn, *message) for turn, message in enumerate(messages)],
    )
    parts = collect_rows(
        format_conversations(turns_df.repartition(3), part_bytes=2000).orderBy("part")
    )
    assert max(len(part["text"]) for part in parts) < 2000
    assert TEMPLATE.read_turns("".join(part["text"] for part in parts)) == messages
    assert [text for part in parts for text in get_loss_span_texts(part)] == [
        text for _, text in messages[1::2]
    ]


@pytest.mark.parametrize(
    "frame_of_user",
    [("<<U>>", "</s>"), ("[U", "[U]"), ("[ROLE]", "</s>"), ("", "</s>")],
)
def test_rejects_injectable_or_ambiguous_templates(frame_of_user):
    with pytest.raises(ValueError):
        ChatTemplate({"user": frame_of_user})


def test_job_shuffles_once_and_output_round_trips(spark, small):
    result_df = jobs.formatted_conversations(spark, small)
    assert get_executed_plan(result_df).count("Exchange") == 1
    turns = sorted(
        read_table_rows(small, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    expected = {
        conv_id: [(row["role"], row["text"]) for row in rows]
        for conv_id, rows in groupby(turns, lambda row: row["conv_id"])
    }
    assert {
        row["conv_id"]: TEMPLATE.read_turns(row["text"])
        for row in collect_rows(result_df)
    } == expected
