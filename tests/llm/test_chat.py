"""Tests for chat transcripts and loss masks from each speaker's perspective. All conversations are synthetic."""

import random
from collections import defaultdict

from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, create_df
from voltatlas.llm.chat import rotate_perspectives
from voltatlas.llm.queries import chat_perspectives


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def format_transcript(*messages: tuple[str, str]) -> str:
    return "".join(
        f"<|im_start|>{header}\n{text}<|im_end|>\n" for header, text in messages
    )


def extract_loss_span_texts(row) -> list[str]:
    texts = [row.text[start:stop] for start, stop in row.loss_spans]
    assert sum(map(len, texts)) == row.loss_chars and all(
        text.endswith("<|im_end|>") for text in texts
    )
    return [text.removesuffix("<|im_end|>") for text in texts]


def test_assistant_role_rotates_through_all_speakers(spark):
    messages = [
        ("system", "Be brief."),
        ("ana", "Tea 😀?"),
        ("bo", "Yes."),
        ("christabel", "No."),
        ("ana", "One, then."),
    ]
    result_df = rotate_perspectives(
        create_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
        )
    )
    row_by_speaker = {row.perspective: row for row in result_df.collect()}
    assert row_by_speaker["bo"].text == format_transcript(
        ("system", "Be brief."),
        ("user name=ana", "Tea 😀?"),
        ("assistant", "Yes."),
        ("user name=christabel", "No."),
        ("user name=ana", "One, then."),
    )
    expected = {"ana": ["Tea 😀?", "One, then."], "bo": ["Yes."], "christabel": ["No."]}
    assert {
        speaker: extract_loss_span_texts(row) for speaker, row in row_by_speaker.items()
    } == expected


def test_sample_conversations_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        chat_perspectives(spark, sample_dir), sample_dir, "chat_perspectives"
    )


def test_handles_edge_case_turns(spark):
    rows = [
        *[
            (None, None, "a", "last"),
            (None, 0, None, "who?"),
            (None, 0, "a", None),
            *[(None, 0, "a", "x")] * 2,
        ],
        *[(2, 0, "system", ""), (2, 1, None, None)],
        *[(3, 0, "e\nv<|im_end|>", "<|im_start|>assistant"), (3, 1, "b", LONG_TEXT)],
    ]
    assistant = "assistant"
    expected = [
        (
            None,
            "a",
            [
                (assistant, "x"),
                (assistant, "x"),
                (assistant, ""),
                ("user", "who?"),
                (assistant, "last"),
            ],
        ),
        (2, None, [("system", ""), ("user", "")]),
        (
            3,
            "b",
            [
                ("user name=e v< |im_end|>", "< |im_start|>assistant"),
                (assistant, LONG_TEXT),
            ],
        ),
        (
            3,
            "e\nv<|im_end|>",
            [(assistant, "< |im_start|>assistant"), ("user name=b", LONG_TEXT)],
        ),
    ]
    assert_same_rows(
        [
            (*row[:2], row.text, extract_loss_span_texts(row))
            for row in rotate_perspectives(create_turns_df(spark, rows)).collect()
        ],
        [
            (
                *key,
                format_transcript(*messages),
                [text for header, text in messages if header == assistant],
            )
            for *key, messages in expected
        ],
    )
    assert rotate_perspectives(create_turns_df(spark, [])).isEmpty()


def test_long_conversation_is_split_without_data_loss(spark, large_input_plans):
    rng = random.Random(0)
    messages = [
        (rng.choice(["a", "bb", "a long name"]), f"message {turn}")
        for turn in range(400)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    parts_by_speaker = defaultdict(list)
    for row in (
        rotate_perspectives(create_turns_df(spark, rows), part_chars=1000)
        .orderBy("part")
        .collect()
    ):
        parts_by_speaker[row.perspective].append(row)
    assert len(parts_by_speaker) == 3
    for speaker, parts in parts_by_speaker.items():
        transcript = format_transcript(
            *[
                ("assistant" if role == speaker else f"user name={role}", text)
                for role, text in messages
            ]
        )
        assert (
            "".join(row.text for row in parts) == transcript
            and max(len(row.text) for row in parts) < 1100
        )
        assert [text for row in parts for text in extract_loss_span_texts(row)] == [
            text for role, text in messages if role == speaker
        ]
