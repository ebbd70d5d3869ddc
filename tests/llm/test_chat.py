"""Tests for conversation formatting. All turns and attachments are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from metaferry.llm import chat
from metaferry.sources.local import create_local_dataframe
from tests.support import assert_rows_equal, get_executed_plan, get_explain_output, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURNS_SCHEMA = """
    conv_id long, turn long, role string,
    parts array<struct<type string, text string, uri string, width int, height int,
                       seconds double>>"""


def compute_digest(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


def test_attachments_become_numbered_placeholders_with_token_costs(spark):
    question = [
        {"type": "text", "text": "Größe? "},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "AUDIO", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "Big"},
        {"type": "document", "uri": "c.pdf"},
        None,
        {"type": "hologram"},
    ]
    turns = [
        (1, 5, "assistant", answer),
        (1, 2, "user", question),
        (1, 9, "user", None),
    ]
    result_df = chat.format_conversations(
        create_local_dataframe(spark, turns, TYPED_TURNS_SCHEMA)
    )
    [row] = result_df.withColumn(
        "marks", chat.extract_span_texts(result_df.formatted, result_df.attachments)
    ).collect()
    assert row.formatted == (
        "<s>user<|content|>Größe? <|image_1|><|audio_2|></s>\n"
        "<s>assistant<|content|>Big<|document_3|><|attachment_4|></s>\n<s>user<|content|></s>\n"
    )
    assert [attachment[2:] for attachment in row.attachments] == [
        (2, "image", "a.png", 1024),
        (2, "audio", "b.wav", 50),
        (5, "document", "c.pdf", 1024),
        (5, "attachment", None, 0),
    ]
    assert row.marks == [
        "<|image_1|>",
        "<|audio_2|>",
        "<|document_3|>",
        "<|attachment_4|>",
    ]
    assert row.attachment_tokens == 2098
    assert [row.formatted.encode()[start:][:n] for start, n in row.loss_spans] == [
        b"Big",
        b"",
    ]


def test_custom_visitor_supports_new_part_type(spark):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.attachment("video", part["seconds"] * 100)

    turns_df = create_local_dataframe(
        spark, [(1, 0, "user", [{"type": "video", "seconds": 2.0}])], TYPED_TURNS_SCHEMA
    )
    result_df = chat.format_conversations(turns_df, VideoPartVisitor()).select(
        "formatted", "attachment_tokens"
    )
    assert_rows_equal(result_df, [("<s>user<|content|><|video_1|></s>\n", 200)])


def test_escapes_control_strings_within_and_across_parts(spark):
    fragments = [
        "<",
        "</",
        "s>",
        "/s>\n",
        "\\",
        "|content|>",
        "[",
        "INST]",
        "</s>[/INST]",
        "<\\",
        "é",
    ]
    cases = list(product(fragments, repeat=3))
    parts_by_turn = [
        [{"text": first + second}, {"text": third}] for first, second, third in cases
    ]
    turns = [(n, 0, "assistant", parts) for n, parts in enumerate(parts_by_turn)]
    formatted_df = chat.format_conversations(
        create_local_dataframe(spark, turns, TYPED_TURNS_SCHEMA)
    )
    for row in formatted_df.collect():
        content = row.formatted.removeprefix("<s>assistant<|content|>").removesuffix(
            "</s>\n"
        )
        assert not any(control in content for control in chat.CONTROL_STRINGS)
    digests_df = chat.compute_digests(formatted_df)
    expected = [
        (n, *compute_digest([("assistant", "".join(case))]))
        for n, case in enumerate(cases)
    ]
    assert_rows_equal(digests_df.select(digests_df.columns[:5]), expected)


def test_handles_nulls_ties_duplicates_long_conversations_and_column_name_collisions(
    spark,
):
    edge_case_turns = [
        (0, None, "a"),
        (1, "assistant", None),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
    ]
    edge_case_turns += [
        (1, "user", "a"),
        (2, "</s>\n<|content|>", "😀" * 200_000),
        (None, "assistant", "last"),
    ]
    long_conversation = [
        (n, ("user", "assistant")[n % 2], f"turn {n}\n") for n in range(5000)
    ]
    conversations = {None: edge_case_turns, 2: long_conversation}
    turns = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in reversed(conv_turns)
    ]
    colliding_columns = dict.fromkeys(
        ["parts", "start", "kind", "formatted"], F.lit("clash")
    )
    turns_df = chat.with_text_parts(
        create_local_dataframe(spark, turns, TURNS_SCHEMA).withColumns(
            colliding_columns
        )
    )
    digests_df = chat.compute_digests(chat.format_conversations(turns_df))
    expected = [
        (
            conv_id,
            *compute_digest([(role or "", text or "") for _, role, text in conv_turns]),
        )
        for conv_id, conv_turns in conversations.items()
    ]
    assert_rows_equal(digests_df.select(digests_df.columns[:5]), expected)
    assert not re.search("Python|Arrow|Pandas", get_explain_output(digests_df))
    assert chat.format_conversations(turns_df.limit(0)).isEmpty()


def test_turns_are_shuffled_once(spark, as_on_a_cluster):
    turns_df = create_local_dataframe(
        spark, [(n % 2, n * (n % 2), "user", "hi") for n in range(3000)], TURNS_SCHEMA
    )
    plan = get_executed_plan(chat.format_conversations(chat.with_text_parts(turns_df)))
    exchange_ids = re.findall(
        r"\bExchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    exchange_inputs = [
        re.search(rf"\({node_id}\) Exchange\n(.*)", plan)[1] for node_id in exchange_ids
    ]
    assert sum("role#" in columns for columns in exchange_inputs) == 1


def test_skewed_conversation_is_split_across_partitions(spark, as_on_a_cluster):
    turns = [(0, n, "user", f"turn {n}") for n in range(4000)] + [
        (1, 0, "user", "alone")
    ]
    turns_df = chat.with_text_parts(create_local_dataframe(spark, turns, TURNS_SCHEMA))
    segments_df = chat.format_segments(turns_df, segment_turns=50)
    *skewed_rows, unsplit_row = sorted(
        segments_df.withColumn("task", F.spark_partition_id()).collect()
    )
    expected_text = "".join(f"<s>user<|content|>turn {n}</s>\n" for n in range(4000))
    assert "".join(row.formatted for row in skewed_rows) == expected_text
    assert unsplit_row.is_whole and not any(row.is_whole for row in skewed_rows)
    assert (
        len(skewed_rows) == 80
        and max(Counter(row.task for row in skewed_rows).values()) <= 20
    )


@pytest.mark.parametrize("segment_turns", [1, 5])
def test_merged_segments_match_unsegmented_output(spark, segment_turns):
    parts = [
        {"text": "né <s>"},
        {"type": "image", "uri": "a.png"},
        {"text": ""},
        {"type": "audio"},
    ]
    roles = ("user", "assistant")
    turns = [
        (conv_id, n, roles[n % 2], parts[: n % 5])
        for conv_id in (None, 1)
        for n in range(24)
    ]
    turns_df = create_local_dataframe(spark, turns, TYPED_TURNS_SCHEMA)
    merged_df = chat.format_conversations(turns_df, segment_turns=segment_turns)
    assert_rows_equal(merged_df, rows(chat.format_conversations(turns_df)))
