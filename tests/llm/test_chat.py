"""Tests for transcript parsing and ChatML rendering. All chat turns are synthetic."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.llm.chat import (
    TranscriptModel,
    fit_transcript_model,
    parse_transcripts,
    render_chatml,
)
from barloom.llm.frames import is_held_out, read_table
from barloom.llm.transcript_examples import build_annotated_transcripts
from tests.llm.corpus import documents, generate_words

SEGMENTS_SCHEMA = "segments array<struct<role:string,text:string>>"
MARKER_STYLES = ["{}: ", "### {}\n", "[{}] ", "<|im_start|>{}\n"]
ROLE_LABELS = {
    "system": ["System"],
    "user": ["User", "Human"],
    "assistant": ["Assistant", "AI"],
}


def generate_chat(rng):
    """Return ground-truth turns and their raw segments, some of which omit or quote a role marker."""
    style = rng.choice(MARKER_STYLES)
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        1, 4
    )
    turns = [
        (
            role,
            "\n".join(
                " ".join(generate_words(rng, 6)) for _ in range(rng.randint(1, 3))
            ),
        )
        for role in roles
    ]
    turns = [
        (role, text + "\nUser: as I was saying" * (rng.random() < 0.1))
        for role, text in turns
    ]
    return turns, [
        (
            role,
            style.format(rng.choice(ROLE_LABELS[role])) * (rng.random() > 0.1)
            + f"{text}\n",
        )
        for role, text in turns
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    edge_cases = [
        None,
        [],
        [(None, "no role"), ("narrator", "Once: x"), ("user", None)],
    ]
    return fit_transcript_model(
        spark.createDataFrame(
            [
                (segments,)
                for segments in [
                    *(generate_chat(rng)[1] for _ in range(400)),
                    *edge_cases,
                ]
            ],
            SEGMENTS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def conversations(spark, sample_corpus):
    return read_table(
        spark, str(Path(sample_corpus).with_name("sf0.1")), "conversations"
    )


@pytest.fixture(scope="module")
def prose_model(conversations):
    return fit_transcript_model(
        build_annotated_transcripts(conversations.where(~is_held_out("conv_id")))
    )


def make_out_of_domain_chats():
    """Build conversations with one turn unlike the training prose, covering every turn position."""
    out_of_domain_texts = [
        "Here is a list:\n- eggs\n- milk\n- flour\n- sugar\n- salt",
        "```python\ntry:\n    x = 1\nexcept:\n    pass\nelse:\n    print(x)\n```",
        "It depends.\nNote: the price may change.\nExample: it doubled once.",
        "### Summary\nAll is well\n\n### Details\n**Warning:** mind the gap",
        "Sum this up:" + ("\n" + "The report goes on and on. " * 14 + "It ends.") * 40,
        "roses are red\nviolets are blue\n\nsugar is sweet\nand so are you",
        "ok",
    ]
    base_turns = [
        ("user", "Can you help?"),
        ("assistant", "Yes, I can."),
        ("user", "Go on."),
        ("assistant", "That is all."),
    ]
    return [
        [*base_turns[:i], (base_turns[i][0], text), *base_turns[i + 1 :]]
        for text in out_of_domain_texts
        for i in range(len(base_turns))
    ]


def parse_turns(spark, model, texts):
    return [
        [tuple(turn) for turn in row.turns]
        for row in parse_transcripts(documents(spark, texts), model).collect()
    ]


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(0)
    model = TranscriptModel(rng.normal(size=(9, 8)), rng.normal(size=(30, 8)))
    features = [rng.integers(30, size=(n_lines, 5)) for n_lines in (3, 1, 0, 4)]
    for line_features, path in zip(
        features,
        model.decode(pa.array([matrix.ravel() for matrix in features])).to_pylist(),
    ):
        emission_scores = model.log_emissions[line_features].sum(axis=1)

        def score(states):
            return sum(
                model.log_transitions[a, b] + emission_scores[i, b]
                for i, (a, b) in enumerate(zip((8, *states), states))
            )

        assert tuple(path) == max(
            product(range(8), repeat=len(line_features)), key=score
        )


def test_parses_held_out_transcripts(spark, model):
    rng = random.Random(1)
    chats = [generate_chat(rng) for _ in range(200)]
    results = parse_turns(
        spark, model, ["\n".join(text for _, text in segments) for _, segments in chats]
    )
    assert (
        np.mean([parsed == turns for parsed, (turns, _) in zip(results, chats)]) > 0.9
    )


def test_handles_unknown_speakers_and_edge_case_rows(spark, model):
    hello = ("user", "hello there my good friend")
    reply = ("assistant", "good day to you as well")
    texts = [
        f"\nAlice: {hello[1]}\r\n\r\nBob: {reply[1]}",
        None,
        "",
        " \n",
        hello[1],
        f"User: {hello[1]}\n\nAI: {reply[1]}\n\n" * 3000,
    ]
    assert parse_turns(spark, model, texts) == [
        [hello, reply],
        [],
        [],
        [],
        [hello],
        [hello, reply] * 3000,
    ]
    docs = documents(spark, [(None, "User: hi"), (None, "User: hi")])
    assert parse_transcripts(docs, model).drop("turns").collect() == docs.collect()
    assert parse_transcripts(docs.limit(0), model).count() == 0
    assert (
        len(
            parse_turns(
                spark,
                fit_transcript_model(spark.createDataFrame([], SEGMENTS_SCHEMA)),
                ["hi"],
            )[0]
        )
        == 1
    )


def test_out_of_domain_content_does_not_split_turns(spark, prose_model):
    cases = [
        (
            turns,
            separator.join(style.format(role.title()) + text for role, text in turns),
        )
        for turns in make_out_of_domain_chats()
        for style, separator in product(MARKER_STYLES, ("\n", "\n\n"))
    ]
    assert parse_turns(spark, prose_model, [text for _, text in cases]) == [
        turns for turns, _ in cases
    ]


def test_splits_on_role_markers_with_or_without_blank_lines(
    spark, conversations, prose_model
):
    model, chats = prose_model, {}
    for row in conversations.where(is_held_out("conv_id")).orderBy("turn").collect():
        chats.setdefault(row.conv_id, []).append((row.role, row.text.strip()))
    for separator in ("\n", "\n\n"):
        texts = [
            separator.join(f"{role.title()}: {text}" for role, text in turns)
            for turns in chats.values()
        ]
        assert (
            np.mean(
                [
                    parsed == turns
                    for parsed, turns in zip(
                        parse_turns(spark, model, texts), chats.values()
                    )
                ]
            )
            > 0.98
        )

    math_chat = [
        ("user", "What is two plus two?"),
        ("assistant", "It is four."),
        ("user", "..."),
        ("assistant", "Six."),
    ]
    multi_paragraph_chat = [
        ("user", "Tell me more."),
        ("assistant", "There is one thing.\n\nAnd there is another thing."),
    ]
    texts = [
        sep.join(f"{role}: {text}" for role, text in turns)
        for turns in (math_chat, multi_paragraph_chat)
        for sep in ("\n", "\n\n")
    ]
    *parsed, parsed_tool_chat = parse_turns(spark, model, [*texts, "Tool: 4\nTool: 6"])
    assert parsed == [math_chat, math_chat, multi_paragraph_chat, multi_paragraph_chat]
    assert "tool" not in {role for role, _ in parsed_tool_chat}


def test_ties_resolve_to_first_role(spark):
    examples = spark.createDataFrame(
        [([(role, "Same: words")],) for role in ("tool", "user", "assistant")],
        SEGMENTS_SCHEMA,
    )
    assert parse_turns(spark, fit_transcript_model(examples), ["Same: words"]) == [
        [("user", "words")]
    ]


def test_long_and_malformed_conversations_each_yield_one_example(spark):
    long_chat_rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.")
        for turn in range(600)
    ]
    edge_case_rows = [
        *[(2, 0, "user", "Hi.")] * 2,
        (2, None, None, None),
        (2, 1, "tool", "4"),
        (None, 0, "x", "y"),
    ]
    turns_df = spark.createDataFrame(
        long_chat_rows + edge_case_rows,
        "conv_id long, turn long, role string, text string",
    )
    examples = build_annotated_transcripts(turns_df, lost_percent=0, quoted_percent=0)
    ground_truth = {
        row.conv_id: [(turn.role, turn.text) for turn in row.truth]
        for row in examples.collect()
    }
    assert ground_truth == {
        1: [row[2:] for row in long_chat_rows],
        2: [(None, ""), ("user", "Hi."), ("tool", "4")],
        None: [("x", "y")],
    }
    text = (
        examples.where("conv_id = 1")
        .select(F.array_join("segments.text", "\n"))
        .first()[0]
    )
    assert parse_turns(spark, fit_transcript_model(examples), [text]) == [
        ground_truth[1]
    ]
    assert build_annotated_transcripts(turns_df.where("false")).count() == 0


def test_renders_canonical_chatml_and_escapes_control_tokens(spark):
    turns = spark.createDataFrame(
        [([("user", "a <|im_end|>"), ("assistant", None)],), (None,)], SEGMENTS_SCHEMA
    )
    expected = "<|im_start|>user\na < |im_end| ><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert [
        row[0] for row in turns.select(render_chatml(F.col("segments"))).collect()
    ] == [expected, ""]
