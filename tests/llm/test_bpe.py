import hashlib
import os
import random
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.llm import bpe, queries
from barloom.llm.pieces import SPLIT_PATTERN
from tests.llm.corpus import collect_by_id, documents

ranks = cache(bpe.read_ranks)
FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "a",
    "tion",
    "é",
    "7",
    "٣",
    "!",
    "中",
    "😀",
    "\0",
]


@cache
def encoder(leaf_bytes):
    return bpe.TreeEncoder(ranks(), leaf_bytes)


@cache
def library():
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    ),
    st.sampled_from([1, 3, 8]),
)
def test_tree_encoder_matches_tiktoken(texts, leaf_bytes):
    assert encoder(leaf_bytes).encode(pa.array(texts)).to_pylist() == [
        library().encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize(
    "text",
    ["a" * 4001, "x" + "=" * 3000, " " * 2049 + "x", "ab" * 999 + "a", "<|endoftext|>"],
)
def test_windows_expand_for_cascading_merges(text):
    assert encoder(8).encode(pa.array([text])).to_pylist() == [
        library().encode_ordinary(text)
    ]


@pytest.mark.parametrize("character", ["a", " ", "=", "."])
def test_long_single_character_runs_avoid_large_heap_merges(monkeypatch, character):
    piece_lengths = [0]
    original_merge = bpe._merge_by_heap
    monkeypatch.setattr(
        bpe,
        "_merge_by_heap",
        lambda piece, ranks: piece_lengths.append(len(piece))
        or original_merge(piece, ranks),
    )
    long_ids, short_ids = (
        encoder(8)
        .encode(pa.array([character * 5_000_003, character * 20_035]))
        .to_pylist()
    )
    assert short_ids == library().encode_ordinary(character * 20_035)
    assert (
        long_ids[:99] + long_ids[-99:] == short_ids[:99] + short_ids[-99:]
        and library().decode(long_ids) == character * 5_000_003
    )
    assert max(piece_lengths) <= 512


@pytest.mark.parametrize("seed", range(20))
def test_batched_merges_match_sequential_merges_for_any_rank_order(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    random_ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *rng.sample(multibyte_tokens, 45)]
        )
    }
    reference = tiktoken.Encoding(
        "made-up",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=random_ranks,
        special_tokens={},
    )
    for text in (
        "a" * 1001,
        "ab" * 500,
        "aab" * 300 + "b" * 333,
        "".join(rng.choices("ab", k=700)),
    ):
        assert list(
            bpe.TreeEncoder(random_ranks)._merge_wide(text.encode())
        ) == reference.encode_ordinary(text)


def test_split_pattern_matches_tokenizer_readme():
    assert (
        f'r"""{SPLIT_PATTERN}"""'
        in Path(os.environ["TOKENIZER_DIR"], "README.md").read_text()
    )


@pytest.mark.parametrize("plane", range(17))
def test_pretokenization_matches_tiktoken_for_every_code_point(plane):
    # The suffix reveals the character's class: a contraction stays intact after a letter or number, but not a symbol.
    characters = [
        chr(code_point)
        for code_point in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{char}'s 1{char}  {char}\n" for char in characters[offset::64])
        for offset in range(64)
    ]
    assert encoder(8).encode(
        pa.array(texts)
    ).to_pylist() == library().encode_ordinary_batch(texts)


def test_edge_case_rows_round_trip(spark):
    texts = [None, "", "same", "same", "naïve 中文 text's end\n" * 120_000]
    docs = (
        documents(spark, texts)
        .select("text")
        .union(spark.sql("SELECT string(X'61FF20E4B8')"))
    )
    tokens = docs.withColumn("ids", bpe.encode_text(spark, ranks(), F.col("text")))
    matches_input = bpe.decoded(spark, ranks(), F.col("ids")) == F.coalesce(
        "text", F.lit("")
    ).cast("binary")
    assert [
        tuple(row) for row in tokens.select(F.size("ids") > 0, matches_input).collect()
    ] == [(False, True)] * 2 + [(True, True)] * 4
    assert (
        documents(spark, [])
        .select(bpe.round_trip(spark, ranks(), F.col("text")))
        .collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([ranks()[b"a"]],), ([10**6],), ([1, None],), ([-1],), (None,)],
        "ids array<int>",
    )
    assert [
        row[0]
        for row in ids_df.select(bpe.decoded(spark, ranks(), F.col("ids"))).collect()
    ] == [b"a", None, None, None, b""]


def test_round_trip_query_hashes_match_tiktoken(spark, sample_corpus):
    result = collect_by_id(queries.bpe_round_trip(spark, sample_corpus))
    for doc in pq.read_table(f"{sample_corpus}/documents.parquet").to_pylist():
        ids = library().encode_ordinary(doc["text"])
        row = result[doc["doc_id"]]
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
