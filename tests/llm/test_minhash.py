import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.arrays import mix64
from barloom.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from barloom.llm.sketches import compute_similarity_sketches
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    find_connected_components,
    documents,
    ascii_lower,
    generate_words,
)


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def generate_near_duplicates(rng):
    """Generate edit chains with many pairs near the threshold, plus unrelated texts that share a passage."""
    tokenized_texts, shared_passage = [], generate_words(rng, 40)
    for _ in range(6):
        variants = [generate_words(rng, rng.randrange(60, 120))]
        for _ in range(40):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
            variants.append(words)
        tokenized_texts += variants
    tokenized_texts += [
        shared_passage + generate_words(rng, rng.randrange(4, 25)) for _ in range(60)
    ]
    rng.shuffle(tokenized_texts)
    return [" ".join(words) for words in tokenized_texts]


@pytest.mark.parametrize("tile_shingles", [250_000, 1500])
def test_clusters_match_brute_force(spark, request, tile_shingles):
    if tile_shingles == 1500:
        request.getfixturevalue("no_broadcasts")
    texts = generate_near_duplicates(random.Random(tile_shingles))
    shingle_sets = [shingles(text) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = find_connected_components(range(len(shingle_sets)), similar_pairs)
    result = collect_by_id(
        cluster_near_duplicates(
            documents(spark, texts), MinHashConfig(tile_shingles=tile_shingles)
        )
    )
    assert 20 < len(set(expected.values())) < 250
    assert {doc_id: row["component_id"] for doc_id, row in result.items()} == expected
    assert all(
        row["n_shingles"] == len(shingle_sets[doc_id])
        and row["kept"] == (expected[doc_id] == doc_id)
        for doc_id, row in result.items()
    )


@pytest.mark.parametrize("size", [1, 4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    paired_sets = [
        np.arange(start, start + 3 * size) + pair_index * 10**6
        for pair_index in range(200)
        for start in (0, size)
    ]
    sketches = compute_similarity_sketches(
        mix64(np.concatenate(paired_sets)), 3 * size * np.arange(401), 128
    )
    estimated_similarity = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != 2**64 - 1).all()
    assert (
        abs(estimated_similarity.mean() - 0.5) < 0.015
        and estimated_similarity.std() < 0.055
    )


def test_parity_filter_keeps_all_matches_and_prunes_dissimilar_pairs():
    rng = random.Random(5)
    texts = generate_near_duplicates(rng)[:150] + [
        " ".join(map(str, range(count)))
        for count in (1, 5, 17, 20, 21, 25, 130, 135, 170)
    ]
    shingle_sets = [shingles(text) for text in texts]
    set_features = MinHashConfig().full_sets(pa.array(texts))
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    left = set_features.take(pairs[:, 0])
    right = set_features.take(pairs[:, 1])
    columns = (
        side.field(name) for name in ("parities", "set_size") for side in (left, right)
    )
    is_candidate = MinHashConfig().may_link(*columns).to_numpy(zero_copy_only=False)
    similarity = np.array(
        [
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            for a, b in pairs
        ]
    )
    assert (similarity >= 0.75).sum() > 50 and is_candidate[similarity >= 0.75].all()
    assert not is_candidate[similarity < 0.6].any()


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(0), 150_000))
    rows = [
        (1, "Two words"),
        (1, "Two words"),
        (2, "two\tWORDS\n"),
        (3, "two words more"),
        (4, None),
        (5, None),
        (6, " "),
    ]
    rows += [
        (7, " "),
        (None, "two words"),
        (8, "É"),
        (9, "é"),
        (10, long_text),
        (11, f"{long_text} end"),
    ]
    rows += [
        (12, "a b c d e f g"),
        (13, "a b c d e f g h"),
        (14, "p q r s t u"),
        (15, "p q r s t u v"),
    ]
    docs_df = documents(spark, rows)
    result_df = drop_near_duplicates(docs_df)
    assert_columns_preserved(result_df, docs_df)
    assert sorted(row.doc_id or 0 for row in result_df.collect()) == [
        0,
        1,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        12,
        14,
        15,
    ]
    assert cluster_near_duplicates(docs_df.limit(0)).count() == 0
