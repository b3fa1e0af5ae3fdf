"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.count_tree import CountTree
from starmart.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similar_pairs,
    cluster_documents,
)
from starmart.llm.shingles import shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    lower_ascii,
    make_text_df,
    prose,
    min_node_per_component,
    table,
    split_words,
)

# Use tiles small enough that every near-duplicate cluster spans several of them.
SMALL_TILES = JoinSettings(groups=64, tile_load=2_000, sketch_bits=16)


def make_shingles(text):
    words = split_words(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def brute_force_links(sets):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_a, base_b, shared_prefix, long_text = (
        prose(rng, n) for n in (150, 150, 100, 30_000)
    )
    revisions = [prose(rng, 120)]
    for _ in range(25):
        revisions.append(replace_random_words(rng, revisions[-1], 2))
    unique_words = [f"w{i}" for i in range(104)]
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *("two words", "école", "École", "a a a a a a a", "A a a a a"),
        *(replace_random_words(rng, base_a, rng.randint(0, 5)) for _ in range(90)),
        *(replace_random_words(rng, base_b, 2) for _ in range(40)),
        *(f"{shared_prefix} {prose(rng, rng.randint(1, 30))}" for _ in range(50)),
        *revisions,
        *(
            long_text,
            replace_random_words(rng, long_text, 500),
            replace_random_words(rng, long_text, 1_000),
        ),
        # The second text shares exactly 80 of the first text's 100 shingles; the third shares 79.
        *(
            " ".join(words)
            for words in (unique_words, unique_words[:84], unique_words[21:])
        ),
        *(prose(rng, rng.randint(3, 200)) for _ in range(40)),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "join", [JoinSettings(sketch_bits=9), SMALL_TILES], ids=["rare", "common"]
)
def test_clusters_match_brute_force(spark, texts, join):
    shingles = [make_shingles(text) for text in texts]
    cluster_ids = min_node_per_component(range(len(texts)), brute_force_links(shingles))
    expected = [
        (i, len(shingles[i]), cluster_ids[i], cluster_ids[i] == i)
        for i in range(len(texts))
    ]
    assert (
        sorted(cluster_documents(make_text_df(spark, texts), join).collect())
        == expected
    )


def test_similar_pairs_finds_all_links_between_distinct_sets(spark, texts):
    pairs_df, members_df = similar_pairs(make_text_df(spark, texts), SMALL_TILES)
    node_ids = dict(members_df.collect())
    links = brute_force_links([make_shingles(text) for text in texts])
    expected = {
        tuple(sorted((node_ids[a], node_ids[b])))
        for a, b in links
        if node_ids[a] != node_ids[b]
    }
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (prose(rng, 80) for _ in range(3))
    rows = [
        *[(1, text_a, "x")] * 2,
        (2, replace_random_words(rng, text_a, 1), "y"),
        *[(None, text_a, "z")] * 2,
        (3, text_b, None),
        *((7, text, "two texts") for text in (text_b, text_c)),
        (5, text_c, "tied to 3 by 7"),
        (8, None, "blank"),
        (9, None, "blank"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, place string")
    )
    assert Counter(deduplicated_df.collect()) == Counter(
        [rows[0], *rows[3:6], *rows[-2:]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_documents(make_text_df(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\x00", max_size=60), min_size=1, max_size=6))
def test_shingle_encoding_preserves_intersection_sizes(sample_texts):
    code_sets = [
        set(codes.tolist()) for codes in shingle_sets(pa.array(sample_texts), 5)
    ]
    shingles = [make_shingles(text) for text in sample_texts]
    assert [len(a & b) for a in code_sets for b in code_sets] == [
        len(a & b) for a in shingles for b in shingles
    ]


def build_count_tree(sets, n_groups):
    counts = np.array(
        [np.bincount([t % n_groups for t in s], minlength=n_groups) for s in sets]
    )
    return CountTree(counts, counts.sum(axis=1), np.ones(len(sets), bool), 80)


def test_count_bound_prunes_most_pairs_without_false_negatives():
    rng = random.Random(3)
    sets = [set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(300)]
    candidates = {
        tuple(sorted(pair))
        for pair in build_count_tree(sets, 8).all_links(lambda a, b: True)
    }
    assert brute_force_links(sets) <= candidates
    assert len(candidates) < 0.15 * 300 * 299 / 2


def test_near_duplicates_require_one_verification_each():
    sets = [set(range(100)) - {i % 100} | {1000 + i} for i in range(500)]
    verified_pairs = []
    component_ids = build_count_tree(sets, 64).components(
        lambda a, b: verified_pairs.append((a, b)) or True
    )
    assert len(set(component_ids)) == 1 and len(verified_pairs) == 499
