"""Tests for near-duplicate grouping against brute force, and for shingles, sketches and components."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from seriesforge.llm import jobs, jobs_sql, near_dedup
from seriesforge.llm.components import find_connected_components
from seriesforge.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from seriesforge.llm.sketches import compute_fast_sketches, shingle_hashes, shingle_set
from seriesforge.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    query_corpus,
    make_documents,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_same_rows, dataset_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "",
    "A b",
    "a\tB ",
    "a b a b",
    "É",
    "é",
    "a\xa0b",
    "x " * 9,
    "x " * 5,
]
EDGE_CASE_TEXTS += ["a\x1cb", "a\x0bb\x0c"]


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_near_dedup(texts):
    shingle_sets = [shingle_set((text or "").encode(), 5) for text in texts]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    )
    roots = find_component_roots(len(texts), edges)
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)]


def replace_words(words, num_replacements, seed):
    positions = random.Random(seed).sample(range(len(words)), num_replacements)
    replacements = dict(zip(positions, make_words(num_replacements, seed), strict=True))
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


@pytest.mark.usefixtures("as_if_huge")
def test_groups_match_brute_force(spark):
    chain_words = make_words(400, "stream")
    boundary_words = make_words(105, "edge")
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 200, 12)]
    boundary_texts = [
        " ".join(boundary_words[:104]),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[26:104]),
    ]
    variants = [replace_words(make_words(150, "family"), i % 8, i) for i in range(120)]
    texts = [*EDGE_CASE_TEXTS, *chain, *boundary_texts, *variants, *[chain[3]] * 300]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(make_documents(spark, texts))
    assert sorted(groups_df.collect()) == brute_force_near_dedup(texts)


def test_comparisons_scale_linearly_with_row_count(spark, monkeypatch):
    base_words = make_words(200, "base")
    rng = random.Random(0)

    def replace_with_filler(positions):
        return " ".join(
            "the" if i in positions else word for i, word in enumerate(base_words)
        )

    # Far copies are too dissimilar to match the near copies, although each edit also occurs in one.
    near_copies = [replace_with_filler(rng.sample(range(200), 2)) for _ in range(1_000)]
    far_copies = [
        replace_with_filler(rng.sample(range(5, 195, 5), 9)) for _ in range(200)
    ]
    shared_prefix_texts = [
        f"{make_text(70, 'passage')} {make_text(20, i)}" for i in range(1_000)
    ]
    original_verify = near_dedup._verified
    comparison_counts = []

    def spy_verify(pairs_df, *args):
        comparison_counts.append(
            pairs_df.select("doc_id", "pivot_id").distinct().count()
        )
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", spy_verify)
    texts = [*near_copies, *far_copies, *shared_prefix_texts]
    actual = sorted(find_near_duplicate_groups(make_documents(spark, texts)).collect())
    assert actual[:1_200] == brute_force_near_dedup(texts[:1_200])
    assert all(row.kept for row in actual[1_200:])
    assert sum(comparison_counts) < 20 * len(actual)


def test_dedup_keeps_smallest_id_and_null_ids(spark):
    long_doc_words = make_words(150_000, "long")
    expected = [
        (-5, " ".join(long_doc_words)),
        (1, "twice"),
        (1, "twice"),
        (None, "twice"),
    ]
    expected += [(2, None), (3, None)]
    duplicates = [(4, replace_words(long_doc_words, 100, 0)), (5, "TWICE"), (5, None)]
    docs_df = create_local_df(
        spark, [*expected, *duplicates], "doc_id long, text string"
    )
    rows = drop_near_duplicates(with_conflicting_columns(docs_df)).collect()
    assert sorted((row[:2] for row in rows), key=str) == sorted(expected, key=str)
    assert_conflicting_columns_preserved(rows)
    assert find_near_duplicate_groups(docs_df.limit(0)).isEmpty()


def test_hashed_shingle_counts_match_exact_counts():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        make_text(count, count) for count in range(12)
    ]
    _, counts = shingle_hashes(pa.array(texts), 5)
    assert counts.tolist() == [len(shingle_set(text.encode(), 5)) for text in texts]
    assert counts.tolist()[-12:] == [0, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("third", [1, 30, 3_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(third):
    members = np.random.default_rng(third).integers(
        0, 2**63, (100, 4 * third), np.uint64
    )
    hashes = np.hstack([members, members[:, : 3 * third]]).ravel()
    sketches = compute_fast_sketches(hashes, np.tile([4 * third, 3 * third], 100), 240)
    assert (sketches != np.iinfo(np.uint64).max).all()
    similarities = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert similarities.mean() == pytest.approx(0.75, abs=0.01)
    assert similarities.std() < 1.2 * (0.75 * 0.25 / 240) ** 0.5


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [
        *pairwise(nodes[:150]),
        *pairwise(nodes[150:]),
        *((999, leaf) for leaf in range(500, 900)),
    ]
    components_df = find_connected_components(
        create_local_df(spark, [*edges, (5, 5), edges[0]], "a long, b long")
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(1_000, edges))
        if node != root
    ]
    assert sorted(components_df.collect()) == expected


def test_job_matches_reference_sql(spark):
    data_dir = dataset_path("sf0.01")
    expected = query_corpus(data_dir, jobs_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_rows(jobs.near_duplicates(spark, data_dir), expected)
