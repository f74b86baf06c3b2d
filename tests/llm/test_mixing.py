"""Tests for water-filling targets against a Python reference, and for sampling accuracy."""

import random
import re
from collections import Counter, defaultdict

import pytest

from seriesforge.llm import jobs
from seriesforge.llm.mixing import MixSettings, mix_documents, with_repeats
from seriesforge.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import dataset_path, read_landed

SCHEMA = "doc_id long, source string, text string"


def expected_targets(sizes, weights, max_epochs=3):
    targets, budget, uncapped = (
        dict.fromkeys(sizes, 0),
        sum(sizes.values()),
        dict(weights),
    )
    while uncapped:
        targets |= {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            break
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets


def assert_meets_targets(rows):
    """Assert that each source meets its target, with weights cycling through 5, 2, 1.

    Rows are (source, text, size, source_size, target, repeats).
    """
    by_source = defaultdict(list)
    for source, text, size, *rest in rows:
        assert size == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        by_source[source].append((size, *rest))
    sizes = {
        source: sum(size for size, *_ in group) for source, group in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted_sources)}
    )
    for source, group in by_source.items():
        word_counts, source_sizes, actual_targets, repeats = zip(*group, strict=True)
        assert set(source_sizes) == {sizes[source]}
        assert actual_targets == pytest.approx([targets[source]] * len(group))
        assert max(repeats) <= min(3, min(repeats) + 1)
        sampled_words = sum(
            size * count for size, count in zip(word_counts, repeats, strict=True)
        )
        assert abs(sampled_words - targets[source]) <= max(word_counts) / 2 + 1e-6


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a corpus with a dominant source, small ones capped successively, and one with no words."""
    rng = random.Random(0)
    counts = {
        "Z": 3,
        "a": 6_000,
        "b": 700,
        "": 40,
        "é": 300,
        "～": 900,
        "😀": 150,
        None: 500,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, source, "w\xa0w\t" * rng.randrange(30)) for i, source in enumerate(sources)
    ]
    edge_cases = [(-1, "silent", None), (-2, "silent", " "), (None, "a", "x")]
    return create_local_df(spark, rows + edge_cases, SCHEMA)


@pytest.mark.usefixtures("as_if_huge")
def test_meets_targets_regardless_of_partitioning(skewed):
    columns = "source", "text", "size", "source_size", "target", "repeats"
    first_df, second_df = (
        with_repeats(skewed.repartition(n), MixSettings((5, 2, 1))) for n in (2, 7)
    )
    assert not uses_python_udf(first_df)
    assert_meets_targets(first_df.select(*columns).collect())
    assert Counter(first_df.collect()) == Counter(second_df.collect())


def test_mix_repeats_rows_unchanged_and_depends_on_seed(skewed):
    docs_df = with_conflicting_columns(skewed)
    mixes = (
        MixSettings({"a": 1, "Z": 1, None: 1}, budget=0.5, max_epochs=2, seed=seed)
        for seed in (1, 2)
    )
    first, second = (mix_documents(docs_df, mix).collect() for mix in mixes)
    assert set(first) <= set(docs_df.collect())
    assert_conflicting_columns_preserved(first)
    assert {(row.source, count) for row, count in Counter(first).items()} == {
        ("a", 1),
        ("Z", 2),
        (None, 2),
    }
    assert set(first) != set(second)


def test_handles_empty_input_null_text_and_duplicate_rows(spark):
    assert with_repeats(create_local_df(spark, [], SCHEMA), MixSettings((1,))).isEmpty()
    assert mix_documents(
        create_local_df(spark, [(1, None, None)], SCHEMA), MixSettings((1,))
    ).isEmpty()
    duplicates_df = create_local_df(spark, [(1, "a", "word " * 500_000)] * 2, SCHEMA)
    assert mix_documents(duplicates_df, MixSettings((1,), budget=9)).count() == 6
    with pytest.raises(ValueError, match="negative"):
        MixSettings((1, -1))


def test_job_meets_targets_for_landed_sources(spark):
    table = read_landed(dataset_path("sf0.01"), "documents")
    docs_by_id = {row["doc_id"]: row for row in table.to_pylist()}
    rows = jobs.source_mix(spark, dataset_path("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    assert all(row.taken == row.size * row.repeats for row in rows)
    assert_meets_targets(
        (
            docs_by_id[r.doc_id]["source"],
            docs_by_id[r.doc_id]["text"],
            *r[1:4],
            r.repeats,
        )
        for r in rows
    )
