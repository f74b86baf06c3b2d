"""Tests for line deduplication against a brute-force sliding-window reference."""

import random

import pytest
from pyspark.sql.functions import transform

from seriesforge.llm import line_dedup
from seriesforge.llm.line_dedup import ChunkSettings, remove_repeated_chunks
from seriesforge.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_text,
    uses_python_udf,
    with_conflicting_columns,
    make_words,
)
from tests.support import get_physical_plan

LINE_SEPARATORS = ("\n", "\n\n", "\r\n \n")


def brute_force_line_dedup(texts, min_lines=2):
    """Remove chunks that duplicate an earlier, non-overlapping chunk, plus their trailing blank lines."""
    first_ends, results = {}, []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [idx for idx, line in enumerate(lines) if line.strip()]
        boundaries = [0, *non_blank_indices[1:], len(lines)]
        for n in range(len(non_blank_indices) - min_lines + 1):
            first = non_blank_indices[n]
            last = non_blank_indices[n + min_lines - 1]
            first_end = first_ends.setdefault(
                tuple(lines[first : last + 1]), (doc_id, last)
            )
            if first_end < (doc_id, first):
                removed_indices.update(range(boundaries[n], boundaries[n + min_lines]))
        remaining_lines = [
            line for idx, line in enumerate(lines) if idx not in removed_indices
        ]
        results.append(("\n".join(remaining_lines), len(removed_indices)))
    return results


def run_line_dedup(spark, texts, settings=ChunkSettings()):
    rows = sorted(
        remove_repeated_chunks(make_documents(spark, texts), settings).collect()
    )
    return [(row.text, row.removed_lines) for row in rows]


@pytest.fixture(scope="module")
def patchwork():
    """Generate texts that mix shared passages, unique lines and blank lines."""
    rng = random.Random(0)
    passages = [make_words(rng.randrange(1, 25), idx) for idx in range(12)]

    def make_segment(seed):
        return rng.choice(
            [rng.choice(passages), make_words(rng.randrange(4), seed), ["", " "]]
        )

    texts = [
        [line for part in range(5) for line in make_segment((doc_id, part))]
        for doc_id in range(150)
    ]
    return ["\n".join(lines) for lines in texts] + [
        "\n".join(make_words(12, "hot"))
    ] * 300


@pytest.mark.usefixtures("as_if_huge")
def test_keeps_first_occurrence_of_each_chunk(spark, patchwork):
    expected = brute_force_line_dedup(patchwork)
    assert sum(removed_count for _, removed_count in expected[:150]) > 500
    assert run_line_dedup(spark, patchwork) == expected


@pytest.mark.usefixtures("as_if_huge", "plain_shuffles")
def test_large_corpus_is_shuffled_only_once(spark, patchwork, tmp_path):
    with_conflicting_columns(make_documents(spark, patchwork)).write.parquet(
        f"{tmp_path}/corpus"
    )
    result_df = remove_repeated_chunks(spark.read.parquet(f"{tmp_path}/corpus"))
    rows = sorted(result_df.collect())
    assert [(row.text, row.removed_lines) for row in rows] == brute_force_line_dedup(
        patchwork
    )
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_fingerprint_collisions_do_not_remove_distinct_chunks(
    spark, patchwork, monkeypatch
):
    original_chunks = line_dedup._chunks

    def make_colliding_chunks(settings):
        return transform(
            original_chunks(settings),
            lambda chunk: chunk.withField("fingerprint", chunk.fingerprint % 5),
        )

    monkeypatch.setattr(line_dedup, "_chunks", make_colliding_chunks)
    assert run_line_dedup(spark, patchwork[:150]) == brute_force_line_dedup(
        patchwork[:150]
    )


def test_detects_duplicate_passage_at_any_offset(spark):
    passage = make_words(80, "passage")
    unique_lines = [make_words(offset + 1, offset) for offset in range(8)]
    texts = ["\n".join([*lines[1:], *passage, lines[0]]) for lines in unique_lines]
    first_result, *later_results = run_line_dedup(spark, texts)
    assert first_result == (texts[0], 0)
    for (text, removed_count), lines in zip(
        later_results, unique_lines[1:], strict=True
    ):
        assert removed_count > 60
        assert set(lines) <= set(text.split("\n"))
        removed_indices = [idx for idx, line in enumerate(passage) if line not in text]
        assert removed_indices == list(
            range(removed_indices[0], removed_indices[-1] + 1)
        )


def test_removes_entire_short_passage_between_unique_lines(spark):
    texts, expected = [], []
    for count in range(2, 9):
        for sep in LINE_SEPARATORS:
            passage = sep.join(
                make_text(30, (count, sep, line)) for line in range(count)
            )
            unique = [make_text(30, (count, sep, "own", line)) for line in range(4)]
            texts += [
                f"{unique[0]}\n{passage}\n{unique[1]}",
                f"{unique[2]}\n{passage}\n{unique[3]}",
            ]
            expected += [
                (texts[-2], 0),
                (f"{unique[2]}\n{unique[3]}", passage.count("\n") + 1),
            ]
    assert run_line_dedup(spark, texts) == expected


def test_handles_surrounding_blank_lines_and_duplicates_within_document(spark):
    cases = {
        "a\nb": ("a\nb", 0),
        "\na\nb\n\nc": ("c", 4),
        "d\na\nb\ne\na\nb\nf": ("d\ne\nf", 4),
        "g\nh\ng\nh\ng": ("g\nh", 3),
        "x\nx\nx": ("x\nx\nx", 0),
        "y\ny\ny\ny\ny": ("y\ny", 3),
    }
    assert run_line_dedup(spark, list(cases)) == list(cases.values())


def test_removes_all_lines_from_duplicate_documents(spark):
    texts = [
        sep.join(make_words(count, (count, sep)))
        for count in range(2, 40)
        for sep in LINE_SEPARATORS
    ]
    expected_duplicates = [("", text.count("\n") + 1) for text in texts]
    assert (
        run_line_dedup(spark, texts * 2)
        == [(text, 0) for text in texts] + expected_duplicates
    )


def test_keeps_single_shared_line(spark):
    texts = [
        "\n".join([*make_words(i % 4, i), "Home", *make_words(i % 3, -i)])
        for i in range(1, 60)
    ]
    assert run_line_dedup(spark, texts) == [(text, 0) for text in texts]


@pytest.mark.parametrize("shortest", [1, 4])
def test_respects_min_lines_setting(spark, patchwork, shortest):
    texts = patchwork[:150]
    assert run_line_dedup(
        spark, texts, ChunkSettings(min_lines=shortest)
    ) == brute_force_line_dedup(texts, shortest)


def test_handles_edge_case_rows_and_preserves_columns(spark):
    text = "\n".join(make_words(40, "text"))
    long_text = "\n".join(make_words(100_000, "long"))
    unchanged_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "\n\n\n"),
        (5, "\n\n\n"),
        (6, "a"),
        (7, "a"),
    ]
    unchanged_rows += [(8, text), (8, text), (8, long_text)]
    docs_df = create_local_df(
        spark,
        [*unchanged_rows, (None, text), (9, long_text)],
        "doc_id long, text string",
    )
    result_df = remove_repeated_chunks(with_conflicting_columns(docs_df))
    assert not uses_python_udf(result_df)
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows if not row.removed_lines) == sorted(
        unchanged_rows
    )
    removed_counts = {
        row.doc_id: row.removed_lines for row in rows if row.removed_lines
    }
    assert removed_counts == {None: 40, 9: 100_000}
    assert_conflicting_columns_preserved(rows)
    assert remove_repeated_chunks(docs_df.limit(0)).isEmpty()
