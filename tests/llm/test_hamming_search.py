"""Tests for multi-index hashing against a brute-force Hamming search."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from seriesforge.llm import jobs, jobs_sql
from seriesforge.llm.hamming_search import find_nearest_codes, sign_code
from seriesforge.session import create_local_df
from tests.llm.support import query_corpus, with_conflicting_columns
from tests.support import assert_same_rows, dataset_path

CODE_SCHEMA = "vec_id long, code array<bigint>"


def make_codes_df(spark, codes, bits):
    num_bytes = 8 * -(-bits // 64)
    packed_codes = (
        np.frombuffer(code.to_bytes(num_bytes, "little"), "<i8").tolist()
        for code in codes
    )
    return create_local_df(spark, enumerate(packed_codes), CODE_SCHEMA)


def brute_force_top_k(codes, query_ids, k):
    for query_id in query_ids:
        candidates = [
            ((code ^ codes[query_id]).bit_count(), vec_id)
            for vec_id, code in enumerate(codes)
        ]
        nearest = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, start=1)
        )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("bits", "segment_bits"), [(20, 10), (100, None)])
def test_results_are_exact_with_ties_duplicates_and_bucket_skew(
    spark, bits, segment_bits
):
    rng = random.Random(bits)
    centre = rng.getrandbits(bits)
    codes = [rng.getrandbits(bits) for _ in range(300)] + [centre] * 300
    codes += [centre ^ rng.getrandbits(10) for _ in range(400)]
    rng.shuffle(codes)
    df = make_codes_df(spark, codes, bits)
    result_df = find_nearest_codes(
        df, df.filter("vec_id % 20 = 0"), bits, 4, segment_bits
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(codes, range(0, 1_000, 20), 4)
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (3, None),
        (4, []),
        (5, [None]),
        (6, [1, 1]),
        (7, [256]),
        (None, [0]),
    ]
    df = with_conflicting_columns(
        create_local_df(
            spark, [(0, [0]), (1, [255]), (1, [255]), *invalid_rows], CODE_SCHEMA
        )
    )
    assert sorted(find_nearest_codes(df, df, 8, 5).collect()) == [
        (0, 1, 1, 8),
        (1, 1, 0, 8),
    ]
    assert find_nearest_codes(df.limit(0), df, 8, 5).isEmpty()
    assert find_nearest_codes(df, df.limit(0), 8, 5).isEmpty()


def test_sign_code_packs_least_significant_bit_first(spark):
    vector = [1.0, 0.0, 0.5, *[-1.0] * 60, 2.0, -1.0, 3.0]
    df = create_local_df(spark, [(vector,)], "vector array<float>")
    assert df.select(sign_code(col("vector"), 66)).first()[0] == [5 - 2**63, 2]


def test_hamming_neighbours_job_matches_reference_sql(spark):
    data_dir = dataset_path("sf0.01")
    expected = query_corpus(data_dir, jobs_sql.NEAREST_SIGN_CODES)
    assert_same_rows(jobs.hamming_neighbours(spark, data_dir), expected)
