"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from seriesforge.llm import jobs
from seriesforge.llm.bpe import Vocabulary, decode_tokens, encode_texts
from seriesforge.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tests.support import dataset_path, get_physical_plan, read_landed

EDGE_CASE_FRAGMENTS = [
    *"'sa1!é \n\t\0\x1c\x85\xa0😀",
    "re",
    "'ll",
    "  ",
    "aaaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def expected_ids(tokenizer, texts):
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.text(), min_size=1, max_size=8))
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == expected_ids(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_word_boundaries_match_reference(vocabulary, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(5_000)
    ]
    characters = (
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 13)
        if code_point >> 11 != 0x1B
    )
    texts += [f"a{character}'s 1{character}'s" for character in characters]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_ids(
        library, texts
    )


def test_handles_edge_case_texts_and_preserves_columns(spark, vocabulary, library):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=30_000))
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a" * 100_001,
        long_word,
        "long text. " * 300_000,
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents(spark, texts)), vocabulary
    )
    rows = sorted(decode_tokens(encoded_df, vocabulary, into="decoded").collect())
    assert [row.token_ids for row in rows] == expected_ids(
        library, [text or "" for text in texts]
    )
    assert [(row.text, row.decoded) for row in rows] == [
        (text, text or "") for text in texts
    ]
    assert_conflicting_columns_preserved(rows)
    assert encode_texts(make_documents(spark, []), vocabulary).isEmpty()


def test_decoding_handles_truncated_characters_and_unknown_ids(
    spark, vocabulary, library
):
    truncated_ids = expected_ids(library, ["a😀"])[0][:-1]
    id_lists = [truncated_ids, [64, None, -1, 99_999, 65], None, [50_256]]
    encoded_df = create_local_df(spark, zip(id_lists), "token_ids array<int>")
    rows = decode_tokens(encoded_df, vocabulary).collect()
    assert [row.text for row in rows] == [
        library.decode(truncated_ids),
        "ab",
        "",
        "<|endoftext|>",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_job_hashes_every_document_and_encodes_once(spark, library):
    documents = read_landed(dataset_path("sf0.01"), "documents").to_pydict()

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = zip(
        documents["doc_id"], documents["text"], expected_ids(library, documents["text"])
    )
    expected = [
        (i, len(ids), hash_text(",".join(map(str, ids))), hash_text(t))
        for i, t, ids in encoded
    ]
    result_df = jobs.token_round_trip(spark, dataset_path("sf0.01"))
    assert get_physical_plan(result_df).count(") ArrowEvalPython") == 2
    assert sorted(result_df.collect()) == sorted(expected)
