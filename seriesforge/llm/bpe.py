"""Byte-level BPE encoding and decoding.

Each task splits its batch of texts into words and encodes each distinct word once. The symbols of
all words are stored in one flat array, and each NumPy pass merges the lowest-ranked pair in every
word. No shuffle is required.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesforge.llm.batches import apply_arrow_udf, sanitize_text, to_lists
from seriesforge.llm.bpe_words import build_character_classes, split_words

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer (under 3 MB for 50,000 tokens)."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: pa.BinaryArray
    added_tokens: dict[str, int]
    kinds: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a tokenizer's JSON file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

        Only the submitting machine needs the file. Options that would change the result and are
        not implemented raise ``ValueError``; truncation and padding are never applied.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        byte_decoder = _build_byte_decoder()
        id_to_bytes = {
            id_: bytes(map(byte_decoder.get, t))
            for t, id_ in vocab.items()
            if t not in added_tokens
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in added_tokens.items()}
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            byte_ids=np.array([vocab[char] for char in byte_decoder], np.int32),
            # Append a maximal sentinel key so binary search results are always in bounds.
            pair_keys=np.append(np.sort(keys), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(keys), _NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            token_bytes=pa.array(
                [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
            ),
            added_tokens=added_tokens,
            kinds=build_character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts into lists of token ids."""
        words, word_offsets = split_words(
            texts.to_pylist(), self.kinds, self.added_tokens
        )
        dict_encoded = words.dictionary_encode()
        tokens = self._merge(*self._symbols(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        return to_lists(tokens.values, np.diff(tokens.offsets.to_numpy()[word_offsets]))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists into texts."""
        ids = pc.fill_null(token_ids.flatten(), -1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.token_bytes)))
        token_bytes = pc.fill_null(self.token_bytes.take(valid_ids), b"")
        lengths = pc.fill_null(token_ids.value_lengths(), 0).to_numpy()
        byte_strings = pc.binary_join(to_lists(token_bytes, lengths), b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _symbols(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols (one per byte or added token) and their count per word."""
        added_idx = pc.index_in(words, pa.array(list(self.added_tokens), pa.binary()))
        masked_words = pc.if_else(added_idx.is_valid(), b"?", words)
        lengths = pc.binary_length(masked_words).to_numpy()
        flat_bytes = pc.binary_join(to_lists(masked_words, [len(masked_words)]), b"")[
            0
        ].as_py()
        symbols = self.byte_ids[np.frombuffer(flat_bytes, np.uint8)]
        added_ids = np.array(list(self.added_tokens.values()))[
            added_idx.drop_null().to_numpy()
        ]
        symbols[np.cumsum(lengths)[np.asarray(added_idx.is_valid())] - 1] = added_ids
        return symbols, lengths

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply BPE merges to all words at once, excluding fully merged words from later passes."""
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished_word_ids = [word_ids[:0]]
        finished_symbols = [symbols[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word_ids[1:] != word_ids[:-1]))
            sizes = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            finished_word_ids.append(word_ids[~is_active])
            finished_symbols.append(symbols[~is_active])

            merge_idx = _drop_overlapping_positions(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols, word_ids, stale_idx)

        word_ids = np.concatenate(finished_word_ids)
        ordered_symbols = np.concatenate(finished_symbols)[
            np.argsort(word_ids, kind="stable")
        ]
        return to_lists(ordered_symbols, np.bincount(word_ids, minlength=len(lengths)))

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs starting at ``positions``, using binary search."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pairs = pa.array(
            symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[key_idx] == keys, self.pair_ranks[key_idx], _NO_MERGE
        )
        is_same_word = (next_positions > positions) & (
            word_ids[next_positions] == word_ids[positions]
        )
        return np.where(is_same_word, ranks[pairs.indices.to_numpy()], _NO_MERGE)


def encode_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids, matching the tokenizers library with no special tokens inserted.

    Texts are never truncated, and null or empty text yields an empty list. An added token that
    appears literally in the text is encoded as that token. All rows are preserved, including
    duplicates. Task memory scales with the batch size or the longest text.
    """
    token_ids = apply_arrow_udf(
        df.sparkSession, vocabulary.encode, "array<int>", sanitize_text(text_col)
    )
    return df.withColumn(into, token_ids)


def decode_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Add a column of text decoded from each row's token ids, including added tokens.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    text = apply_arrow_udf(df.sparkSession, vocabulary.decode, "string", col(ids_col))
    return df.withColumn(into, text)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaa", by keeping every other position from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to byte values.

    Printable Latin-1 bytes represent themselves; space and the rest are remapped from U+0100 up.
    """
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    remapped = {byte: 256 + i for i, byte in enumerate(unprintable)}
    return {chr(remapped.get(byte, byte)): byte for byte in range(256)}


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
