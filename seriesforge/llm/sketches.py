"""Word shingling and fast similarity sketches for batches of texts.

Texts are split on ASCII whitespace, with A to Z lower-cased. The sketch follows Dahlgaard, Knudsen
and Thorup, "Fast Similarity Sketching" (2017): the sketches of two sets match in a coordinate with
a probability equal to their Jaccard similarity, and the number of matches obeys Chernoff bounds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from seriesforge.functions.vectors import splitmix64
from seriesforge.llm.batches import hash_seeds

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = np.uint64(48)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles; a shorter text's words form a single shingle."""
    words = text.lower().split()
    return set(
        zip(*(words[start:] for start in range(min(width, len(words)))), strict=False)
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return every text's ``shingle_set`` as 64-bit hashes in one flat array, and the set sizes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    token_ids = encoded.indices.to_numpy()
    is_word = (vocab != b"")[token_ids]
    word_hashes = vocab_hashes[token_ids[is_word]]
    text_idx = tokens.value_parent_indices().to_numpy()[is_word]

    word_counts = np.bincount(text_idx, minlength=len(texts))
    words_left = np.cumsum(word_counts)[text_idx] - np.arange(len(word_hashes))
    window_hashes = word_hashes
    for step in range(1, width):
        window_hashes = np.where(
            words_left > step,
            splitmix64(window_hashes) + np.roll(word_hashes, -step),
            window_hashes,
        )
    shingles = window_hashes[
        (words_left >= width) | (words_left == word_counts[text_idx])
    ]
    end_offsets = np.cumsum(
        np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    )
    shingle_sets = [
        _deduplicate_sorted(part) for part in np.split(shingles, end_offsets[:-1])
    ]
    return np.concatenate(shingle_sets), np.array(
        [len(hashes) for hashes in shingle_sets]
    )


def compute_fast_sketches(
    hashes: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a sketch of ``num_bins`` bins per set; every bin of a non-empty set is filled.

    Each of the first ``num_bins`` passes hashes every element to a random bin, and each later pass
    assigns all elements to one fixed bin. A bin keeps the minimum value from the first pass that
    fills it. A set is skipped once all its bins are filled, so a large set needs a single pass.
    """
    sketches = np.full((len(counts), num_bins), _EMPTY, np.uint64)
    active_sets = np.flatnonzero(counts)
    row_offsets = np.repeat(active_sets * num_bins, counts[active_sets])
    for pass_idx, seed in enumerate(hash_seeds(2 * num_bins)):
        if not len(active_sets):
            break
        seeded_hashes = splitmix64(hashes ^ seed)
        bins = (
            (seeded_hashes % np.uint64(num_bins)).astype(np.int64)
            if pass_idx < num_bins
            else pass_idx - num_bins
        )
        values = np.uint64(pass_idx) << _VALUE_BITS | seeded_hashes >> (
            np.uint64(64) - _VALUE_BITS
        )
        np.minimum.at(sketches.ravel(), row_offsets + bins, values)

        has_empty_bins = (sketches[active_sets] == _EMPTY).any(axis=1)
        element_mask = np.repeat(has_empty_bins, counts[active_sets])
        active_sets = active_sets[has_empty_bins]
        hashes = hashes[element_mask]
        row_offsets = row_offsets[element_mask]
    return sketches


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
