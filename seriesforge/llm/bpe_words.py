"""Byte-level BPE pre-tokenizer: splits a batch of texts into the words within which merges apply.

A word is an English contraction suffix, a run of whitespace, or a run of letters, of digits or of
other symbols with an optional leading space.
"""

import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import regex

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
_CONTRACTION = regex.compile("'s|'t|'re|'ve|'m|'ll|'d")
# Letters and digits added after Unicode 16. The tokenizers library treats them as other symbols.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF
    1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def build_character_classes() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, digit, whitespace or other."""
    utf32_bytes = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    all_chars = utf32_bytes.decode("utf-32-le", errors="surrogatepass")
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _DIGIT: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for span in _NEWER_CODE_POINTS.split():
        first, _, last = span.partition("-")
        char_classes[int(first, 16) : int(last or first, 16) + 1] = _OTHER
    return char_classes


def split_words(
    texts: list[str], char_classes: np.ndarray, added_tokens: Collection[str]
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all words as UTF-8, with the offset of each text's first word plus a final end offset.

    The strings in ``added_tokens`` are matched first, and each becomes a single word.
    """
    joined_text = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(joined_text) + 1, bool)
    is_boundary[text_offsets] = True
    added_token_pattern = "|".join(
        map(regex.escape, sorted(added_tokens, key=len, reverse=True))
    )
    spans = [
        (offset + match.start(), offset + match.end())
        for offset, text in zip(text_offsets, texts, strict=False)
        if any(token in text for token in added_tokens)
        for match in regex.finditer(added_token_pattern, text)
    ]
    is_boundary[np.array(spans, np.int64)] = True

    is_word_start = _mark_word_starts(joined_text, char_classes, is_boundary)
    for start, stop in spans:
        is_word_start[start + 1 : stop] = False

    utf8_bytes = joined_text.encode()
    is_char_start = np.append(np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80, True)
    byte_offsets = np.flatnonzero(is_char_start)[is_word_start].astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)]
    words = pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)


def _mark_word_starts(
    joined_text: str, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word starts. Words never cross a position set in ``is_boundary``."""
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    classes = char_classes[code_points]
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, it prefixes the word.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    for pos in np.flatnonzero(is_word_start[:-1] & (code_points == ord("'"))).tolist():
        match = _CONTRACTION.match(joined_text, pos)
        if match and not is_boundary[pos + 1 : match.end()].any():
            is_word_start[pos + 1], is_word_start[match.end()] = False, True
    return is_word_start
