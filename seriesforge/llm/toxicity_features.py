"""Batched dense feature extraction for toxicity classification."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Common English insults and obscenities. Terms in other languages are learned from labels.
SEED_LEXICON = tuple("""
    asshole bastard bitch bullshit cretin cunt dickhead disgusting dumb dumbass fuck fucker fucking
    idiot idiotic idiots imbecile jerk loser losers moron morons motherfucker pathetic prick scum
    scumbag shit slut stupid twat vermin wanker whore worthless
    """.split())
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = tuple("""
    you your yours yourself yourselves you're u ur du dich dir dein deine euch tu toi vous votre
    tú usted ustedes vosotros
    """.split())
FEATURES = (
    "words",
    "seed_density",
    "seed_hits",
    "word_density",
    "stem_density",
    "strong_density",
    "strong_words",
    "strongest_weight",
    "peak_evidence",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_evidence",
)

_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_VOTES = 4
_STRONG_WEIGHT = 0.5
_PEAK_WINDOW_WORDS = 50
_PROXIMITY_WORDS = 4
_STRIP_CHARS = string.punctuation + "“”‘’«»¿¡…"
# Map leetspeak characters to letters and remove separators inserted between letters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*]+\pL|^[013457]\pL{3}|^(\pL[.\-_]){2}|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)


class TokenizedBatch:
    """Dictionary-encoded tokens for a batch of texts. Each distinct token is processed once."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(texts)
        is_nonempty = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_nonempty).dictionary_encode()
        self.text_count = len(texts)
        self.text = token_lists.value_parent_indices().filter(is_nonempty).to_numpy()
        self.spelling = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary.cast(pa.string())

        normalised = pc.utf8_trim(pc.utf8_lower(self.spellings), _STRIP_CHARS)
        self.is_disguised = pc.match_substring_regex(normalised, _OBFUSCATION_PATTERN)
        deobfuscated = [
            re.sub(r"(.)\1{2,}", r"\1", word.translate(_DEOBFUSCATION_TABLE))
            for word in normalised.filter(self.is_disguised).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            normalised, self.is_disguised, pa.array(deobfuscated, pa.string())
        )

    def terms(self) -> list[pa.Array]:
        """Return each distinct token's terms: the normalised word, then space-suffixed stems."""
        stems = (
            pc.utf8_slice_codeunits(self.plain, 0, length) for length in _STEM_LENGTHS
        )
        return [
            self.plain,
            *(pc.binary_join_element_wise(stem, "", " ") for stem in stems),
        ]

    def votes(
        self, group_ids: np.ndarray, num_groups: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct terms and their counts in each group of texts.

        Within a text, a word counts once and a stem once per distinct word, up to ``_MAX_VOTES``.
        """
        encoded = pa.concat_arrays(self.terms()).dictionary_encode()
        term_ids = (
            encoded.indices.to_numpy()
            .reshape(1 + len(_STEM_LENGTHS), -1)
            .astype(np.int64)
        )
        term_ids_by_word = np.zeros((len(term_ids), len(self.spellings)), np.int64)
        term_ids_by_word[:, term_ids[0]] = term_ids

        word_text_keys = pc.unique(
            term_ids[0, self.spelling] * self.text_count + self.text
        ).to_numpy()
        word_idx, text_idx = np.divmod(word_text_keys, self.text_count)
        term_text_keys = term_ids_by_word[:, word_idx] * self.text_count + text_idx
        term_text_keys, counts = np.unique(term_text_keys, return_counts=True)
        term_idx, text_idx = np.divmod(term_text_keys, self.text_count)
        bins = term_idx * num_groups + group_ids[text_idx]
        num_bins = len(encoded.dictionary) * num_groups
        group_counts = np.bincount(bins, np.minimum(counts, _MAX_VOTES), num_bins)
        return encoded.dictionary, group_counts.reshape(-1, num_groups)

    def each(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per distinct token to one value per token occurrence."""
        return np.asarray(vocab_values)[self.spelling]

    def total(self, token_values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``token_values`` per text, or count tokens if no values are given."""
        return np.bincount(self.text, token_values, self.text_count)

    def around(
        self, token_values: np.ndarray, positions: np.ndarray, radius: int
    ) -> np.ndarray:
        """Sum values within ``radius`` tokens of each position, clipped at text boundaries."""
        text_idx = self.text[positions]
        prefix_sums = np.append(0, np.cumsum(token_values))
        start = np.maximum(
            positions - radius, np.searchsorted(self.text, text_idx, "left")
        )
        stop = np.minimum(
            positions + radius + 1, np.searchsorted(self.text, text_idx, "right")
        )
        return prefix_sums[stop] - prefix_sums[start]


def extract_dense_features(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, given lexicon terms with weights in [0, 1]."""
    tokens = TokenizedBatch(texts)
    # Quantise to multiples of 1/256 so sums are exact and features do not depend on batching.
    padded_weights = np.append(np.round(weights * 256) / 256, 0)
    vocab_word_weights, *vocab_stem_weights = (
        padded_weights[pc.fill_null(pc.index_in(vocab_terms, terms), -1).to_numpy()]
        for vocab_terms in tokens.terms()
    )
    is_seed = tokens.each(pc.is_in(tokens.plain, pa.array(SEED_LEXICON)))
    word_weights = tokens.each(vocab_word_weights)
    stem_weights = tokens.each(np.max(vocab_stem_weights, axis=0))
    token_weights = np.maximum(
        np.maximum(word_weights, stem_weights), is_seed * _STRONG_WEIGHT
    )
    evidence = token_weights**2

    hits = np.flatnonzero(token_weights)
    strong_hits = np.flatnonzero(token_weights >= _STRONG_WEIGHT)
    is_second_person = tokens.each(pc.is_in(tokens.plain, pa.array(SECOND_PERSON)))
    second_person_hits = hits[
        tokens.around(is_second_person, hits, _PROXIMITY_WORDS) > 0
    ]
    distinct_strong_hits = np.unique(
        np.stack([tokens.text[strong_hits], tokens.spelling[strong_hits]]), axis=1
    )
    is_obfuscated = tokens.each(tokens.is_disguised)

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        result = np.zeros(tokens.text_count)
        np.maximum.at(result, tokens.text[hits], hit_values)
        return result

    def mean_per_text(token_values: np.ndarray) -> np.ndarray:
        return tokens.total(token_values) / np.maximum(tokens.total(), 1)

    def count_matches(pattern: str) -> np.ndarray:
        return tokens.each(pc.count_substring_regex(tokens.spellings, pattern))

    features = {
        "words": tokens.total(),
        "seed_density": mean_per_text(is_seed),
        "seed_hits": tokens.total(is_seed),
        "word_density": mean_per_text(word_weights**2),
        "stem_density": mean_per_text(stem_weights**2),
        "strong_density": mean_per_text(token_weights >= _STRONG_WEIGHT),
        "strong_words": np.bincount(
            distinct_strong_hits[0], minlength=tokens.text_count
        ),
        "strongest_weight": max_per_text(token_weights[hits]),
        "peak_evidence": max_per_text(
            tokens.around(evidence, hits, _PEAK_WINDOW_WORDS // 2)
        ),
        "second_person_proximity": np.bincount(
            tokens.text[second_person_hits],
            evidence[second_person_hits],
            tokens.text_count,
        ),
        "capital_rate": mean_per_text(tokens.each(pc.utf8_is_upper(tokens.spellings))),
        "punctuation_rate": mean_per_text(count_matches("[[:punct:]]")),
        "exclamation_rate": mean_per_text(count_matches("[!?]")),
        "obfuscation_rate": mean_per_text(is_obfuscated),
        "obfuscated_evidence": tokens.total(evidence * is_obfuscated),
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float64)
