"""License detection using MinHash LSH over sliding windows, verified by shingle containment.

Texts and templates are compared as sets of three-word shingles, ignoring case and punctuation.
Templates are grouped by length. Each group uses windows two strides long that overlap by one
stride, so any passage up to one stride long is fully contained in some window. This gives a lower
bound on the Jaccard similarity of a matching window and template, which together with the allowed
false negative rate determines the number of bands.
The template index is shipped with the tasks, so no shuffle is needed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    lit,
    sort_array,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seriesforge.functions.vectors import splitmix64
from seriesforge.llm.batches import (
    band_keys,
    hash_seeds,
    apply_arrow_udf,
    sanitize_text,
)
from seriesforge.llm.license_templates import CATEGORIES, Template, standard_templates

_WORD = re.compile(r"[^\W_]+")
_SHINGLE_WORDS = 3
_WORD_ID_BITS = 21
# Allow a passage to be longer than its template by this factor, to tolerate inserted words.
_WINDOW_SCALE_FACTOR = 1.25
_MATCHES_SCHEMA = "array<struct<start: int, stop: int, license: string, category: string, containment: double>>"


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds. ``containment`` is the minimum fraction of template shingles required.

    Templates with fewer than ``exact_below`` shingles must match in full, since one word can change
    the meaning of a short notice. ``miss_rate`` is the maximum LSH false negative rate.
    """

    containment: float = 0.8
    exact_below: int = 16
    band_rows: int = 1
    miss_rate: float = 1e-6

    def needed(self, num_shingles: int) -> int:
        """Return the minimum number of template shingles a matching passage must contain."""
        return (
            num_shingles
            if num_shingles < self.exact_below
            else math.ceil(self.containment * num_shingles)
        )

    def bands(self, similarity: float) -> int:
        """Return the number of LSH bands needed to meet ``miss_rate`` at the given similarity."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(similarity**self.band_rows))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Scan each full ``text`` and add ``matches``, sorted ``licenses`` and ``category`` columns.

    Each match has a character span (0-based ``start``, exclusive ``stop``), license, category and
    containment score. Overlaps are resolved by most shared shingles, then highest containment,
    then template order. ``category`` is the most restrictive one found. Null or empty text yields
    no matches and a null category. All input rows are preserved, including duplicates.
    """
    index = _TemplateIndex(
        standard_templates() if templates is None else templates, settings
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([index.matches(text) for text in texts.to_pylist()], arrow_type)

    def has_category(category: Column) -> Column:
        return array_contains("matches.category", category)

    matches = apply_arrow_udf(
        docs.sparkSession, scan_batch, _MATCHES_SCHEMA, sanitize_text("text")
    )
    return docs.withColumn("matches", matches).withColumns(
        {
            "licenses": sort_array(array_distinct("matches.license")),
            "category": try_element_at(
                F.filter(lit(list(CATEGORIES)), has_category), lit(-1)
            ),
        }
    )


class _TemplateIndex:
    """Templates indexed by length. Shingles are bit-packed template word ids rather than hashes."""

    def __init__(self, templates: Sequence[Template], settings: MatchSettings):
        self._templates = list(templates)
        words = sorted(
            {word for template in templates for word in _tokenize(template.text)}
        )
        self._word_ids = {word: word_id for word_id, word in enumerate(words, start=1)}
        by_stride = defaultdict(dict)
        for template_id, template in enumerate(templates):
            shingles = self._shingles(template.text)
            if not len(shingles) or template.category not in CATEGORIES:
                raise ValueError(f"{template} needs three words and a known category")
            stride = 1 << math.ceil(math.log2(_WINDOW_SCALE_FACTOR * len(shingles)))
            by_stride[stride][template_id] = frozenset(shingles.tolist())
        self._groups = [
            _LengthGroup(stride, shingle_sets, settings)
            for stride, shingle_sets in by_stride.items()
        ]
        self._known = _build_lookup(
            s for shingle_sets in by_stride.values() for s in shingle_sets.values()
        )

    def matches(self, text: str) -> list[tuple]:
        """Return the best non-overlapping matches, sorted by position in the text."""
        shingles = self._shingles(text)
        if not _is_in(shingles, self._known).any():
            return []
        candidates = {
            match for group in self._groups for match in group.matches(shingles)
        }
        word_spans = (
            [word.span() for word in _WORD.finditer(text)] if candidates else []
        )
        selected = []
        is_covered = np.zeros(len(shingles), bool)
        for _, containment, template_id, first, last in sorted(
            candidates, key=lambda m: (-m[0], -m[1], m)
        ):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                span = word_spans[first][0], word_spans[last + _SHINGLE_WORDS - 1][1]
                selected.append((*span, *self._templates[template_id][:2], containment))
        return sorted(selected)

    def _shingles(self, text: str) -> np.ndarray:
        ids = np.fromiter(
            map(self._word_ids.get, _tokenize(text), repeat(0)), np.uint64
        )
        shingles = np.zeros(max(len(ids) - _SHINGLE_WORDS + 1, 0), np.uint64)
        for offset in range(_SHINGLE_WORDS):
            shingles = (
                shingles << np.uint64(_WORD_ID_BITS)
                | ids[offset : offset + len(shingles)]
            )
        return shingles


class _LengthGroup:
    """LSH index for templates that share a window size."""

    def __init__(
        self,
        stride: int,
        shingle_sets: dict[int, frozenset[int]],
        settings: MatchSettings,
    ):
        self._stride, self._sets = stride, shingle_sets
        self._needed = {
            template_id: settings.needed(len(shingles))
            for template_id, shingles in shingle_sets.items()
        }
        self._known = _build_lookup(shingle_sets.values())
        min_similarity = min(
            min_overlap / (2 * stride + len(shingle_sets[template_id]) - min_overlap)
            for template_id, min_overlap in self._needed.items()
        )
        self._bands = settings.bands(min_similarity)
        self._seeds = hash_seeds(self._bands * settings.band_rows)
        self._buckets = defaultdict(list)
        for template_id, shingles in shingle_sets.items():
            for key in self._keys(np.fromiter(shingles, np.uint64)):
                self._buckets[key].append(template_id)

    def matches(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[int, float, int, int, int]]:
        """Yield verified matches: overlap size, containment, template id, first and last index."""
        for start in self._window_starts(shingles):
            window = shingles[start : start + 2 * self._stride]
            candidate_ids = {
                i for key in self._keys(window) for i in self._buckets.get(key, ())
            }
            window_shingles = window.tolist()
            for template_id in candidate_ids:
                shared = self._sets[template_id].intersection(window_shingles)
                if len(shared) >= self._needed[template_id]:
                    containment = len(shared) / len(self._sets[template_id])
                    for first, last in _find_minimal_spans(window_shingles, shared):
                        yield len(
                            shared
                        ), containment, template_id, start + first, start + last

    def _window_starts(self, shingles: np.ndarray) -> list[int]:
        """Return offsets of windows to hash, pruning those with too few template shingles to match."""
        stride_hits = np.bincount(
            np.flatnonzero(_is_in(shingles, self._known)) // self._stride
        )
        window_hits = stride_hits + np.append(stride_hits, 0)[1:]
        return (
            np.flatnonzero(window_hits >= min(self._needed.values())) * self._stride
        ).tolist()

    def _keys(self, shingles: np.ndarray) -> list[int]:
        signature = splitmix64(shingles[:, None] ^ self._seeds).min(
            axis=0, keepdims=True
        )
        return band_keys(signature, self._bands)[0].tolist()


def _find_minimal_spans(
    window: list[int], shared: frozenset[int]
) -> Iterator[tuple[int, int]]:
    """Yield minimal non-overlapping spans of the window that each contain all shared shingles."""
    last_seen = {}
    for position, shingle in enumerate(window):
        if shingle in shared:
            last_seen[shingle] = position
            if len(last_seen) == len(shared):
                yield min(last_seen.values()), position
                last_seen = {}


def _tokenize(text: str) -> list[str]:
    # Dotted capital I (U+0130) is the only letter whose lowercase form would split a word.
    return _WORD.findall(text.replace("İ", "i").lower())


def _build_lookup(shingle_sets: Iterator[frozenset[int]]) -> np.ndarray:
    """Return the sorted union of the sets, plus a sentinel that keeps binary searches in bounds."""
    return np.array(
        [*sorted(frozenset().union(*shingle_sets)), np.iinfo(np.uint64).max], np.uint64
    )


def _is_in(shingles: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    return lookup[np.searchsorted(lookup, shingles)] == shingles
