"""Line-level deduplication of repeated passages, using only Spark SQL functions.

Chunks are overlapping sliding windows of lines, so a repeated passage is fully covered by identical
chunks regardless of the surrounding text. Chunks are counted by a rolling hash over their line
hashes; only those with a duplicate fingerprint are shuffled as text and compared byte by byte.
Overlapping or adjacent chunks are merged into a single run before being joined to the documents.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from seriesforge.llm.skew import (
    HotKeys,
    find_hot_keys,
    can_broadcast,
    lookup_join,
    salted_join,
)
from seriesforge.workspace import materialise, materialise_as_parquet

_POSITION_KEY = ("doc_key", "start")


@dataclass(frozen=True)
class ChunkSettings:
    """Chunking settings. Chunks have ``min_lines`` lines, the shortest repeated run detected.

    Blank lines are not counted and belong to the preceding line; a chunk's leading and trailing
    blank lines are not compared. Texts below the minimum produce no chunks and are left unchanged.
    """

    min_lines: int = 2

    def __post_init__(self) -> None:
        if self.min_lines < 1:
            raise ValueError("chunks have at least one line")


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Remove all but the first occurrence of each chunk from ``text`` and add ``removed_lines``.

    Lines are split on line feeds. Occurrences are ordered by ``doc_id`` (nulls last), then by
    position in the text; a chunk that overlaps its own first occurrence is not a duplicate. All
    rows and other columns are preserved. Null text stays null, and a text with all its lines
    removed, such as a later exact duplicate, becomes empty. Rows with the same id and text are
    treated as one document.
    """
    chunks = materialise_as_parquet(
        docs.select(_doc_key(), inline(_chunks(chunking))), "chunks"
    )
    repeated = materialise(chunks.groupBy("fingerprint").count().filter("count > 1"))
    hot = find_hot_keys(repeated, ["fingerprint"])
    candidate_runs = materialise(
        _merge_chunks_into_runs(
            lookup_join(
                chunks, repeated.drop("count"), ["fingerprint"], _POSITION_KEY, hot=hot
            )
        )
    )
    use_broadcast = _can_broadcast_runs(candidate_runs)
    candidate_chunks = _extract_candidate_chunks(
        _join_runs(docs, candidate_runs, "inner", use_broadcast), chunking
    )
    duplicate_runs = _merge_chunks_into_runs(
        _find_duplicate_chunks(
            (
                materialise_as_parquet(candidate_chunks, "chunk-texts")
                if use_broadcast
                else candidate_chunks
            ),
            hot,
        )
    )
    if use_broadcast:
        # Verification can split runs, so check the broadcast threshold again.
        duplicate_runs = materialise(duplicate_runs)
        use_broadcast = _can_broadcast_runs(duplicate_runs)

    removed_lines = aggregate(
        "runs", lit(0), lambda acc, run: acc + run["stop"] - run["start"]
    )
    text = when(col("runs").isNull(), col("row.text")).otherwise(
        _remove_runs("row.text")
    )
    cleaned = (
        col("row")
        .withField("text", text)
        .withField("removed_lines", nvl(removed_lines, lit(0)))
    )
    return _join_runs(docs, duplicate_runs, "left", use_broadcast).select(
        inline(array(cleaned))
    )


def _doc_key() -> Column:
    """Build a key that sorts by id and distinguishes documents with null or duplicate ids."""
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    return key.cast(
        "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"
    ).alias("doc_key")


def _chunks(chunking: ChunkSettings) -> Column:
    """Split ``text`` into chunks with a 1-based ``start`` line, ``lines`` count and fingerprint.

    ``first`` and ``last`` give the chunk's line range excluding leading and trailing blank lines.
    """
    window_size = chunking.min_lines

    def hash_line(line: Column, index: Column) -> Column:
        line_info = struct((index + 1).alias("number"), xxhash64(line).alias("hash"))
        return when(line.rlike(r"\S"), line_info)

    def build_windows(line_count: Column, non_blank: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            first = non_blank[offset]["number"]
            start = when(offset == 0, 1).otherwise(first)
            stop = coalesce(
                get(non_blank, offset + window_size)["number"], line_count + 1
            )
            return struct(
                start.alias("start"),
                (stop - start).alias("lines"),
                first.alias("first"),
                non_blank[offset + window_size - 1]["number"].alias("last"),
                xxhash64(F.slice(non_blank, offset + 1, window_size)["hash"]).alias(
                    "fingerprint"
                ),
            )

        chunks = transform(sequence(lit(0), size(non_blank) - window_size), build_chunk)
        return when(size(non_blank) >= window_size, chunks)

    def split_into_chunks(lines: Column) -> Column:
        non_blank = F.filter(transform(lines, hash_line), isnotnull)
        return _let(non_blank, lambda non_blank: build_windows(size(lines), non_blank))

    return _let(split("text", "\n"), split_into_chunks)


def _extract_candidate_chunks(
    candidate_docs: DataFrame, chunking: ChunkSettings
) -> DataFrame:
    """Return the chunks within the candidate runs, each with its ``content``."""

    def extract_passages(lines: Column) -> Column:
        def extract_passage(run: Column) -> Column:
            text = array_join(
                F.slice(lines, run["start"], run["stop"] - run["start"]), "\n"
            )
            return struct((run["start"] - 1).alias("offset"), text.alias("text"))

        return transform("runs", extract_passage)

    def build_chunks_with_content(lines: Column) -> Column:
        def with_content(chunk: Column) -> Column:
            content_lines = F.slice(
                lines, chunk["first"], chunk["last"] - chunk["first"] + 1
            )
            return chunk.withField("content", array_join(content_lines, "\n"))

        return transform(_chunks(chunking), with_content)

    runs = candidate_docs.select(
        "doc_key", inline(_let(split("row.text", "\n"), extract_passages))
    )
    chunks = runs.select(
        "doc_key",
        "offset",
        inline(_let(split("text", "\n"), build_chunks_with_content)),
    )
    absolute_positions = {
        name: col(name) + col("offset") for name in ("start", "first", "last")
    }
    return chunks.withColumns(absolute_positions).drop("offset")


def _find_duplicate_chunks(chunks: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the chunks that are byte-identical to an earlier, non-overlapping chunk."""
    end = struct("doc_key", col("last").alias("line"))
    first_occurrences = chunks.groupBy(
        "fingerprint", col("content").alias("first_content")
    ).agg(F.min(end).alias("first_end"))
    positioned_chunks = chunks.withColumn(
        "place", struct("doc_key", col("first").alias("line"))
    )
    joined = salted_join(
        positioned_chunks, first_occurrences, ["fingerprint"], _POSITION_KEY, hot=hot
    )
    duplicates = joined.filter("content = first_content AND place > first_end")
    return duplicates.select(*_POSITION_KEY, "lines")


def _merge_chunks_into_runs(chunks: DataFrame) -> DataFrame:
    """Merge each document's chunks into sorted ``runs``, as ``[start, stop)`` line intervals."""

    def merge_intervals(starts: Column, stops: Column) -> Column:
        run_starts = F.filter(
            starts, lambda line, i: (i == 0) | (line > get(stops, i - 1))
        )
        run_stops = F.filter(
            stops, lambda line, i: nvl(line < get(starts, i + 1), lit(True))
        )
        return arrays_zip(run_starts.alias("start"), run_stops.alias("stop"))

    boundaries = chunks.groupBy("doc_key").agg(
        collect_set("start").alias("starts"),
        collect_set(col("start") + col("lines")).alias("stops"),
    )
    starts = sort_array("starts")
    stops = sort_array("stops")
    runs = _let(starts, lambda starts: _let(stops, partial(merge_intervals, starts)))
    return boundaries.select("doc_key", runs.alias("runs"))


def _can_broadcast_runs(runs: DataFrame) -> bool:
    return can_broadcast(runs.select(explode("runs")))


def _join_runs(
    docs: DataFrame, runs: DataFrame, how: str, use_broadcast: bool
) -> DataFrame:
    """Join each document, as a ``row`` struct, to its ``runs`` (at most one run per line).

    The runs are broadcast if ``use_broadcast`` is set. Otherwise the documents are shuffled,
    wrapped in an array to prevent Catalyst column pruning, so that all such joins in a query reuse
    one shuffle.
    """
    wrapped = docs.select(_doc_key(), array(struct("*")).alias("row"))
    joined = wrapped.join(broadcast(runs) if use_broadcast else runs, "doc_key", how)
    return joined.withColumn("row", element_at("row", 1))


def _remove_runs(text_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend("runs.stop", 1)
        stops = array_append("runs.start", size(lines) + 1)
        gaps = zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start, stop - start)
        )
        return array_join(flatten(gaps), "\n")

    return _let(split(text_col, "\n"), join_remaining_lines)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined in a lambda, it is recomputed for each line."""
    return transform(array(value), body)[0]
