"""Jobs that run the corpus operators on the ingested tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from seriesforge.llm import warc
from seriesforge.llm.bpe import Vocabulary, decode_tokens, encode_texts
from seriesforge.llm.cosine_search import find_nearest_vectors, filter_valid_vectors
from seriesforge.llm.hamming_search import find_nearest_codes, sign_code
from seriesforge.llm.licenses import scan_licenses
from seriesforge.llm.line_dedup import remove_repeated_chunks
from seriesforge.llm.mixing import MixSettings, with_repeats
from seriesforge.llm.near_dedup import find_near_duplicate_groups
from seriesforge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from seriesforge.sources.tables import ensure_parallelism
from seriesforge.workspace import scratch_folder, materialise_as_parquet

TOXICITY_THRESHOLD = 0.3
SOURCE_MIX = MixSettings(weights=(5, 2, 1), budget=1.0, max_epochs=3.0)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``, partitioned to use all cores."""
    return ensure_parallelism(_scan(spark, data_dir, name))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and a digest of each result."""
    return with_token_digests(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def with_token_digests(
    docs: DataFrame, tokenizer_file: str | None = None, store_ids: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` with a token count and SHA-256 digests for verification.

    A task that both encodes and decodes starts two Python workers, which its executor never
    releases. ``store_ids`` materialises the ids to shared storage in between, so only one is needed.
    """
    vocabulary = Vocabulary.load(tokenizer_file)
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary).drop("text")
    if store_ids:
        encoded = materialise_as_parquet(encoded, "token-ids")
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and read each record back via the index.

    Archives are written to ``streams`` and ``indexed`` under ``folder`` (default: a scratch folder).
    """
    folder = folder or scratch_folder(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{folder}/streams"
    )
    summary = warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/indexed")
    if corrupt_archive := summary.filter("damage IS NOT NULL").first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.damage}")
    pages = warc.extract_archived_pages(
        warc.read_records(warc.read_index(spark, f"{folder}/indexed"))
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, including repeats."""
    mixed = with_repeats(_scan(spark, data_dir, "documents"), SOURCE_MIX)
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken", "repeats"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on 75% of the labels, holding out the rest for evaluation."""
    docs, labels = (_scan(spark, data_dir, name) for name in ("documents", "labels"))
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that already occur earlier in the corpus."""
    return remove_repeated_chunks(
        _scan(spark, data_dir, "documents").select("doc_id", "text")
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every 100th embedding by sign-code Hamming distance."""
    vectors, dimensions = filter_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    codes = vectors.select(
        "vec_id", sign_code(col("embedding"), dimensions).alias("code")
    )
    return find_nearest_codes(
        codes, codes.filter("vec_id % 100 = 0"), bits=dimensions, k=10
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their match spans and the most restrictive category."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs).select("doc_id", "licenses", "category", "matches")


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 5 neighbours of every 50th embedding by cosine similarity."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
