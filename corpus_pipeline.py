"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialised as Parquet on shared storage, so executor loss never causes a stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length, lit, struct, when

from seriesforge.llm import jobs
from seriesforge.llm.line_dedup import remove_repeated_chunks
from seriesforge.llm.mixing import mix_documents
from seriesforge.llm.near_dedup import find_near_duplicate_groups
from seriesforge.llm.skew import broadcast_if_small, can_broadcast
from seriesforge.llm.toxicity import drop_toxic
from seriesforge.workspace import materialise_as_parquet


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(
        docs, jobs.train_toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines and drop any documents left blank as a result."""
    deduped_df = remove_repeated_chunks(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
        )
    )
    is_modified = col("removed_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("rest.n_chars"))
    updated_row = (
        col("rest").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    Line deduplication can remove the lines a near duplicate shares with its original, hiding the
    match, so documents are compared on both their current text and their source text in
    ``sf_dir``. A single search covers both versions, comparing only within each version.
    """
    groups_df = find_near_duplicate_groups(
        _stack_text_versions(docs, _read_original_texts(spark, docs, sf_dir)),
        within="version",
    )
    duplicate_ids_df = groups_df.filter("NOT kept").selectExpr(
        "(doc_id - pmod(doc_id, 2)) div 2 AS doc_id"
    )
    return docs.join(
        broadcast_if_small(
            materialise_as_parquet(duplicate_ids_df.distinct(), "copies")
        ),
        "doc_id",
        "left_anti",
    )


def _stack_text_versions(current_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Union the current (version 0) and original (1) texts, keyed by ``2 * doc_id + version``."""
    fits_in_long = current_df.filter(
        ~col("doc_id").between(-(2**62), 2**62 - 1)
    ).isEmpty()
    doubled_id = col("doc_id").cast("long" if fits_in_long else "decimal(19, 0)") * 2
    versions_df = current_df.selectExpr("doc_id", "text", "0 AS version").union(
        original_df.selectExpr("*", "1")
    )
    return versions_df.withColumn("doc_id", doubled_id + col("version"))


def _read_original_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Read the source ``doc_id`` and ``text`` of the documents still present in ``docs``."""
    source_df = jobs.read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "text"
    )
    dropped_ids_df = materialise_as_parquet(
        source_df.select("doc_id").subtract(docs.select("doc_id")), "gone"
    )
    if can_broadcast(dropped_ids_df):
        return source_df.join(broadcast(dropped_ids_df), "doc_id", "left_anti")
    return materialise_as_parquet(
        source_df.join(dropped_ids_df, "doc_id", "left_anti"), "uncut"
    )


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mix_documents(docs, jobs.SOURCE_MIX)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    return jobs.with_token_digests(docs, store_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("source_mix", mixed_by_source),
    ("bpe", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
