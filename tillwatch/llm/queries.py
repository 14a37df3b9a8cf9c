"""Entry points that run each operator with production settings, given a session and data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import files
from tillwatch.llm.batches import to_utf8_bytes
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.language import fit_language_model
from tillwatch.llm.near_duplicates import near_duplicate_groups
from tillwatch.llm.packing import SequenceLimits, pack_conversations, pack_documents
from tillwatch.llm.quality_rules import score_by_rules
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.site_quality import fit_quality_classifier, score_by_site
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    is_held_out,
)
from tillwatch.llm.toxicity import fit_toxicity_model
from tillwatch.llm.warc import Archive

_ROW_OVERHEAD_BYTES = 16


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look up each record in the capture index and read it back."""
    pages = PAGES.read(spark, data_dir)
    archive = Archive(files.new_output_path(spark, "archive"))
    archive.write(pages)
    # Response records use the fetched payload. Revisit records have none, so use their headers.
    return archive.fetch(pages).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so source and lang serve as host and path."""
    docs = DOCUMENTS.read(spark, data_dir)
    classifier = fit_quality_classifier(docs, training_labels(spark, data_dir))
    return score_by_site(docs, classifier, "source", "lang").withColumn(
        "held_out", is_held_out()
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", is_held_out())
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return per-document word counts and a remaining-text digest."""
    deduped_df = remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding held-out labels from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    scored_df = fit_toxicity_model(docs, training_labels(spark, data_dir)).score(docs)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return document_pieces(DOCUMENTS.read(spark, data_dir)).drop("token_ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations into sequences of up to 2,048 tokens, 16 segments, 1,536 loss tokens."""
    limits = SequenceLimits(segments=16, loss_tokens=1536)
    return pack_conversations(CONVERSATIONS.read(spark, data_dir), limits)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics and rule results. Very short or repetitive texts always fail."""
    scored_df = score_by_rules(DOCUMENTS.read(spark, data_dir))
    n_words = F.col("n_words")
    base_failed = (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)
    return scored_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "quality",
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item IDs."""
    matches_df = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return matches_df.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, on shingles of four words."""
    return near_duplicate_groups(DOCUMENTS.read(spark, data_dir), shingle_words=4)


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size. Identical texts share a shard."""
    text_bytes = to_utf8_bytes("text")
    metadata_df = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    sharded_df = assign_shards(metadata_df, 40, "size", "text_hash", "doc_id")
    return sharded_df.drop("text_hash").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return LABELS.read(spark, data_dir).filter(~is_held_out())


def document_pieces(docs: DataFrame) -> DataFrame:
    """Return packed pieces with document-specific column names and a checksum of the token IDs."""
    return pack_documents(docs).select(
        F.col("example_id").alias("doc_id"),
        *("start", "length"),
        F.crc32("token_ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        *("sequence_id", "offset", "token_ids"),
    )
