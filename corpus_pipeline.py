"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` holds the ``labels`` and ``benchmark`` tables. Every stage except the last returns only
the columns of ``documents``. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import files
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.queries import document_pieces, training_labels
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.tables import BENCHMARK, DOCUMENTS
from tillwatch.llm.toxicity import fit_toxicity_model

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored as non-toxic."""
    scored_df = fit_toxicity_model(docs, training_labels(spark, sf_dir)).score(
        docs.select(*COLUMNS)
    )
    return scored_df.filter(F.col("predicted") == 0).select(*COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of the least ``doc_id`` of each group of near duplicates.

    Texts without words and rows without an id belong to no group, and stay.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a lower ``doc_id``, and update ``n_chars``.

    Documents with all words removed are dropped. Those with none removed, including null texts,
    are unchanged.
    """
    deduped_df = remove_repeated_passages(docs.select(*COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    return (
        deduped_df.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words match benchmark text. Null texts are kept."""
    flagged_df = find_contamination(
        docs.select(*COLUMNS), BENCHMARK.read(spark, sf_dir)
    )
    return flagged_df.filter(~F.col("contaminated")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 2,048-token sequence.

    A null or empty text produces only the end-of-document token.
    """
    return document_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared storage and reading it back."""
    output_dir = files.new_output_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
