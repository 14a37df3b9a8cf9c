"""Deterministic, size-limited sampling of labelled rows for classifier training."""

import math
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.staging import stage

_HASH_RANGE = 1 << 52
_ROWS_PER_TASK = 1_000


def balanced_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, with an equal quota for each non-null ``label``.

    Rows are sampled by content hash, so the result is independent of row order and partitioning.
    Adds ``draw``, a pseudo-random sort key, and ``weight``, the inverse sampling probability.
    """
    labelled_df = examples.filter(F.col("label").isNotNull())
    counts = (
        labelled_df.groupBy("label")
        .count()
        .orderBy("label")
        .limit(max_rows + 1)
        .collect()
    )
    if len(counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    weights = [
        (F.lit(label), F.lit(max(1.0, n * len(counts) / max_rows)))
        for label, n in counts
    ]
    weight = F.create_map(*chain(*weights))[F.col("label")] if weights else F.lit(1.0)
    draw = (
        F.pmod(F.xxhash64(*examples.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE * weight
    )
    sampled_df = labelled_df.withColumns({"draw": draw, "weight": weight}).filter(
        F.col("draw") < 1
    )
    return _bottom_k_sample(sampled_df.distinct(), max_rows)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Take a ``balanced_sample`` of the binary labels in ``label_col`` and join in ``text``.

    Labels are sampled first and broadcast to avoid shuffling the documents. The result is
    deduplicated by text and label.
    """
    valid_labels = labels.filter(F.col("doc_id").isNotNull())
    binary_labels = valid_labels.select(
        "doc_id", (F.col(label_col).cast("long") > 0).cast("int").alias("label")
    )
    sampled_labels = balanced_sample(binary_labels, max_rows)
    joined_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    min_exprs = (F.min(column).alias(column) for column in ("draw", "weight"))
    return _bottom_k_sample(
        joined_df.groupBy("text", "label").agg(*min_exprs), max_rows
    )


def bias_correction(sample: pa.Table) -> float:
    """Return the log-odds offset that corrects for the class balancing in ``labelled_texts``."""
    weights = sample["weight"].to_numpy()
    is_positive = sample["label"].to_numpy() == 1
    return math.log(
        weights[is_positive].max(initial=1) / weights[~is_positive].max(initial=1)
    )


def _bottom_k_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Keep the lowest-``draw`` rows in a few partitions. Only ``draw`` is sorted globally."""
    staged = stage(df.repartition(1 + max_rows // _ROWS_PER_TASK))
    if staged.row_count <= max_rows:
        return staged.rows
    lowest_draws = staged.rows.select("draw").orderBy("draw").limit(max_rows + 1)
    return staged.rows.filter(
        F.col("draw") < lowest_draws.agg(F.max("draw")).first()[0]
    )
