"""Schemas for the text tables in a data directory, and the held-out split excluded from training."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint")
PAGES = Table("pages", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
ALL_TABLES = (DOCUMENTS, LABELS, PAGES, BENCHMARK, CONVERSATIONS)


def is_held_out() -> Column:
    """Flag a deterministic 25% of ``doc_id`` values as held out. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
