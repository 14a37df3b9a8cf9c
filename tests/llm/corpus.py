"""Builders for small test corpora. All words, pages and chat turns are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.comparing import assert_tables_equal, run_sql
from tillwatch import plain_sql
from tillwatch.llm import tables

SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ze", "bä", "dé")


def generate_words(
    seed: object, count: int, syllables: Iterable[str] = SYLLABLES
) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(list(syllables), k=rng.randint(2, 3))) for _ in range(count)
    ]


def generate_prose(
    seed: object, count: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    """Generate synthetic text with one sentence of up to twelve words per line."""
    words = generate_words(seed, count, syllables)
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def junk(seed: int, count: int = 90) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    words = generate_words(seed, count)
    return [
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:3] for _ in range(count // 3)),
    ][seed % 4]


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_dataframe(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with intermediate and output columns."""
    names = (
        *(
            "id",
            "_id",
            "key",
            "variant",
            "copy",
            "positions",
            "digest",
            "node",
            "tokens",
            "row",
        ),
        *(
            "Score",
            "kept",
            "n_words",
            "spans",
            "item_ids",
            "label",
            "count",
            "weight",
            "draw",
        ),
        *(
            "shard",
            "rank",
            "host",
            "parts",
            "payload",
            "predicted",
            "lang_pred",
            "a.b",
            "c`d",
        ),
    )
    return rows.select("*", *(F.lit("extra").alias(name) for name in names))


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the named reference SQL query on that query's columns."""
    expected = run_sql(
        plain_sql.load_statement(query_name), data_dir, tables.ALL_TABLES
    )
    assert_tables_equal(result_df.select(*expected.column_names).toArrow(), expected)


def build_edge_case_tables() -> dict:
    """Build rows for every text table, covering nulls, blanks, duplicates, ties and extremes."""
    shared_passage = " ".join(generate_words("shared", 70))
    benchmark_text = " ".join(generate_words("item", 20))
    texts = [
        *(None, "", " \t\r\n\x0b\x0c", "one", "ONE", "12 34 !?", "a\x00b\xa0c d\x1ce"),
        *(
            "旅行 мир 🙂",
            "x" * 70_000,
            generate_prose("long", 120_000),
            "echo " * 400,
            "echo " * 60,
        ),
        *(
            shared_passage,
            f"{generate_prose(1, 30)}\n\n{shared_passage}\t{generate_prose(2, 30)}",
            f"  {shared_passage} ",
            shared_passage.upper(),
        ),
        *(
            benchmark_text,
            f"{generate_prose(3, 600)} {benchmark_text.upper()}",
            "Tiny, ITEM! tiny item",
            "a\r\na\r\n \n \na",
        ),
        *(generate_prose(seed % 9, 80) for seed in range(14)),
        *map(junk, range(4)),
    ]
    docs = [(doc_id, text) for doc_id, text in enumerate(texts, start=-3)]
    docs += [
        docs[12],
        docs[12],
        docs[0],
        (docs[13][0], generate_prose(2, 80)),
        (2**63 - 1, generate_prose(1, 80)),
    ]
    docs += [
        (None, shared_passage),
        (None, shared_passage),
        (None, None),
        (-(2**63), generate_prose(5, 80)),
    ]
    html = f"<p>{generate_prose('page', 300)}</p>\r\n\r\nWARC/1.1\r\n"
    return {
        tables.DOCUMENTS: [
            (*doc, (None, "aa", "bb")[i % 3], (None, "big", "big", "")[i % 4], None)
            for i, doc in enumerate(docs)
        ],
        tables.LABELS: [
            *(
                (doc_id, doc_id % 2, (None, 0, 0, 0, 1)[doc_id % 5])
                for doc_id in range(30)
            ),
            *((None, 1, 1), (3, None, 1), (3, 0, 0), (3, 0, 0), (999, 1, 1)),
        ],
        tables.BENCHMARK: [
            *(
                (10, benchmark_text),
                (9, benchmark_text),
                (9, benchmark_text),
                (9, "tiny item"),
                (None, "one"),
                (1, None),
            ),
            *((2, " ... "), (3, "echo " * 13), (4, "мир"), (5, "never seen")),
        ],
        tables.PAGES: [
            *(
                (page_id, f"http://example.com/{page_id % 3}", html)
                for page_id in range(7)
            ),
            *((6, "http://example.com/0", html), (None, "http://example.com/9", html)),
            *(
                (7, None, None),
                (8, "", ""),
                (9, None, "é" * 500),
                (10, "no url", "é" * 500),
            ),
            *(
                (11, "http://example.org/a b\r\nc", "x" * 999),
                (12, "http://[::1]:80/é", "x" * 999),
            ),
            *(
                (None, None, "y" * 2_000),
                (None, None, "y" * 2_000),
                (13, "/", "z" * 5_000_000),
            ),
        ],
    }
