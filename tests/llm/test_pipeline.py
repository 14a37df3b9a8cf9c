"""End-to-end tests for the corpus pipeline. All texts and insults are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import append_parquet_file, collect_sorted_tuples
from tests.llm.corpus import generate_prose, with_clashing_columns
from tillwatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillwatch.llm.tokens import read_vocabulary


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = generate_prose("passage", 60)
    benchmark_item = generate_prose("item", 24)
    texts = {
        n: generate_prose(n, 120) + " you twit" * 2 * (n % 4 == 0) for n in range(80)
    }
    texts |= {
        100: f"{generate_prose(100, 60)} What a twit, you twit.",
        101: texts[1],
        102: texts[2].replace(".", "!", 1),
        103: f"{generate_prose(103, 96)}\n{passage}",
        104: f"{generate_prose(104, 96)}\n{passage}\nThe end.",
        105: passage,
        106: f"{generate_prose(106, 96)}\n{benchmark_item}",
        107: f"{generate_prose(107, 960)}\n{benchmark_item}",
        108: None,
    }
    append_parquet_file(
        tmp_path,
        DOCUMENTS,
        [(n, t, "aa", "web", t and len(t)) for n, t in texts.items()],
    )
    append_parquet_file(tmp_path, LABELS, [(n, 1, int(n % 4 == 0)) for n in range(80)])
    append_parquet_file(tmp_path, BENCHMARK, [(1, benchmark_item)])

    docs = DOCUMENTS.read(spark, tmp_path)
    schema, (*filters, (_, pack)) = docs.schema, corpus_pipeline.STAGES
    removed_ids_by_stage = [{*range(0, 80, 4), 100}, {101, 102}, {105}, {106}]
    for (name, stage), removed_ids in zip(filters, removed_ids_by_stage, strict=True):
        stage(spark, with_clashing_columns(docs), tmp_path).write.parquet(
            f"{tmp_path}/{name}"
        )
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        texts = {n: text for n, text in texts.items() if n not in removed_ids}
        if name == "substring_dedup":
            texts[104] = f"{generate_prose(104, 96)}\nThe end."
        assert docs.schema == schema
        assert collect_sorted_tuples(docs) == [
            (n, t, "aa", "web", t and len(t)) for n, t in texts.items()
        ]

    tokenizer = Tokenizer.from_str(read_vocabulary())
    token_bytes = dict.fromkeys(texts, b"")
    for doc_id, _, ids in collect_sorted_tuples(
        pack(spark, docs, tmp_path), "doc_id", "start", "token_ids"
    ):
        token_bytes[doc_id] += ids
    for doc_id, ids in token_bytes.items():
        assert tokenizer.decode(np.frombuffer(ids, "<u4")[:-1]) == (texts[doc_id] or "")


def test_pipeline_handles_edge_case_tables(spark, odd_corpus):
    ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            corpus_pipeline.run(spark, odd_corpus), "doc_id"
        )
    }
    assert {None, -3, -2, -1} <= ids and 2**63 - 1 not in ids


def test_pipeline_handles_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
