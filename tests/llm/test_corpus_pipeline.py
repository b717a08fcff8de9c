import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    assert_extra_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    token_ids,
)
from tillwise.llm.corpus import read_table, stored

FOOTER = "\n".join(generate_text(("footer", i), 5) for i in range(30))
BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)]
# The abusive text is synthetic test data.
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 60)} stupid idiot") for doc_id in range(100, 130)
]
INJECTED_DOCS = [
    (200, f"{generate_text(200, 60)}\n{FOOTER}"),
    (201, f"{generate_text(201, 60)}\n{FOOTER}"),
    (202, f"{generate_text(200, 60)}\n{FOOTER}"),
    (203, CLEAN_DOCS[0][1].upper()),
    (204, f"{generate_text(204, 60)} {BENCHMARK_ITEM}"),
]


def write_corpus(spark, corpus_dir, rows) -> str:
    labels = [
        (doc_id, int(doc_id >= 100))
        for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS
        if doc_id % 2
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_documents_df(spark, [(1, BENCHMARK_ITEM)], key="item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "removed_lines": F.lit("own"),
    }
    make_documents_df(spark, rows).withColumns(extra_columns).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict:
    """Return each stage's output DataFrame keyed by stage name, with the input under ``start``."""
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + make_edge_case_rows(),
    )
    stage_outputs = {"start": (docs_df := read_table(spark, corpus_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = stored(stage(spark, docs_df, corpus_dir))
    return stage_outputs


def test_each_stage_drops_only_expected_documents(after):
    ids_per_stage = [{row.doc_id for row in df.collect()} for df in after.values()]
    dropped_ids = [
        input_ids - output_ids
        for input_ids, output_ids in zip(ids_per_stage, ids_per_stage[1:])
    ]
    assert dropped_ids == [
        {doc_id for doc_id, _ in TOXIC_DOCS},
        {202},
        {203, 9001, 9002},
        {204},
        set(),
    ]


def test_filter_stages_preserve_input_columns(after):
    *filtered_dfs, _ = after.values()
    assert all(df.dtypes == after["start"].dtypes for df in filtered_dfs)
    rows = filtered_dfs[-1].collect()
    assert_extra_columns_kept(rows)
    assert all(
        row.removed_lines == "own"
        and (row.text is None or row.n_chars == len(row.text))
        for row in rows
    )
    assert (
        next(row.n_chars for row in rows if row.doc_id == 201)
        < len(INJECTED_DOCS[1][1]) - len(FOOTER) / 2
    )


def test_packed_tokens_match_retained_documents(after):
    packed_tokens = np.frombuffer(
        b"".join(row.ids for row in after["packing"].collect()), "<u4"
    )
    assert sorted(packed_tokens) == sorted(
        token
        for row in after["decontamination"].collect()
        for token in token_ids(row.text)
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
