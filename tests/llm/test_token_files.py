import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    token_ids,
)
from tillwise.llm.jobs import END_ID, TOKENIZER
from tillwise.llm.token_files import ids_crc32, read_token_files, write_token_files
from tillwise.llm.tokens import TokenEncoder, unpack_token_ids, tokenizer_file

_EDGE_CASE_FRAGMENTS = [
    "'s",
    "'",
    ".",
    ",",
    "!?",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "̌",
    "J",
    "İ",
    "ß",
    "Σ",
    "é",
    "word",
    "7",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = TokenEncoder(tokenizer_file(name), END_ID)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
            ).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        encoded = encoder.encode(pa.array(texts, pa.binary()))
        assert unpack_token_ids(encoded).to_pylist() == [
            token_ids(text, name) for text in texts
        ]

    assert_token_ids_match()


def test_word_cache_is_enabled_only_when_tokenizer_drops_whitespace():
    assert TokenEncoder(tokenizer_file(TOKENIZER), END_ID).goes_by_words
    assert not TokenEncoder(tokenizer_file("byte_bpe_50k.json"), END_ID).goes_by_words


def test_replaces_invalid_utf8_bytes():
    # The input is intentionally invalid UTF-8.
    encoded = TokenEncoder(tokenizer_file(TOKENIZER), END_ID).encode(
        pa.array([b"caf\xe9 open"])
    )
    assert unpack_token_ids(encoded).to_pylist() == [token_ids("caf\ufffd open")]


def test_round_trip_preserves_token_ids_in_document_order(shuffling_spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(200, -20, -1)
    ] + make_edge_case_rows()
    write_token_files(
        make_documents_df(shuffling_spark, rows),
        str(tmp_path),
        tokenizer_file(TOKENIZER),
        END_ID,
        shards=5,
    )
    result = (
        read_token_files(shuffling_spark, str(tmp_path))
        .withColumn("crc", ids_crc32("ids"))
        .orderBy("start")
        .collect()
    )

    assert [row.doc_id for row in result] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert sorted((str(row.doc_id), row.ids) for row in result) == sorted(
        (str(doc_id), token_ids(text)) for doc_id, text in rows
    )
    assert [row.start + row.n_tokens for row in result] == list(
        itertools.accumulate(len(row.ids) for row in result)
    )
    assert all(row.crc == zlib.crc32(np.array(row.ids, "<u4")) for row in result)


@pytest.mark.parametrize(
    "ranges, files",
    [([(20, 30), (0, 10), (10, 20)], 3), ([(0, 20), (10, 30), (5, 6)], 1)],
)
def test_partitions_become_shards_only_if_id_ranges_do_not_overlap(
    spark, tmp_path, ranges, files
):
    doc_ids = F.array(*(F.lit(list(range(*bounds))) for bounds in ranges))[
        F.col("id").cast("int")
    ]
    docs_df = spark.range(0, 3, numPartitions=3).select(
        F.explode(doc_ids).alias("doc_id"), F.lit("word").alias("text")
    )
    write_token_files(docs_df, str(tmp_path), tokenizer_file(TOKENIZER), END_ID)
    result = read_token_files(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    assert [row.start for row in result] == list(range(0, 2 * len(result), 2))
    assert len(list((tmp_path / "ids").glob("*.orc"))) == files


def test_orc_stripes_and_indexes_prune_point_lookups(spark, tmp_path):
    rows = [(2 * index, generate_text(index, 10)) for index in range(6000)]
    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        tokenizer_file(TOKENIZER),
        END_ID,
        1,
        stripe_bytes=2**16,
    )
    (file,) = (tmp_path / "ids").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 1

    def count_scanned_rows(condition: str) -> int:
        filtered_df = spark.read.orc(str(file)).filter(condition)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows("doc_id = 5000") <= 1000
    # The ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows("doc_id = 5001") == 0
    plan = (
        read_token_files(spark, str(tmp_path))
        .filter("doc_id = 5000")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,5000)" in plan


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), tokenizer_file(TOKENIZER), END_ID
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
