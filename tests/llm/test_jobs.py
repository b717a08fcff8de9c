"""Column-level tests of the tokenization, fingerprinting and packing jobs on the sample documents."""

import itertools
import zlib

import numpy as np
import pytest

from tests.llm.support import brute_force_components, token_ids
from tests.llm.test_simhash import plain_fingerprint
from tests.support import assert_same_rows, read_table_rows
from tillwise.llm import jobs


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(
        sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_table_rows(sample_dir, "documents")
        )
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_tokenized_documents(spark, sample_dir, texts):
    result_df = jobs.tokenized_documents(spark, sample_dir)
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    tokens_per_doc = list(map(token_ids, texts.values()))
    offsets = itertools.accumulate(map(len, tokens_per_doc), initial=0)
    assert_same_rows(
        result_df.collect(),
        zip(texts, offsets, map(len, tokens_per_doc), map(checksum, tokens_per_doc)),
    )


def test_near_duplicate_groups(spark, sample_dir, texts):
    result_df = jobs.near_duplicate_groups(spark, sample_dir)
    doc_ids = list(texts)
    fingerprints = list(map(plain_fingerprint, texts.values()))
    labels = brute_force_components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[label])
        for doc_id, fingerprint, label in zip(doc_ids, fingerprints, labels)
    ]
    assert_same_rows(
        result_df.select("doc_id", "fingerprint", "component_id").collect(), expected
    )


def test_packed_sequences(spark, sample_dir, texts):
    pieces = jobs.packed_sequences(spark, sample_dir).collect()
    tokens_by_doc = {doc_id: token_ids(text) for doc_id, text in texts.items()}
    assert all(
        row.ids_crc32
        == checksum(tokens_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert all(row.doc_tokens == len(tokens_by_doc[row.doc_id]) for row in pieces)

    def get_contiguous_lengths(group_col: str, offset_col: str) -> dict[int, int]:
        end_offsets = {}
        for row in sorted(pieces, key=lambda row: row[offset_col]):
            assert row[offset_col] == end_offsets.get(row[group_col], 0)
            end_offsets[row[group_col]] = row[offset_col] + row.length
        return end_offsets

    assert get_contiguous_lengths("doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    assert max(get_contiguous_lengths("sequence_id", "offset").values()) <= 2048
