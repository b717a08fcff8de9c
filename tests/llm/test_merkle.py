import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import read_table_rows
from tillwise.llm.jobs import audit_copies, manifest_proofs
from tillwise.llm.merkle import (
    compute_root_from_proof,
    build_merkle_manifest,
    row_digest,
)

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(*values) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    """Build a Merkle tree level by level and return its root and each leaf's inclusion proof."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, pos = divmod(leaf_idx // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(sibling_groups[group_idx][:pos]),
                    "".join(sibling_groups[group_idx][pos + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256_hex(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def brute_force_manifest(entries: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Build the expected manifest from (key, section, leaf hash) entries."""
    section_names = sorted(
        {name for _, name, _ in entries},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[0] is not None, entry[0], entry[2])
    )
    sections = [
        [entry for entry in sorted_entries if entry[1] == name]
        for name in section_names
    ]
    subtrees = [tree([leaf for *_, leaf in section], fan_out) for section in sections]
    root, section_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (*entry, subroot, root, proof + section_proof)
        for section, (subroot, proofs), section_proof in zip(
            sections, subtrees, section_proofs
        )
        for entry, proof in zip(section, proofs)
    ]


def assert_manifest(rows: list, expected: list[tuple]) -> None:
    assert sorted(
        ((*row[:5], list(map(tuple, row.proof))) for row in rows), key=str
    ) == sorted(expected, key=str)


@pytest.mark.parametrize("fan_out, band_levels", [(3, 2), (8, 3)])
def test_manifest_matches_brute_force_across_tree_shapes(
    shuffling_spark, fan_out, band_levels
):
    section_sizes = {
        None: 1,
        "": 2,
        "a": 3,
        "B": 8,
        "é": 9,
        "😀": 10,
        "～": 64,
        "c": 81,
        "d": 82,
        "e": 513,
    }
    rows = [
        (doc_id, name)
        for name, size in section_sizes.items()
        for doc_id in range(-3, size - 3)
    ]
    random.Random(0).shuffle(rows)
    docs_df = make_documents_df(shuffling_spark, rows).withColumnRenamed("text", "lang")
    manifest_df = build_merkle_manifest(
        docs_df, row_digest("doc_id", "lang"), fan_out=fan_out, band_levels=band_levels
    )
    result = manifest_df.withColumn("folded", compute_root_from_proof("leaf")).collect()
    assert_manifest(
        result,
        brute_force_manifest(
            [(*row, compute_leaf_hash(*row)) for row in rows], fan_out
        ),
    )
    assert {row.folded for row in result} == {result[0].root}


def test_edge_case_rows_have_leaves_and_only_modified_copies_fail_verification(spark):
    rows = make_edge_case_rows()
    conflicting_columns = dict.fromkeys(
        ["tree", "digest", "place", "entry", "leaf", "root", "proof"], F.lit("own")
    )
    audit_columns = {
        "source": F.lit(None),
        "lang": F.lit("en"),
        "n_chars": F.lit(-1),
        "copy": F.ltrim("text"),
    }
    result = audit_copies(
        make_documents_df(spark, rows).withColumns(conflicting_columns | audit_columns),
        "copy",
    ).collect()
    expected = brute_force_manifest(
        [
            (doc_id, "en", compute_leaf_hash(doc_id, None, "en", -1, text))
            for doc_id, text in rows
        ]
    )
    assert sorted((row[:5] for row in result), key=str) == sorted(
        (
            (doc_id, *digests, sha256_hex(*map("".join, proof)))
            for doc_id, _, *digests, proof in expected
        ),
        key=str,
    )
    assert [row.doc_id for row in result if not row.verified] == [9002]


def test_single_leaf_is_root_and_empty_input_produces_empty_manifest(spark):
    def collect_manifest(rows: list) -> list:
        return build_merkle_manifest(
            make_documents_df(spark, rows), row_digest("text"), section="text"
        ).collect()

    assert_manifest(
        collect_manifest([(1, "x")]), [(1, "x", *[compute_leaf_hash("x")] * 3, [])]
    )
    assert collect_manifest([]) == []


def test_job_covers_every_document(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    entries = [
        (doc["doc_id"], doc["lang"], compute_leaf_hash(*map(doc.get, DOCUMENT_COLUMNS)))
        for doc in docs
    ]
    assert_manifest(
        manifest_proofs(spark, sample_dir).collect(), brute_force_manifest(entries)
    )
