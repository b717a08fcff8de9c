import itertools
import random
import re

import pytest
import xxhash

from tests.llm.support import (
    assert_extra_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    brute_force_components,
    substitute_words,
)
from tillwise.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    compute_simhash,
    simhash_components,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "A b", "a b c d", "É\xa0x\x1cy\vZ\r\nq q q q", "echo " * 70_000],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert compute_simhash(text.encode(), 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_distance(distance):
    masks = build_covering_masks(distance)
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32
    for bits in itertools.combinations(range(64), distance):
        difference = sum(1 << bit for bit in bits)
        assert any(mask & difference == 0 for mask in masks)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return rows sorted by ID. A third are exact duplicates of one text and a third are near duplicates of another."""
    rng = random.Random(5)
    base_text = generate_text("base", 200)
    near_duplicates = [
        substitute_words(base_text, *rng.sample(range(200), rng.randint(1, 3)))
        for _ in range(120)
    ]
    texts = (
        near_duplicates
        + [generate_text("copied", 30)] * 120
        + [generate_text(seed, 30) for seed in range(120)]
    )
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def expected(corpus) -> list[tuple]:
    fingerprints = [plain_fingerprint(text) for _, text in corpus]
    roots = brute_force_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )
    return [
        (doc_id, fingerprint, corpus[root][0])
        for (doc_id, _), fingerprint, root in zip(corpus, fingerprints, roots)
    ]


def test_components_match_brute_force_when_buckets_are_split(
    shuffling_spark, corpus, expected
):
    result = simhash_components(
        make_documents_df(shuffling_spark, corpus), block_size=4
    ).collect()
    assert sorted(
        (
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in result
        ),
        key=str,
    ) == sorted(expected, key=str)
    assert any(
        fingerprint != expected[component_id][1]
        for _, fingerprint, component_id in expected[:360]
    )


def test_keeps_one_row_per_component(spark, corpus, expected):
    result = drop_near_duplicates(make_documents_df(spark, corpus)).collect()
    # Two dissimilar texts share ID 9006, and each represents its own component.
    assert sorted((row.doc_id for row in result), key=str) == sorted(
        [*{component_id for *_, component_id in expected}, 9006], key=str
    )
    assert_extra_columns_kept(result)


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(make_documents_df(spark, [])).collect() == []
