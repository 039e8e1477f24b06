"""Tests for SimHash fingerprints, covering-mask search and connected components against all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from barvault.llm.components import connected_components
from barvault.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_pairs,
)
from tests.llm.corpora import to_multiset, generate_text, table, with_extra_columns


def to_signed_int64(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_near_duplicate_pairs(fingerprints, radius):
    return {
        (b, a)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 4), (3, 64)])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, radius, bucket_size):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 11)]
    fingerprints = {
        to_signed_int64(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
        )
        for _ in range(600)
    }
    fingerprints |= {
        0,
        -1,
        1,
        -(2**63),
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(100)),
    }
    pairs_df = find_near_pairs(
        table(spark, zip(fingerprints), "fingerprint long"), radius, bucket_size
    )
    assert set(to_multiset(pairs_df.distinct())) == reference_near_duplicate_pairs(
        fingerprints, radius
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n + 1, n) for n in range(40)] + [(500, n) for n in range(100, 300)] * 2
    edges += [
        tuple(sorted(rng.sample(range(-300, -1), 2), reverse=True)) for _ in range(170)
    ]
    expected = [
        (node, min(component))
        for node, component in reference_connected_components(edges).items()
    ]
    assert to_multiset(
        connected_components(table(spark, edges, "high long, low long"))
    ) == to_multiset(expected)


def test_grouping_handles_duplicates_near_duplicates_and_edge_cases(
    spark, join_strategy
):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "two  words",
        "a b c d",
        "a b c d",
        generate_text(rng, 40_000),
    ]
    for original in (generate_text(rng, 300).split() for _ in range(4)):
        texts += [
            " ".join("x" if rng.random() < 0.002 else word for word in original)
            for _ in range(20)
        ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [rows[5], (None, "one")]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_connected_components(
        reference_near_duplicate_pairs([value for _, value in fingerprints], 2)
    )
    expected = [
        (
            doc_id,
            value,
            min(
                id_
                for id_, other in fingerprints
                if id_ is not None and other in components.get(value, {value})
            ),
        )
        for doc_id, value in fingerprints
    ]
    assert len(components) > 5
    docs = with_extra_columns(table(spark, rows), "fingerprint component_id root")
    assert to_multiset(find_near_duplicate_groups(docs)) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (1, "A B C"),
        (1, "A B C"),
        (2, "d e f"),
        (2, "g h i"),
        (None, "j k"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(table(spark, rows), "doc stays row_key")
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*rows[n], *["extra"] * 4) for n in (1, 3, 4, 5, 6)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
