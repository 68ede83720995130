"""Test SimHash grouping against an all-pairs comparison, using synthetic documents and fingerprints."""

import random
from itertools import combinations

import pytest
import xxhash

from phaselens.llm.simhash import SimHashDedup
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    encode_text,
    make_documents,
    replace_random_words,
    random_text,
)
from tests.made_up import create_dataframe


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = encode_text(text).lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return signed(
        sum(
            1 << 63 - position
            for position, bits in enumerate(zip(*hashes))
            if 2 * bits.count("1") > len(bits)
        )
    )


def close_pairs(fingerprints: set[int], max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def components(nodes: set[int], edges: set[tuple[int, int]]) -> dict[int, set[int]]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return groups


def test_groups_match_brute_force_on_edge_cases(awkward_at_scale, awkward_rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in awkward_rows]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    groups = components(distinct_fingerprints, close_pairs(distinct_fingerprints, 3))
    assert max(map(len, groups.values())) > 2

    def get_component_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    groups_df = (
        SimHashDedup()
        .groups(awkward_at_scale)
        .select("doc_id", "fingerprint", "component_id")
    )
    assert_same_rows(
        groups_df.collect(),
        [
            (doc_id, value, get_component_id(value))
            for doc_id, value in doc_fingerprints
        ],
    )


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_links_respect_hamming_threshold_for_all_byte_positions(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for positions in combinations(range(8), distance):
        flip_mask = sum(
            1 << 8 * position + rng.randrange(1, 8) for position in positions
        )
        near_base = rng.getrandbits(64)
        far_base = rng.getrandbits(64)
        fingerprints |= set(
            map(
                signed,
                (
                    near_base,
                    near_base ^ flip_mask,
                    far_base,
                    far_base ^ flip_mask ^ 1 << 8 * positions[0],
                ),
            )
        )
    edges_df = SimHashDedup(max_distance=distance).links(
        create_dataframe(spark, list(zip(fingerprints)), "fingerprint bigint")
    )
    assert set(map(tuple, edges_df.collect())) == close_pairs(fingerprints, distance)
    assert len(close_pairs(fingerprints, distance)) == len(fingerprints) // 4


def test_tiling_dense_cluster_preserves_connected_components(large_data_spark):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    fingerprints = {
        signed(
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(3, 7)))
        )
        for _ in range(600)
    }
    edges_df = SimHashDedup(tile_size=8).links(
        create_dataframe(
            large_data_spark, list(zip(fingerprints)), "fingerprint bigint"
        )
    )
    assert components(fingerprints, set(map(tuple, edges_df.collect()))) == components(
        fingerprints, close_pairs(fingerprints, 3)
    )


def test_dedup_keeps_one_document_per_group(spark):
    rng = random.Random(5)
    original_text = random_text(rng, 5000)
    unrelated_text = random_text(rng, 5000)
    rows = [
        (7, original_text),
        (3, replace_random_words(rng, original_text, 1)),
        (9, unrelated_text),
        (9, unrelated_text),
        (None, original_text),
        (5, None),
        (6, " "),
    ]
    deduplicated_df = SimHashDedup().drop_copies(make_documents(spark, rows))
    assert_same_rows(
        deduplicated_df.collect(),
        make_documents(spark, [rows[1], rows[2], rows[5]]).collect(),
    )
