import random
import re
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from loanlens.llm.components import connected_components
from loanlens.llm.hamming import hamming_links
from loanlens.llm.jobs import near_duplicate_groups
from loanlens.llm.simhash import drop_near_duplicates, near_duplicate_components
from loanlens.sources.inputs import read_table
from tests.llm.corpus import ODD_DOCUMENTS, SCHEMA, generate_text, with_extra_columns
from tests.support import assert_rows, sample_dir


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(documents):
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    clusters = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(clusters, 2):
        if (a ^ b).bit_count() <= 3:
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    for (doc_id, _), fp in zip(documents, fingerprints):
        ids = [
            other_id
            for (other_id, _), other_fp in zip(documents, fingerprints)
            if other_fp in clusters[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(ids, default=None)


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"), [(3, 1024), (3, 3), (4, 6), (1, 3)]
)
def test_hamming_links_match_brute_force_for_small_and_oversized_buckets(
    table, max_distance, crowded_bucket
):
    rng, values = random.Random(1), set()
    for size in (150, 30, 5, 5, 2, 2):
        center, noisy_bits = rng.getrandbits(64), [
            0,
            31,
            32,
            63,
            *rng.sample(range(64), 10),
        ]
        values |= {
            center ^ sum({1 << bit for bit in rng.sample(noisy_bits, rng.randrange(5))})
            for _ in range(size)
        }
    df = table([(value - 2**63,) for value in values] * 2, "fingerprint bigint")
    links = hamming_links(df, max_distance, crowded_bucket).collect()
    actual = {
        frozenset((row.nodes[0] + 2**63, neighbor + 2**63))
        for row in links
        for neighbor in row.nodes[1:]
    }
    assert actual == {
        frozenset((a, b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_connected_components_handles_long_chain_and_large_star_in_small_chunks(table):
    chain = random.Random(0).sample(range(100, 400), 300)
    links = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 8, 6),
        (5,),
    ]
    roots = connected_components(
        table([(list(link),) for link in links], "nodes array<bigint>"), chunk_nodes=200
    )
    expected = {100: chain, 500: [999, *range(500, 700)], 6: [6, 7, 8], 5: [5]}
    assert_rows(
        roots, [(node, root) for root, nodes in expected.items() for node in nodes]
    )


@pytest.fixture(scope="module")
def documents():
    near_duplicates = [
        (i, f"{generate_text(1, 1500)} {generate_text(i, i)}") for i in range(1, 25)
    ]
    return [*ODD_DOCUMENTS, *near_duplicates, (None, "two words"), (30, "ONE")]


def test_edge_cases_and_near_duplicates_match_brute_force(
    spark, table, tmp_path, documents
):
    df = with_extra_columns(table(documents, SCHEMA), "fingerprint root document")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        near_duplicate_groups(spark, str(tmp_path)), brute_force_clusters(documents)
    )


def test_deduplication_keeps_one_row_per_cluster(table, documents):
    expected = {
        row
        for row, (doc_id, _, min_id) in zip(documents, brute_force_clusters(documents))
        if doc_id == min_id
    }
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(table(documents, SCHEMA), "copy document")
    )
    assert_rows(deduplicated_df, [(*row, "extra", "extra") for row in expected])


def test_empty_input_returns_no_rows(table):
    assert near_duplicate_components(table([], SCHEMA)).collect() == []


def test_sample_corpus_matches_brute_force(spark):
    documents = (
        read_table(spark, sample_dir("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        near_duplicate_groups(spark, sample_dir("sf0.001")),
        brute_force_clusters(documents),
    )
