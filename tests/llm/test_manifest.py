from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm.jobs import document_manifest, verified_documents
from loanlens.llm.manifest import Manifest, build_manifest, folded_root
from loanlens.llm.veb_blocks import address, build_block, get_siblings
from tests.llm.corpus import FULL_SCHEMA, ODD_DOCUMENTS, with_extra_columns
from tests.support import assert_rows

LEAF_SCHEMA = "doc_id bigint, lang string, leaf string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_merkle_tree(leaves):
    """Return the Merkle root and each leaf's sibling hashes, ordered from leaf to root."""
    level, paths, indices = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for path, index in zip(paths, indices):
            path += level[index ^ 1 : (index ^ 1) + 1]
        level, indices = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)], [
            i // 2 for i in indices
        ]
    return level[0], paths


def reference_manifest(rows):
    """Return each (id, group, leaf) row with its subroot, the root and its proof path appended."""
    groups = sorted(
        {row[1] for row in rows},
        key=lambda group: (group is not None, (group or "").encode()),
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[2]))
    grouped_rows = [[row for row in sorted_rows if row[1] == group] for group in groups]
    trees = [
        reference_merkle_tree([row[2] for row in members]) for members in grouped_rows
    ]
    root, upper_paths = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (*row, subroot, root, path + upper_path)
        for members, (subroot, paths), upper_path in zip(
            grouped_rows, trees, upper_paths
        )
        for row, path in zip(members, paths)
    ]


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def flatten_proofs(df):
    return df.withColumn(
        "proof",
        F.expr("array_remove(transform(proof, step -> step.before || step.after), '')"),
    )


def reference_layout(depth, index, n_levels):
    if n_levels == 1:
        return [(depth, index)]
    n_top = n_levels // 2
    subtrees = (
        reference_layout(depth + n_top, index * 2**n_top + i, n_levels - n_top)
        for i in range(2**n_top)
    )
    return sum(subtrees, reference_layout(depth, index, n_top))


@pytest.mark.parametrize("height", range(9))
def test_addresses_match_van_emde_boas_layout(height):
    actual = [
        int(address(height, height - depth, np.array(index)))
        for depth, index in reference_layout(0, 0, height + 1)
    ]
    assert actual == list(range(2 ** (height + 1) - 1))


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 13, 33])
def test_block_starts_with_root_and_siblings_match_reference_tree(width):
    leaves = [digest(str(i)) for i in range(width)]
    root, paths = reference_merkle_tree(leaves)
    block = build_block(leaves, (width - 1).bit_length())
    siblings = np.strings.add(*get_siblings(block, width, np.arange(width)))
    assert (
        block[:32].hex() == root
        and [[sibling.decode() for sibling in row if sibling] for row in siblings]
        == paths
    )


@pytest.mark.parametrize("block_height", [2, 10])
def test_skewed_groups_match_reference_at_any_block_height(
    table, many_partitions, block_height
):
    group_sizes = {None: 1, "": 2, "en": 37, "é": 16, "z": 17, "😀": 1, "ｚ": 4}
    rows = [
        (n * 7 % 41, lang, digest(str(lang), str(n)))
        for lang, size in group_sizes.items()
        for n in range(size)
    ]
    rows += [rows[5], (None, "en", digest("no id")), (0, "en", digest("same id"))]
    manifest = build_manifest(
        table(rows, LEAF_SCHEMA).repartition(3), "lang", block_height=block_height
    )
    proofs_df = manifest.proofs().withColumn(
        "folded", folded_root(F.col("leaf"), F.col("proof"))
    )
    root = manifest.root()
    assert_rows(
        flatten_proofs(proofs_df), [(*row, root) for row in reference_manifest(rows)]
    )


def test_saved_manifest_filters_proofs_and_preserves_extra_columns(table, outputs):
    rows = [(i, "en", digest(str(i))) for i in range(5)]
    leaves = with_extra_columns(
        table(rows, LEAF_SCHEMA), "entry slot position digest root"
    )
    build_manifest(leaves, "lang", block_height=2).save(outputs)
    proofs_df = flatten_proofs(Manifest.load(outputs).proofs("doc_id = 4"))
    assert proofs_df.columns == [*leaves.columns[:-1], "subroot", "root", "proof"]
    assert_rows(
        proofs_df, [(*rows[4], *["extra"] * 4, *reference_manifest(rows)[4][3:])]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, digest("only"))]], ids=["no rows", "one row"]
)
def test_empty_manifest_has_no_root_and_single_leaf_is_root(table, rows):
    manifest = build_manifest(table(rows, LEAF_SCHEMA), "lang")
    assert manifest.root() == (rows[0][2] if rows else None)
    assert_rows(manifest.proofs(), [(*row, row[2], row[2], []) for row in rows])
    assert [
        row.verified for row in manifest.verify(table(rows, LEAF_SCHEMA)).collect()
    ] == [True] * len(rows)


def reference_digests(documents):
    manifest_rows = reference_manifest(
        [(row[0], row[2], reference_leaf_hash(*row)) for row in documents]
    )
    return [
        (doc_id, leaf, subroot, root, digest(*path))
        for doc_id, _, leaf, subroot, root, path in manifest_rows
    ]


def test_verification_detects_modified_missing_and_added_documents(
    spark, table, tmp_path, outputs
):
    documents = [(i, "text", "en" if i % 3 else "de", "web", 4) for i in range(9)]
    documents += [(*row, None, None, None) for row in ODD_DOCUMENTS]
    # Intentionally corrupt the copy: modify document 0, drop document 1 and add document 77.
    corrupted = [
        (0, "test", *documents[0][2:]),
        *documents[2:],
        (77, "new", "en", "web", 3),
    ]
    for name, rows in (("original", documents), ("copy", corrupted)):
        table(rows, FULL_SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    document_manifest(spark, f"{tmp_path}/original", outputs.folder)
    bad_roots = {0: reference_digests([corrupted[0], *documents[1:]])[0][3], 1: None}
    expected = [
        (*row, bad_roots.get(row[0], row[3]), row[0] not in bad_roots)
        for row in reference_digests(documents)
    ]
    assert_rows(
        verified_documents(spark, f"{tmp_path}/copy", outputs.folder),
        [*expected, (77, *[None] * 5, False)],
    )


def test_verification_matches_duplicate_keys_one_to_one(table, either_route):
    leaves = table([(None, "en", digest(str(i % 6))) for i in range(12)], LEAF_SCHEMA)
    assert_rows(
        build_manifest(leaves, "lang").verify(leaves.repartition(3)).select("verified"),
        [(True,)] * 12,
    )
