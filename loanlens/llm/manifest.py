"""Merkle manifest of a dataset: a single root hash over all rows, and a short inclusion proof for each row.

Each group of rows has its own tree, and their roots (subroots) are the leaves of a top-level tree. Trees are split
into aligned blocks that are built independently, and the block roots become the leaves of the next tier. A task
therefore holds only one block at a time, regardless of the size or number of groups.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.functions.quoting import quoted
from loanlens.llm.veb_blocks import build_block, get_siblings
from loanlens.operators.columns import derive_columns, project, union_by_name
from loanlens.operators.ordering import with_run_positions
from loanlens.operators.skew import route_by_group_size
from loanlens.sources.files import materialize_to_parquet
from loanlens.sources.outputs import Outputs

# A block of this height has 1,024 leaves and takes 64 KiB.
BLOCK_HEIGHT = 10

_TABLE = "manifest"
_BLOCK_KEY = ["tree", "block"]
_BLOCK_SCHEMA = "tree string, block long, n_blocks long, width int, nodes binary"
_POSITION_COLUMNS = ["in_tree", "in_block", "slot"]
_PROOF = "array<struct<before string, after string>>"
_PROOF_FIELDS = f"subroot string, root string, proof {_PROOF}"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Return the SHA-256 of a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null.

    This distinguishes nulls from empty strings. Each text is hashed whole and needs about three times its size in
    memory.
    """
    texts = (field.cast("string") for field in fields)
    parts = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if the leaf is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated from leaf to root."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """Manifest entries with their leaf positions, and the blocks of each tier from the bottom up.

    Both entries and blocks store their position as a leaf: ``slot`` in block ``in_block`` of tree ``in_tree``.
    """

    entries: DataFrame
    tiers: Sequence[DataFrame]

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if it is empty."""
        root_row = self.tiers[-1].select("digest").first()
        return root_row.digest if root_row else None

    def proofs(self, condition: str = "true") -> DataFrame:
        """Return the entries matching ``condition``, with their group's ``subroot``, the ``root`` and their ``proof``.

        A proof has one step per level, holding the left sibling (``before``), the right sibling (``after``) or
        neither. The three columns replace any existing columns with the same names.
        """
        temp_col = _unused_column_name(self.entries.schema["entry"].dataType.names)
        filtered = (
            self.entries.select("entry.*", F.struct("*").alias(temp_col))
            .where(condition)
            .select(f"{temp_col}.*")
        )
        return _flatten_entry(self._with_proofs(filtered))

    def verify(self, df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Verify each row's ``leaf`` against the manifest, using a null-safe join on ``key``.

        Returns the columns of ``proofs``, plus the ``folded_root`` of each input leaf and ``verified``, which is true
        if it matches the root. Rows with duplicate keys are matched in leaf order. Unmatched rows on either side fail
        verification, and those missing from the manifest have only their key populated.
        """
        expected = _with_join_key(self.entries, f"entry.{quoted(key)}", "entry.leaf")
        actual = _with_join_key(
            materialize_to_parquet(
                project(df, [], {"key": quoted(key), "shown": "leaf"})
            ),
            "key",
            "shown",
        )
        joined = materialize_to_parquet(
            expected.join(actual.drop("key"), ["pair", "turn"], "full").drop("turn")
        )
        with_proofs = union_by_name(
            [
                self._with_proofs(joined.where("slot IS NOT NULL")),
                joined.where("slot IS NULL").drop(*_POSITION_COLUMNS),
            ]
        )
        with_roots = with_proofs.withColumn(
            "folded_root", folded_root(F.col("shown"), F.col("proof"))
        )
        results = derive_columns(
            with_roots, {"verified": "coalesce(folded_root = root, false)"}
        )
        fields = results.schema["entry"].dataType.names
        entry_columns = (
            F.col("pair.key" if name == key else f"entry.{quoted(name)}").alias(name)
            for name in fields
        )
        return _flatten_entry(
            results.withColumn("entry", F.struct(*entry_columns)).drop("pair", "shown")
        )

    def save(self, outputs: Outputs) -> None:
        """Save entries and blocks as a single table so that they are always replaced together."""
        tier_dfs = (
            derive_columns(df, {"tier": str(tier)})
            for tier, df in enumerate([self.entries, *self.tiers])
        )
        outputs.table(_TABLE).replace(union_by_name(tier_dfs))

    @classmethod
    def load(cls, outputs: Outputs) -> "Manifest":
        """Load the most recently saved manifest from an output directory."""
        df = outputs.table(_TABLE).read()
        n_tiers = df.agg(F.max("tier")).first()[0] or 1
        tiers = [
            df.where(f"tier = {tier}").drop("tier", "entry")
            for tier in range(1, n_tiers + 1)
        ]
        return cls(df.where("tier = 0").select("entry", *_POSITION_COLUMNS), tiers)

    def _with_proofs(self, entries: DataFrame) -> DataFrame:
        *lower_tiers, top_tier = self.tiers
        parent_blocks = derive_columns(
            top_tier,
            {
                "subroot": "STRING(NULL)",
                "root": "digest",
                "proof": f"CAST(array() AS {_PROOF})",
            },
        )
        for blocks in reversed(lower_tiers):
            block_proofs = _attach_proofs(
                blocks.select(*_BLOCK_KEY, *_POSITION_COLUMNS), parent_blocks
            )
            parent_blocks = derive_columns(
                blocks.join(block_proofs, _BLOCK_KEY),
                {"subroot": "IF(is_subroot, digest, subroot)"},
            )
        return _attach_proofs(entries, parent_blocks)


def build_manifest(
    df: DataFrame,
    group_col: str,
    order_col: str = "doc_id",
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Build a manifest from rows with a hex SHA-256 ``leaf``. All columns are stored, so drop the texts first.

    Within a group, leaves are sorted by ``order_col`` (nulls last), then by leaf; each duplicate row gets its own
    leaf. Groups are sorted by the bytes of their string value (nulls first). A group with a single leaf uses it as
    its subroot, and if there is only one group, its subroot is the root. Empty input has no proofs and no root.
    ``block_height`` affects performance only, not digests.
    """
    if block_height < 1:
        raise ValueError("block_height must be positive")
    leaves = df.select(
        F.struct("*").alias("entry"),
        F.expr(f"coalesce(':' || CAST({quoted(group_col)} AS STRING), '')").alias(
            "in_tree"
        ),
        F.col(quoted(order_col)).alias("rank"),
        F.col("leaf").alias("digest"),
    )
    # Materialize first: sorting scans its input twice, which would hash every text twice.
    entries = _assign_leaf_positions(
        materialize_to_parquet(leaves), ["rank", "digest"], block_height
    )
    *lower_tiers, subroots = _build_tiers(entries, block_height)
    top_leaves = _assign_leaf_positions(
        derive_columns(subroots, {"in_tree": "''", "is_subroot": "true"}),
        ["tree"],
        block_height,
    )
    tiers = [*lower_tiers, top_leaves, *_build_tiers(top_leaves, block_height)]
    return Manifest(entries.select("entry", *_POSITION_COLUMNS), tiers)


def _assign_leaf_positions(
    leaves: DataFrame, order_cols: Sequence[str], block_height: int
) -> DataFrame:
    """Assign leaf positions within each tree in ascending order, and add the tree's leaf count as ``n_leaves``."""
    numbered = with_run_positions(
        derive_columns(leaves, {"copies": "1"}), ["in_tree"], order_cols
    )
    with_slots = derive_columns(
        numbered, {**_place("position", block_height), "n_leaves": "group_size"}
    )
    return materialize_to_parquet(with_slots.drop("copies", "position", "group_size"))


def _place(position: str, block_height: int) -> dict[str, str]:
    return {
        "in_block": f"{position} DIV {2**block_height}",
        "slot": f"INT({position} % {2**block_height})",
    }


def _build_tiers(leaves: DataFrame, block_height: int) -> list[DataFrame]:
    """Build tiers of blocks from the leaves up until every tree is reduced to a single block."""

    def build_block_row(block_leaves: pa.Table) -> pa.Table:
        n_leaves = block_leaves["n_leaves"][0].as_py()
        height = min((n_leaves - 1).bit_length(), block_height)
        block = {
            "tree": block_leaves["in_tree"][:1],
            "block": block_leaves["in_block"][:1],
            "n_blocks": [((n_leaves - 1) >> block_height) + 1],
            "width": pa.array([block_leaves.num_rows], pa.int32()),
            "nodes": [
                build_block(block_leaves.sort_by("slot")["digest"].to_numpy(), height)
            ],
        }
        return pa.table(block)

    max_leaves = leaves.agg(F.max("n_leaves")).first()[0] or 1
    leaf_exprs = {
        "digest": "lower(hex(substr(nodes, 1, 32)))",
        "in_tree": "tree",
        **_place("block", block_height),
    }
    tiers = []
    for _ in range(max(math.ceil((max_leaves - 1).bit_length() / block_height), 1)):
        grouped = leaves.select(*_POSITION_COLUMNS, "n_leaves", "digest").groupBy(
            "in_tree", "in_block"
        )
        blocks = grouped.applyInArrow(build_block_row, _BLOCK_SCHEMA)
        tier_exprs = {**leaf_exprs, "n_leaves": "n_blocks", "is_subroot": "false"}
        leaves = materialize_to_parquet(
            project(blocks, [*_BLOCK_KEY, "width", "nodes"], tier_exprs)
        )
        tiers.append(leaves)
    return tiers


def _attach_proofs(leaves: DataFrame, parent_blocks: DataFrame) -> DataFrame:
    """Replace each leaf's position with its proof: its siblings within the block, followed by the block's proof."""
    schema = StructType(
        [*leaves.drop(*_POSITION_COLUMNS).schema, *StructType.fromDDL(_PROOF_FIELDS)]
    )

    def build_proofs(block_leaves: pa.Table, blocks: pa.Table) -> pa.Table:
        [block] = blocks.to_pylist()
        siblings = dict(
            zip(
                ("before", "after"),
                get_siblings(
                    block["nodes"], block["width"], block_leaves["slot"].to_numpy()
                ),
            )
        )
        for name, local_siblings in siblings.items():
            ancestor_siblings = np.array(
                [step[name] for step in block["proof"]], local_siblings.dtype
            )
            siblings[name] = np.hstack(
                [local_siblings, np.tile(ancestor_siblings, (len(local_siblings), 1))]
            )
        digests = [
            pa.array(side.ravel(), pa.binary()).cast(pa.string())
            for side in siblings.values()
        ]
        offsets = (
            np.arange(block_leaves.num_rows + 1, dtype=np.int32)
            * siblings["before"].shape[1]
        )
        result = block_leaves.drop_columns(_POSITION_COLUMNS)
        for name in ("subroot", "root"):
            result = result.append_column(
                name, pa.repeat(blocks[name][0], block_leaves.num_rows)
            )
        steps = pa.StructArray.from_arrays(digests, list(siblings))
        return result.append_column("proof", pa.ListArray.from_arrays(offsets, steps))

    blocks = parent_blocks.select(
        *_BLOCK_KEY, "width", "nodes", "subroot", "root", "proof"
    )
    # Both sides may come from the same saved table, so re-alias their columns to avoid ambiguous references.
    leaves, blocks = (df.toDF(*df.columns) for df in (leaves, blocks))
    return (
        leaves.groupBy("in_tree", "in_block")
        .cogroup(blocks.groupBy(*_BLOCK_KEY))
        .applyInArrow(build_proofs, schema)
    )


def _with_join_key(df: DataFrame, key_expr: str, leaf_expr: str) -> DataFrame:
    """Add a null-safe join key (``pair``) and each row's 0-based position within that key (``turn``)."""

    def number_by_window(small_groups: DataFrame) -> DataFrame:
        return derive_columns(
            small_groups,
            {
                "position": "BIGINT(row_number() OVER (PARTITION BY pair ORDER BY digest)) - 1"
            },
        )

    def number_by_ranges(large_groups: DataFrame) -> DataFrame:
        return with_run_positions(large_groups, ["pair"], ["digest"]).drop("group_size")

    keyed = derive_columns(
        df,
        {
            "pair": f"named_struct('key', {key_expr})",
            "digest": leaf_expr,
            "copies": "1",
        },
    )
    numbered = route_by_group_size(keyed, ["pair"], number_by_window, number_by_ranges)
    return numbered.withColumnRenamed("position", "turn").drop("digest", "copies")


def _flatten_entry(df: DataFrame) -> DataFrame:
    """Flatten the ``entry`` struct and append the other columns, which take precedence on name collisions."""
    other_columns = [name for name in df.columns if name != "entry"]
    fields = (
        name
        for name in df.schema["entry"].dataType.names
        if name.lower() not in other_columns
    )
    return df.select(
        *(F.col("entry")[name].alias(name) for name in fields), *other_columns
    )


def _unused_column_name(columns: Sequence[str]) -> str:
    return "_" * (max(map(len, columns)) + 1)
