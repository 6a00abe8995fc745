"""Build a Merkle manifest of a corpus: a root hash that commits to every document, and an inclusion proof for each.

Each group of documents (by default, a language) has its own tree, whose root is a *subroot*. The subroots are the
leaves of the top-level tree. While a level has multiple nodes, each *run* of ``arity`` consecutive nodes is hashed into
a parent; the last run may be shorter, even a single node. Digests are lower-case hex SHA-256 and are hashed as text.

No task has to hold a whole tree. Each level is partitioned into *tiles* of a few thousand nodes, and one sort per tile
covers every level up to the tile's root: a node is stored on the row of its first leaf, so its siblings are at fixed
offsets. The process then repeats on the tile roots. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from ledger_metrics.operators.keyed import lookup
from ledger_metrics.operators.ordered import (
    GroupSum,
    RunningSum,
    with_running_aggregates,
)
from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources.files import materialize, scratch_folder

# monotonically_increasing_id stores the row number within a partition in the low 33 bits. These buckets cover them.
_RANK_BUCKETS = (14, 19)


def _digest(text: Column) -> Column:
    return sha2(text, 256)


@dataclass(frozen=True)
class ManifestLayout:
    """The columns a manifest hashes and the shape of its trees.

    Attributes:
        fields: Columns hashed into each leaf, in order.
        group: Grouping column. Each distinct value gets its own tree.
        arity: Maximum number of children per node.
        tile_nodes: Maximum number of nodes per window partition. Does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 2
    tile_nodes: int = 4096

    def __post_init__(self) -> None:
        check_integer_at_least(2, arity=self.arity)
        check_integer_at_least(self.arity, tile_nodes=self.tile_nodes)

    def leaf(self) -> Column:
        """Return the leaf hash. Fields are serialised as ``<bytes>:<value>``, or ``-`` if null, to avoid ambiguity."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return _digest(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed))
        )

    def tile_levels(self, n_nodes: int) -> int:
        """Return the number of tree levels a tile spans, starting from a level of ``n_nodes`` nodes."""
        levels = 1
        while (
            self.arity**levels < n_nodes
            and self.arity ** (levels + 1) <= self.tile_nodes
        ):
            levels += 1
        return levels


def _rank_nodes(nodes: DataFrame, order_by: Sequence[str], scratch: str) -> DataFrame:
    """Add each node's zero-based ``index`` in its ``tree``, sorted by ``order_by``, and the ``size`` of its level."""
    sorted_nodes = materialize(
        nodes.orderBy("tree", *order_by).withColumn(
            "place", monotonically_increasing_id()
        ),
        scratch,
    )
    ranked = with_running_aggregates(
        sorted_nodes,
        ["tree"],
        ["place"],
        _RANK_BUCKETS,
        index=RunningSum(lit(1)),
        size=GroupSum(lit(1)),
    )
    return materialize(
        ranked.withColumn("index", col("index") - 1).drop("place"), scratch
    )


def _climb(nodes: DataFrame, levels: int, arity: int) -> DataFrame:
    """Add each row's ``tile`` and its proof ``steps`` within it. A tile's first row holds the tile root in ``top``."""
    index, size = col("index"), col("size")
    tile_window = Window.partitionBy("tree", "tile").orderBy("index")
    tiled = nodes.withColumns(
        {"tile": expr(f"index div {arity**levels}"), "top": col("node")}
    )
    for level in range(levels):
        stride = arity**level
        child_index = expr(f"index div {stride} % {arity}")
        run_length = least(
            lit(arity),
            child_index + expr(f"(size - index + {stride - 1}) div {stride}"),
        )
        offsets = range(1, arity)
        left_siblings = (
            when(child_index >= offset, lag("top", offset * stride).over(tile_window))
            for offset in reversed(offsets)
        )
        right_siblings = (
            when(
                child_index + offset < run_length,
                lead("top", offset * stride).over(tile_window),
            )
            for offset in offsets
        )
        siblings = struct(
            concat_ws("", *left_siblings).alias("before"),
            concat_ws("", *right_siblings).alias("after"),
        )
        tiled = tiled.withColumn(
            f"step{level}", when((size > stride) & (index % stride == 0), siblings)
        )
        parent = when(
            index % (stride * arity) == 0, _parent_hash(col("top"), col(f"step{level}"))
        )
        tiled = tiled.withColumn(
            "top", when(size > stride, parent).otherwise(col("top"))
        )

    running_window = tile_window.rowsBetween(Window.unboundedPreceding, 0)
    steps = array(
        *(
            last(f"step{level}", ignorenulls=True).over(running_window)
            for level in range(levels)
        )
    )
    return tiled.select(
        *nodes.columns, "tile", "top", array_compact(steps).alias("steps")
    )


def _parent_hash(node: Column, step: Column) -> Column:
    return _digest(concat(step["before"], node, step["after"]))


def _build_tiers(
    nodes: DataFrame, layout: ManifestLayout, scratch: str
) -> tuple[list[DataFrame], DataFrame]:
    """Hash ranked nodes bottom-up. Return the tiles of each tier and the root ``node`` of each ``tree``."""
    tiers = []
    max_size = nodes.agg(F.max("size")).first()[0] or 0
    while max_size > 1 or not tiers:
        levels = layout.tile_levels(max_size)
        width = layout.arity**levels
        tiers.append(_climb(nodes, levels, layout.arity))
        first_rows = tiers[-1].filter(col("index") % width == 0)
        tile_roots = first_rows.selectExpr(
            "tree",
            "top AS node",
            "tile AS index",
            f"(size - 1) div {width} + 1 AS size",
        )
        nodes = materialize(tile_roots, scratch)
        max_size = (max_size - 1) // width + 1
    return tiers, nodes.select("tree", "node")


def _propagate_proofs(tiers: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Propagate each ``tree``'s ``proof`` and ``digests`` down to its nodes. A join key matches at most one tile."""
    proofs = roots.withColumn("index", lit(0).cast("long"))
    for tier in reversed(tiers):
        parent_proofs = proofs.select(
            "tree", col("index").alias("tile"), "proof", "digests"
        )
        proofs = lookup(tier, parent_proofs, ["tree", "tile"], "inner").withColumn(
            "proof", concat("steps", "proof")
        )
    return proofs


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return ``doc_id``, the group column, ``leaf``, ``subroot``, ``root`` and ``proof`` for every input row.

    A proof has one step per level up to the root, with the siblings ``before`` and ``after`` the node concatenated
    into one string each. Leaves are sorted by id and subroots by the bytes of their group, both ascending with nulls
    first. Null is a valid group. A single leaf is its own subroot, and a single subroot is the root.

    Null and empty fields produce different leaves, and texts are hashed in full. Rows with the same id are ordered by
    leaf, and duplicate rows each get their own leaf. Columns outside the layout are ignored regardless of name. Empty
    input produces an empty manifest with no root.
    """
    leaves = docs.select(
        "doc_id", col(layout.group).alias("tree"), layout.leaf().alias("node")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        # Materialize the leaves so that the sort's sampling pass does not hash the texts a second time.
        lower_tiers, subroots = _build_tiers(
            _rank_nodes(materialize(leaves, scratch), ["doc_id", "node"], scratch),
            layout,
            scratch,
        )
        groups = subroots.select(
            col("tree").alias("group"), lit(0).alias("tree"), "node"
        )
        upper_tiers, root = _build_tiers(
            _rank_nodes(groups, ["group"], scratch), layout, scratch
        )

        empty_proof = array().cast(upper_tiers[0].schema["steps"].dataType)
        subroot_proofs = _propagate_proofs(
            upper_tiers,
            root.select(
                "tree", empty_proof.alias("proof"), col("node").alias("digests")
            ),
        )
        digests = struct(
            col("node").alias("subroot"), col("digests").alias("root")
        ).alias("digests")
        leaf_proofs = _propagate_proofs(
            lower_tiers,
            materialize(
                subroot_proofs.select(col("group").alias("tree"), "proof", digests),
                scratch,
            ),
        )
        renamed_columns = col("tree").alias(layout.group), col("node").alias("leaf")
        return materialize(
            leaf_proofs.select("doc_id", *renamed_columns, "digests.*", "proof")
        )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(proof, col(leaf) if isinstance(leaf, str) else leaf, _parent_hash)


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all siblings in a proof, concatenated level by level and from left to right."""
    return _digest(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


def find_changed_documents(
    docs: DataFrame, manifest: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Diff a corpus against its manifest, returning ``doc_id``, the expected ``leaf`` and the actual ``found_leaf``.

    ``leaf`` is null for added documents and ``found_leaf`` is null for removed ones. Identical rows are deduplicated.
    If an id has several rows that are missing from the manifest, the minimum leaf is reported.
    """
    manifest_leaves = manifest.select("doc_id", "leaf", lit(True).alias("is_listed"))
    grouped = manifest_leaves.union(
        docs.select("doc_id", layout.leaf(), lit(False))
    ).groupBy("doc_id", "leaf")
    presence = grouped.agg(
        bool_or("is_listed").alias("is_listed"),
        bool_or(~col("is_listed")).alias("is_found"),
    )
    unmatched = materialize(presence.filter("is_listed != is_found"))
    removed = unmatched.filter("is_listed").select("doc_id", "leaf")
    added = (
        unmatched.filter("is_found")
        .groupBy(col("doc_id").alias("found_id"))
        .agg(F.min("leaf").alias("found_leaf"))
    )
    changes = removed.join(added, col("doc_id").eqNullSafe(col("found_id")), "full")
    return changes.select(
        coalesce("doc_id", "found_id").alias("doc_id"), "leaf", "found_leaf"
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return the manifest with ``folded_root``, recomputed from each current document, and a ``verified`` flag.

    A removed document has a null ``folded_root`` and fails verification. Changes are detected from the leaves alone
    (see ``find_changed_documents``), so the proofs are shuffled only if the number of changes is very large.
    """
    changes = materialize(
        find_changed_documents(docs, manifest, layout).withColumn(
            "is_changed", lit(True)
        )
    )
    current_leaf = when(col("is_changed"), col("found_leaf")).otherwise(col("leaf"))
    recomputed = lookup(manifest, changes, ["doc_id", "leaf"]).select(
        *manifest.columns, compute_root_from_proof(current_leaf).alias("folded_root")
    )
    return recomputed.withColumn("verified", col("folded_root").eqNullSafe(col("root")))
