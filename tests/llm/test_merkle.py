"""Test manifests against reference Merkle trees built level by level in memory."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import isnull

from ledger_metrics.llm import merkle
from ledger_metrics.llm.merkle import (
    ManifestLayout,
    build_manifest,
    find_changed_documents,
    verify_documents,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, record_calls, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's proof, given as its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = tree([digest("".join(group)) for group in groups], arity)
    steps = (
        (group, index, parent_proof)
        for group, parent_proof in zip(groups, parent_proofs)
        for index in range(len(group))
    )
    return root, [
        [("".join(group[:index]), "".join(group[index + 1 :])), *parent_proof]
        for group, index, parent_proof in steps
    ]


def reference_manifest(rows: list[tuple], arity: int = 2) -> list[tuple]:
    """Return each row with its expected leaf hash, subroot, root and proof."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    groups = [list(members) for _, members in groupby(sorted_rows, lambda row: row[2])]
    subtrees = [tree(list(map(leaf_of, members)), arity) for members in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(members, proofs)
    ]


def make_corpus_df(spark, rows):
    df = make_df(
        spark,
        "doc_id long, source string, lang string, n_chars long, text string",
        rows,
    )
    return with_conflicting_columns(df.repartition(3))


def assert_matches_reference(manifest_df, rows, arity=2):
    actual = collect_rows(
        manifest_df.withColumn("folded", merkle.compute_root_from_proof("leaf"))
    )
    assert_same_rows(
        [
            (*entry, [tuple(step.values()) for step in proof], computed_root)
            for *entry, proof, computed_root in actual
        ],
        [
            (row[0], row[2], leaf, subroot, root, proof, root)
            for row, leaf, subroot, root, proof in reference_manifest(rows, arity)
        ],
    )


@pytest.mark.parametrize(("arity", "tile_nodes"), [(2, 4096), (2, 4), (3, 9)])
def test_manifest_matches_reference_for_boundary_tree_sizes(
    spark, monkeypatch, arity, tile_nodes
):
    """The last two ``lang`` values sort in opposite orders under UTF-8 and UTF-16."""
    sizes = {
        None: 3,
        "": 1,
        "Z": 2,
        "a": 4,
        "b": 5,
        "c": 9,
        "d": 10,
        "e": 16,
        "～": 17,
        "\U0001f642": 70,
    }
    rows = [
        ((-7) ** (n % 20) + n, "web", lang, n, f"é{n}")
        for lang, size in sizes.items()
        for n in range(size)
    ]
    tile_sizes = record_calls(
        monkeypatch,
        merkle,
        "_climb",
        lambda tier_df, *_: collect_rows(tier_df.groupBy("tree", "tile").count()),
    )
    assert_matches_reference(
        build_manifest(
            make_corpus_df(spark, rows),
            ManifestLayout(arity=arity, tile_nodes=tile_nodes),
        ),
        rows,
        arity,
    )
    assert max(size for tier in tile_sizes for *_, size in tier) == min(tile_nodes, 70)


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, None, "en", None, text) for doc_id, text in EDGE_CASE_ROWS] + [
        (-4, "", "en", -1, "other"),
        (None,) * 5,
    ]
    assert_matches_reference(build_manifest(make_corpus_df(spark, rows)), rows)
    empty_df = make_corpus_df(spark, [])
    assert collect_rows(verify_documents(empty_df, build_manifest(empty_df))) == []


def test_single_leaf_is_the_root(spark):
    manifest_df = build_manifest(make_corpus_df(spark, [(12, None, "fr", 1, "é")]))
    leaf = digest("2:12-2:fr1:12:é")
    entries_df = manifest_df.select("leaf", "subroot", "root", merkle.proof_digest())
    assert collect_rows(entries_df) == [(leaf, leaf, leaf, digest(""))]


def test_distinguishes_changed_removed_and_added_documents(spark):
    rows = [
        (doc_id, "web", "en", 1, text)
        for doc_id, text in zip([1, 2, 3, 4, 4, None], "abcdef")
    ]
    updated_row = (2, "web", "de", 1, "b")
    added_row = (9, "web", "en", 1, "z")
    manifest_df = build_manifest(make_corpus_df(spark, rows))
    current_df = make_corpus_df(spark, [rows[0], updated_row, added_row, *rows[3:]])

    expected_changes = [
        (2, leaf_of(rows[1]), leaf_of(updated_row)),
        (3, leaf_of(rows[2]), None),
        (9, None, leaf_of(added_row)),
    ]
    assert_same_rows(
        collect_rows(find_changed_documents(current_df, manifest_df)), expected_changes
    )
    verification_df = verify_documents(current_df, manifest_df).select(
        "doc_id", "verified", isnull("folded_root")
    )
    unchanged_rows = [(doc_id, True, False) for doc_id in (1, 4, 4, None)]
    assert_same_rows(
        collect_rows(verification_df),
        [*unchanged_rows, (2, False, False), (3, False, True)],
    )
