import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quotemarket.llm.manifest import Manifest, proof_digest
from quotemarket.llm.merkle_blocks import address, node_count
from quotemarket.llm.merkle_trees import TreeShape
from quotemarket.llm.tables import SCHEMAS
from tests.llm.support import assert_extra_columns_preserved, table
from tests.support import assert_same_rows, records


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Build a Merkle tree level by level and return its root and each leaf's inclusion proof."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf, proof in enumerate(proofs):
            index = leaf // span
            start = index - index % arity
            proof.append(
                {
                    "before": "".join(nodes[start:index]),
                    "after": "".join(nodes[index + 1 : start + arity]),
                }
            )
        nodes, span = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int) -> list[tuple]:
    """Return (row, subroot, root, proof) for each row."""
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(row))
    )
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [[row for row in rows if row[2] == lang] for lang in langs]
    trees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in group], arity)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def fold(node: str, proof: list[dict]) -> str:
    for step in proof:
        node = digest(step["before"], node, step["after"])
    return node


def documents(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["tree", "leaf", "row", "position", "root"], lit("extra")
    )
    return table(spark, rows, SCHEMAS["documents"]).withColumns(conflicting_columns)


@pytest.mark.parametrize(("arity", "levels"), [(2, 1), (2, 4), (2, 9), (3, 6), (8, 5)])
def test_addresses_follow_van_emde_boas_layout(arity, levels):
    def build_layout(depth: int, index: int, height: int) -> list[tuple]:
        if height == 1:
            return [(depth, index)]
        top_height = height // 2
        subtrees = (
            build_layout(
                depth + top_height, index * arity**top_height + i, height - top_height
            )
            for i in range(arity**top_height)
        )
        return build_layout(depth, index, top_height) + [
            node for subtree in subtrees for node in subtree
        ]

    positions = {node: pos for pos, node in enumerate(build_layout(0, 0, levels))}
    assert len(positions) == node_count(arity, levels)
    for depth in range(levels):
        expected = [positions[depth, index] for index in range(arity**depth)]
        assert (
            address(arity, levels, depth, np.arange(arity**depth)).tolist() == expected
        )


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(8, 1), TreeShape(3, 2)])
def test_roots_and_proofs_match_reference_tree(spark, as_if_large, tmp_path, shape):
    # The last two languages sort in opposite order in UTF-8 and UTF-16.
    sizes = {
        None: 9,
        "": 1,
        "a": 64,
        "b": 82,
        "c": 8,
        "d": 2,
        "E": 1,
        "é": 65,
        "Ａ": 1,
        "😀": 3,
    }
    ids = iter(random.Random(1).sample(range(-300, 300), sum(sizes.values())))
    rows = [
        (next(ids), f"text é {i}", lang, "web", i)
        for lang, size in sizes.items()
        for i in range(size)
    ]
    rows += [
        (400, None, "f", None, None),
        (401, "", "f", "", 0),
        (None, "no id", "f", None, 5),
        (None, "nor", "f", None, 3),
        (402, "long " * 400_000, "f", None, None),
        *[(403, "twice", "f", None, 5)] * 2,
        (403, "other", "f", None, 5),
    ]
    expected = reference_manifest(rows, shape.arity)
    assert (
        Manifest.build(documents(spark, rows), f"{tmp_path}/m", shape=shape).root
        == expected[0][2]
    )

    manifest = Manifest(spark, f"{tmp_path}/m")
    assert dict(manifest.subroots().collect()) == {
        row[2]: subroot for row, subroot, _, _ in expected
    }
    columns = "doc_id", "leaf", "proof", "subroot", "root", "folded_root", "verified"
    assert_same_rows(
        records(manifest.verify(documents(spark, rows))),
        [
            dict(
                zip(
                    columns,
                    (
                        row[0],
                        reference_leaf_hash(row),
                        proof,
                        subroot,
                        root,
                        root,
                        True,
                    ),
                    strict=True,
                )
            )
            for row, subroot, root, proof in expected
        ],
    )


def test_detects_changed_missing_and_added_documents(spark, tmp_path):
    rows = [(doc_id, "Text", "en", "web", 4) for doc_id in range(20)]
    manifest = Manifest.build(documents(spark, rows), f"{tmp_path}/m")
    # These changes are synthetic test data.
    changed = [
        (0, "text", "en", "web", 4),
        (1, "Text", "de", "web", 4),
        (2, "Text", "en", None, 4),
    ]
    modified_df = documents(
        spark,
        [
            *changed,
            *rows[4:],
            (4, "A second row", "en", "web", 4),
            (99, "New", "en", "web", 3),
        ],
    )
    results = {row["doc_id"]: row for row in records(manifest.verify(modified_df))}
    assert sorted(results) == [*range(20)] and [
        doc_id for doc_id in range(20) if not results[doc_id]["verified"]
    ] == [0, 1, 2, 3]
    assert (
        results[0]["folded_root"]
        == fold(reference_leaf_hash(changed[0]), results[0]["proof"])
        and not results[3]["folded_root"]
    )
    unlisted = records(manifest.unlisted(modified_df))
    assert sorted(row["doc_id"] for row in unlisted) == [0, 1, 2, 4, 99]
    assert_extra_columns_preserved(unlisted)

    [proof_row] = records(
        manifest.proofs("doc_id = 17").withColumn("digest", proof_digest(col("proof")))
    )
    assert fold(reference_leaf_hash(rows[17]), proof_row["proof"]) == manifest.root
    assert proof_row["digest"] == digest(
        *(siblings for step in proof_row["proof"] for siblings in step.values())
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_root_is_none_for_empty_table_and_leaf_hash_for_single_document(
    spark, tmp_path, rows
):
    manifest = Manifest.build(documents(spark, rows), f"{tmp_path}/m")
    assert manifest.root == (reference_leaf_hash(rows[0]) if rows else None)
    results = records(manifest.verify(documents(spark, rows)))
    assert [(row["proof"], row["verified"]) for row in results] == [([], True)] * len(
        rows
    )
