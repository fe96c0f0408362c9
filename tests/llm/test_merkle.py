"""Tests for the van Emde Boas layout and Merkle manifests, checked against reference trees."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm.merkle import Manifest, MerkleTreeConfig
from cabflow.llm.veb import VebBlock, VebLayout
from tests.llm import plain
from tests.llm.made_up import sort_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)
SMALL_BLOCKS = MerkleTreeConfig(fan_out=3, block_height=2)


def table(spark, rows):
    colliding_columns = (
        f"0 AS {name}" for name in ("tree", "leaf", "position", "serial", "root")
    )
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *colliding_columns
    )


def reference_veb_order(
    layout: VebLayout, level: int, index: int, levels: int
) -> list[tuple[int, int]]:
    """Return the nodes of a subtree in van Emde Boas order, using the recursive definition."""
    if index >= layout.width(level):
        return []
    if levels == 1:
        return [(level, index)]
    top = levels // 2
    nodes = reference_veb_order(layout, level, index, levels // 2)
    for child in range(index * layout.fan_out**top, (index + 1) * layout.fan_out**top):
        nodes += reference_veb_order(layout, level - top, child, levels - top)
    return nodes


def test_binary_tree_addresses_match_hand_computed_values():
    layout = VebLayout(leaves=8, height=3, fan_out=2)
    levels = [
        layout.address(level, np.arange(layout.width(level))).tolist()
        for level in range(4)
    ]
    assert levels == [[4, 5, 7, 8, 10, 11, 13, 14], [3, 6, 9, 12], [1, 2], [0]]


@settings(deadline=None)
@given(st.integers(2, 4), st.integers(0, 6), st.floats(0, 1))
def test_addresses_are_contiguous_and_follow_recursive_order(
    fan_out, height, fill_ratio
):
    layout = VebLayout(max(round(fill_ratio * fan_out**height), 1), height, fan_out)
    nodes = reference_veb_order(layout, height, 0, height + 1)
    addresses = [
        layout.address(n, np.arange(layout.width(n))) for n in range(height + 1)
    ]
    assert [addresses[level][index] for level, index in nodes] == list(
        range(len(layout))
    )


@pytest.mark.parametrize(
    ("count", "height"), [(1, 0), (2, 1), (16, 1), (17, 2), (257, 3)]
)
def test_block_root_and_siblings_match_reference_tree(count, height):
    leaves = [plain.sha256(str(n)) for n in range(count)]
    root, proofs = plain.build_merkle_tree(leaves, 16)
    layout = VebLayout(count, height, 16)
    slots = np.arange(count)[::-3]
    serialized = bytes(VebBlock.build(layout, bytes.fromhex("".join(leaves))))
    assert serialized[:32].hex() == root
    assert VebBlock(layout, serialized).siblings(slots) == proofs[::-3]


@pytest.mark.parametrize(
    "shape", [MerkleTreeConfig(), SMALL_BLOCKS], ids=["usual", "many tiers"]
)
def test_proofs_match_reference_trees(spark, shape):
    sizes = {None: 2, "": 1, "hot": 82, "Z": 9, "é": 10, "🙂": 17, "￿": 3}
    sizes |= {f"s{n}": 1 for n in range(12)}
    rows = [
        (
            1000 * source_index + 7 * n - 20,
            source,
            ("en", None)[n % 2],
            n or None,
            f"Text {n} 雨",
        )
        for source_index, (source, size) in enumerate(sizes.items())
        for n in range(size)
    ]
    rows += [
        (None, "Z", "", 0, ""),
        (2**62, "é", "-", 1, None),
        (5, "big", "en", 1, "x" * 2**21),
    ]
    expected = [
        (*row[:2], leaf, subroot, root, proof, root, True)
        for row, leaf, subroot, root, proof in plain.build_manifest(rows, shape.fan_out)
    ]
    docs = table(spark, rows[::-1])
    actual = Manifest.build(docs, shape).verify(docs).collect()
    actual = [(*row[:5], list(map(tuple, row.proof)), *row[6:]) for row in actual]
    assert sort_rows(actual) == sort_rows(expected)


def test_persisted_manifest_detects_changed_and_unknown_rows(
    spark, tight_limits, tmp_path
):
    rows = [(1, "a", "en", 3, "one"), (1, "a", "en", 3, "uno"), (2, "b", "en", 0, "")]
    rows += [(None, "a", "en", 4, "same")] * 150
    Manifest.build(table(spark, rows)).write(str(tmp_path / "manifest"))
    manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    expected = {row: rest for row, *rest in plain.build_manifest(rows)}
    assert manifest.root == expected[rows[0]][2]

    changed = (2, "b", "en", 0, None)
    moved = (2, "c", "en", 0, "")
    actual = manifest.verify(
        table(spark, rows[:2] + rows[3:] + [changed, moved])
    ).collect()
    failed = {row.source: row for row in actual if not row.verified}
    assert len(actual) == 154 and set(failed) == {"b", "c"}
    assert failed["b"].leaf == plain.leaf_of(rows[2])
    assert failed["b"].folded_root == plain.root_from_proof(
        plain.leaf_of(changed), expected[rows[2]][3]
    )
    assert failed["c"].proof is None and failed["c"].folded_root is None


def test_diff_scans_only_blocks_whose_roots_differ(spark):
    unchanged = [(n, "hot", "en", 1, f"Text {n}") for n in range(80) if n != 40]
    unchanged += [(1, "quiet", None, None, None)]
    duplicate = (None, None, "en", 4, "copy")
    changed = (40, "hot", "en", 0)
    before = [
        *unchanged,
        (*changed, ""),
        duplicate,
        duplicate,
        duplicate,
        (7, "", "en", 4, "move"),
    ]
    after = [*unchanged, (*changed, None), duplicate, (7, "+é", "en", 4, "move")]
    old, new = (
        Manifest.build(table(spark, rows), SMALL_BLOCKS) for rows in (before, after)
    )
    expected = [(40, "hot", 1, 1), (None, None, 0, 2), (7, "", 0, 1), (7, "+é", 1, 0)]
    assert sort_rows(map(tuple, old.differences(new).collect())) == sort_rows(expected)
    assert old._entries_outside(new).count() == SMALL_BLOCKS.block_leaves + 3 + 1
    assert old.differences(old).isEmpty() and not old.differences(old).inputFiles()
    with pytest.raises(ValueError):
        old.differences(replace(new, shape=MerkleTreeConfig(fields=["text"])))


def test_single_leaf_is_the_root_and_empty_manifest_has_no_root(spark):
    row = (1, None, None, None, None)
    single = Manifest.build(table(spark, [row]))
    (result,) = single.verify(table(spark, [row])).collect()
    assert result.leaf == result.subroot == result.root == plain.sha256("1:1----")
    assert result.proof == [] and result.verified

    empty = Manifest.build(table(spark, []))
    assert empty.root is None and empty.verify(table(spark, [])).isEmpty()
    assert [
        result.verified for result in empty.verify(table(spark, [row])).collect()
    ] == [False]
    assert empty.differences(single).collect() == [(1, None, 1, 0)]
