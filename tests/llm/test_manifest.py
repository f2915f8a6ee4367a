"""Merkle manifests against trees built by hand. All records are made up for the tests."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tillwise.llm import manifest


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    """The root, and for each leaf the (left, right) siblings of every level."""
    steps, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    steps[leaf].append(([nodes[i] for i in run if i < k], [nodes[i] for i in run if i > k]))
        nodes, under = [joined(nodes[i] for i in run) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], steps


def expected(rows):
    groups = defaultdict(list)
    for group, number, leaf in rows:
        groups[group].append((number is not None, number, leaf))
    keys = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in keys}
    root, upper = tree([trees[g][0] for g in keys])
    out = Counter()
    for g, above in zip(keys, upper):
        for (_, number, leaf), own in zip(sorted(groups[g]), trees[g][1]):
            out[g, number, leaf, trees[g][0], "".join(f"{''.join(a)}.{''.join(b)}/" for a, b in own + above)] += 1
    return root, out


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_hold_the_siblings_of_every_level(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "LEVELS", height)
    monkeypatch.setattr(manifest, "SPAN", 3 ** height)
    rows = [(g, n, joined([str(g), str(n)])) for g, count in ((None, 1), ("", 3), ("é", 28), ("z", 10), ("Z", 9), *((f"g{i}", 1) for i in range(9))) for n in range(count)]
    rows += [rows[7], rows[7], ("z", None, joined("no id"))]
    df = spark.createDataFrame([(*r, "kept", "replaced") for r in rows], "source string, doc_id long, leaf string, _tree string, proof string")
    proofs, root = manifest.manifest(df, "source", "doc_id")
    found = manifest.folded(proofs, "leaf").collect()
    want_root, want = expected(rows)
    assert root == want_root
    assert Counter((r.source, r.doc_id, r.leaf, r.subroot, r.proof) for r in found) == want
    assert {(r.folded_root, r._tree) for r in found} == {(root, "kept")}


def test_places_are_those_of_the_log():
    for leaves in range(1, 60):
        height = manifest.levels(leaves)
        log = manifest.append_log([f"{i:064d}" for i in range(leaves)], height)
        nodes = [f"{i:064d}" for i in range(leaves)]
        for level in range(height + 1):
            assert [log[manifest.place(level, i, leaves)] for i in range(len(nodes))] == nodes
            nodes = [joined(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]


def test_a_changed_record_leads_to_another_root(spark):
    df = spark.createDataFrame([("a", 1, joined("x")), ("a", 2, joined("y"))], "source string, doc_id long, leaf string")
    proofs, root = manifest.manifest(df, "source", "doc_id")
    changed = proofs.replace(joined("x"), joined("X"), "leaf")
    assert {r.doc_id: r.folded_root == root for r in manifest.folded(changed, "leaf").collect()} == {1: False, 2: True}


def test_no_records_have_no_root(spark):
    proofs, root = manifest.manifest(spark.createDataFrame([], "source string, doc_id long, leaf string"), "source", "doc_id")
    assert root is None and proofs.collect() == []
