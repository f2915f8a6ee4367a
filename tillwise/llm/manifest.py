"""Merkle manifests: one digest for a dataset, and a proof for every record in it.

Records are leaves of a tree for each group, ordered within it; the groups' roots are the
leaves of one more tree. While several nodes remain, every three consecutive ones become
the digest of their joined hex texts.

Trees are written as append logs. A builder takes an aligned stretch of leaves (so its
nodes are a subtree of their own) and appends each node when it is complete, which is
postorder. Where a node lies in such a log follows from the sizes of the subtrees before it,
so proofs find siblings by their places, without a search or an index. The last nodes of all
logs are the leaves of the next tier, until a tree fits one log.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.llm.common import read_table, stored, unused
from tillwise.operators.ordering import running_total

RUN = 3  # consecutive nodes that become one
LEVELS = 7  # of a log; it covers 3 to this power leaves
SPAN = RUN ** LEVELS
DIGEST = 64  # characters


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def width(leaves: int, level: int) -> int:
    """Nodes on a level of a tree."""
    return -(-leaves // RUN ** level)


def levels(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while RUN ** height < leaves:
        height += 1
    return height


def place(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree over ``leaves`` leaves has node ``index`` of ``level``, from 0.

    Before it come all nodes below it and below earlier nodes of its level, and those
    higher ones whose leaves all lie before its own.
    """
    below = sum(min((index + 1) * RUN ** (level - k), width(leaves, k)) for k in range(level + 1))
    above, higher = 0, index // RUN
    while higher:
        above, higher = above + higher, higher // RUN
    return below + above - 1


@lru_cache(maxsize=64)
def sibling_places(leaves: int, height: int) -> list[list[tuple[list[int], list[int]]]]:
    """For each node below the top, by level, the places of its siblings to the left and right."""
    out = []
    for level in range(height):
        count = width(leaves, level)
        at = [place(level, i, leaves) for i in range(count)]
        out.append([(at[i - i % RUN:i], at[i + 1:i - i % RUN + RUN]) for i in range(count)])
    return out


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]

    def append(level: int, node: str) -> None:
        log.append(node)
        open_runs[level].append(node)
        if len(open_runs[level]) == RUN:
            close(level)

    def close(level: int) -> None:
        if level < height:
            run, open_runs[level] = open_runs[level], []
            append(level + 1, digest("".join(run)))

    for leaf in leaves:
        append(0, leaf)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return log


def proofs_below(log: str, leaves: int, height: int, above: str) -> list[str]:
    """The proof of every leaf of a log whose top node has the proof ``above``."""
    node = lambda at: log[at * DIGEST:(at + 1) * DIGEST]
    known = [above]
    for level in reversed(sibling_places(leaves, height)):
        known = [f"{''.join(map(node, left))}.{''.join(map(node, right))}/{known[i // RUN]}" for i, (left, right) in enumerate(level)]
    return known


def write_logs(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all trees by tier, from rows of ``tree``, ``index`` (from 0) and ``digest``.

    A log is one row: ``tree``, ``block`` (its number in the tier), ``leaves``, ``height``,
    ``log`` (the joined digests of its nodes) and ``digest`` (the last of them). In the last tier
    each tree has one log, whose ``digest`` is its root.
    """
    def build(table: pa.Table) -> pa.Table:
        nodes = table.sort_by("index")["digest"].to_pylist()
        block = table["block"][0].as_py()
        # Only the first log can be a whole tree; others are raised to the height of a full one.
        height = LEVELS if block else levels(len(nodes))
        log = append_log(nodes, height)
        return pa.table({"tree": [table["tree"][0].as_py()], "block": pa.array([block], pa.int64()), "leaves": pa.array([len(nodes)], pa.int32()),
                         "height": pa.array([height], pa.int32()), "log": ["".join(log)], "digest": [log[-1]]})

    tiers: list[DataFrame] = []
    while not tiers or not tiers[-1].filter("block > 0").isEmpty():
        tiers.append(stored(leaves.select("tree", "index", F.floor(F.col("index") / SPAN).alias("block"), "digest").groupBy("tree", "block").applyInArrow(
            build, "tree string, block long, leaves int, height int, log string, digest string"), "logs"))
        leaves = tiers[-1].select("tree", F.col("block").alias("index"), "digest")
    return tiers


def logs_with_proofs(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The logs of the lowest tier with ``above``, the proof of their last node.

    ``roots`` has the proof of each tree's root: ``tree`` and ``above``.
    """
    def each_leaf(batches):
        for batch in batches:
            for tree, block, leaves, height, log, above in zip(*(batch.column(c).to_pylist() for c in ("tree", "block", "leaves", "height", "log", "above"))):
                start = block * SPAN
                found = proofs_below(log, leaves, height, above)
                yield pa.RecordBatch.from_pydict({"tree": [tree] * leaves, "block": pa.array(range(start, start + leaves), pa.int64()), "above": found})

    above = roots.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(tiers[1:]):
        own = tier.join(above, ["tree", "block"]).select("tree", "block", "leaves", "height", "log", "above")
        above = own.mapInArrow(each_leaf, "tree string, block long, above string")
    return tiers[0].join(above, ["tree", "block"])


def manifest(records: DataFrame, group: str, order: str, leaf: str = "leaf") -> tuple[DataFrame, str | None]:
    """``records`` with ``subroot`` (of their group) and ``proof``, and the root of the dataset.

    ``leaf`` is a column of hex digests, never null. Groups are ordered by their text in UTF-8,
    null first; records of a group by ``order``, null first, and equal ones by their leaves.
    Repeated rows are leaves of their own. A proof lists the siblings from the leaf to the
    root: for each level, those to the left, a dot, those to the right and a slash. No
    records have no root. Columns named ``subroot`` and ``proof`` are replaced.
    """
    names = [c for c in records.columns if c not in ("subroot", "proof")]
    tree, one, number, block = unused(records, "tree", "one", "number", "block")
    value = F.col(f"`{group}`").cast("string")
    keyed = records.select(*(F.col(f"`{c}`") for c in names), F.when(value.isNull(), "").otherwise(F.concat(F.lit("="), value)).alias(tree), F.lit(1).alias(one))
    ranked = stored(running_total(keyed, [tree], [order, leaf], one, name=number).withColumn(number, F.col(number) - 1), "leaves")
    tiers = write_logs(ranked.select(F.col(tree).alias("tree"), F.col(number).alias("index"), F.col(leaf).alias("digest")))
    subroots = tiers[-1].select("tree", "digest")
    numbered = stored(running_total(subroots.withColumn("one", F.lit(1)), [], ["tree"], "one", name="index"), "subroots")
    upper = write_logs(numbered.select(F.lit("").alias("tree"), F.col("index") - 1, "digest").toDF("tree", "index", "digest"))
    root = upper[-1].select("digest").first()
    top = logs_with_proofs(upper, upper[-1].select("tree", F.lit("").alias("above")))

    def subroot_proofs(left: pa.Table, right: pa.Table) -> pa.Table:
        own = left.sort_by("index")
        found = proofs_below(*(right[c][0].as_py() for c in ("log", "leaves", "height", "above")))
        return pa.table({"tree": own["tree"], "subroot": own["digest"], "above": found})

    groups = numbered.withColumn("block", F.floor((F.col("index") - 1) / SPAN))
    proven = stored(groups.groupBy("block").cogroup(top.groupBy("block")).applyInArrow(subroot_proofs, "tree string, subroot string, above string"), "subroot-proofs")
    logs = logs_with_proofs(tiers, proven.select("tree", "above")).join(proven.select("tree", "subroot"), "tree")

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        own = left.sort_by(number)
        found = proofs_below(*(right[c][0].as_py() for c in ("log", "leaves", "height", "above")))
        return pa.table([*(own[c] for c in names), pa.array([right["subroot"][0].as_py()] * len(found), pa.string()), pa.array(found, pa.string())],
                        [*names, "subroot", "proof"])

    schema = StructType([*ranked.select(*(F.col(f"`{c}`") for c in names)).schema.fields, StructField("subroot", StringType()), StructField("proof", StringType())])
    own = ranked.withColumn(block, F.floor(F.col(number) / SPAN))
    return own.groupBy(tree, block).cogroup(logs.groupBy("tree", "block")).applyInArrow(finish, schema), root and root[0]


def folded(proofs: DataFrame, leaf: str, proof: str = "proof", output: str = "folded_root") -> DataFrame:
    """``proofs`` with ``output``: the root that a leaf and its siblings lead to; null without a leaf or proof."""
    def fold(node: str | None, steps: str | None) -> str | None:
        if node is None or steps is None:
            return None
        for step in steps.split("/")[:-1]:
            left, right = step.split(".")
            node = digest(left + node + right)
        return node

    def run(batches):
        for batch in batches:
            roots = pa.array(map(fold, batch.column(leaf).to_pylist(), batch.column(proof).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, roots], [*batch.schema.names, output])

    proofs = proofs.select(*(F.col(f"`{c}`") for c in proofs.columns if c != output))
    return proofs.mapInArrow(run, StructType([*proofs.schema.fields, StructField(output, StringType())]))


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field's length in bytes, a colon and its text; a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked on texts of which half lost their line breaks.

    One row per document: ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``,
    ``proof_sha256`` (digest of the siblings), ``folded_root`` (from the text as it is now)
    and ``verified``.
    """
    documents = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False)) & F.contains("text", F.lit("\n"))
    leaves = documents.select("doc_id", "source", record_digest(*fields, F.col("text")).alias("leaf"),
                              F.when(tampered, record_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))).alias("claimed"))
    proofs, root = manifest(leaves, "source", "doc_id")
    checked = folded(proofs.withColumn("claimed", F.coalesce("claimed", "leaf")), "claimed")
    return checked.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), F.sha2(F.translate("proof", "./", ""), 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
