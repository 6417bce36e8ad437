"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves of hash trees, one tree per group (say, language), and the trees' roots are
the leaves of one more tree, whose root stands for the dataset. A row's proof is the list of
digests that lead from it to the root: its sibling's, its parent's sibling's, and so on.

Trees are built in blocks of 1,024 nodes, so a tree of any size takes a few passes. Proofs come
from pointer jumping: every node first points to its parent and holds its sibling; joining the
nodes with the nodes they point to doubles the distance and appends what those hold. A tree
with 2^32 leaves takes five joins. Only nodes that later joins still need are kept.

Digests are SHA-256. A parent hashes its children's digests as lower-case hex, left to right; a
node without a sibling is hashed alone. A NULL group comes first, others by their UTF-8 bytes;
leaves stand in the order given, ties by digest. Repeated rows are leaves of their own, and an
empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.storage import stored
from logweave.operators.lookup import lookup_by_key
from logweave.operators.ordering import number_rows

BLOCK_LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hex_digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each as its byte count, a colon and its text, or ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return hex_digest(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ])


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _height(n: Column) -> Column:
    """Levels above the leaves of a tree with n of them."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def _up(place: Column, levels: Column) -> Column:
    """Place of the ancestor so many levels above a node."""
    return F.call_function("shiftright", place, levels)


def _steps(n: Column) -> Column:
    """1, 2, ..., n; nothing if n is 0."""
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def _blocks(nodes: DataFrame, level: int) -> DataFrame:
    """Build up to BLOCK_LEVELS levels upon the nodes of one level, block by block.

    ``levels`` holds the digests of each level of a block, from the block's own nodes up.
    """
    held = F.array_sort(F.collect_list(F.struct("place", "digest", "payload")))
    blocks = nodes.groupBy("tree", "n", F.shiftright("place", BLOCK_LEVELS).alias("block")).agg(held.alias("held"))

    def with_parents(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(0), ((F.size(below) + 1) / 2).cast("int") - 1)
        parents = F.transform(pairs, lambda i: F.unhex(hex_digest(
            _hex(F.get(below, i * 2)), F.coalesce(_hex(F.get(below, i * 2 + 1)), F.lit(""))
        )))
        return F.concat(levels, F.array(parents))

    own = F.array(F.transform("held", lambda node: node["digest"]))
    more = F.least(F.lit(BLOCK_LEVELS), _height(F.col("n")) - level)
    return blocks.select("tree", "n", "block", "held", F.aggregate(_steps(more), own, with_parents).alias("levels"))


def _pointers(blocks: DataFrame, level: int) -> DataFrame:
    """The nodes of all blocks, but for the blocks' tops, each pointing to its parent."""

    def of_level(digests: Column, up: Column) -> Column:
        first = F.call_function("shiftleft", F.col("block"), F.lit(BLOCK_LEVELS) - up)
        return F.transform(digests, lambda _, i: F.struct(
            (up + level).alias("level"),
            (first + i).alias("place"),
            F.coalesce(F.get(digests, i.bitwiseXOR(F.lit(1))), F.lit(b"")).alias("path"),
            F.when(up + level == 0, F.get("held", i)["payload"]).alias("payload"),
        ))

    # A lone leaf is its tree's top, and a node all the same.
    below_top = F.slice("levels", 1, F.greatest(F.size("levels") - 1, F.lit(1)))
    return blocks.select("tree", "n", F.explode(F.flatten(F.transform(below_top, of_level))).alias("node")).select(
        "tree", "n", "node.*"
    )


def _jump(nodes: DataFrame, distance: int) -> DataFrame:
    """Double the ``distance`` at which nodes point up; a node that reaches the root is done.

    The nodes that are still needed afterwards stand on every (2 * distance)-th level. They
    point to nodes half-way between, which have at most 2^distance of them each.
    """
    kept = nodes.where(F.col("level") % (2 * distance) == 0)
    reaches_root = F.col("level") + distance >= _height(F.col("n"))
    ancestor = F.struct("tree", (F.col("level") + distance).alias("level"), F.shiftright("place", distance).alias("place"))
    width, last = F.lit(1 << distance).cast("decimal(38,0)"), _up(F.col("n") - 1, F.col("level") - distance)
    pointing = F.least(width, last - F.col("place") * width + 1).cast("long")
    targets = nodes.where(F.col("level") % (2 * distance) == distance).select(
        F.struct("tree", "level", "place").alias("ancestor"), F.col("path").alias("onwards"), pointing.alias("pointing")
    )
    jumped = lookup_by_key(kept.where(~reaches_root).withColumn("ancestor", ancestor), targets, "ancestor", "pointing")
    return kept.where(reaches_root).unionByName(
        jumped.withColumn("path", F.concat("path", "onwards")).select(*kept.columns)
    )


def tree_proofs(leaves: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Roots (tree, n, root) and proofs (tree, n, place, payload, path) of hash trees.

    ``leaves``: tree (not NULL), n (leaves of that tree), place (from 0), digest (binary) and a
    struct payload that is carried along. ``path`` joins the digests of a leaf's siblings, from
    the bottom up. ``name`` tells the stored tables apart.
    """
    height = (leaves.agg(F.max("n")).first()[0] or 1) - 1
    height = height.bit_length()
    level, nodes, tops, pointers = 0, leaves, [], []
    while True:
        blocks = stored(_blocks(nodes, level), f"{name}_blocks")
        pointers.append(_pointers(blocks, level))
        top = blocks.select("tree", "n", F.col("block").alias("place"), F.element_at("levels", -1)[0].alias("digest"))
        level += BLOCK_LEVELS
        tops.append(top.where(_height(F.col("n")) <= level))
        if level >= height:
            break
        no_payload = F.lit(None).cast(leaves.schema["payload"].dataType)
        nodes = top.where(_height(F.col("n")) > level).withColumn("payload", no_payload)
    roots, nodes = tops[0], pointers[0]
    for more_tops, more_pointers in zip(tops[1:], pointers[1:]):
        roots, nodes = roots.unionByName(more_tops), nodes.unionByName(more_pointers)
    distance = 1
    while distance < height:
        nodes = _jump(stored(nodes, f"{name}_jumps"), distance)
        distance *= 2
    proofs = nodes.where("level = 0").select("tree", "n", "place", "payload", "path")
    return roots.select("tree", "n", F.col("digest").alias("root")), proofs


def fold(leaf: Column, place: Column, n: Column, path: Column) -> Column:
    """The root, as hex text, that a leaf (hex text) and its siblings' digests lead to."""

    def parent(state: Column, step: Column) -> Column:
        own = _up(place, step - 1)
        from_left, from_right = own % 2 == 1, own < _up(n - 1, step - 1)
        sibling = _hex(F.substr(path, state["used"] * 32 + 1, F.lit(32)))
        node = state["node"]
        return F.struct(
            F.when(from_left, hex_digest(sibling, node)).when(from_right, hex_digest(node, sibling))
            .otherwise(F.sha2(node, 256)).alias("node"),
            (state["used"] + F.when(from_left | from_right, 1).otherwise(0)).alias("used"),
        )

    start = F.struct(leaf.alias("node"), F.lit(0).alias("used"))
    return F.aggregate(_steps(_height(n)), start, parent, lambda state: state["node"])


def numbered_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add n and place to rows of (tree, digest, payload), which stand in ``order`` in their tree."""
    placed = number_rows(rows, ["tree", *order, "digest"], "at")
    sizes = stored(placed.groupBy("tree").agg(F.count("*").alias("n"), F.min("at").alias("first")), "trees")
    return lookup_by_key(placed, sizes, "tree", "n").withColumn("place", F.col("at") - F.col("first"))


def prove(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Proofs for rows with a ``digest`` (hex text), in one tree per ``group``, sorted by ``order``.

    Returns all columns and subroot, root, proof (the siblings' digests up to the root, one after
    the other, as hex text) and a struct ``route`` that refold takes.
    """
    # Sorts as promised: NULL before any text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.unhex("digest").alias("digest"), F.col(order).alias("by"), F.struct(*rows.columns).alias("payload"))
    columns = ["tree", "n", "place", "digest", "payload"]
    subroots, proofs = tree_proofs(numbered_leaves(leaves, ["by"]).select(*columns), "rows")
    # One leaf per group; n, the rows below it, tells how often its proof is needed.
    groups = subroots.select(
        F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("by"),
        F.struct(F.col("tree").alias("group"), F.col("n").alias("rows"), F.col("root").alias("subroot")).alias("payload"),
    )
    top, onwards = tree_proofs(numbered_leaves(groups, ["by"]).select(*columns), "groups")
    above = onwards.join(top.select("tree", "root"), "tree").select(
        F.col("payload.group").alias("tree"), F.col("payload.rows").alias("rows"), "root",
        F.struct(F.col("payload.subroot").alias("subroot"), "place", "n", "path").alias("above"),
    )
    found = lookup_by_key(proofs, stored(above, "group_proofs"), "tree", "rows")
    return found.select(
        "payload.*",
        _hex(F.col("above.subroot")).alias("subroot"),
        _hex(F.col("root")).alias("root"),
        _hex(F.concat("path", "above.path")).alias("proof"),
        F.struct(F.struct("place", "n", "path").alias("below"), "above").alias("route"),
    )


def refold(leaf: Column, route: str = "route") -> Column:
    """The dataset's root as a leaf (hex text) and a row's route give it."""
    for part in ("below", "above"):
        leaf = fold(leaf, *(F.col(f"{route}.{part}.{name}") for name in ("place", "n", "path")))
    return leaf


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, checked with a seventh of them tampered with.

    folded_root is what the row, as it is after tampering, and its original proof lead to.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    as_is = {name: F.col(name) for name in FIELDS}
    tampered = as_is | {"n_chars": F.col("n_chars") + 1}
    hit = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = docs.select(
        "doc_id", "lang", row_digest(*as_is.values()).alias("digest"),
        F.when(hit, row_digest(*tampered.values())).alias("tampered"),
    )
    proven = prove(rows, "lang", "doc_id")
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
        refold(F.coalesce("tampered", "digest")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
