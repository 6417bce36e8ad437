"""Groups of near-duplicate documents: word shingles that agree to 0.8 or more.

A document is a weighted set of five-word shingles, the weight being how often each occurs.
Its signature comes from darts (DartMinHash): every unit of weight of a shingle is a strip on
which darts arrive at random times that depend on the shingle alone. Each dart is hashed to
one of the signature's coordinates, and the earliest dart of a coordinate is kept. Two sets
agree in a coordinate with the probability of their weighted Jaccard similarity, and only
about k log k darts need to be looked at whatever the length of a text.

Signatures are cut into bands, and documents that agree in a band share a bucket. The groups are
those that a comparison of all pairs of each bucket would give. A task gets whole buckets with
their texts, turns each text into a set of numbers once, and grows one group after another: every
member of a group is compared with the documents that no group has reached yet, so a bucket of n
texts similar to one of them costs about n comparisons. Buckets with the same documents count
once. A bucket too large for a task is cut into parts; then every two parts of it that still hold
different groups meet in a task of their own.

Exact copies are put together first and stand for one document. NULL texts are empty, texts
without words equal each other, and rows with a NULL id are in no group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.packed import first_of_runs
from logweave.llm.shingles import mixed, numbered, shingles
from logweave.llm.storage import stored
from logweave.llm.worker_memory import release_memory

SIMILARITY = 0.8
# 16 bands of 4 find a pair of similarity 0.8 with probability 0.9998, one of 0.9 always.
BANDS, ROWS = 16, 4
TASK_BYTES = 4 << 20  # of texts that are compared together
_TEXT_BYTES = 256  # that each text counts for besides its own
_TEXTS = 512  # signed together


def signatures(elements: np.ndarray, owners: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """Dart signature of each text; elements: strips of unit weight, owners: their texts."""
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    signed = np.full(texts * size, none, np.uint64)
    weight = np.bincount(owners, minlength=texts)
    # Darts later than this are not looked at, at first: few coordinates need them.
    horizon = size * (np.log(size) + 2.0) / np.maximum(weight, 1)
    open_texts = weight > 0
    since = np.zeros(texts)
    while open_texts.any():
        chosen = open_texts[owners]
        strip, owner = elements[chosen], owners[chosen]
        time = np.zeros(len(strip))
        n = 0
        while len(strip):
            n += 1
            draw = mixed(strip + np.uint64(n * 0xD1342543DE82EF95 % 2**64))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            ahead = time <= horizon[owner]
            strip, owner, time, draw = strip[ahead], owner[ahead], time[ahead], draw[ahead]
            new = time > since[owner]
            dart = mixed(draw[new])
            earliest = time[new].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart & np.uint64(0xFFFFFFFF)
            at = owner[new] * size + ((dart >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(signed, at, earliest)
        open_texts &= (signed.reshape(texts, size) == none).any(axis=1)
        since, horizon = np.where(open_texts, horizon, since), np.where(open_texts, horizon * 2, horizon)
    return signed.reshape(texts, size)


def _text_bands(texts: list[str | None]) -> np.ndarray:
    signed = signatures(*numbered(*shingles(texts)), len(texts))
    total = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(texts), 1), np.uint64)
    for row in range(ROWS):
        total = mixed(total + signed[:, row::ROWS])
    return total.view(np.int64)


def bands(text: Column) -> Column:
    """Hash of each band of a text's signature; equal hashes make candidates."""

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [_text_bands(texts[a : a + _TEXTS].to_pylist()) for a in range(0, len(texts), _TEXTS)]
        flat = np.concatenate(found).ravel() if found else np.empty(0, np.int64)
        release_memory()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), pa.array(flat))

    return hashes(text)


def similar_sets(elements: np.ndarray, sizes: np.ndarray, groups: np.ndarray, least: float) -> np.ndarray:
    """The first set of the group that links of similarity ``least`` or more put each set in.

    elements: small integers, those of one set after those of another; groups: sets with equal
    ones are known to belong together.
    """
    ends = np.cumsum(sizes)
    first = np.empty(len(sizes), np.int64)
    chosen = np.zeros(elements.max(initial=0) + 1, bool)
    rest, left, reached, root = np.arange(len(sizes)), elements, [], 0
    while len(rest):
        if reached:
            one = reached.pop()
            own = elements[ends[one] - sizes[one] : ends[one]]
            chosen[own] = True
            size = sizes[rest]
            upto = np.cumsum(size)
            both = np.concatenate(([0], np.cumsum(chosen[left])))
            both = both[upto] - both[upto - size]
            chosen[own] = False
            every = size + sizes[one] - both
            new = np.where(every > 0, both / np.maximum(every, 1), 1.0) >= least
            if not new.any():
                continue
            new = np.isin(groups[rest], groups[rest[new]])
        else:
            root = rest[0]
            new = groups[rest] == groups[root]
        first[rest[new]] = root
        reached += rest[new].tolist()
        left, rest = left[np.repeat(~new, sizes[rest])], rest[~new]
    return first


def _linked(least: float):
    """Links (a, b) from the documents of some buckets to the first one of their group."""

    def link(table: pa.Table) -> pa.Table:
        release_memory()  # of the buckets before
        table = table.sort_by([(c, "ascending") for c in ("bucket", "low", "high", "doc")])
        n = table.num_rows
        found = [numbered(*shingles(table["text"][a : a + _TEXTS].to_pylist())) for a in range(0, n, _TEXTS)]
        sizes = np.concatenate([np.bincount(owners, minlength=min(_TEXTS, n - i * _TEXTS)) for i, (_, owners) in enumerate(found)])
        elements = np.concatenate([ids for ids, _ in found])
        groups = table["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        new = first_of_runs(*(table[c].to_numpy() for c in ("bucket", "low", "high")))
        cuts, ends = [*np.flatnonzero(new).tolist(), n], np.concatenate(([0], np.cumsum(sizes)))
        first = np.arange(n)
        for a, b in zip(cuts, cuts[1:]):
            own = np.unique(elements[ends[a] : ends[b]], return_inverse=True)[1]
            first[a:b] = a + similar_sets(own, sizes[a:b], groups[a:b], least)
        linked = np.flatnonzero(first != np.arange(n))
        return pa.table([table["doc"].take(linked), table["doc"].take(first[linked])], ["a", "b"])

    return link


def _shared_buckets(copies: DataFrame) -> DataFrame:
    """(bucket, parts, doc, digest, size) of all documents in buckets of several, each such set of documents once."""
    members = copies.select("doc", "digest", "size", F.explode(F.array_distinct("bands")).alias("bucket"))
    bucket = Window.partitionBy("bucket")
    members = members.withColumns({
        "n": F.count("*").over(bucket), "bytes": F.sum("size").over(bucket), "same": F.bit_xor(F.xxhash64("digest")).over(bucket),
    })
    members = stored(members.where("n > 1"), "buckets")
    once = members.groupBy("n", "same").agg(F.min("bucket").alias("bucket"))
    parts = F.ceil(F.col("bytes") / TASK_BYTES).cast("int").alias("parts")
    return stored(members.join(once, ["n", "same", "bucket"], "left_semi").select("bucket", parts, "doc", "digest", "size"), "members")


def _texts_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """(doc, digest, text) of all ``members`` and of about one in eight other texts.

    A bitmap with eight bits per document keeps most other texts out of the shuffles that follow.
    """
    docs = members.select("doc").distinct()
    bits = 8 * docs.count() + 1

    def bit(doc: str) -> Column:
        return F.pmod(F.xxhash64(doc), F.lit(bits))

    at = F.bitmap_bit_position(bit("doc"))
    bitmap = docs.groupBy(F.bitmap_bucket_number(bit("doc")).alias("_range")).agg(F.bitmap_construct_agg(at).alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    texts = texts.select(F.col("id").alias("doc"), "text").withColumn("_range", F.bitmap_bucket_number(bit("doc")))
    found = texts.join(F.broadcast(bitmap), "_range").where(F.getbit(byte, (at % 8).cast("int")) == 1)
    return found.select("doc", _digest("text").alias("digest"), "text").dropDuplicates(["doc", "digest"])


def _digest(text: str) -> Column:
    return F.unhex(F.md5(text))


def _links(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between similar ``members`` (bucket, low, high, doc, digest, size, group) that share the first three."""
    tasks = (members.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES + 1
    task = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(tasks)).alias("task")
    id_type = members.schema["doc"].dataType.simpleString()
    whole = members.join(_texts_of(texts, members), ["doc", "digest"]).select(task, "bucket", "low", "high", "doc", "group", "text")
    return stored(whole.groupBy("task").applyInArrow(_linked(least), f"a {id_type}, b {id_type}"), "similar")


def _links_across(members: DataFrame, links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between the parts of large buckets, as far as ``links`` leave them in different groups."""
    groups = components(links).toDF("doc", "_group")
    members = members.join(groups, "doc", "left").withColumn("group", F.coalesce("_group", "doc")).drop("_group")
    open_ = members.groupBy("bucket").agg(F.min("group").alias("_a"), F.max("group").alias("_b")).where("_a != _b").select("bucket")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = members.join(open_, "bucket", "left_semi").select("*", other).where("other != low")
    pairs = pairs.withColumns({"low": F.least("low", "other"), "high": F.greatest("low", "other")})
    return _links(stored(pairs, "pairs_of_parts"), texts, least)


def near_duplicate_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id) for every row of ``docs`` that has an id.

    A group is named by its least doc_id; a document without near duplicates is alone in its
    own. Documents are in one group if links of similarity ``least`` or more connect them.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    size = (F.octet_length("text") + _TEXT_BYTES).cast("long").alias("size")
    signed = stored(texts.select("id", _digest("text").alias("digest"), size, bands(F.col("text")).alias("bands")), "signatures")
    copies = signed.groupBy("digest").agg(F.min("id").alias("doc"), F.min("size").alias("size"), F.min("bands").alias("bands"))
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    members = _shared_buckets(copies).withColumns({"low": part, "high": part, "group": F.col("doc")})
    links = _links(members, texts, least)
    large = members.where("parts > 1")
    if not large.isEmpty():
        links = links.union(_links_across(large, links, texts, least))
    grouped = components(links).toDF("doc", "component")

    of_copy = signed.select("id", "digest").join(signed.groupBy("digest").agg(F.min("id").alias("doc")), "digest").select("id", "doc")
    return of_copy.join(grouped, "doc", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "doc").alias("group_id")
    )


def keep_one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group.

    Rows with a NULL id stay. Of rows that repeat an id, all stay or none.
    """
    later = near_duplicate_groups(docs, least).where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
