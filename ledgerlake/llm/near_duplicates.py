"""Near duplicates: documents that share most of their word shingles.

1. Every document gets a MinHash signature. Documents with equal shingle sets
   are one class from here on.
2. Classes that agree in all coordinates of a band share a bucket. Within a
   bucket whole signatures are compared: those that agree in MATCHES coordinates
   are linked. A common passage alone fills buckets, but links nothing.
3. Linked classes form a family. Within a family, pairs that agree in MATCHES
   coordinates are confirmed on their full shingle sets, and only the links that
   join two groups are kept.

Large buckets and large families are dealt out in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..tables import read_table
from .components import connected_components
from .words import SPACED, Words, limit_batches, mixed, pieces, powers, run_hashes

#: Consecutive words in a shingle.
SHINGLE = 5
#: Least percentage of the union of two shingle sets that both share.
SIMILAR_PERCENT = 75
#: Coordinates of a signature, and how many must agree before a pair is confirmed.
#: A pair that is 75 % similar agrees in 48 on average, and in fewer than 32 once in 100,000.
COORDINATES, MATCHES = 64, 32
#: Bands of a signature and coordinates in each. A pair that is 75 % similar shares no band once in 100,000.
BANDS, BAND_WIDTH = 21, 3
#: Signatures in a block of a large bucket.
BUCKET_ROWS = 4096
#: Documents and characters in a block of a large family.
BLOCK_ROWS, BLOCK_CHARS = 1024, 2_000_000

_FACTORS = powers(0xD1342543DE82EF95, COORDINATES + 1)[1:]


def shingle_set(hashes: np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a document's words, sorted. Fewer words than a shingle are one."""
    return np.unique(run_hashes(hashes, min(shingle, len(hashes)))) if len(hashes) else hashes


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row for each set: for each coordinate the low half of the smallest value under that coordinate's hash. Empty sets have zeros."""
    out = np.zeros((len(sets), COORDINATES), dtype=np.uint32)
    sizes = np.array([len(s) for s in sets])
    filled = np.flatnonzero(sizes)
    if len(filled):
        shingles = np.concatenate(sets)
        first = (np.cumsum(sizes) - sizes)[filled]
        for k, factor in enumerate(_FACTORS):
            values = shingles * factor
            values ^= values >> np.uint64(32)
            values *= np.uint64(0x9E3779B97F4A7C15)
            out[filled, k] = np.minimum.reduceat(values, first) & np.uint64(0xFFFFFFFF)
    return out


def band_keys(signed: np.ndarray) -> np.ndarray:
    """A row for each signature: one number for each band and its coordinates."""
    bands = signed[:, : BANDS * BAND_WIDTH].reshape(-1, BANDS, BAND_WIDTH).astype(np.uint64)
    return mixed(mixed(bands * _FACTORS[:BAND_WIDTH]).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


SIGNED = "struct<n: bigint, digest: binary, signature: binary, bands: array<bigint>>"


def digest_of(shingles: np.ndarray) -> bytes:
    import xxhash

    return xxhash.xxh3_128_digest(shingles.tobytes())


def shingle_sets(encoded: list[bytes]) -> list[np.ndarray]:
    words = Words(encoded, SPACED)
    return [shingle_set(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]


def sign(texts: pa.Array) -> pa.Array:
    """Number of shingles, a digest of the set, the low halves of the signature's coordinates, and the keys of its bands."""
    counts, digests, signed, bands = [], [], [], []
    for _, encoded in pieces(texts):
        sets = shingle_sets(encoded)
        counts += map(len, sets)
        digests += map(digest_of, sets)
        found = signatures(sets)
        signed += [row.tobytes() for row in found.astype(np.uint16)]
        bands.append(band_keys(found).ravel())
    keys = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32()), pa.array(np.concatenate([*bands, np.zeros(0, np.int64)])))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.binary()), keys],
                                      ["n", "digest", "signature", "bands"])


def _signature_rows(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, COORDINATES)


def _alike(signed: np.ndarray, sizes: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Which others may be similar enough to i, by their signatures and the sizes of their sets."""
    n = sizes[others]
    near = 100 * np.minimum(n, sizes[i]) >= SIMILAR_PERCENT * np.maximum(n, sizes[i])
    near[near] = np.count_nonzero(signed[others[near]] == signed[i], axis=1) >= MATCHES
    return near


def _bucket_links(table: pa.Table) -> pa.RecordBatch:
    """Links (a, b) that join the classes of each bucket whose signatures are alike, directly or through others of the bucket."""
    nodes, buckets, sizes, signed = table["node"].to_numpy(), table["bucket"].to_numpy(), table["n"].to_numpy(), _signature_rows(table["signature"])
    edges = np.flatnonzero(np.diff(buckets)) + 1
    a, b = [], []
    for first, end in zip([0, *edges.tolist()], [*edges.tolist(), len(nodes)]):
        left = np.arange(first, end)
        while len(left) > 1:
            reached, left = [left[0]], left[1:]
            # What is reached once isn't compared again, so a bucket of near copies takes few passes.
            while reached and len(left):
                i = reached.pop()
                near = _alike(signed, sizes, i, left)
                found, left = left[near], left[~near]
                a += [nodes[i]] * len(found)
                b += nodes[found].tolist()
                reached += found.tolist()
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links_of_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of all buckets of a partition that is sorted by bucket."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch["bucket"].to_numpy()
        last = int(np.searchsorted(buckets, buckets[-1]))
        if held and (last or held[-1]["bucket"][-1].as_py() != buckets[0]):
            yield _bucket_links(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        elif last:
            yield _bucket_links(pa.Table.from_batches([batch.slice(0, last)]))
        held.append(batch.slice(last))
    if held:
        yield _bucket_links(pa.Table.from_batches(held))


def in_pairs_of_blocks(rows: DataFrame) -> DataFrame:
    """Each row once for each pair (low, high) of its group's ``blocks`` that its own ``block`` is in."""
    paired = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return paired.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")


def alike_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) between classes that share a bucket and whose signatures are alike."""
    posted = classes.select("node", F.explode("bands").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    dealt = posted.join(shared, "key").select("node", "key", F.ceil(F.col("length") / BUCKET_ROWS).alias("blocks"))
    dealt = in_pairs_of_blocks(dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))
    buckets = dealt.select("node", F.xxhash64("key", "low", "high").alias("bucket")).join(classes.select("node", "n", "signature"), "node")
    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links_of_sorted, "a bigint, b bigint")


def families(classes: DataFrame) -> DataFrame:
    """(node, family) for classes that are linked to others by their signatures."""
    linked = connected_components(alike_links(classes)).withColumnRenamed("component", "family")
    return linked.unionByName(linked.select(F.col("family").alias("node"), "family").distinct())


def _confirmed(group: pa.Table) -> pa.Table:
    """Links (a, b) that join the classes of a group, each confirmed on the full shingle sets.

    A text whose set isn't that of the class comes from another row with the same doc_id.
    """
    group = group.sort_by("block")
    sets = [s for _, encoded in pieces(group["text"].combine_chunks()) for s in shingle_sets(encoded)]
    own = list({node: k for k, (node, digest) in enumerate(zip(group["node"].to_pylist(), group["digest"].to_pylist())) if digest_of(sets[k]) == digest}.values())
    ids, blocks, signed = group["node"].to_numpy()[own], group["block"].to_numpy()[own], _signature_rows(group["signature"])[own]
    sizes = np.array([len(sets[k]) for k in own])
    distinct, codes = np.unique(np.concatenate([sets[k] for k in own]), return_inverse=True)
    # Shingles that no other text of the group has can't be in an intersection. This alone rules out most pairs.
    common = np.add.reduceat((np.bincount(codes) > 1)[codes].astype(np.int64), np.cumsum(sizes) - sizes)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    # Rows of two blocks are compared across them only.
    second = int(np.searchsorted(blocks, blocks[-1]))
    label = np.arange(len(ids))
    marked = np.zeros(len(distinct), dtype=np.int32)
    links = []
    for i in range(second or len(ids) - 1):
        start = max(i + 1, second)
        near = np.flatnonzero(label[start:] != label[i]) + start
        most = np.minimum(common[near], common[i])
        near = near[100 * most >= SIMILAR_PERCENT * (sizes[near] + sizes[i] - most)]
        near = near[_alike(signed, sizes, i, near)]
        if not len(near):
            continue
        marked[codes[i]] = 1
        both = np.add.reduceat(marked[np.concatenate([codes[j] for j in near])], np.cumsum(sizes[near]) - sizes[near])
        marked[codes[i]] = 0
        for j in near[100 * both >= SIMILAR_PERCENT * (sizes[near] + sizes[i] - both)]:
            if label[j] != label[i]:
                links.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def confirmed_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between classes that are similar enough; together they join whatever all such links would join.

    ``members`` has each class's node, family, digest and signature, and the doc_id and length (chars) of a text.
    """
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("chars") / BLOCK_CHARS))
    large = members.groupBy("family").agg(blocks.alias("blocks")).where("blocks > 1")
    dealt = members.join(large, "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.select("doc_id", "family", "node", "digest", "signature", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    return in_pairs_of_blocks(docs.join(dealt, "doc_id")).groupBy("family", "low", "high").applyInArrow(_confirmed, "a bigint, b bigint")


def _text_key(text: Column) -> Column:
    """Tells rows apart that share a doc_id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def signed_rows(docs: DataFrame) -> DataFrame:
    """One row for each row: doc_id, a key of its text, its length and what ``sign`` gives."""
    return docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), F.length("text").alias("chars"),
                       F.arrow_udf(sign, SIGNED)("text").alias("s")).select("doc_id", "text_key", "chars", "s.*").checkpoint()


def signed_classes(signed: DataFrame) -> DataFrame:
    """One row for each distinct shingle set, with the smallest doc_id that has it.

    Classes are numbered anew (node), as doc_ids may repeat and take any value. The numbers are stored, so that they stay the same.
    """
    return (signed.where("n > 0 and doc_id is not null").groupBy("digest", "n", "signature", "bands")
            .agg(F.min("doc_id").alias("doc_id"), F.max("chars").alias("chars"))
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())


def _grouped_rows(docs: DataFrame) -> DataFrame:
    """One row for each row: doc_id, a key of its text, n_shingles and component_id."""
    shared_dir(docs.sparkSession)
    limit_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = signed_rows(docs)
    classes = signed_classes(signed)
    named = classes.select("node", "digest", "doc_id")
    members = families(classes).join(classes.drop("bands", "n"), "node").checkpoint()
    components = connected_components(confirmed_links(docs, members))
    # The smallest node names a component; what is wanted is its smallest doc_id.
    linked = components.unionByName(components.select(F.col("component").alias("node"), "component").distinct()).join(named, "node")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    reached = linked.join(smallest, "component").select("digest", "smallest")
    found = named.join(reached, "digest", "left").select("digest", F.coalesce("smallest", "doc_id").alias("component_id"))
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(found, "digest", "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id (long), n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links of SIMILAR_PERCENT reach.
    Documents without words, null ones included, are linked with nothing, and so
    are rows without a doc_id: their component_id is null and they stay. Rows that
    repeat a doc_id are grouped by their own texts.
    """
    return _grouped_rows(docs).drop("text_key").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest doc_id.

    A row goes for its own text only, not for that of another row with its doc_id.
    """
    dropped = _grouped_rows(docs).where("doc_id <> component_id").select(F.struct("doc_id", "text_key").alias("key")).distinct()
    # A row's own columns travel in one struct, apart from the key.
    rows = docs.select(F.struct("*").alias("own"), F.struct("doc_id", _text_key(F.col("text")).alias("text_key")).alias("key"))
    return rows.join(dropped, "key", "left_anti").select("own.*")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(read_table(spark, source, "documents", ["doc_id", "text"]))
