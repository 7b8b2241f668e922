"""N-gram Jaccard join: groups of documents that share at least 80 % of their five-word shingles.

If two sets are similar enough, they share a token among the first fifth of each, whatever order all
tokens are put in. The join uses several orders at once:

1. Under the first order, in which tokens that many documents share come last, documents of similar size
   with a common prefix token meet. Where few meet, they form pairs; with prefixes longer by SHARED - 1
   tokens, similar sets share SHARED tokens, so pairs that met less often are dropped. Where many meet,
   they form a family named by one of them, and no pairs are made.
2. The prefixes under the other orders are intersected: who shares no token with the rest of a family under
   one of them, or too few over all of them for the similarity asked, leaves it. Only the texts of those that
   remain are read again, and two of them are compared only if they share prefix tokens under every order.
3. A family's search walks from linked document to linked document and compares each with those not yet
   reached, so a group of copies costs few comparisons and yields one link per document, not all pairs.
   Large families are cut into blocks, and every two blocks meet in a task of their own.

Equal sets are one class throughout. Documents without words are linked with nothing. Rows without an id
take part, but never name a group. Every input row yields one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.frames import grouped, hash_filter, map_texts, passes, saved, whole_groups
from marketlens.llm.words import Block, blocks, mix, repeated, windows, words

SHINGLE = 5
#: Least similarity in hundredths.
SIMILAR = 80
#: A token found this often is common. The list of common tokens only orders tokens; its length changes no result.
COMMON, COMMON_LISTED = 64, 1 << 18
#: Orders under which prefixes are compared within a family, besides the first one: by the token's rank, and from the
#: highest rank down. A set has no token in both prefixes, so what it doesn't share in them adds up.
ORDERS = (0, 0xFFFFFFFFFFFFFFFF)
#: Prefix tokens that similar sets share under the first order, and how many sets at a token form pairs.
SHARED, PAIRED = 4, 8
#: Most sets of a block of a family, and most shingles of all its sets. One task compares two blocks.
BLOCK, BLOCK_SHINGLES = 2000, 2_000_000


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, in order; a row of fewer words has them all as one shingle."""
    found = words(block)
    at, hashes = windows(found, SHINGLE)
    row = found.row[at]
    short = np.flatnonzero((np.diff(found.bounds) > 0) & (np.diff(found.bounds) < SHINGLE))
    whole = np.array([mix(np.add.reduce(found.hash[a:b] * np.arange(3, 3 + b - a, dtype=np.uint64))[None] + np.uint64(b - a))[0] for a, b in zip(found.bounds[short], found.bounds[short + 1])], np.uint64)
    row, hashes = np.append(row, short), np.append(hashes, whole)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[: len(row)]
    return row[new], hashes[new]


def prefix_length(size: np.ndarray, shared: int = 1) -> np.ndarray:
    """First tokens of a set of which `shared` must be shared under any order, or all that similarity asks for if fewer."""
    return np.minimum(size, size - (SIMILAR * size + 99) // 100 + shared)


def _digests(rows: int, row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and order-free digest of each row's set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D))))
    bounds = np.searchsorted(row, np.arange(rows + 1))
    return np.diff(bounds), mix(sums[bounds[1:]] - sums[bounds[:-1]])


def _first_copies(size: np.ndarray, digest: np.ndarray, seen: set) -> np.ndarray:
    """Rows with a set that isn't in `seen`, which they join."""
    return np.array([i for i, key in enumerate(zip(size.tolist(), digest.tolist())) if key[0] and not (key in seen or seen.add(key))], np.int64)


def described(docs: DataFrame) -> DataFrame:
    """Size and digest of each document's set; one row of each batch also lists the tokens that are common there."""

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, tokens, seen = [], [], [], set()
        for block in blocks(batch.column(1)):
            row, hashes = shingle_sets(block)
            size, digest = _digests(block.rows, row, hashes)
            sizes.append(size), digests.append(digest)
            first = np.zeros(block.rows, bool)
            first[_first_copies(size, digest, seen)] = True
            tokens.append(hashes[first[row]])
        token, n = np.unique(np.concatenate(tokens), return_counts=True)
        common = [{"token": t, "n": c} for t, c in zip(token[n > 2].view(np.int64).tolist(), n[n > 2].tolist())]
        listed = pa.array([common] + [None] * (batch.num_rows - 1), pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())])))
        columns = [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(digests).view(np.int64)), listed]
        return pa.RecordBatch.from_arrays(columns, ["id", "size", "digest", "common"])

    return map_texts(docs, describe, f"id {docs.schema['id'].dataType.simpleString()}, size long, digest long, common array<struct<token:long,n:long>>")


def prefix_postings(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Prefix tokens under the first order, once for each distinct set of a batch: token, size, digest."""

    def emit(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, seen = [], set()
        for block in blocks(batch.column(0)):
            row, hashes = shingle_sets(block)
            size, digest = _digests(block.rows, row, hashes)
            late = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes if len(common) else np.zeros(len(hashes), bool)
            order = np.lexsort((mix(hashes), late, row))  # rows stay in place
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            keep = np.zeros(block.rows, bool)
            keep[_first_copies(size, digest, seen)] = True
            chosen = keep[row] & (rank < prefix_length(size, SHARED)[row])
            parts.append((hashes[order][chosen], size[row[chosen]], digest[row[chosen]]))
        token, size, digest = (np.concatenate(x) for x in zip(*parts))
        return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(size), pa.array(digest.view(np.int64))], ["token", "size", "digest"])

    return map_texts(docs.select("text"), emit, "token long, size long, digest long")


def families(postings: DataFrame) -> DataFrame:
    """Sets that may be similar by their tokens under the first order: family, size, digest."""
    by_size = Window.partitionBy("token").orderBy("size", "digest")
    fresh = F.coalesce((F.lag("digest").over(by_size) != F.col("digest")) | (F.lag("size").over(by_size) != F.col("size")), F.lit(True))
    distinct = postings.withColumn("fresh", fresh).where("fresh")
    near_last = F.coalesce(100 * F.lag("size").over(by_size) >= SIMILAR * F.col("size"), F.lit(False))
    near_next = F.coalesce(100 * F.col("size") >= SIMILAR * F.lead("size").over(by_size), F.lit(False))
    met = distinct.withColumn("near_last", near_last).withColumn("near_next", near_next).where("near_last or near_next")
    met = met.withColumn("run", F.sum(F.when(F.col("near_last"), 0).otherwise(1)).over(by_size))

    run = Window.partitionBy("token", "run")
    own = F.struct("size", "digest")
    later = [F.lead(own, i).over(run.orderBy("size", "digest")) for i in range(1, PAIRED)]
    met = met.select(own.alias("one"), F.min("digest").over(run).alias("family"), F.count("*").over(run).alias("n"), F.array(*later).alias("later"))
    partners = F.filter("later", lambda x: x.isNotNull() & (100 * F.col("one.size") >= SIMILAR * x["size"]))
    alone = F.array(F.lit(None).cast("struct<size:long,digest:long>"))
    met = met.withColumn("other", F.explode(F.when(F.col("n") > PAIRED, alone).otherwise(partners)))
    family = F.when(F.col("other").isNull(), F.col("family")).otherwise(F.xxhash64("one", "other"))
    counted = met.groupBy(family.alias("family"), "one", "other").agg(F.count("*").alias("times"))
    enough = F.col("times") >= F.least(F.lit(SHARED), F.ceil(F.col("other.size") * SIMILAR / 100))
    counted = counted.where(F.col("other").isNull() | enough)
    return counted.select("family", F.explode(F.array_compact(F.array("one", "other"))).alias("set")).select("family", "set.*")


def other_prefixes(row: np.ndarray, hashes: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Under each other order: places of all prefix tokens, by row, their ranks, and how many each row has."""
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    first = rank < prefix_length(size)[row]
    for order in ORDERS:
        ranks = mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)) ^ np.uint64(order)
        at = np.lexsort((ranks, row))[first]
        yield at, ranks[at], np.where(size > 0, prefix_length(size), 0)


def wanted_sets(docs: DataFrame, wanted: np.ndarray, whole: bool) -> DataFrame:
    """Sets whose digest may be in the filter `wanted`: size, digest, and one column to tell their tokens by.

    `text` is a text that has the set; it takes less than half the room of the set itself once compressed.
    `prefixes` are the set's prefixes under the other orders, each token as its rank there cut to 32 bits.
    """

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, rows, prefixes, seen = [], [], [], [], set()
        for block in blocks(batch.column(0)):
            row, hashes = shingle_sets(block)
            size, digest = _digests(block.rows, row, hashes)
            chosen = _first_copies(np.where(passes(wanted, digest), size, 0), digest, seen)
            sizes.append(size[chosen]), digests.append(digest[chosen]), rows.append(chosen + block.first)
            if not whole:
                parts = [((ranks >> np.uint64(32)).astype(np.uint32), np.append(0, np.cumsum(n))) for _, ranks, n in other_prefixes(row, hashes, size)]
                prefixes += [b"".join(tokens[at[i] : at[i + 1]].tobytes() for tokens, at in parts) for i in chosen]
        told = batch.column(0).take(pa.array(np.concatenate(rows))) if whole else pa.array(prefixes, pa.binary())
        columns = [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(digests).view(np.int64)), told]
        return pa.RecordBatch.from_arrays(columns, ["size", "digest", "told"])

    name, kind = ("text", "string") if whole else ("prefixes", "binary")
    found = map_texts(docs.select("text"), read, f"size long, digest long, told {kind}")
    return found.withColumnRenamed("told", name).dropDuplicates(["size", "digest"])


def most_unshared(size: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Tokens that a set may have besides those of a similar set, where no set it can meet is smaller than `least`."""
    other = np.maximum(least, (SIMILAR * size + 99) // 100)
    return size - (SIMILAR * (size + other) + 99 + SIMILAR) // (100 + SIMILAR)


def may_be_similar(group: np.ndarray, size: np.ndarray, prefixes: list[list[np.ndarray]]) -> np.ndarray:
    """Which sets can be similar to another one of their group, by the ranks of their prefix tokens under each order.

    Up to the rank at which the first prefix of the group ends, all tokens of all its sets are known. A set that
    already has more tokens there, over all orders, that no other set has than similarity allows can't be similar
    to any. Nor can one that shares no token under some order.
    """
    _, member = np.unique(group, return_inverse=True)
    least = np.full(len(group), np.iinfo(np.int64).max)
    np.minimum.at(least, member, size)
    shares, unshared = np.ones(len(group), bool), np.zeros(len(group), np.int64)
    for order in prefixes:
        end = np.full(len(group), np.iinfo(np.uint32).max, np.uint32)
        np.minimum.at(end, member, np.array([x[-1] for x in order], np.uint32))
        owner, ranks = np.repeat(np.arange(len(group)), [len(x) for x in order]), np.concatenate(order)
        _, several = repeated(group[owner], ranks.astype(np.uint64))
        unshared += np.bincount(owner[~several & (ranks < end[member[owner]])], minlength=len(group))
        shares &= np.bincount(owner[several], minlength=len(group)) > 0
    return shares & (unshared <= most_unshared(size, least[member]))


def sharing_all_orders(met: DataFrame) -> DataFrame:
    """Rows of `met` that may be similar to another row of their group by their prefixes under all other orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "group", 4000):
            prefixes = [np.frombuffer(x.as_buffer(), np.uint32).reshape(len(ORDERS), -1) for x in rows.column("prefixes")]
            group, size = rows.column("group").to_numpy().view(np.uint64), rows.column("size").to_numpy()
            kept = may_be_similar(group, size, [[x[i] for x in prefixes] for i in range(len(ORDERS))])
            yield from rows.drop_columns("prefixes").filter(pa.array(kept)).combine_chunks().to_batches()

    kind = met.schema["name"].dataType.simpleString()
    return met.repartition("group").sortWithinPartitions("group").mapInArrow(run, f"group long, size long, digest long, name {kind}")


class Family:
    """Sets to compare: their tokens end to end as small numbers, and their prefixes under each order."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(x) for x in sets])
        tokens = np.concatenate(sets)
        values, self.tokens = np.unique(tokens, return_inverse=True)
        self.starts = np.append(0, np.cumsum(self.size))
        self.marked = np.zeros(len(values), np.uint8)
        self.prefix_starts = np.append(0, np.cumsum(prefix_length(self.size)))
        owner = np.repeat(np.arange(len(sets)), self.size)
        self.prefixes = [self.tokens[at] for at, *_ in other_prefixes(owner, tokens, self.size)]

    def shared(self, tokens: np.ndarray, starts: np.ndarray, own: int, others: np.ndarray) -> np.ndarray:
        """Tokens that each of `others` shares with set `own`."""
        mine = tokens[starts[own] : starts[own + 1]]
        self.marked[mine] = 1
        length = starts[others + 1] - starts[others]
        stops = np.cumsum(length)
        at = np.repeat(starts[others] - stops + length, length) + np.arange(stops[-1])
        found = np.add.reduceat(self.marked[tokens[at]], stops - length, dtype=np.int64)
        self.marked[mine] = 0
        return found

    def similar(self, own: int, others: np.ndarray) -> np.ndarray:
        """Those of `others` that are similar to set `own`."""
        size = self.size[own]
        others = others[100 * np.minimum(size, self.size[others]) >= SIMILAR * np.maximum(size, self.size[others])]
        for prefix in self.prefixes:
            if len(others):
                others = others[self.shared(prefix, self.prefix_starts, own, others) > 0]
        if not len(others):
            return others
        both = self.shared(self.tokens, self.starts, own, others)
        return others[100 * both >= SIMILAR * (size + self.size[others] - both)]

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs that connect all sets linked directly or through others."""
        left = np.arange(len(self.size))
        while len(left) > 1:
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                own = reached.pop()
                linked = self.similar(own, left)
                yield from ((int(own), int(other)) for other in linked)
                reached.extend(linked)
                left = np.setdiff1d(left, linked, assume_unique=True)


def in_blocks(members: DataFrame) -> DataFrame:
    """Groups of sets to compare: group, size, digest, name. Every two blocks of a large family meet in one group."""
    weight = F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK))
    before = F.sum(weight).over(Window.partitionBy("family").orderBy("digest", "size")) - weight
    cut = members.withColumn("own", F.floor(before / BLOCK_SHINGLES))
    cut = cut.withColumn("blocks", F.max("own").over(Window.partitionBy("family")) + 1)
    cut = cut.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return cut.select(F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "size", "digest", "name")


def with_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (group, name, tokens) of rows with a text: its set as 64-bit numbers, a few texts at a time."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            row, hashes = shingle_sets(block)
            starts = 8 * np.searchsorted(row, np.arange(block.rows + 1)).astype(np.int64)
            tokens = pa.Array.from_buffers(pa.large_binary(), block.rows, [None, pa.py_buffer(starts), pa.py_buffer(hashes)])
            own = batch.slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays([own.column("group"), own.column("name"), tokens], ["group", "name", "tokens"])


def compared(met: DataFrame) -> DataFrame:
    """Links (u, v) between the names of similar sets of one group."""
    kind = met.schema["name"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(with_tokens(batches), ["group"]):
            if rows.num_rows > 1:
                name = rows.column("name")
                pairs = list(Family([np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("tokens")]).links())
                if pairs:
                    u, v = (name.take(pa.array(x)) for x in zip(*pairs))
                    yield from pa.Table.from_arrays([u, v], ["u", "v"]).combine_chunks().to_batches()

    met = met.select("group", "name", "text")
    return met.repartition("group").sortWithinPartitions("group").mapInArrow(run, f"u {kind}, v {kind}")


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group of every document: id, n_shingles, component_id (the smallest id that links lead to)."""
    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    known = saved(described(read))
    common = known.select(F.explode("common").alias("c")).groupBy("c.token").agg(F.sum("c.n").alias("n")).where(F.col("n") >= COMMON)
    listed = common.orderBy(F.desc("n"), "token").limit(COMMON_LISTED).select("token").toArrow().column(0).to_numpy()
    met = saved(families(prefix_postings(read, np.sort(listed.astype(np.int64).view(np.uint64)))))
    classes = known.where("size > 0").groupBy("size", "digest").agg(F.min("id").alias("name"))
    groups = in_blocks(met.join(classes.where("name is not null"), ["size", "digest"]))
    prefixes = wanted_sets(read, hash_filter(met.select("digest")), whole=False)
    left = saved(sharing_all_orders(groups.join(prefixes, ["size", "digest"]).select("group", "size", "digest", "name", "prefixes")))
    sets = wanted_sets(read, hash_filter(left.select("digest")), whole=True)
    links = compared(left.join(sets, ["size", "digest"]))
    groups = components(links).withColumnsRenamed({"node": "name"})
    classes = classes.join(groups, "name", "left").select("size", "digest", F.coalesce("component", "name").alias("component"))
    found = known.drop("common").join(classes, ["size", "digest"], "left")
    return found.select(F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
