"""Exact Jaccard join of documents on word shingles, with PartEnum signatures.

Sets fall into bands of similar size. The size limit of a band and the wanted
similarity bound in how many shingles two of its sets can differ. The domain of
shingles is cut into more partitions than that, so two similar sets agree fully
in at least one of them, and what a set holds in a partition is a signature of
it. (Signatures of several partitions each would tell more apart, but there would
be half as many again to exchange.) Documents that share a signature are compared
exactly.

Most documents resemble no other, and their signatures would be most of the
work. So each set first shows its lowest hashes: two sets of Jaccard similarity
0.8 have six of the lowest 32 in common but for one pair in 10**14. Only sets
that share so many with others get signatures, and of those that share a
signature only sets with so many in common with one another are compared whole.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.links import components
from tarmac.sources import storage

_U = np.uint64
_LOWEST, _LEAST_SHARED = 32, 6
_TILE = 512  # documents that meet in one comparison, from either side


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``size`` words; of all its words if it has fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: ASCII letters and white space
    if not words:
        return np.empty(0, _U)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), _U, len(words))
    n = max(1, len(words) - size + 1)
    shingles = np.full(n, min(size, len(words)), _U)
    for i in range(min(size, len(words))):
        shingles = _mixed(shingles * _U(0x9E3779B97F4A7C15) + hashes[i : i + n])
    return np.unique(shingles)


@lru_cache
def _bands(percent: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Lowest set size of each band; its number of partitions and how many of them may be empty in a usual set."""
    lows, partitions = [percent // (100 - percent)], []
    while lows[-1] < 1 << 32:
        low = lows[-1]
        lows.append(max(low + 1, low * 5 // 4))
        differing = 2 * (lows[-1] - 1) * (100 - percent) // (100 + percent)
        empty = 0
        for _ in range(20):
            expected = (differing + 1 + empty) * exp(-low / (differing + 1 + empty))
            empty = max(empty, int(expected + 4 * sqrt(expected)) + 1)
        partitions.append((differing + 1 + empty, empty))
    return lows, partitions


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set. Different sets of at least ``percent`` Jaccard similarity share one of them or more.

    A similar pair agrees in more partitions than may be empty, so empty ones
    only count for the rare sets with more of them than that.
    """
    n = len(shingles)
    lows, partitions = _bands(percent)
    band = bisect_right(lows, n) - 1
    found = []
    for b in (band, band + 1):
        if b < 0 or (b > band and n * 100 // percent < lows[b]):
            continue
        count, may_be_empty = partitions[b]
        at = ((shingles >> _U(32)) * _U(count) >> _U(32)).astype(np.int64)
        values = _mixed(shingles)
        high = np.bincount(at, (values >> _U(32)).astype(float), count).astype(_U)
        low = np.bincount(at, (values & _U(0xFFFFFFFF)).astype(float), count).astype(_U)
        names = _mixed((high << _U(32)) + low + _mixed(np.arange(count, dtype=_U) + _U(b << 40)))
        filled = np.bincount(at, minlength=count) > 0
        found.append(names[filled] if count - filled.sum() <= may_be_empty else names)
    return np.concatenate(found) if found else np.empty(0, _U)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    members = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    rank = np.cumsum(shared) - 1
    keep = shared[column]
    members, column = members[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    members, column = members[order], column[order]
    common, n_shared = np.zeros((len(sets), len(sets)), np.float32), int(shared.sum())
    step = max(1, min(n_shared, (1 << 23) // len(sets)))
    for first in range(0, n_shared, step):
        i, j = np.searchsorted(column, [first, first + step])
        block = np.zeros((len(sets), step), np.float32)
        block[members[i:j], column[i:j] - first] = 1
        common += block @ block.T
    return common.astype(np.int64)


def _may_be_similar(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets under one leader whose size and lowest hashes allow them to resemble another one there."""
    sizes = tile.n_shingles.to_numpy()
    least = np.clip(percent * sizes // 100, 4, _LEAST_SHARED)
    close = _common(list(tile.lowest)) >= np.minimum(least[:, None], least)
    close &= 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
    np.fill_diagonal(close, False)
    return tile.loc[close.any(1), ["id", "leader"]]


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that links lead to from each member, over any number of steps."""
    roots, left = ids.copy(), linked.any(1)
    for k in np.argsort(ids):
        reached = left & (ids == ids[k])
        while reached.any():
            roots[reached] = ids[k]
            left &= ~reached
            reached = linked[reached].any(0) & left
    return roots


def _links(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links among the sets that meet under one leader: the smallest id they lead to from each, and the rows it links to.

    Pairs that also meet under a smaller leader are counted there.
    """
    sets = [np.frombuffer(s, _U) for s in tile.shingles]
    ids, sizes = tile.id.to_numpy(), np.array([len(s) for s in sets])
    common = _common(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    side, (one, other) = tile.side.to_numpy(), tile[["i", "j"]].iloc[0]
    if one != other:
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    root = _roots(linked, ids)
    leader = tile.leader.iloc[0]
    smaller: dict[int, list[int]] = {}
    for k in np.flatnonzero(linked.any(1)):
        for other_leader in tile.leaders.iloc[k]:
            if other_leader < leader:
                smaller.setdefault(other_leader, []).append(k)
    for members in smaller.values():
        linked[np.ix_(members, members)] = False
    return pd.DataFrame({"id": ids, "root": root, "links": linked @ tile.copies.to_numpy()})


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words lie between ASCII white space, A-Z count as a-z. A text with fewer
    words is one shingle; one without any, or a null, has no links. Rows without
    a doc_id get no component. Other columns are ignored. Returns per row doc_id,
    n_shingles, component_id (the smallest doc_id that links lead to), n_links
    (linked rows; repeated rows of one doc_id may count more than once) and
    text_hash, which tells rows of one doc_id apart. ``percent`` must be 80 or more.
    """
    if percent < 80:
        raise ValueError("the Jaccard join is made for similarities of 80 percent or more")

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.text]
            sums = [(s.sum(dtype=_U), _mixed(s ^ _U(0x5DEECE66D)).sum(dtype=_U)) for s in sets]
            yield pd.DataFrame(
                {
                    "doc_id": batch.doc_id.astype("Int64"),
                    "text_hash": batch.text_hash,
                    "n_shingles": [len(s) for s in sets],
                    "set1": np.array([a for a, _ in sums], _U).view(np.int64),
                    "set2": np.array([b for _, b in sums], _U).view(np.int64),
                    "lowest": [s[:_LOWEST].view(np.int64) for s in sets],
                    "signatures": [signatures(s, percent).view(np.int64) for s in sets],
                }
            )

    def with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(shingles=[shingle_set(t, words).tobytes() for t in batch.text])

    def in_tiles(compare):
        return lambda group: pd.concat([compare(tile, percent) for _, tile in group.groupby(["leader", "i", "j"])])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    with storage.Scratch(docs.sparkSession) as scratch:
        columns = "doc_id long, text_hash long, n_shingles long, set1 long, set2 long, lowest array<long>, signatures array<long>"
        sets = scratch.written(texts.mapInPandas(signed, columns), "shingle-sets")
        # equal sets are one class from here on, with an id of its own and the text of its smallest doc_id
        classes = scratch.written(
            sets.where("n_shingles > 0 and doc_id is not null")
            .groupBy("set1", "set2")
            .agg(
                F.min(F.struct("doc_id", "text_hash")).alias("first"),
                F.count("*").alias("copies"),
                F.first("n_shingles").alias("n_shingles"),
                F.first("lowest").alias("lowest"),
            )
            .select("*", "first.*", F.monotonically_increasing_id().alias("id"))
            .drop("first"),
            "set-classes",
        )
        suspects = scratch.written(_suspects(classes, percent, scratch), "suspects")
        with storage.Scratch(docs.sparkSession) as meeting:
            key = ["doc_id", "text_hash"]
            held = sets.select(*key, "n_shingles", "lowest", "signatures").join(suspects, key).dropDuplicates(key)
            held = meeting.written(held, "signatures")
            placed, groups = _placed(_meetings(held, meeting), meeting)
            close = placed.join(held.select("id", "n_shingles", "lowest"), "id").groupBy(groups)
            close = close.applyInPandas(in_tiles(_may_be_similar), "id long, leader long").distinct()
            placed, groups = _placed(meeting.written(close, "close-meetings"), meeting)
            # only ids have moved so far; each text is sent once to its places, and its set from there to the tiles
            places = placed.groupBy("id").agg(
                F.collect_list(F.struct("leader", "side", "i", "j")).alias("places"), F.collect_set("leader").alias("leaders")
            )
            places = meeting.written(suspects.join(places, "id"), "places")
            # places grow with the corpus, so they are never broadcast
            compared = texts.join(places.hint("merge"), key).dropDuplicates(key).select("id", "copies", "leaders", "places", "text")
            place = "struct<leader:long,side:int,i:int,j:int>"
            columns = f"id long, copies long, leaders array<long>, places array<{place}>, shingles binary"
            compared = compared.mapInPandas(with_shingles, columns).select("id", "copies", "leaders", "shingles", F.inline("places"))
            links = compared.groupBy(groups).applyInPandas(in_tiles(_links), "id long, root long, links long")
            links = scratch.written(links, "set-links")
        found = components(links.selectExpr("id as a", "root as b"))
        linked = links.groupBy("id").agg(F.sum("links").alias("links"))
        named = classes.join(found, "id", "left").join(linked, "id", "left").select(
            "set1",
            "set2",
            "doc_id",
            F.coalesce("component", "id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
        named = scratch.written(named, "set-components")
        smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        result = sets.join(named.drop("doc_id").join(smallest, "component"), ["set1", "set2"], "left").select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            "text_hash",
        )
        return storage.written(result, "jaccard-classes")


def _suspects(classes: DataFrame, percent: int, scratch: storage.Scratch) -> DataFrame:
    """The classes (id, doc_id, text_hash, copies) that have enough of their lowest hashes in common with others to resemble one."""
    lowest = classes.select("id", "n_shingles", F.explode("lowest").alias("hash"))
    common = scratch.written(lowest.groupBy("hash").count().where("count > 1").select("hash"), "common-hashes")
    shared = lowest.join(common, "hash").groupBy("id", "n_shingles").count()
    # sets that share fewer than four can't be similar without being equal
    suspects = shared.where(f"count >= greatest(4, least({_LEAST_SHARED}, {percent} * n_shingles div 100))")
    return classes.select("id", "doc_id", "text_hash", "copies").join(suspects.select("id"), "id")


def _meetings(held: DataFrame, scratch: storage.Scratch) -> DataFrame:
    """Each id of ``held`` with its leaders: the smallest ids that have a signature of it, where another one has."""
    signed_ids = held.select("id", F.explode("signatures").alias("signature"))
    shared = signed_ids.groupBy("signature").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    shared = scratch.written(shared.where("leader < last").drop("last"), "shared-signatures")
    return signed_ids.join(shared, "signature").select("id", "leader").distinct()


def _placed(met: DataFrame, scratch: storage.Scratch) -> tuple[DataFrame, Column]:
    """The tiles (leader, i, j) in which each id of ``met`` (id, leader) is compared, and the groups that hold whole tiles.

    The followers of a leader are dealt to sides, and each two sides meet in a
    tile, so that no comparison takes more than a few however many there are.
    """
    tiles = met.groupBy("leader").agg(F.expr(f"int(ceil(count(*) / {_TILE}))").alias("tiles"), F.count("*").alias("n"))
    tiles = scratch.written(tiles, "leader-tiles")
    placed_rows = tiles.agg(F.sum(F.col("n") * F.col("tiles"))).first()[0] or 0  # each follower is in all tiles of its side
    placed = (
        met.join(tiles.drop("n"), "leader")
        .withColumn("side", F.expr("int(pmod(xxhash64(id), tiles))"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("i", F.least("side", "other"))
        .withColumn("j", F.greatest("side", "other"))
        .drop("other", "tiles")
    )
    return placed, F.expr(f"pmod(xxhash64(leader, i, j), {max(1, placed_rows // 1000)})").alias("group")


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all columns, whose doc_id is the smallest of its component, or null."""
    classes = jaccard_classes(docs, words, percent).where("component_id < doc_id")
    dropped = storage.written(classes.selectExpr("doc_id as copy", "text_hash as copy_hash").distinct(), "near-copies")
    same = (docs["doc_id"] == dropped["copy"]) & (F.xxhash64(docs["text"]) == dropped["copy_hash"])
    return docs.join(dropped, same, "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of texts that share nine tenths of their three-word shingles, one with the next."""
    return jaccard_classes(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
