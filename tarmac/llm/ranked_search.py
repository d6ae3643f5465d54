"""Ranked lexical search: the documents that fit each of many query texts best, by the words they share.

Documents are indexed in segments of a few thousand, and each segment answers
all queries by itself, term after term, the rarest first. A document gets an
accumulator when a term first finds it. As soon as the terms left can't lift a new
document to the k-th best partial score, no more accumulators are made, and the
rest of the terms only complete the scores of those there are. The best of all
segments are ranked together, so the result is that of scoring every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sources import storage

#: Digits, letters and all that isn't ASCII make terms; A-Z count as a-z, and any other byte ends a term.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_SLICE = 1 << 24  # bytes of a text that are split at once
_SEGMENT_TERMS = 4_000_000
_QUERY_BYTES = 64 << 20  # of all queries that are answered in one pass over the documents
_SEGMENT = (
    "doc_ids array<long>, lengths array<long>, n_docs long, n_terms long, "
    "terms array<int>, dfs array<long>, docs binary, tfs binary"
)


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    data = (text or "").encode().translate(_TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _SLICE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _segments(batches: Iterator[pd.DataFrame], numbers: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Documents as inverted lists of the terms in ``numbers``: for each term, the documents that hold it and how often."""
    doc_ids: list = []
    lengths: list[int] = []
    found: list[np.ndarray] = []
    size = 0

    def segment() -> pd.DataFrame:
        owner = np.repeat(np.arange(len(lengths)), [len(f) for f in found])
        keys, tfs = np.unique(np.concatenate(found) * len(lengths) + owner, return_counts=True)
        terms, dfs = np.unique(keys // len(lengths), return_counts=True)
        row = {
            "doc_ids": doc_ids,
            "lengths": lengths,
            "n_docs": sum(n > 0 for n in lengths),
            "n_terms": sum(lengths),
            "terms": terms.astype(np.int32),
            "dfs": dfs,
            "docs": (keys % len(lengths)).astype(np.int32).tobytes(),
            "tfs": tfs.astype(np.int32).tobytes(),
        }
        return pd.DataFrame({name: [value] for name, value in row.items()})

    for batch in batches:
        for doc_id, text in zip(batch.doc_id.astype(object), batch.text):
            n, known = 0, [np.empty(0, np.int64)]
            for terms in terms_of(text):
                n += len(terms)
                ids = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
                known.append(ids[ids >= 0])
            doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
            lengths.append(n)
            found.append(np.concatenate(known))
            size += n
            if size >= _SEGMENT_TERMS:
                yield segment()
                doc_ids, lengths, found, size = [], [], [], 0
    if lengths:
        yield segment()


def best_documents(query: list[tuple[int, int]], postings: dict, n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of one segment that may be among the ``k`` best for a query, with their exact scores.

    ``query`` has terms and their repeats, the rarest first. ``postings`` has
    for a term its documents (ascending), what it adds to their scores, and the
    most that it adds.
    """
    lists = [(times, *postings[term]) for term, times in query if term in postings]
    left = sum(times * most for times, _, _, most in lists)
    scores, step = np.zeros(n_docs, np.int64), 0
    for times, docs, gains, most in lists:
        if n_docs > k and left < np.partition(scores, n_docs - k)[n_docs - k]:
            break
        scores[docs] += times * gains
        left -= times * most
        step += 1
    kept = np.flatnonzero(scores)
    scores = scores[kept]
    for times, docs, gains, _ in lists[step:]:
        at = np.minimum(np.searchsorted(docs, kept), len(docs) - 1)
        scores += np.where(docs[at] == kept, times * gains[at], 0)
    if len(kept) > k:
        least = np.partition(scores, len(kept) - k)[len(kept) - k]
        kept, scores = kept[scores >= least], scores[scores >= least]
    return kept, scores


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``queries`` (item_id, text).

    A document's score is the sum over the query's terms, repeats included, of
    ``w * ((10**9 * tf) // (1000 * tf + 8 * m))``. tf is how often the document
    has the term, w the term's weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``
    from the df of N documents that have it, and m is
    ``25 + 75 * n * N // L`` for a document of n terms, where all have L. Only
    documents with terms count in N. Equal scores rank by ascending doc_id, rows
    without one last. A null text has no terms; repeated rows of ``docs`` are
    ranked each, those of ``queries`` once. Other columns are ignored.

    Queries are sent to all tasks, in blocks of bounded size, each of which takes
    a pass over the documents.
    """
    queries = queries.select("item_id", "text").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // _QUERY_BYTES
    found = None
    for block in range(blocks):
        items = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ranked = _ranked(docs, [(r.item_id, Counter(t for part in terms_of(r.text) for t in part)) for r in items], k)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _ranked(docs: DataFrame, items: list[tuple[int, Counter]], k: int) -> DataFrame:
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for _, terms in items for t in terms))}

    with storage.Scratch(docs.sparkSession) as scratch:
        index = docs.select("doc_id", "text").mapInPandas(lambda batches: _segments(batches, numbers), _SEGMENT)
        index = scratch.written(index, "search-index")
        n, total = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = index.select(F.explode(F.arrays_zip("terms", "dfs")).alias("t")).groupBy("t.terms").agg(F.sum("t.dfs"))
        df = dict(map(tuple, held.collect()))  # of the terms in the queries at most
        weights = np.zeros(len(numbers), np.int64)
        for term, count in df.items():
            weights[term] = int(1000 * log((2 * n + 2) / (2 * count + 1)))
        ordered = [
            sorted(((numbers[t], times) for t, times in terms.items() if numbers[t] in df), key=lambda q: (df[q[0]], q[0]))
            for _, terms in items
        ]

        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for s in batch.itertuples():
                    m = np.array([25 + 75 * int(length) * n // max(total, 1) for length in s.lengths])
                    held, tf = np.frombuffer(s.docs, np.int32), np.frombuffer(s.tfs, np.int32).astype(np.int64)
                    gains = np.repeat(weights[s.terms], s.dfs) * (10**9 * tf // (1000 * tf + 8 * m[held]))
                    ends = np.cumsum(s.dfs)
                    postings = {
                        term: (held[i:j], gains[i:j], int(gains[i:j].max())) for term, i, j in zip(s.terms, ends - s.dfs, ends)
                    }
                    doc_ids = pd.array(s.doc_ids, dtype="Int64")
                    for number, query in enumerate(ordered):
                        at, scores = best_documents(query, postings, len(doc_ids), k)
                        yield pd.DataFrame({"item": number, "doc_id": doc_ids[at], "score": scores})

        scored = index.mapInPandas(best, "item long, doc_id long, score long")
        by_score = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        ranked = scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            [(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long"
        )
        return storage.written(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked-documents")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, to find passages that leaked into the corpus."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)
