"""Byte-level BPE by ranks: texts to token ids and back.

A text is split into words first, and each word is encoded by itself. Most words
are tokens of the vocabulary as they stand: a minimal perfect hash finds those
with one look. The bytes of any other word are linked to a list, whose
neighbours a heap merges, lowest rank first.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: The vocabulary's own way to split a text into words.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A blank that always starts a new word.
_BREAK = regex.compile(r"(?<=\P{White_Space}) (?=\p{L})")
_SLICE = 1 << 20  # characters that are split at once
_BUCKET = 4  # tokens that share a displacement, on average
_PRIME = (1 << 31) - 1


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class TokenTable:
    """The tokens of a vocabulary under a minimal perfect hash: as many places as tokens, one token in each.

    Tokens fall into small buckets, and each bucket has a displacement that
    sends its tokens to free places. A token alone in its bucket takes any place
    that is left, written as a negative displacement.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        n = len(tokens)
        self.buckets = n // _BUCKET + 1
        hashes = np.array([xxh3_64_intdigest(t) for t in tokens], np.uint64)
        self.displacements = [0] * self.buckets
        self.ranks = np.full(n, -1)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        start, step = (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.int64)
        by_bucket = np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=self.buckets))[:-1])
        for b in sorted(range(self.buckets), key=lambda b: -len(by_bucket[b])):
            members = by_bucket[b]
            if len(members) < 2:
                break
            for first in range(0, 1 << 20, 64):
                places = (start[members] + np.arange(first, first + 64)[:, None] * step[members]) % _PRIME % n
                free = (self.ranks[places] < 0).all(1) & (np.diff(np.sort(places, 1), axis=1) > 0).all(1)
                if free.any():
                    k = int(free.argmax())
                    self.displacements[b], self.ranks[places[k]] = first + k, members
                    break
            else:
                raise ValueError("a vocabulary must not hold a token twice")
        left = iter(np.flatnonzero(self.ranks < 0).tolist())
        for b, members in enumerate(by_bucket):
            if len(members) == 1:
                place = next(left)
                self.displacements[b], self.ranks[place] = -1 - place, members[0]
        self.ranks = self.ranks.tolist()
        known = dict(zip(tokens, range(n)))
        self.bytes = [known[bytes([b])] for b in range(256)]
        self.pairs = {
            known[t[:i]] << 32 | known[t[i:]]: rank
            for rank, t in enumerate(tokens)
            for i in range(1, len(t))
            if t[:i] in known and t[i:] in known
        }

    def rank(self, word: bytes) -> int | None:
        """The word's id if it is a token."""
        h = xxh3_64_intdigest(word)
        d = self.displacements[h % self.buckets]
        rank = self.ranks[((h & 0xFFFFFFFF) + d * (h >> 32)) % _PRIME % len(self.ranks) if d >= 0 else -1 - d]
        return rank if self.tokens[rank] == word else None

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        rank = self.rank(word)
        return self.merged(word) if rank is None else [rank]

    def merged(self, word: bytes) -> list[int]:
        """The ids left when no two neighbours form a token; of all that do, the lowest rank merges first."""
        pairs, n = self.pairs, len(word)
        ids = [self.bytes[b] for b in word]  # of the part that starts at each byte; -1 where none starts any more
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [pairs[p] << 32 | i for i in range(n - 1) if (p := ids[i] << 32 | ids[i + 1]) in pairs]
        heapify(heap)
        while heap:
            first = heappop(heap)
            rank, i = first >> 32, first & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j == n or pairs.get(ids[i] << 32 | ids[j]) != rank:
                continue  # one of the two has merged with another part since
            ids[i], ids[j] = rank, -1
            j = after[i] = after[j]
            if j < n:
                before[j] = i
                if (p := rank << 32 | ids[j]) in pairs:
                    heappush(heap, pairs[p] << 32 | i)
            h = before[i]
            if h >= 0 and (p := ids[h] << 32 | rank) in pairs:
                heappush(heap, pairs[p] << 32 | h)
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> TokenTable:
    """The table of a file with one token (in base 64) and its rank per line; ranks count from 0."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return TokenTable([ranks[i] for i in range(len(ranks))])


def _slices(text: str) -> Iterator[str]:
    """``text`` in parts that split into the same words as the whole."""
    at = 0
    while len(text) - at > _SLICE and (cut := _BREAK.search(text, at + _SLICE)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class TextEncoder:
    """Turns texts into ids (unsigned 32-bit, little-endian), and remembers recent words in up to ``keep`` characters."""

    def __init__(self, table: TokenTable, keep: int = 1 << 22):
        self.table, self.keep = table, keep
        self.known: dict[str, bytes] = {}
        self.kept = 0

    def __call__(self, text: str | None) -> bytes:
        return b"".join(map(self._encoded, _slices(text or "")))

    def _encoded(self, text: str) -> bytes:
        words = _SPLIT.findall(text)
        if self.kept > self.keep:
            self.known, self.kept = {}, 0
        for word in [w for w in set(words) if w not in self.known]:
            self.known[word] = array("I", self.table.encode_word(word.encode())).tobytes()
            self.kept += len(word)
        return b"".join(map(self.known.__getitem__, words))


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The ids of every whole text: doc_id and ids (binary: unsigned 32-bit, little-endian).

    A null or empty text has no ids. Rows stay as they are, repeated ones too;
    other columns are ignored. The driver reads the vocabulary file (by default
    the one in ``TOKENIZER_DIR``) and ships it, some megabytes whatever the
    corpus, with the tasks.
    """
    table = read_vocabulary(vocabulary or default_vocabulary())

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(table)
        for batch in batches:
            for part in _portions(batch, batch.text.str.len()):
                yield pd.DataFrame({"doc_id": part.doc_id.astype("Int64"), "ids": [encoder(t) for t in part.text]})

    return docs.select("doc_id", "text").mapInPandas(encoded, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for as ``decoded``."""
    tokens = read_vocabulary(vocabulary or default_vocabulary()).tokens

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _portions(batch, batch.ids.str.len()):
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in part.ids]
                yield pd.DataFrame({"doc_id": part.doc_id.astype("Int64"), "ids": part.ids, "decoded": texts})

    return encoded.select("doc_id", "ids").mapInPandas(decoded, "doc_id long, ids binary, decoded binary")


def _portions(batch: pd.DataFrame, sizes: pd.Series) -> Iterator[pd.DataFrame]:
    """``batch`` in runs of rows of a few million characters, so that results leave the worker bit by bit."""
    run = sizes.fillna(0).cumsum() // (4 * _SLICE)
    for _, part in batch.groupby(run.to_numpy(), sort=False):
        yield part


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode their ids, and return the number of ids and the digests of both."""
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return decoded.select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
