"""Byte-level BPE, repair of conversations and ranked search, against libraries and brute force on small tables."""

import hashlib
import heapq
import random
import re
from collections import Counter
from math import log

import numpy as np
import pytest
import tiktoken

from tarmac.llm import byte_bpe, conversations, ranked_search

RANDOM = random.Random(11)
LONG = "".join(RANDOM.choices("abcdeé漢 .\n", k=3000))
# Made-up texts: nulls, empty, ties, repeated rows, odd white space, and clashing column names.
TEXTS = [None, "", "  \n ", "the the cat's 12", "a\x85b  c\x1c", "the cat", "The CAT!", LONG, LONG, "'s 'S don't", "𝔘x é́", "a" * 900]
DOCS = [(i * 5 % 97 if i != 4 else None, t, i, "x") for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, rank int, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    table = byte_bpe.read_vocabulary(byte_bpe.default_vocabulary())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = {t: i for i, t in enumerate(table.tokens)}
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_those_of_the_library_and_decode_to_the_text(docs, none, library):
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    got = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found)
    assert got == sorted((i or -1, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in DOCS)
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(none)).count() == 0


def test_minimal_perfect_hash(monkeypatch, library):
    table = byte_bpe.read_vocabulary(byte_bpe.default_vocabulary())
    assert sorted(table.ranks) == list(range(len(table.tokens)))
    assert all(table.rank(t) == i for i, t in enumerate(table.tokens))
    assert table.rank(b"no such token") is None
    monkeypatch.setattr(byte_bpe, "_SLICE", 20)  # long texts are split part by part
    encoder = byte_bpe.TextEncoder(table, keep=30)
    assert np.frombuffer(encoder(LONG), "<u4").tolist() == library.encode_ordinary(LONG)


def cheapest(turns):
    """Cost and letters of the best repair of (initial, fault) turns, by trying ways in order of their cost."""
    ways, best = [(0, "", 0, "")], None
    while ways:
        cost, edits, i, last = heapq.heappop(ways)
        if best and cost > best[0]:
            return best
        if i == len(turns) and last in ("", "a"):
            best = min(best or (cost, edits), (cost, edits))
        if len(edits) > 3 * len(turns) + 2:
            continue
        then = "a" if last == "u" else "u"
        heapq.heappush(ways, (cost + 2, edits + "I", i, then))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(ways, (cost + 3, edits + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                heapq.heappush(ways, (cost + 2 + extra, edits + "R", i + 1, then))
                if initial == then or (initial == "s" and not last):
                    heapq.heappush(ways, (cost + extra, edits + "K", i + 1, initial))
    return best


@pytest.mark.parametrize("block", [1, 2, 64])
def test_repairs_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(conversations, "_BLOCK", block)
    for _ in range(150):
        faults = [None, None, None, "blank", "duplicate", "truncated"]
        turns = [(RANDOM.choice("suuaat"), RANDOM.choice(faults)) for _ in range(RANDOM.randint(0, 6))]
        repair = conversations.Repair()
        for turn in turns:
            repair.add(*turn)
        assert repair.result() == cheapest(turns), turns


def test_repair_summary(spark):
    # made-up conversations: one without faults, one with many, one of null values only, one with repeated rows
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. ")]
    rows += [(2, 7, "user", "One?"), (2, 3, "user", "One?"), (2, 4, "assistant", "\t"), (2, 5, "assistant", "cut off")]
    rows += [(3, None, None, None), (4, 1, "user", "Same."), (4, 1, "user", "Same."), (None, 1, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, 1, "k") for r in rows], "conv_id long, turn long, role string, text string, nth int, fault string")
    expected = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id long")

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_summary(turns, expected).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello. ")),
        2: (1, 1, 1, 1, 1, 7, "KDKD", digest("user:One?", "assistant:cut off")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 1, 0, 1, 5, "KDI", digest("user:Same.", "assistant:")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert conversations.repair_summary(turns.where("false")).count() == 0


def brute_ranks(docs, text, k):
    terms = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())) for i, t in docs}
    n, total = sum(bool(t) for t in terms.values()), sum(t.total() for t in terms.values())
    scores = {}
    for i, held in terms.items():
        m = 25 + 75 * held.total() * n // total
        for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()):
            if held[t]:
                w = int(1000 * log((2 * n + 2) / (2 * sum(t in d for d in terms.values()) + 1)))
                scores[i] = scores.get(i, 0) + w * (10**9 * held[t] // (1000 * held[t] + 8 * m))
    return sorted(((-s, i) for i, s in scores.items() if s), key=lambda x: x)[:k]


@pytest.mark.parametrize("segment", [30, 4_000_000])
def test_ranked_documents(spark, monkeypatch, none, segment):
    monkeypatch.setattr(ranked_search, "_SEGMENT_TERMS", segment)
    monkeypatch.setattr(ranked_search, "_QUERY_BYTES", 100)
    words = [f"w{i}é" if i % 3 else f"W{i}" for i in range(60)]
    texts = [" ".join(RANDOM.choices(words, [1 / (i + 1) for i in range(60)], k=RANDOM.randint(0, 40))) for _ in range(80)]
    docs = [(i * 7 % 83, t) for i, t in enumerate([*texts, None, "", texts[0]])]
    items = [(i, "-".join(RANDOM.choices(words, k=8))) for i in range(12)] + [(50, None), (51, "nowhere"), (3, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4).selectExpr("*", "1 as score", "2 as item_id")
    queries = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = {}
    for r in ranked_search.ranked_documents(table, queries, 5).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((-r.score, r.doc_id))
        assert r["rank"] == len(got[r.item_id])
    assert got == {i: ranks for i, t in items if (ranks := brute_ranks(docs, t, 5))}
    assert ranked_search.ranked_documents(none, queries).count() == 0
    assert ranked_search.ranked_documents(table, queries.where("false")).count() == 0
