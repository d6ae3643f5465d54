"""Corpus operators against brute force on small tables, with odd rows among them."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import exact_dedup, jaccard_join, licences, links, mixing, packing, quality_rules, rangecoder
from tarmac.llm import token_table, tokens, toxicity, url_filter, warc
from tarmac.sources import storage

# Made-up texts: random syllables, copies, edited copies, nulls, empty and very long texts, and clashing column names.
RANDOM = random.Random(5)


def words(n):
    return " ".join("".join(RANDOM.choices(["an", "ti", "or", "el", "ou"], k=RANDOM.randint(1, 4))) for _ in range(n))


BASE = words(300)
TEXTS = [None, "", " \n\t", "one", "One two", BASE, BASE.replace(" ", "  "), BASE.upper(), BASE + " end", words(60)]
TEXTS += [BASE.replace(" ", " x ", k) for k in (1, 2, 3, 20)] + ["é ü\x0b漢字 $$ || a  b \n\n c  ", words(40_000), "one", "A\nA\nB\n\nA"]
ROWS = [(i * 7 % 101, t, "en" if i % 3 else None, i, "x", 0.5) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, lang string, count int, name string, id double"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_text_measures(docs):
    got = by_id(docs.select("doc_id", quality_rules.text_measures(F.col("text")).alias("m")))
    for doc_id, text, *_ in ROWS:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = list(zip(found, found[1:], found[2:]))
        often = collections.Counter(grams)
        covered = {j for i, g in enumerate(grams) if often[g] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        m = got[doc_id].m
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
        assert m.n_dup_lines == len(lines) - len(set(lines))
        assert m.n_symbols == sum(c in "#*$%&|<>" for c in text or "")


def test_binomial_tail(spark):
    cases = [(0, 10, 0.1), (3, 200, 0.05), (40, 2000, 0.03), (5, 100, 0.05)]
    for k, n, p in cases:
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) if k < n * p else 1.0
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert got == pytest.approx(exact, rel=1e-6)


def test_quality_cutoffs_spare_good_documents(spark, none):
    plain = [(i, words(80), "en") for i in range(900)]
    marked = [(i, words(40).replace(" ", " ### "), "en") for i in range(900, 1000)]
    docs = spark.createDataFrame(plain + marked, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < 900).cast("int").alias("quality"))
    judged = quality_rules.judge_quality(docs, labels).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(900, 1000))
    assert quality_rules.judge_quality(none, labels).count() == 0
    clashing = docs.selectExpr("*", "1 as d", "2 as s", "3 as p", "4 as m", "5 as kept")  # names of the operator's own columns
    kept = quality_rules.without_junk(clashing, labels)
    assert kept.columns == clashing.columns and kept.count() == 900


def test_exact_groups(docs, none):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in ROWS}
    for block_chars in (16_384, 7):
        for doc_id, r in by_id(exact_dedup.exact_groups(docs, block_chars)).items():
            same = [i for i, t in texts.items() if t == texts[doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), doc_id == min(same))
            assert r.text_sha256 == hashlib.sha256(texts[doc_id].encode()).hexdigest()
    kept = exact_dedup.without_exact_copies(docs.union(docs).withColumns({"d": F.lit(1), "text_sha256": F.lit(2)})).drop("d", "text_sha256")
    assert kept.columns == docs.columns and kept.count() == len(set(texts.values()))
    assert exact_dedup.exact_groups(none).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_jaccard_classes(docs, none, size, percent):
    sets = {}
    for i, t, *_ in ROWS:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    near = lambda a, b: bool(a and b) and 100 * len(a & b) >= percent * len(a | b)
    partners = {i: {j for j in sets if j != i and near(sets[i], sets[j])} for i in sets}
    for doc_id, r in by_id(jaccard_join.jaccard_classes(docs, size, percent)).items():
        reached, edge = {doc_id}, {doc_id}
        while edge:
            edge = set().union(*(partners[i] for i in edge)) - reached
            reached |= edge
        assert (r.n_shingles, r.component_id, r.n_links) == (len(sets[doc_id]), min(reached), len(partners[doc_id]))
    assert jaccard_join.jaccard_classes(none).count() == 0


@pytest.mark.parametrize("tile", [512, 8])
def test_copies_that_resemble_only_an_original_of_the_largest_id(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "_TILE", tile)
    # made-up copies, each with three words of its own; 0.91 like the original, 0.83 like one another
    original = [f"w{i}" for i in range(202)]
    copies = [[f"new{c}" if i in (c + 5, c + 70, c + 135) else w for i, w in enumerate(original)] for c in range(50)]
    rows = [(i, " ".join(t)) for i, t in enumerate([*copies, original])]
    found = by_id(jaccard_join.jaccard_classes(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90))
    assert {r.component_id for r in found.values()} == {0}
    assert found[50].n_links == 50


def test_texts_that_share_a_doc_id_are_told_apart(spark):
    one, two, three = words(50), words(50), words(50)
    rows = [(3, one), (7, one + " more"), (7, two), (9, two + " more"), (9, three), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as copy", "2 as text_hash")
    kept = jaccard_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[0], rows[2], rows[4], rows[5]}


def test_comparisons_stay_small_under_a_leader_of_many(spark):
    met = spark.range(20_000).selectExpr("id", "0L as leader")
    with storage.Scratch(spark) as scratch:
        placed, group = jaccard_join._placed(met, scratch)
        groups = placed.groupBy(group).count()
        assert groups.agg(F.sum("count"), F.max("count") < 10_000).first() == (20_000 * 40, True)


def test_components(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_budgets_flow_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "x", 500)], "top string, low string, tokens long")
    quotas = mixing.tree_budgets(leaves, {"top": {"a": 0.5, "b": 0.5}, "low": {}}, 200.0, 1).collect()
    assert {(r.top, r.low): round(r.quota) for r in quotas} == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}


def test_mix_keeps_to_quotas(spark, none):
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 2]) for i in range(1000)], "doc_id long, text string, source string")
    picks = mixing.mix_documents(docs, {"source": {"a": 0.9, "b": 0.1}}, budget_share=1.0, epochs=4)
    counts = {(r.source, r.epoch): r["count"] for r in picks.groupBy("source", "epoch").count().collect()}
    assert counts == {("a", 0): 500, ("a", 1): 400, ("b", 0): 100}
    assert mixing.mix_documents(none, {"lang": {}}).count() == 0


def test_mix_has_a_share_for_unlisted_languages(spark):
    rows = [(i, "w " * 10, "src1", [None, "it", "en", "de"][i % 4]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    picks = mixing.mix_documents(docs, mixing.MIX, {"domain": mixing.domain()}, budget_share=1.0, epochs=1)
    assert {r.lang: r["count"] for r in picks.groupBy("lang").count().collect()} == {"": 100, "it": 100, "en": 100, "de": 100}


def test_text_encoder_matches_the_library():
    encoder = tokens.TextEncoder(tokens.default_vocabulary(), keep=50)
    for text in ["a  b \n\n c\t\td  ", "it's ’ll \xa0 z\x1c d…! é!", "<|endoftext|>", BASE, " "]:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder(text), "<u4").tolist() == expected


def test_range_coder_round_trip():
    rng = np.random.default_rng(0)
    for n in (1, 2, 1024, 1025, 9000):
        for ids in (rng.integers(0, 50_257, n), np.zeros(n, np.int64), rng.integers(0, 3, n)):
            assert (rangecoder.decode(rangecoder.encode(ids, 50_257), n, 50_257) == ids).all()


def encoded():
    encoder = tokens.TextEncoder(tokens.default_vocabulary())
    return {i: encoder(t) + bytes(4) for i, t, *_ in ROWS}


def test_token_table_round_trip(spark, docs):
    path = storage.fresh_folder(spark, "test-tokens")
    token_table.write_token_table(docs, path, block_ids=500)
    got, start = by_id(token_table.read_token_table(spark, path)), 0
    for doc_id, ids in sorted(encoded().items()):
        assert (got[doc_id].start, bytes(got[doc_id].ids)) == (start, ids)
        start += len(ids) // 4


def test_packing_places_every_token_once(docs, none):
    ids, filled = encoded(), collections.defaultdict(list)
    pieces = packing.pack_documents(docs, capacity=64, fan_in=2, carry=3).collect()
    for p in pieces:
        assert zlib.crc32(ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)]) == p.ids_crc32
        filled[p.sequence_id].append((p.offset, p.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(p.length for p in pieces) == sum(map(len, ids.values())) // 4
    assert packing.pack_documents(none).count() == 0


def test_packing_fills_up_long_texts_with_short_ones_of_other_partitions(spark):
    # 300 texts of 40 ids, then 300 of 12: two short ones fit beside each long one
    texts = spark.range(0, 600, 1, 2).selectExpr("id as doc_id", "trim(repeat('a ', if(id < 300, 39, 11))) as text")
    pieces = packing.pack_documents(texts, capacity=64, fan_in=2, carry=3)
    assert pieces.agg(F.sum("length"), F.countDistinct("sequence_id")).first() == (300 * 52, 300)


def test_packing_depends_neither_on_partitions_nor_on_how_many_sequences_are_carried(spark):
    sizes = spark.range(2000).selectExpr("id as doc_id", "trim(repeat('a ', element_at(array(1, 30, 55, 55, 60, 70), 1 + int(hash(id) & 3)))) as text")
    counts = {
        packing.pack_documents(sizes.repartition(parts), capacity=100, carry=carry, window=150).select("sequence_id").distinct().count()
        for parts, carry in [(1, 20), (60, 20), (1, 10**9)]
    }
    assert len(counts) == 1


def test_licence_notices(spark):
    texts = {
        1: "Intro. This work is licensed under the GNU General Public License, version 3.",
        2: "all rights, RESERVED! all rights reserved",
        3: words(100) + " Licensed under the Apache License, Version 2.0.",
        4: "rights reserved all",
        5: None,
    }
    found = by_id(licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    labels = {i: {m.label for m in r.found} for i, r in found.items()}
    assert labels == {1: {"gpl", "gpl-3"}, 2: {"reserved"}, 3: {"apache"}, 4: set(), 5: set()}
    assert [(m.start, m.exact) for m in found[2].found] == [(0, True), (3, True)]


@pytest.mark.parametrize("length", [24, 25, 60, 200])
def test_notices_and_phrases_of_any_length_are_found(spark, length):
    notice = " ".join(f"term{i}" for i in range(length))
    texts = [(i, f"{'x ' * i}{notice}{' y' * 30}") for i in (0, 23, 47, 301)]
    docs = spark.createDataFrame([*texts, (9, notice[: len(notice) // 2])], "doc_id long, text string")
    found = by_id(licences.scan_licences(docs, {notice: "phrase"}, {notice: "notice"}, share=1.0))
    assert {i: {m.label for m in r.found} for i, r in found.items()} == {i: {"phrase", "notice"} for i, _ in texts} | {9: set()}
    assert all([m.start for m in found[i].found if m.exact] == [i] for i, _ in texts)


def test_toxicity_on_held_out_rows(spark, none):
    # made-up insults, for the test only
    rows = [(i, words(50) + (" you grobnik worthless" * 3 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table, table).join(table, "doc_id").where("held_out").collect()
    assert len(scored) > 80 and sum(r.predicted == r.toxic for r in scored) >= 0.97 * len(scored)
    assert toxicity.score_toxicity(table, table.where("toxic = 0")).where("score > 0").count() == 0


def test_url_rules_and_model(spark):
    urls = ["https://WWW.Example.com/en/a?x", "http://m.example.com/en/1", "http://a.net/es/", "nothing", None, "x://free-casino-bets.example.org/en"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.starter_urls(spark)).collect()}
    assert got[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[1] == ("m.example.com", "/en/1", "example.com/en/", "block")
    assert got[2][2:] == ("net/es/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][3] == "block"


def test_warc_round_trip(spark):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    html = {1: "short", 2: "short", 9: page, 4: page, 5: page, 6: None, 7: page + "\r\n"}
    path = storage.fresh_folder(spark, "test-warc")
    warc.write_warc(spark.createDataFrame([(i, "http://x/\n", h) for i, h in html.items()], "page_id long, url string, html string"), path)
    got = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert len(got) == len(html)
    for i, h in html.items():
        r = got[f"<urn:page:{i}>"]
        assert r.record_type == ("revisit" if i in (5, 9) else "response")
        assert bytes(r.payload) == (b"" if i in (5, 9) else (h or "").encode())
        assert r.refers_to == ("<urn:page:4>" if i in (5, 9) else None)
    revisits = warc.read_warc(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
    assert {r.record_id for r in revisits.collect()} == {"<urn:page:5>", "<urn:page:9>"}


def test_warc_reads_uncompressed_archives(spark, tmp_path):
    # a made-up archive of two records
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{}>\r\nContent-Length: 8\r\n\r\nH\r\n\r\nabc\r\n\r\n"
    (tmp_path / "a.warc").write_bytes((record.format(1) + record.format(2)).encode())
    got = warc.read_warc(spark, str(tmp_path)).collect()
    assert [(r.record_id, bytes(r.payload)) for r in got] == [("<1>", b"abc"), ("<2>", b"abc")]
    assert warc.read_warc(spark, str(tmp_path), "record_id string").where("record_id = '<2>'").count() == 1


def test_warc_reads_records_of_other_kinds_and_stray_blank_lines(spark, tmp_path):
    # a made-up archive: text and metadata blocks are no HTTP messages, and blank lines stand between records
    kinds = [("resource", "text/plain", "hello"), ("metadata", "text/plain", "a\r\n\r\nb"), ("warcinfo", "application/warc-fields", "")]
    kinds += [("response", "application/http; msgtype=response", "HTTP/1.1 200 OK\r\n\r\nbody")]
    record = "WARC/1.0\r\nWARC-Type: {}\r\nContent-Type: {}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    (tmp_path / "a.warc").write_text("\r\n".join(record.format(k, t, len(b), b) for k, t, b in kinds), newline="")
    got = [(r.record_type, bytes(r.payload).decode()) for r in warc.read_warc(spark, str(tmp_path)).collect()]
    assert got == [("resource", "hello"), ("metadata", "a\r\n\r\nb"), ("warcinfo", ""), ("response", "body")]
    headers_only = warc.read_warc(spark, str(tmp_path), "record_type string").where("record_type = 'metadata'")
    assert headers_only.count() == 1
    (tmp_path / "b.warc").write_text("no archive")
    with pytest.raises(Exception, match="expected a WARC record"):
        warc.read_warc(spark, str(tmp_path)).collect()
