"""Licence notices in texts, by an exact set-similarity join with short templates.

A text block matches a template if it holds at least a given share of the
template's words. Template words are put in order of their frequency in the
whole corpus, rarest first. A block that matches must hold one of the first few
of them, so most texts are passed over after one look for those prefix words;
length and position filters thin out the rest before words are counted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that count only where their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that count where a block holds most of their words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "licensed under a creative commons attribution license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "public-domain",
}
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_STEP = 24  # words; blocks are twice as long, so any notice of up to so many words lies within one


def text_words(text: str | None) -> list[bytes]:
    """Words of a whole text in UTF-8: runs of digits, letters (A-Z as a-z) and non-ASCII characters."""
    return _WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of a few given words occurs in all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.text:
                counts.update(filter(words.__contains__, text_words(text)))
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    found = docs.select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in found.collect()}  # a row for each given word at most


class TemplateIndex:
    """Templates with their words in global order, found by their prefix words."""

    def __init__(self, templates: dict[int, tuple[str, float]], frequency: dict[bytes, int], step: int = _STEP):
        """``templates``: text, of up to ``step`` words, and the share of its different words that a block must hold."""
        self.step, self.place = step, {}
        words = {w for text, _ in templates.values() for w in text_words(text)}
        for i, word in enumerate(sorted(words, key=lambda w: (frequency.get(w, 0), w))):
            self.place[word] = i
        self.sets, self.need = {}, {}
        self.by_prefix: dict[bytes, list[tuple[int, int]]] = {}
        for t, (text, share) in templates.items():
            ordered = sorted(set(text_words(text)), key=self.place.__getitem__)
            need = max(1, -int(-share * len(ordered) // 1))
            self.sets[t], self.need[t] = frozenset(ordered), need
            for i, word in enumerate(ordered[: len(ordered) - need + 1]):
                self.by_prefix.setdefault(word, []).append((t, len(ordered) - i))

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """All (template, start of block, share of the template's words in it) that meet the template's threshold."""
        if self.by_prefix.keys().isdisjoint(words):
            return
        starts = {i // self.step for i, w in enumerate(words) if w in self.by_prefix}
        for b in sorted(starts | {s - 1 for s in starts if s}):
            block = sorted({w for w in words[b * self.step : (b + 2) * self.step] if w in self.place}, key=self.place.__getitem__)
            held, done = frozenset(block), set()
            for i, word in enumerate(block):
                for t, left in self.by_prefix.get(word, ()):
                    # the first common word leaves this many in the template and in the block
                    if t in done or min(left, len(block) - i) < self.need[t]:
                        continue
                    done.add(t)
                    common = len(held & self.sets[t])
                    if common >= self.need[t]:
                        yield t, b * self.step, common / len(self.sets[t])


def scan_licences(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, share: float = 0.85
) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    A notice matches a block of text that holds ``share`` of its different
    words; a phrase needs all of them, next to each other. Blocks have 48 words, or
    twice as many (four times, and so on) for templates of over 24. A null text is empty; repeated rows are scanned each, other columns
    are ignored. Returns doc_id, n_words and found: an array of label, exact
    (whether a phrase), start (word of the phrase or block, from 0) and share.
    """
    labels = [*phrases.values(), *notices.values()]
    exact = [text_words(p) for p in phrases]
    templates = [(p, 1.0) for p in phrases] + [(n, share) for n in notices]
    frequency = word_frequencies(docs, {w for text, _ in templates for w in text_words(text)})

    by_step: dict[int, dict[int, tuple[str, float]]] = {}
    for t, template in enumerate(templates):
        step = _STEP
        while step < len(text_words(template[0])):
            step *= 2
        by_step.setdefault(step, {})[t] = template

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexes = [TemplateIndex(group, frequency, step) for step, group in by_step.items()]
        for batch in batches:
            counts, found = [], []
            for text in batch.text:
                words = text_words(text)
                here = set()
                for step, (t, start, common) in ((i.step, m) for i in indexes for m in i.matches(words)):
                    if t >= len(exact):
                        here.add((labels[t], False, start, common))
                        continue
                    n = len(exact[t])
                    places = range(start, min(start + 2 * step, len(words) - n + 1))
                    here.update((labels[t], True, i, 1.0) for i in places if words[i : i + n] == exact[t])
                counts.append(len(words))
                found.append([dict(zip(("label", "exact", "start", "share"), m)) for m in sorted(here)])
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "n_words": counts, "found": found})

    schema = "doc_id long, n_words long, found array<struct<label:string,exact:boolean,start:long,share:double>>"
    return docs.select("doc_id", "text").mapInPandas(scanned, schema)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licence labels, and where its licence phrases stand."""
    found = scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    phrases = F.filter("found", lambda m: m["exact"])
    names = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda m: m["start"])).alias("last_word"),
        names(phrases).alias("base_labels"),
        names(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
