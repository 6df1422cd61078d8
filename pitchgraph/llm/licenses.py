"""Finds licence notices by a positional index of rare words.

The notices of known licences are indexed by word and position. A notice counts only if its
mandatory phrase is there. For each notice whose phrase a file holds, those of its words that are
rarest in the corpus are looked up, and every place where one of them says that the notice may
begin is compared with it word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchgraph.llm.words import Words, pieces, text_bytes, window_starts, words_of

#: Phrases that name a licence wherever they stand.
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Notices of known licences, each with its label and a phrase that must be found in it.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", "except in compliance with the license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc", "licensed under cc by nc 4 0", "cc by"),
    ("cc", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
    ("proprietary", "all rights reserved", "all rights reserved"),
]

#: Share of a notice, weighted by rarity, that must stand at its place.
AGREEING = 0.7


def plain(text: bytes) -> bytes:
    """Lower case, with a space for every ASCII character that is neither letter nor digit."""
    table = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
    return text.lower().translate(table)


def hashes(phrase: str) -> np.ndarray:
    return words_of([phrase.encode()]).hashes


def places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand consecutively in a text."""
    at = np.flatnonzero(window_starts(words, len(phrase)))
    for k, word in enumerate(phrase):
        at = at[words.hashes[at + k] == word]
    return at


def vocabulary() -> np.ndarray:
    return np.unique(np.concatenate([hashes(text) for _, text, _ in NOTICES]))


def word_rarity(docs: DataFrame) -> np.ndarray:
    """For each word of the notices, the logarithm of the documents per document that has it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary()
        found, texts = np.zeros(len(known), np.int64), 0
        for part in (p for b in batches for p in pieces(b)):
            words = words_of([plain(t) for t in text_bytes(part.column("text"))])
            place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            hit = known[place] == words.hashes
            pairs = np.unique(words.text_of[hit] * len(known) + place[hit])
            found += np.bincount(pairs % len(known), minlength=len(known))
            texts += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(known)), -1]), pa.array([*found.tolist(), texts])], names=["word", "documents"])

    counts = {r["word"]: r["n"] for r in docs.select("text").mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("n")).collect()}
    total = counts.get(-1, 0)
    return np.array([np.log((total + 1) / (counts.get(n, 0) + 1)) + 0.01 for n in range(len(vocabulary()))])


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each text names or quotes.

    Returned are all columns of ``docs`` but its text, and n_words, n_base (places that name a
    licence), first_word and last_word (the first and last of them, null if there are none),
    base_labels and labels (sorted, joined by commas; labels also has the notices') and score (the
    share of the best notice that was found; at least 0.5 where a licence is named). Null and
    empty texts have no words and no labels. Every row is judged on its own.
    """
    added = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    names = [c.split()[0] for c in added.split(", ")]
    docs = docs.drop(*names)
    rarity = word_rarity(docs)
    others = [c for c in docs.columns if c != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary()
        notices = [np.searchsorted(known, hashes(text)) for _, text, _ in NOTICES]
        index = [rarest_places(rarity[notice]) for notice in notices]
        phrases = {label: hashes(name) for label, name in NAMES.items()}
        mandatory = [hashes(phrase) for _, _, phrase in NOTICES]
        for part in (p for b in batches for p in pieces(b)):
            words = words_of([plain(t) for t in text_bytes(part.column("text"))])
            codes = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            codes[known[codes] != words.hashes] = -1
            named = {label: places(words, phrase) for label, phrase in phrases.items()}
            proven = [places(words, phrase) for phrase in mandatory]
            rows = []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                base, at = set(), []
                for label, where in named.items():
                    own = where[np.searchsorted(where, a) : np.searchsorted(where, b)] - a
                    if len(own):
                        base.add(label)
                        at += own.tolist()
                labels, score = set(base), 0.5 if base else 0.0
                for notice, where in enumerate(proven):
                    own = where[np.searchsorted(where, a) : np.searchsorted(where, b)] - a
                    share = quoted_share(codes[a:b], own, notices[notice], index[notice], rarity) if len(own) else 0.0
                    if share >= AGREEING:
                        labels.add(NOTICES[notice][0])
                        score = max(score, share)
                rows.append((b - a, len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), min(1.0, score)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *columns], names=[*others, *names])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others), added])
    return docs.mapInArrow(scan, schema)


def rarest_places(weights: np.ndarray) -> np.ndarray:
    """The fewest places of a notice of which every sufficient quotation has one."""
    order = np.argsort(-weights, kind="stable")
    return order[: 1 + int(np.searchsorted(np.cumsum(weights[order]), (1 - AGREEING) * weights.sum(), side="right"))]


def quoted_share(codes: np.ndarray, phrase: np.ndarray, notice: np.ndarray, looked_up: np.ndarray, rarity: np.ndarray) -> float:
    """The largest share of a notice that stands at one place of a text, around one of its mandatory phrases."""
    starts = np.unique(np.concatenate([np.flatnonzero(codes == notice[p]) - p for p in looked_up]))
    following = np.append(phrase, len(codes) + len(notice))[np.searchsorted(phrase, starts)]
    starts = starts[following < starts + len(notice)]
    found = np.zeros(len(starts))
    for p, word in enumerate(notice):
        at = starts + p
        inside = (at >= 0) & (at < len(codes))
        found[inside] += rarity[word] * (codes[at[inside]] == word)
    return float(found.max(initial=0.0) / rarity[notice].sum())
