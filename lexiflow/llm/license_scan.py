"""Finding licence phrases and notices in documents by diagonal voting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.llm.staging import small_side, staged
from lexiflow.llm.words import PUNCTUATION_BYTES, WordHasher, slices, windows

# Phrases that name a licence wherever they stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Parts of common licence texts, each of which names its licence; copies with small changes count too.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation": "agpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "GNU General Public License Version 3, 29 June 2007": "gpl",
    "GNU Affero General Public License Version 3, 19 November 2007": "agpl",
    "GNU Lesser General Public License Version 3, 29 June 2007": "lgpl",
    "Boost Software License - Version 1.0 - August 17th, 2003": "boost",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
    "and transmit the Software": "boost",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software": "mit",
    "The Software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the "
    "warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or "
    "copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or "
    "otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software": "mit",
    "The Software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the "
    "warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors be "
    "liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out "
    "of or in connection with the Software or the use or other dealings in the Software": "unlicense",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer": "bsd",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution": "bsd",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission": "bsd",
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, "
    "special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or "
    "services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, "
    "whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of "
    "this software, even if advised of the possibility of such damage": "bsd",
    "The software is provided \"as is\" and the author disclaims all warranties with regard to this software including all "
    "implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, "
    "indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an "
    "action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of "
    "this software": "isc",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied": "apache",
}

_PHRASE_RUN, _NOTICE_RUN = 2, 4


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every run of words of the templates: hash, template, label, exact, place in the template, runs of the template.

    Phrases have runs of two words and notices of four.
    """
    hasher, rows = WordHasher(PUNCTUATION_BYTES), []
    for templates, size, most in (phrases, _PHRASE_RUN, 64), (notices, _NOTICE_RUN, None):
        for text, label in templates.items():
            runs = windows(*hasher.words(pa.array([text])), size)[0].view(np.int64).tolist()
            if not runs or most and len(runs) > most:
                raise ValueError(f"a phrase needs 2 to 65 words, a notice 4 or more: {text!r}")
            rows += [(h, text, label, most is not None, place, len(runs)) for place, h in enumerate(runs)]
    return spark.createDataFrame(rows, "hash long, template string, label string, exact boolean, place int, runs int")


def _common(words: list[int], bits: dict[int, int], size: int) -> tuple[int, int]:
    """Most words that a text and a template of ``size`` words share in order, and the words of the text needed for it.

    ``bits`` has the places of each word of the template as a mask of any length.
    """
    full = open_places = (1 << size) - 1
    best = end = 0
    for k, word in enumerate(words):
        if mask := bits.get(word):
            both = open_places & mask
            open_places = ((open_places + both) | (open_places - both)) & full
            if size - open_places.bit_count() > best:
                best, end = best + 1, k + 1
    return best, end


class SpanVerifier:
    """Compares the words of a text with notices where their runs have matched."""

    def __init__(self, notices: dict[str, str], slack: int, coverage: float):
        hasher = WordHasher(PUNCTUATION_BYTES)
        self.slack, self.coverage, self.notices = slack, coverage, {}
        for text in notices:
            words = hasher.words(pa.array([text]))[0].tolist()
            masks: tuple[dict[int, int], dict[int, int]] = ({}, {})
            for bits, order in zip(masks, (words, words[::-1]), strict=True):
                for place, word in enumerate(order):
                    bits[word] = bits.get(word, 0) | 1 << place
            self.notices[text] = (len(words), *masks)

    def verified(self, words: np.ndarray, places: list[dict]) -> Iterator[tuple[str, int, int, float]]:
        """Template, start, end and score of the notices that stand at ``places``: template, low and high diagonal."""
        spans = []
        for place in places:
            size, bits, back = self.notices[place["template"]]
            low = max(place["low"] - self.slack, 0)
            part = words[low: place["high"] + size + self.slack].tolist()
            best, end = _common(part, bits, size)
            if best >= self.coverage * size:
                start = low + end - _common(part[:end][::-1], back, size)[1]
                spans.append((-best, -best / size, start, low + end, place["template"]))
        # Licences share sentences: of notices in one place, the one with most words in common counts.
        taken: list[tuple[int, int]] = []
        for _, score, start, end, template in sorted(spans):
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                yield template, start, end, -score


def licence_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  slack: int = 6, coverage: float = 0.6) -> DataFrame:
    """Places of licence phrases and notices: key, id, template, label, exact, start, end, score.

    Texts are lower-cased (A-Z) and cut into words of letters, digits and
    non-ASCII characters. Their word runs are joined with the templates' runs.
    Runs that match along one diagonal (place in the text less place in the
    template) vote together. A phrase is found where all its runs lie on one
    diagonal. For notices, diagonals up to ``slack`` words apart are merged,
    which bridges inserted and missing words. The words there are then compared
    one by one, and the span counts when it holds at least ``coverage`` of the
    template's words in order: its ``score``.

    ``start`` and ``end`` are words counted from 0, ``end`` not included. ``key``
    identifies equal rows, which are scanned as one. Null and empty texts have
    no spans. Only texts with a matching run of a notice are read a second time.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    table = template_runs(docs.sparkSession, phrases, notices)
    verifier = SpanVerifier(notices, slack, coverage)

    def run_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION_BYTES)
        for batch in slices(batches, "text"):
            words = hasher.words(batch.column("text"))
            lists = [pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(runs.view(np.int64)))
                     for runs, edges in (windows(*words, size) for size in (_PHRASE_RUN, _NOTICE_RUN))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), *lists], ["key", "id", "pairs", "fours"])

    def notice_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION_BYTES)
        types = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.float64()]
        for batch in slices(batches, "text"):
            words, first = hasher.words(batch.column("text"))
            spans = [(row, *span) for row, places in enumerate(batch.column("places").to_pylist())
                     for span in verifier.verified(words[first[row]: first[row + 1]], places)]
            rows, *columns = [pa.array(c, t) for c, t in zip(zip(*spans, strict=True) if spans else [[]] * 5, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(rows), batch.column("id").take(rows), *columns],
                                             ["key", "id", "template", "start", "end", "score"])

    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).alias("text"))
    hits = (rows.mapInArrow(run_hashes, "key long, id long, pairs array<long>, fours array<long>")
            .select("key", "id", F.size("pairs").alias("n_pairs"), F.posexplode(F.concat("pairs", "fours")).alias("at", "hash"))
            .join(F.broadcast(table), "hash")
            .withColumn("at", F.when(F.col("exact"), F.col("at")).otherwise(F.col("at") - F.col("n_pairs"))))
    votes = staged(
        hits.groupBy("key", "id", "template", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("found"), F.min("at").alias("start"), F.max("at").alias("end"))
        .where("not exact or bit_count(found) = runs"), "diagonals")
    whole = votes.where("exact").select("key", "id", "template", "label", "exact", "start",
                                        (F.col("end") + _PHRASE_RUN).alias("end"), F.lit(1.0).alias("score"))

    along = Window.partitionBy("key", "template").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(True))
    merged = (votes.where("not exact").select("key", "template", "diagonal", begins.cast("int").alias("begins"))
              .withColumn("span", F.sum("begins").over(along))
              .groupBy("key", "template", "span").agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
              .groupBy("key").agg(F.collect_list(F.struct("template", "low", "high")).alias("places")))
    labels = F.create_map(*(F.lit(x) for pair in notices.items() for x in pair)) if notices else F.lit(None)
    changed = (rows.join(small_side(staged(merged, "places")), "key").select("key", "id", "text", "places")
               .mapInArrow(notice_spans, "key long, id long, template string, start int, end int, score double").distinct()
               .select("key", "id", "template", labels[F.col("template")].alias("label"), F.lit(False).alias("exact"),
                       "start", "end", "score"))
    return whole.unionByName(changed)


def row_key(id_col: str, text_col: str) -> Column:
    """A hash that rows share only if their id and text are equal."""
    return F.xxhash64(F.col(id_col), F.lit(0), F.col(text_col))


def _joined(labels: Column | str) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the phrases' places, of which ``first_word`` and
    ``last_word`` are the smallest and largest start (null without one).
    ``base_labels`` come from phrases, ``labels`` from notices too; both are
    distinct, sorted and joined by commas (empty if none). ``score`` is that of the best span, else
    0. ``options`` are those of ``licence_spans``. Other columns are ignored.
    """
    spans = licence_spans(docs, id_col, text_col, **options)
    exact = F.col("exact")
    found = staged(spans.groupBy("key").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        _joined(F.when(exact, F.col("label"))).alias("base_labels"), _joined("label").alias("labels"),
        F.max("score").alias("score")), "licences")
    words = F.regexp_count(text_col, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"),
                       F.coalesce(words, F.lit(0)).cast("long").alias("n_words"))
    return rows.join(small_side(found), "key", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
