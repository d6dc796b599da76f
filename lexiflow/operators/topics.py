"""Latent Dirichlet allocation, fitted by expectation-maximisation over a graph of documents and words.

Every word of a document is an edge that deals its count out to the topics, in proportion to
the counts that its document and its word have in each topic so far. The sums of these
shares are the next counts. Edges and counts stay spread over the tasks (see
``blocks``); the driver sees one total per topic and block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .blocks import CELL_EDGES, BlockGraph
from .vectors import vocabulary

# Edges whose shares are computed at a time.
_CHUNK = 100_000


def _dealt(a, b, w, shares, left, right):
    """Sums per document and per word of each edge's count, dealt out by ``shares(slice)``."""
    to_docs, to_words = np.zeros_like(left), np.zeros_like(right)
    for at in range(0, len(w), _CHUNK):
        part = slice(at, at + _CHUNK)
        share = shares(part)
        share *= (w[part] / share.sum(axis=1))[:, None]
        for topic in range(left.shape[1]):
            to_docs[:, topic] += np.bincount(a[part], share[:, topic], len(left))
            to_words[:, topic] += np.bincount(b[part], share[:, topic], len(right))
    return to_docs, to_words


def topic_words(counts: DataFrame, doc: str, topics: int, top_words: int, iterations: int = 30, seed: int = 7,
                doc_prior: float = 1.1, word_prior: float = 1.01, cell_edges: int = CELL_EDGES) -> DataFrame:
    """Candidates for each topic's ``top_words`` heaviest words, from (doc, word, cnt) rows: topic, word, weight.

    ``weight`` is the word's share of the topic. Every block of words gives its own heaviest ones.
    """
    counts = checkpointed(counts.where("word IS NOT NULL"))
    vocab = checkpointed(vocabulary(counts))
    docs = checkpointed(vocabulary(counts, doc).withColumnRenamed(doc, "_doc"))
    n_words, n_docs = vocab.count(), docs.count()
    edges = (counts.join(vocab, "word").withColumnRenamed("id", "b").join(docs, F.col(doc).eqNullSafe(F.col("_doc")))
             .select((F.col("id") + n_words).alias("a"), "b", F.col("cnt").alias("w")))
    graph = BlockGraph(checkpointed(edges), n_words + n_docs, topics, cell_edges)
    blocks = graph.blocks

    def at_random(cell, a, b, w, left, right):
        rng = np.random.default_rng([seed, cell])
        return _dealt(a, b, w, lambda part: 1e-9 + rng.random((len(w[part]), topics)), left, right)

    def update(sent, kept, total):
        return total, kept, total.sum(axis=0)

    state, sums = graph.sweep(graph.start(), at_random, update)
    for _ in range(iterations):
        def by_topics(cell, a, b, w, left, right, size=sums.sum(axis=0) / 2):  # counted for documents and words
            of_docs = left + (doc_prior - 1)
            of_words = (right + (word_prior - 1)) / (size + (word_prior - 1) * n_words)
            return _dealt(a, b, w, lambda part: of_docs[a[part]] * of_words[b[part]], left, right)

        state, sums = graph.sweep(state, by_topics, update)
    size = sums.sum(axis=0) / 2

    def heaviest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                held = np.frombuffer(r.sent).reshape(-1, topics)[:len(range(r.block, n_words, blocks))]
                for topic in range(topics):
                    top = np.argsort(-held[:, topic], kind="stable")[:top_words]
                    yield pd.DataFrame({"topic": topic, "id": top * blocks + r.block, "weight": held[top, topic] / size[topic]})

    return state.mapInPandas(heaviest, "topic INT, id BIGINT, weight DOUBLE").join(vocab, "id").select("topic", "word", "weight")
