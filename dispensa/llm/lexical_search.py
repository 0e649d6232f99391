"""Ranked lexical search with no random access to the postings.

Documents are reduced once to the query terms they hold. Blocks of documents then become
posting lists sorted by impact, the most a term adds to a document's score. A query reads
its lists from the top, all in step, and keeps an interval for every document: what it has
scored so far, and that plus the last impact read from each list it was not yet seen in.
Documents whose upper end falls below the last place are dropped; reading goes on until
the interval of every document left has closed, so scores, places and ties are exact.

A task carries its best documents from block to block. The later blocks have a score to
beat from the start, and only one short list per query and task is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.llm.decontamination import normal_words
from dispensa.llm.text import Scratch

# Postings of one list read before the intervals are looked at again; doubles each time.
_FIRST_READ = 64


def term_weight(documents: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def impacts(tf: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term of weight one adds to documents of ``length`` terms that hold it ``tf`` times."""
    m = 50 + (50 * length * documents) // terms
    return (1_000_000_000 * tf) // (1000 * tf + 20 * m)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, beat: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the best ``k`` with a score of ``beat`` or more, and their
    exact scores. Each list holds documents and impacts, highest impact first."""
    low = np.zeros(n_docs, dtype=np.int64)
    unseen = np.ones((len(lists), n_docs), dtype=bool)
    alive = np.ones(n_docs, dtype=bool)
    start, read = 0, _FIRST_READ
    while True:
        for j, (docs, adds) in enumerate(lists):
            part = docs[start:start + read]
            low[part] += adds[start:start + read]  # a list holds a document once
            unseen[j, part] = False
        start, read = start + read, read * 2
        ahead = np.array([adds[start - 1] if start < len(adds) else 0 for _, adds in lists], dtype=np.int64)
        last = max(beat, int(np.partition(low, n_docs - k)[n_docs - k]) if n_docs > k else 0, 1)
        left = np.flatnonzero(alive)
        open_ = np.zeros(len(left), dtype=np.int64)
        for j in np.flatnonzero(ahead):
            open_ += ahead[j] * unseen[j, left]
        within = low[left] + open_ >= last
        alive[left[~within]] = False
        if not open_[within].any():
            found = left[within]
            return found, low[found]


def _block_lists(terms: np.ndarray, tfs: np.ndarray, owners: np.ndarray, lengths: np.ndarray, weights: np.ndarray,
                 documents: int, total: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Posting lists of a block by term, highest impact first."""
    adds = weights[terms] * impacts(tfs, lengths[owners], documents, total)
    order = np.lexsort((-adds, terms))
    terms, owners, adds = terms[order], owners[order], adds[order]
    names, starts = np.unique(terms, return_index=True)
    return {int(t): (owners[a:b], adds[a:b]) for t, a, b in zip(names, starts, [*starts[1:], len(terms)])}


def _search_part(held: DataFrame, scratch: Scratch, queries: list[tuple[int, list[bytes]]], k: int,
                 block: int) -> DataFrame:
    """The best ``k`` documents of every task for each query: ``query, id, score``."""
    spark = held.sparkSession
    numbers = {t: i for i, t in enumerate(sorted({t for _, terms in queries for t in terms}))}
    shared = spark.sparkContext.broadcast(numbers)
    id_type = held.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            lengths, terms, tfs = [], [], []
            for text in batch.column("body"):
                words = normal_words(text.as_py())
                counts = Counter(words)
                known = [t for t in counts if t in number]
                lengths.append(len(words))
                terms.append([number[t] for t in known])
                tfs.append([counts[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(tfs, pa.list_(pa.int32()))], names=["id", "length", "terms", "tfs"])

    index_rows = held.mapInArrow(index, f"id {id_type}, length long, terms array<int>, tfs array<int>")
    indexed = scratch.keep(index_rows.where("length > 0"), "postings")
    documents, total = indexed.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(numbers), dtype=np.int64)
    # one number per query term
    for term, holders in indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holders)
    wanted = [(q, [numbers[t] for t in terms if weights[numbers[t]]]) for q, terms in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[pa.Array, np.ndarray]] = {}
        for batch in _blocks(batches, block):
            lengths = batch.column("length").to_numpy()
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            lists = _block_lists(
                batch.column("terms").flatten().to_numpy(), batch.column("tfs").flatten().to_numpy().astype(np.int64),
                np.repeat(np.arange(len(lengths)), sizes), lengths, weights, documents, total)
            for q, terms in wanted:
                mine = [lists[t] for t in terms if t in lists]
                if not mine:
                    continue
                ids, scores = best.get(q, (None, np.zeros(0, np.int64)))
                found, score = best_documents(mine, len(lengths), k, int(scores[-1]) if len(scores) == k else 0)
                if not len(found):
                    continue
                new = batch.column("id").take(pa.array(found))
                ids = new if ids is None else pa.concat_arrays([ids, new])
                scores = np.concatenate([scores, score])
                ranked = pa.table({"id": ids, "score": scores}).sort_by([("score", "descending"), ("id", "ascending")])
                ranked = ranked.slice(0, k).combine_chunks()
                best[q] = ranked["id"].chunk(0), ranked["score"].to_numpy()
        for q, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(scores), q)), ids, pa.array(scores)], names=["query", "id", "score"])

    return indexed.mapInArrow(search, f"query long, id {id_type}, score long")


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``rows``, so that lists are long enough to pay."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def search(docs: DataFrame, queries: DataFrame, k: int = 50, row_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text", part_terms: int = 200_000, block: int = 20_000) -> DataFrame:
    """The ``k`` best documents of every query: ``query_id``, ``rank``, ``row_id``, ``score``.

    Terms are runs of letters and digits, A-Z lower-cased; every character beyond ASCII counts
    as a letter. A query's repeated terms count once. Documents without a shared term of any
    weight score nothing and are not listed, so a query may have fewer than ``k`` rows or none.
    Equal scores rank by id, a null id last.

    Null and empty texts have no terms. Rows sharing an id are documents of their own; fully
    equal queries are one, and queries that share only an id are ranked apart. Queries are taken
    in parts of about ``part_terms`` terms, each with a pass over the documents, so what is sent
    to the tasks stays bounded. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "search")
    held = docs.select(F.col(row_id).alias("id"), F.col(text).alias("body"))
    asked = scratch.keep(queries.select(F.col(query_id).alias("name"), F.col(query_text).alias("body")).distinct()
                         .select(F.monotonically_increasing_id().alias("query"), "name", "body"), "queries")
    found = None
    part: list[tuple[int, list[bytes]]] = []
    rows = asked.select("query", "body").toLocalIterator()
    for row in rows:
        part.append((row.query, sorted(set(normal_words(row.body)))))
        if sum(len(terms) for _, terms in part) >= part_terms:
            hits = scratch.keep(_search_part(held, scratch, part, k, block), "hits")
            found, part = hits if found is None else found.unionByName(hits), []
    if part or found is None:
        hits = scratch.keep(_search_part(held, scratch, part, k, block), "hits")
        found = hits if found is None else found.unionByName(hits)
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "name"), "query").select(
        F.col("name").alias(query_id), "rank", F.col("id").alias(row_id), "score")
