"""Ranked search against scores of every document."""

import math
import random
import re

import pytest

from dispensa.llm.lexical_search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def plain_ranking(docs, queries, k):
    held = [(i, terms(t)) for i, t in docs if terms(t)]
    n_docs, total = len(held), sum(len(t) for _, t in held)
    out = []
    for name, text in set(queries):
        scored = []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in held) + 1)))
                  for t in set(terms(text))}
        for i, words in held:
            m = 50 + (50 * len(words) * n_docs) // total
            score = sum(w * ((10 ** 9 * words.count(t)) // (1000 * words.count(t) + 20 * m)) for t, w in weight.items()
                        if t in words)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(name, at, i, -s) for at, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block, part_terms", [(7, 5), (20_000, 200_000)])
def test_equals_scoring_every_document(spark, block, part_terms):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "ß"]
    some = lambda n: " ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, some(draw.randint(1, 40))) for i in range(300)]
    docs += [(i, "W1, w2;w3") for i in range(300, 330)]  # many equal scores
    docs += [(5, "w50 w51"), docs[7], docs[7], (None, "w4 w5"), (400, None), (401, ""), (402, " ,;\n"), (403, "w9 " * 20_000)]
    queries = [(i, some(draw.randint(1, 12))) for i in range(25)]
    queries += [queries[0], (1, "w3"), (30, None), (31, "unheard"), (None, "w8 w8 W8")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
    got = search(table, asked, 10, block=block, part_terms=part_terms).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_ranking(docs, queries, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert search(none, asked).collect() == []
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert search(docs, asked.limit(0)).collect() == []
