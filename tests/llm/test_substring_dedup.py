"""Removal of repeated strings against a look at every string."""

import random

import numpy as np
import pytest

from dispensa.llm.substring_dedup import WINDOW, drop_repeated_strings, sort_suffixes


def plain_removal(docs):
    """Rows in the order of documents; equal rows are one document."""
    seen, out = {}, {}
    for i, text in sorted(set(docs), key=lambda r: (r[0] is None, r[0] or 0)):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for a in range(len(body) - WINDOW + 1):
            if seen.setdefault(body[a:a + WINDOW], (i, a)) != (i, a):
                gone[a:a + WINDOW] = b"\x01" * WINDOW
        runs = sum(g and not (a and gone[a - 1]) for a, g in enumerate(gone))
        out[i, text] = (i, len(body), sum(gone), runs, bytes(b for b, g in zip(body, gone) if not g))
    return sorted((out[r] for r in docs), key=repr)


def made_up_texts():
    draw = random.Random(8)
    some = lambda n, letters="abcdefgh é": "".join(draw.choices(letters, k=n))
    line, passage, stem = some(60), some(180), some(400)
    texts = [some(draw.randint(0, 900)) for _ in range(60)]
    for k in range(60):  # copies with edits, shared passages, one short line in many contexts
        texts.append(stem[:draw.randint(90, 400)] + some(draw.randint(0, 50)) + stem[draw.randint(0, 300):])
        texts.append(some(draw.randint(0, 200)) + passage + some(draw.randint(0, 200)))
        texts.append("".join(some(draw.randint(5, 70)) + line for _ in range(4)))
    texts += ["a" * 99, "a" * 100, "a" * 101, "a" * 3000, "ab" * 700, "b" + "ab" * 800, stem, stem, stem + stem, "", None,
              stem[:100], stem[1:101], " " * 500]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block, crowded", [(2_000_000, 10_000), (3_000, 20)])
def test_equals_a_look_at_every_string(spark, block, crowded):
    docs = made_up_texts()
    docs += [docs[5], docs[70], docs[70], (None, docs[3][1]), (-4, docs[90][1])]
    table = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, n_spans int").repartition(5)
    got = drop_repeated_strings(table, block_bytes=block, crowded=crowded).collect()
    got = sorted(((i, a, b, c, bytes(k)) for i, a, b, c, k in got), key=repr)
    assert got == plain_removal(docs)


def test_different_texts_under_one_id(spark):
    a, b = "x" * 50 + "y" * 80, "z" * 20 + "x" * 50 + "y" * 80
    table = spark.createDataFrame([(1, a), (1, b)], "doc_id long, text string")
    rows = sorted((r.n_bytes, r.n_removed) for r in drop_repeated_strings(table).collect())
    assert rows in ([(130, 0), (150, 130)], [(130, 130), (150, 0)])


def test_no_rows(spark):
    assert drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffix_order(letters):
    rng = np.random.default_rng(letters)
    text = rng.integers(97, 97 + letters, 3000).astype(np.uint8)
    text[2000:2700] = text[100:800]
    at, same = sort_suffixes(text, np.arange(len(text) - WINDOW + 1))
    cut = [text[a:a + WINDOW].tobytes() for a in at]
    assert cut == sorted(cut) and sorted(at) == list(range(len(at)))
    assert same.tolist() == [i > 0 and cut[i] == cut[i - 1] for i in range(len(cut))]
