"""Corpus operators on input that is long, malformed or oddly named, and checks of their inner
rules against plain versions."""

import random
import re
import time
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from dispensa.llm import bpe, decontamination, language, near_duplicates, quotes, url_rules


def test_a_million_quote_marks(spark):
    # Made-up messages.
    rows = [(1, 7, 1, "a"), (2, 7, 2, ">" * 1_000_000 + "\n> a\nb"), (3, 7, 3, "> " * 500_000 + "a")]
    found = quotes.link_quotes(spark.createDataFrame(rows, "message_id long, thread_id long, sent long, text string"))
    assert {r.message_id: (r.parent_id, r.text) for r in found.collect()} == {1: (None, "a"), 2: (1, "b"), 3: (1, "")}


@pytest.mark.parametrize("opening", ["<!--", "<nav>", "<script ", "<", "<style><!--"])
def test_a_page_of_unclosed_tags_takes_linear_time(opening):
    began = time.perf_counter()
    language.visible_text(opening * (2_000_000 // len(opening)))
    assert time.perf_counter() - began < 10


def test_visible_text():
    page = "<p>a</p><SCRIPT x>no < no</script ><!-- no > -->b<nav>no</nav><style>c<i d>e < f"
    assert language.visible_text(page).split() == ["a", "b", "c", "e", "<", "f"]


def test_perfect_hash_of_many_vocabularies():
    for seed in range(20):
        draw = random.Random(seed)
        tokens = list({draw.randbytes(draw.randint(1, 12)) for _ in range(20_000)})
        shifts, ranks = bpe.perfect_hash(tokens)
        assert sorted(ranks.tolist()) == list(range(len(tokens)))
    with pytest.raises(ValueError):
        bpe.perfect_hash([b"a", b"b", b"a"])


def test_url_rules_in_parts_give_the_same_verdicts(spark):
    draw = random.Random(3)
    hosts, paths = ["net", "a.net", "b.a.net", "org", "A.org"], ["", "/", "/x", "/x/", "/xy", "/x/y", "/x/yz/"]
    rules = [url_rules.UrlRule(draw.choice(hosts), draw.choice(paths), draw.choice(["allow", "block"])) for _ in range(30)]
    urls = [f"http://{h}{p}" for h in (*hosts, "c.b.a.net", "com") for p in (*paths, "/x/yz/q", "?x", "/xyz#")]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    want = {}
    for url in urls:
        host, path = re.match(r"http://([^/?#]*)([^?#]*)", url).groups()
        fit = [(len(r.host.split(".")), len(r.path), n, r) for n, r in enumerate(rules)
               if ("." + host.lower()).endswith("." + r.host.lower()) and path.startswith(r.path)]
        best = max(fit)[3] if fit else None
        want[url] = (best.name, best.verdict) if best else (None, "allow")
    for size in (1_000_000, 7):
        found = url_rules.judge_urls(pages, rules, part_rules=size)
        assert {r.url: (r.rule, r.verdict) for r in found.collect()} == want


def test_fingerprint_bits_follow_the_majority():
    draw = random.Random(4)
    for _ in range(50):
        text = " ".join(draw.choices(["A", "b", "É", "d e", "f"], k=draw.randint(0, 30)))
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split(" ") if text else []
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.fingerprint(text) % (1 << 64) == want


def test_benchmark_hits_equal_a_look_at_every_window(spark):
    draw = random.Random(6)
    some = lambda n: " ".join(draw.choices(["a", "B", "é", "c3"], k=n))
    items = [(k, some(draw.choice([0, 2, 5, 12, 20]))) for k in range(12)]
    texts = [(k, some(draw.randint(0, 60)) + draw.choice(["", " - " + items[k % 12][1]])) for k in range(80)]
    words = lambda t: re.findall(r"[0-9a-zé]+", t.lower())
    windows = {k: {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))} if (w := words(t)) else set() for k, t in items}
    want = {}
    for k, text in texts:
        own, hit, found = words(text), set(), set()
        for item, parts in windows.items():
            for part in parts:
                for i in range(len(own) - len(part) + 1):
                    if tuple(own[i:i + len(part)]) == part:
                        hit |= set(range(i, i + len(part)))
                        found.add(str(item))
        want[k] = (len(own), len(hit), sorted(found))
    frame = lambda rows, key: spark.createDataFrame(rows, f"{key} long, text string")
    rows = decontamination.find_benchmark_text(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {r.doc_id: (r.found.n_words, sum(s.last_word - s.first_word + 1 for s in r.found.spans), r.found["items"])
            for r in rows} == want


def test_pipeline_hands_on_every_column(spark, tmp_path):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abdeghiklmnoprstu", k=draw.randint(3, 8)))
    line = lambda: " ".join(f"{draw.choice(['the', 'of', 'and', 'to', 'in', 'is'])} {word()}" for _ in range(20))
    passage = "which of these rivers runs through the capital of the northern kingdom today"
    texts = {k: f"{line()}\n{line()}\nthis line is shared by all of the documents" for k in range(12)}
    texts |= {20: texts[3], 21: f"{line()} {passage}", 22: "short", 23: None, 24: ""}
    names = ["kept", "n_lines", "n_dropped", "kept_text", "found", "measures", "row", "n_tokens", "ids", "fingerprint", "n_chars"]
    docs = spark.createDataFrame([(k, t, *[k] * len(names)) for k, t in texts.items()],
                                 "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        found = spark.read.parquet(path)
        assert found.columns == docs.columns
        for r in found.collect():
            assert all(r[n] == r.doc_id for n in names[:-1])
        docs = found
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == set(range(12)) and left[5].n_chars == len(left[5].text)
    assert sum("shared by all" in r.text for r in left.values()) == 1
    last = corpus_pipeline.encode_text(spark, docs, "")
    assert last.count() == 12 and Counter(last.columns) == Counter({*docs.columns, "decoded_sha256"} - {"text"})


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    docs.select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
