"""Each corpus operator on small rows that the test makes up, odd ones among them,
against a brute-force version or an exact round trip."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dispensa.llm import (bpe, decontamination, language, line_dedup, near_duplicates, quality, quotes, sharding,
                          url_rules, warc)
from dispensa.llm.text import Scratch
from dispensa.session import build_session

PROSE = "the cat sat on the mat and looked at the old dog that slept by the warm door of a small house in town"
SCHEMA = "doc_id long, text string, words string, row string"


@pytest.fixture(scope="module")
def spark():
    return build_session("local[4]", shuffle_partitions=4, app="dispensa-llm-tests")


def documents(spark, texts):
    """Rows with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "w", None) for i, t in texts], SCHEMA)


ODD = [(1, PROSE), (2, PROSE), (2, PROSE), (3, None), (4, ""), (5, " \t\n"), (None, "no id but text"), (None, None),
       (6, PROSE.upper()), (7, "é" * 3000 + "\n" + "word " * 5000)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_quality_counts_match_brute_force(spark):
    texts = ODD + [(8, "a b c d e f g h i " * 3), (9, "one line\n\none line\n # * <b>"), (10, "short")]
    got = Counter(tuple(r) for r in quality.judge(documents(spark, texts)).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words").collect())
    want = Counter()
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        inside = {p for k, w in enumerate(windows) if often[w] > 1 for p in range(k, k + 8)}
        rows = [r for r in (text or "").split("\n") if r.strip(" \t\n\x0b\f\r")]
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
             len(rows) - len(set(rows)), len(inside)] += 1
    assert got == want


def test_quality_keeps_prose_and_drops_residue(spark):
    docs = documents(spark, [(1, PROSE), (2, " ".join(w + "***" for w in PROSE.split())), (3, None)])
    kept = quality.keep_good(docs)
    assert [r.doc_id for r in kept.collect()] == [1] and kept.columns == docs.columns


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{k * k % 97}" for k in range(400)]
    near = [(100 + k, " ".join(base[:k * 3] + [f"new{k}"] + base[k * 3 + 1:])) for k in range(40)]
    texts = ODD + near + [(500 + k, " ".join(f"{k}x{j}" for j in range(30))) for k in range(30)]
    prints = [near_duplicates.fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, p, least[g]) for (i, _), p, g in zip(texts, prints, group))
    for options in ({}, {"chain": 3, "block": 5}):
        found = near_duplicates.near_duplicates(documents(spark, texts), **options)
        assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found.collect()) == want
    assert near_duplicates.drop_near_duplicates(documents(spark, texts)).count() == len(set(group))


def test_every_close_pair_meets_and_passes_the_chains():
    masks = near_duplicates.meeting_masks(2)
    for seed in range(300):
        flips = {int(hashlib.md5(f"{seed}-{k}".encode()).hexdigest(), 16) % 64 for k in range(4)}
        differing = sum(1 << b for b in flips)
        assert any(not differing & mask and all((differing & m).bit_count() <= n for m, n in near_duplicates.chain_masks(s))
                   for s, mask in masks)


def test_merged_line_runs_keep_one_sorted_file_a_bucket(spark):
    index = line_dedup.LineIndex(spark, Scratch(spark, "line_runs"), fan_out=2, buckets=4)
    entries = lambda k: spark.range(1000 * k, 1000 * k + 1000).selectExpr("xxhash64(id) AS h1", "xxhash64(1, id) AS h2", "id AS owner")
    for k in range(4):
        index.add(entries(k))
    [run] = index.runs()
    files = run.inputFiles()
    assert [len(level) for level in index.levels] == [0, 0, 1] and len(files) == 4
    assert sorted(r.owner for r in run.collect()) == list(range(4000))
    for file in files:
        hashes = [(r.h1, r.h2) for r in spark.read.parquet(file).coalesce(1).collect()]
        assert hashes == sorted(hashes)
    index.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_repeated_lines_stay_with_the_smallest_id(spark):
    texts = ODD + [(20, "A shared line\nown line of twenty\nshort"), (21, " a SHARED line \nshort\n\n"),
                   (19, "a shared line"), (22, "twice in one text\ntwice in one text")]
    key = lambda row: lower(row.strip(" \t\n\x0b\f\r"))
    rank = lambda i: (i is None, i or 0)
    owner = {}
    for i, text in texts:
        for row in (text or "").split("\n"):
            owner[key(row)] = min(owner.get(key(row), rank(i)), rank(i))
    want = Counter()
    for i, text in texts:
        rows = (text or "").split("\n")
        kept = [r for r in rows if len(key(r)) < 10 or owner[key(r)] == rank(i)]
        want[i, len(rows), len(rows) - len(kept), "\n".join(kept)] += 1
    found = line_dedup.drop_repeated_lines(documents(spark, texts))
    assert Counter(tuple(r) for r in found.select("doc_id", "n_lines", "n_dropped", "kept_text").collect()) == want


def test_longest_url_rule_wins(spark):
    rules = [url_rules.UrlRule("net", "/", "block"), url_rules.UrlRule("example.net", "/en/", "allow"),
             url_rules.UrlRule("example.net", "/en/old", "block")]
    cases = {"http://a.EXAMPLE.net/en/x?q": "example.net/en/", "https://example.net/en/older": "example.net/en/old",
             "http://example.net/en": "net/", "http://example.net": None, "http://notnet/": None, "no address": None,
             None: None, "http://b.net/?x": "net/", "": None}
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    found = url_rules.judge_urls(pages, rules)
    assert {r.url: r.rule for r in found.collect()} == cases
    assert {r.verdict for r in found.where("rule IS NULL").collect()} == {"allow"}


def test_benchmark_spans_point_into_the_original(spark):
    item = "What is, the capital: of a country that nobody has ever heard of?"
    items = spark.createDataFrame([(1, item), (2, "Tiny answer"), (3, None), (None, "..."), (4, item)], "item_id long, text string")
    text = "Intro -- " + item.upper().replace(",", " ;") + " Outro, tiny ANSWER."
    docs = documents(spark, [*ODD, (50, text)])
    for size in (16_000_000, 20):
        found = decontamination.find_benchmark_text(docs, items, part_bytes=size)
        hits = {r.doc_id: r.found for r in found.collect() if r.found.spans}
        assert list(hits) == [50] and hits[50]["items"] == ["1", "2", "4"]
        assert [text[s.start:s.stop] for s in hits[50].spans] == [item.upper().replace(",", " ;")[:-1], "tiny ANSWER"]
    assert decontamination.clean_documents(docs, items).count() == len(ODD)
    assert decontamination.clean_documents(docs, items.limit(0)).count() == len(ODD) + 1


def test_tokens_equal_the_reference_encoder(spark):
    tiktoken = pytest.importorskip("tiktoken")
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                                special_tokens={})
    texts = ODD + [(30, "don't  stop\x1c\x85 12½ €uro “quotes” 漢字 \U0001f600\n\n  end "), (31, "ab" * 4000)]
    tokenizer = bpe.Tokenizer(spark)
    ids = documents(spark, texts).select("text", tokenizer.encode(F.col("text")).alias("ids"))
    for row in ids.withColumn("back", tokenizer.decode(F.col("ids"))).collect():
        assert row.ids == encoder.encode_ordinary(row.text or "") and row.back == (row.text or "").encode()


def test_pipeline_decodes_the_tokens_it_returns(spark):
    texts = [(1, PROSE), (2, "12½ €uro 漢字\n\n  end "), (3, "")]
    found = corpus_pipeline.encode_text(spark, documents(spark, texts), "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts}


def test_shards_are_balanced_and_gapless(spark):
    texts = ODD + [(100 + k, PROSE) for k in range(600)] + [(1000 + k, f"{k} " * (k % 50)) for k in range(600)]
    rows = sharding.assign_shards(documents(spark, texts), 7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for s in range(7):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_archive_round_trip_is_exact_and_repeatable(spark):
    # Made-up pages; several share one payload, some lack an id, an address or a body.
    pages = [(k, f"http://h/{k}", f"<p>{k % 7}</p>é" * 50) for k in range(60)] + [
        (None, None, "x"), (90, "http://a b\r\n", None), (91, None, "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folders = [Scratch(spark, "archive_test").path("pages") for _ in range(2)]
    manifests = [warc.write_archive(table, f, shard_bytes=9000, file_bytes=1500) for f in folders]
    with open(manifests[0], "rb") as one, open(manifests[1], "rb") as two:
        assert one.read() == two.read()
    first = {}
    for i, _, body in pages:
        if i is not None:
            first[body or ""] = min(i, first.get(body or "", i))
    want = set()
    for i, _, body in pages:
        data = (body or "").encode()
        owner = first.get(body or "")
        want.add((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), None if owner == i else owner))
    rows = warc.read_archive(spark, manifests[0]).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows} == want and len(rows) == len(pages)
    assert warc.read_archive(spark, warc.write_archive(table.limit(0), Scratch(spark, "archive_test").path("none"))).count() == 0


def test_languages_combine_text_declaration_and_host(spark):
    # Invented sentences: enough to tell two languages apart.
    english, german = "the house of the man is on the hill with the trees ", "das haus von dem mann ist auf dem berg mit den "
    labelled = spark.createDataFrame([(english * 3, "en"), (german * 3, "de"), (None, "en"), ("x", None)], "text string, lang string")
    page = lambda lang, body: f'<html lang="{lang}"><body>{body}</body></html>'
    pages = spark.createDataFrame(
        [(k, f"http://a.de/{k}", page("de", german)) for k in range(30)] + [(k, f"http://b.com/{k}", page("en", english)) for k in range(30, 60)]
        + [(60, "http://a.de/", ""), (61, "http://b.com/", None), (62, None, page("de", german)), (63, "http://a.de/e", page("de", english))],
        "page_id long, url string, html string")
    found = {r.page_id: r.language for r in language.identify_languages(pages, labelled).collect()}
    assert len(found) == 64 and all(found[k] == "de" for k in (*range(30), 60, 62)) and found[61] == found[63] == "en"
    assert {r.language for r in language.identify_languages(pages, labelled.limit(0)).collect()} == {None}


def test_copies_of_a_text_do_not_fill_the_language_sample(spark):
    texts = spark.createDataFrame([(f"text number {k} " * 3, "en") for k in range(9)], "text string, lang string").orderBy(F.xxhash64("text"))
    drawn = texts.limit(4).collect()
    copies = spark.createDataFrame([drawn[0]] * 50 + texts.collect(), texts.schema)
    table = language.train(copies, rows_per_label=4)[1]
    assert (table == language.train(spark.createDataFrame(drawn, texts.schema))[1]).all()


def test_replies_are_linked_and_lose_their_quotes(spark):
    # A made-up exchange of messages.
    rows = [(1, 7, 1, "Shall we meet?\nTuesday works."), (2, 7, 2, "A wrote:\n> tuesday   works.\nFine: noon."),
            (3, 7, 3, "B wrote:\n> A wrote:\n> > Tuesday works.\n> Fine: noon.\nSee you"), (4, 7, 4, None), (5, 8, 5, "> Tuesday works.\nWho?"),
            (3, 7, 3, "B wrote:\n> A wrote:\n> > Tuesday works.\n> Fine: noon.\nSee you")]
    messages = spark.createDataFrame(rows, "message_id long, thread_id long, sent long, text string")
    found = {r.message_id: (r.parent_id, r.conversation_id, r.place, r.text) for r in quotes.link_quotes(messages).collect()}
    assert found == {1: (None, 1, 0, "Shall we meet?\nTuesday works."), 2: (1, 1, 1, "Fine: noon."), 3: (2, 1, 2, "See you"),
                     4: (None, 4, 0, ""), 5: (None, 5, 0, "Who?")}


def quoting(texts):
    """Messages of one thread from pairs of own text and the number of the message quoted."""
    return [(k, 7, k, "".join(f"> {line}\n" for line in (texts[of][0].split("\n") if of is not None else [])) + text)
            for k, (text, of) in enumerate(texts)]


@pytest.mark.parametrize("few", [0, 2, 16])
def test_replies_find_their_parent_among_repeated_passages(spark, monkeypatch, few):
    # Made-up messages with repeated greetings, signatures and answers.
    monkeypatch.setattr(quotes, "_FEW", few)
    texts = [("a\nb", None), ("c", 0), ("a\nb", 1), ("d", 2), ("Hi\nthe offer\nBest, A", None), ("Hi\nBest, A", None), ("fine", 4)]
    messages = spark.createDataFrame(quoting(texts), "message_id long, thread_id long, sent long, text string")
    found = {r.message_id: r.parent_id for r in quotes.link_quotes(messages, blocks=3).collect()}
    assert found == {k: of for k, (_, of) in enumerate(texts)}


@pytest.mark.parametrize("few", [0, 3])
def test_parents_match_brute_force_over_all_holders(spark, monkeypatch, few):
    # Made-up messages of a few words that repeat all the time.
    monkeypatch.setattr(quotes, "_FEW", few)
    draw = random.Random(5)
    rows = [(k, k % 2, k // 3, "\n".join(draw.choice(["", "> ", "> > "]) + draw.choice("abcdefgh") for _ in range(5))) for k in range(150)]
    expected = {}
    for k, thread, sent, text in rows:
        scores = [(0, 0, (-1, -1), None)]
        for level, mark in ((1, "> "), (2, "> > ")):
            quoted = [line[-1] for line in text.split("\n") if line[:-1] == mark]
            for other, its_thread, its_sent, its_text in rows:
                n = sum(q in its_text.split("\n") for q in quoted)
                if n and its_thread == thread and (its_sent, other) < (sent, k):
                    scores.append((3 - level, n, (its_sent, other), other))
        expected[k] = max(scores, key=lambda s: s[:3])[3]
    messages = spark.createDataFrame(rows, "message_id long, thread_id long, sent long, text string")
    assert {r.message_id: r.parent_id for r in quotes.link_quotes(messages, blocks=8).collect()} == expected


def test_messages_without_an_id_of_their_own_are_kept(spark):
    # Made-up messages.
    rows = [(1, 7, 1, "a"), (1, 7, 1, "b"), (1, 7, 1, "b"), (None, 7, 2, "> a\nc"), (None, None, None, None), (2, 7, 3, "> a\nd")]
    messages = spark.createDataFrame(rows, "message_id long, thread_id long, sent long, text string")
    found = [(r.message_id, r.parent_id, r.conversation_id, r.place, r.n_quotes, r.text) for r in quotes.link_quotes(messages).collect()]
    assert sorted(found, key=str) == sorted([(1, None, 1, 0, 0, "a"), (1, None, None, 0, 0, "b"), (None, None, None, 0, 1, "c"),
                                             (None, None, None, 0, 0, ""), (2, 1, 1, 1, 1, "d")], key=str)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    messages = spark.createDataFrame([], "message_id long, thread_id long, sent long, text string")
    labelled = spark.createDataFrame([("some text here", "en")], "text string, lang string")
    for found in (quality.judge(none), near_duplicates.near_duplicates(none), line_dedup.drop_repeated_lines(none),
                  url_rules.judge_urls(pages, []), decontamination.find_benchmark_text(none, items), sharding.assign_shards(none, 3),
                  language.identify_languages(pages, labelled), quotes.link_quotes(messages)):
        assert found.count() == 0
