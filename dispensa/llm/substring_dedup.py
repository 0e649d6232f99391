"""Removal of long repeated byte strings by blockwise suffix sorting.

A string of ``WINDOW`` bytes is a suffix cut off at that depth. Equal strings must meet, and
for that all suffixes are dealt into buckets by content: a string's bucket is its smallest
short gram under a hash. Neighbouring suffixes mostly share that gram, so they travel as one
piece, a few numbers for some forty suffixes, and the text stays where it is.

1. Pieces alone in their bucket repeat nothing and go. This leaves little of most texts.
2. Among equal pieces only the first occurrence can hold new text; the others are removed.
3. Buckets left with different pieces are sorted, one block of them at a time. Suffixes are
   sorted by their first ``PERIOD`` bytes. Longer ties are settled by ranks computed before
   for a difference cover, one position in five: any two suffixes have a common distance at
   which both reach a ranked position. Equal neighbours in this order are repeats.
4. A bucket too large for one task holds a gram common to very many contexts. Its suffixes
   are dealt anew, each by all of its bytes.

A task so holds one block at most, however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.llm.text import Scratch

WINDOW = 100
GRAM = 24
# Every distance between two positions occurs, modulo 31, between two members of the cover.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
_STEP = np.array([[next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER)
                   for j in range(PERIOD)] for i in range(PERIOD)])

_CHUNK = 1 << 20  # suffixes hashed at a time
_PLACE = np.uint64((1 << 21) - 1)
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(12).integers(0, 1 << 64, 256, dtype=np.uint64)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_FACTOR, n, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def cut(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of the texts that lie end to end in ``data``: start, number of suffixes, and the
    hashes of their gram and of their bytes."""
    first = 0
    while first < len(data):
        fits = ends[(ends > first) & (ends <= first + _CHUNK)]
        stop = int(fits[-1]) if len(fits) else first + _CHUNK
        x = data[first:stop + WINDOW - 1]
        n = min(stop, len(data) - WINDOW + 1) - first
        if n > 0:
            h = {1: _BYTES[x]}
            for k in (1, 2, 4, 8):
                h[2 * k] = h[k][:-k] + _power(k) * h[k][k:]
            grams = _mixed(h[16][:-8] + _power(16) * h[8][16:])
            # The smallest gram of each suffix, the first of equals: its place fills the low bits.
            low = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
            span = 1
            while 2 * span <= WINDOW - GRAM + 1:
                low = np.minimum(low[:-span], low[span:])
                span *= 2
            rest = WINDOW - GRAM + 1 - span
            low = np.minimum(low[:len(low) - rest], low[rest:])[:n]
            anchor = (low & _PLACE).astype(np.int64)

            whole = np.ones(n, dtype=bool)  # suffixes that end within their text
            for end in ends[(ends > first) & (ends < first + n + WINDOW)] - first:
                whole[max(0, end - WINDOW + 1):end] = False
            new = whole & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole[:-1]])
            start = np.flatnonzero(new)
            size = np.diff(np.concatenate([start, [n]]))
            gaps = np.cumsum(~whole)
            size -= gaps[np.minimum(start + size, n) - 1] - gaps[start] if len(start) else 0

            def content(at: np.ndarray) -> np.ndarray:
                total = _power(96) * h[4][at + 96]
                for k in range(0, 96, 16):
                    total += _power(k) * h[16][at + k]
                return total

            # The first and last suffix cover a piece.
            body = _mixed(content(start) + _power(333) * content(start + size - 1) + size.astype(np.uint64))
            yield start + first, size, grams[anchor[start]].view(np.int64), body.view(np.int64)
        first = stop


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each one ends; null texts are empty."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each text. Those a text repeats itself come joined, without hashes."""
    for batch in batches:
        data, ends = _texts(batch.column("text"))
        for start, size, gram, body in cut(data, ends):
            if not len(start):
                continue
            row = np.searchsorted(ends, start, side="right")
            order = np.lexsort((start, body, gram, row))
            same = np.zeros(len(start), dtype=bool)
            a, b = order[:-1], order[1:]
            same[b] = (row[a] == row[b]) & (gram[a] == gram[b]) & (body[a] == body[b])
            joined = np.concatenate([[False], same[1:] & same[:-1] & (row[1:] == row[:-1])
                                     & (start[1:] == start[:-1] + size[:-1])])
            heads = np.flatnonzero(~joined)
            size = np.add.reduceat(size, heads)
            row, start, same = row[heads], start[heads], same[heads]
            start = start - np.concatenate([[0], ends])[row]
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(take), batch.column("body").take(take), pa.array(start.astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(gram[heads], mask=same), pa.array(body[heads], mask=same)],
                names=["id", "body", "start", "n", "gram", "piece"])


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes at every position as one number that sorts like them."""
    w = text.astype(np.uint64)
    for k in (1, 2, 4):
        w = (w[:-k] << np.uint64(8 * k)) | w[k:]
    return w


def sort_suffixes(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``at`` (positions in ``text``) in the order of the suffixes there, and which of them begin
    with the same ``WINDOW`` bytes as the one before."""
    padded = _words(np.concatenate([text, np.zeros(WINDOW + PERIOD + 8, np.uint8)]))

    def classes(places: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort([padded[places + k] for k in range(0, depth, 8)][::-1])
        places = places[order]
        new = np.zeros(len(places), dtype=bool)
        for k in range(0, depth, 8):
            new[1:] |= padded[places[1:] + k] != padded[places[:-1] + k]
        return places, np.cumsum(new)

    every = np.arange(len(text) + PERIOD)
    cover, ranks = classes(every[np.isin(every % PERIOD, COVER)], WINDOW)
    rank = np.zeros(len(every), dtype=np.int64)
    rank[cover] = ranks

    at, group = classes(at, PERIOD)
    todo = np.arange(len(at))
    while True:
        # Split every group of ties at its middle member: before, equal, after.
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(np.append(heads, len(group)))
        tied = np.repeat(sizes > 1, sizes)
        if not tied.any():
            break
        pivot = at[todo[np.repeat(heads + sizes // 2, sizes)]][tied]
        todo, group = todo[tied], group[tied]
        own = at[todo]
        step = _STEP[own % PERIOD, pivot % PERIOD]
        side = np.sign(rank[own + step] - rank[pivot + step])
        order = np.lexsort((side, group))
        at[todo] = own[order]
        group, side = group[order] * 3 + side[order] + 1, side[order]
        todo, group = todo[side != 0], np.unique(group[side != 0], return_inverse=True)[1]

    same = np.ones(len(at), dtype=bool)
    same[:1] = False
    for k in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        same[1:] &= padded[at[1:] + k] == padded[at[:-1] + k]
    return at, same


def _block_repeats(bodies: list[bytes]) -> list[tuple[int, int, int]]:
    """Suffixes that an earlier piece, or the same one further left, begins with too: piece,
    first suffix and number. Pieces come in the order of their documents."""
    text = np.frombuffer(b"".join(bodies), dtype=np.uint8)
    lengths = np.array([len(b) for b in bodies])
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(bodies)), lengths)
    every = np.arange(len(text))
    at, same = sort_suffixes(text, every[every <= (starts + lengths - WINDOW)[owner]])
    heads = np.flatnonzero(~same)
    earliest = np.repeat(np.minimum.reduceat(at, heads), np.diff(np.append(heads, len(at))))
    repeated = np.zeros(len(text) + 1, dtype=bool)
    repeated[at[at != earliest]] = True
    # The last bytes of a piece begin no suffix, so runs end with their piece.
    first, n = _runs(repeated)
    return [(int(owner[a]), int(a - starts[owner[a]]), int(m)) for a, m in zip(first, n)]


def _sorted_blocks(size: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, last = [], 0, None

        def finish() -> pa.RecordBatch:
            found = _block_repeats([r[4] for r in held])
            rows = [(held[p][1], held[p][2], held[p][3] + a, n) for p, a, n in found]
            columns = list(zip(*rows)) or [[], [], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["id", "body", "start", "n"])

        for batch in batches:
            kinds = [batch.schema.field("id").type, pa.int64(), pa.int32(), pa.int32()]
            for row in zip(*[batch.column(c).to_pylist() for c in ("gram", "id", "body", "start", "bytes")]):
                if held and held[-1][:4] == row[:4]:
                    continue  # the same document in another row
                if total >= size and row[0] != last:
                    yield finish()
                    held, total = [], 0
                held.append(row)
                total, last = total + len(row[4]), row[0]
        if held:
            yield finish()

    return repeats


def _each_suffix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of the pieces with 128 bits of hash of its ``WINDOW`` bytes."""
    from hashlib import blake2b

    for batch in batches:
        for row in range(batch.num_rows):
            body, start = batch.column("bytes")[row].as_py(), batch.column("start")[row].as_py()
            n = len(body) - WINDOW + 1
            names = [blake2b(body[i:i + WINDOW], digest_size=16).digest() for i in range(n)]
            take = pa.array(np.full(n, row))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(take), batch.column("body").take(take),
                 pa.array(np.arange(start, start + n, dtype=np.int32)), pa.array(names)], names=["id", "body", "start", "name"])


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of their removed suffixes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, ends = _texts(batch.column("text"))
        out = []
        for begin, end, spans in zip([0, *ends[:-1]], ends, batch.column("spans")):
            own, n_spans = data[begin:end], 0
            if spans.is_valid:
                covered = np.zeros(len(own) + 1, dtype=np.int32)
                np.add.at(covered, spans.values.field("start").to_numpy(), 1)
                np.add.at(covered, spans.values.field("start").to_numpy() + spans.values.field("n").to_numpy() + WINDOW - 1, -1)
                gone = np.cumsum(covered)[:-1] > 0
                own, n_spans = own[~gone], len(_runs(gone)[0])
            out.append((int(end - begin), int(end - begin) - len(own), n_spans, own.tobytes()))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_strings(docs: DataFrame, row_id: str = "doc_id", text: str = "text", block_bytes: int = 2_000_000,
                          crowded: int = 10_000) -> DataFrame:
    """``row_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row.

    A byte goes if a string of 100 bytes that covers it also begins earlier: in a document with
    a smaller id, or further left in the same one. Strings are those of the input, may overlap
    and never cross documents. Where characters take several bytes, a cut can fall inside one,
    so ``kept`` is binary.

    Null texts count as empty; texts under 100 bytes stay whole. Documents without an id come
    after all others. Different texts under one id are documents of their own, in a fixed
    order; rows equal in id and text are one document and fare alike. Other columns are ignored.

    A task sorts blocks of about ``block_bytes``. Buckets of more than ``crowded`` different
    pieces are dealt out suffix by suffix.
    """
    scratch = Scratch(docs.sparkSession, "substrings")
    identity = F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1))
    rows = docs.select(F.col(row_id).alias("id"), identity.alias("body"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    span = f"id {id_type}, body long, start int, n int"

    pieces = scratch.keep(rows.where(F.octet_length("text") >= WINDOW).mapInArrow(
        _scan, f"{span}, gram long, piece long"), "pieces")
    shared = pieces.where("gram IS NOT NULL").groupBy("gram").count().where("count > 1")
    kept = scratch.keep(pieces.join(shared, "gram", "left_semi"), "shared")

    place = F.struct(F.col("id").isNull().alias("last"), "id", "body", "start")
    firsts = scratch.keep(kept.groupBy("gram", "piece").agg(F.min(place).alias("first"), F.min("n").alias("n")), "firsts")
    again = kept.join(firsts.drop("n"), ["gram", "piece"]).where(~place.eqNullSafe(F.col("first")))

    buckets = firsts.groupBy("gram").count().where("count > 1")
    mixed = firsts.join(buckets, "gram").select("gram", "first.*", "n", "count")
    same_text = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["body"] == b["body"])
    piece_bytes: Column = F.expr(f"substring(CAST(text AS BINARY), start + 1, n + {WINDOW - 1})")
    bodies = scratch.keep(mixed.join(rows, same_text(mixed, rows)).select(
        "gram", "last", mixed["id"], mixed["body"], "start", "count", piece_bytes.alias("bytes")), "bodies")
    blocks = bodies.where(F.col("count") <= crowded).repartition("gram").sortWithinPartitions(
        "gram", "last", "id", "body", "start").select("gram", "id", "body", "start", "bytes")
    sorted_out = blocks.mapInArrow(_sorted_blocks(block_bytes), span)

    single = bodies.where(F.col("count") > crowded).select("id", "body", "start", "bytes").mapInArrow(
        _each_suffix, f"id {id_type}, body long, start int, name binary")
    earliest = single.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("count")).where("count > 1")
    dealt = single.join(earliest, "name").where(~place.eqNullSafe(F.col("first"))).withColumn("n", F.lit(1))

    columns = ["id", "body", "start", "n"]
    own = pieces.where("gram IS NULL")
    spans = own.select(columns).unionByName(again.select(columns)).unionByName(sorted_out).unionByName(dealt.select(columns))
    removed = spans.groupBy("id", "body").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    cleaned = rows.join(removed, same_text(rows, removed), "left").select(rows["id"], "text", "spans")
    return cleaned.mapInArrow(
        _cutter, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", row_id)
