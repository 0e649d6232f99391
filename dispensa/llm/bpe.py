"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pieces by the vocabulary's pattern. Most pieces are vocabulary
entries themselves: a minimal perfect hash answers those with one probe. The rest are
merged from single bytes, lowest rank first and leftmost among equals, with a heap over
a linked list, so a piece of n bytes costs n log n however long it is.

Null and empty texts have no tokens, and decode to empty bytes; repeated texts get the same
tokens each time. Encoding is exact: the
decoded bytes are the text's UTF-8 bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The pre-tokenisation pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that a worker remembers before it starts afresh.
MEMO_PIECES = 400_000
# Far more than a bucket ever needs: each shift fits with odds of some percent at least.
_MOST_SHIFTS = 100_000


def read_ranks(path: str) -> list[bytes]:
    """The entries of a rank file (base64 token and rank per line), ordered by rank."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    entries = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    if [rank for rank, _ in entries] != list(range(len(entries))):
        raise ValueError(f"{path}: ranks are not 0 to {len(entries) - 1}")
    return [token for _, token in entries]


def latin_pattern(pattern: str) -> str:
    """The same pattern for texts below U+0100, with its classes spelled out: the standard
    engine then splits several times faster than one that looks up Unicode properties."""
    for name, members in ((r"\p{L}", "A-Za-zªµºÀ-ÖØ-öø-ÿ"), (r"\p{N}", "0-9²³¹¼-¾"), (r"\s", r"\t-\r \x85\xa0")):
        pattern = re.sub(rf"(\[[^\]]*){re.escape(name)}", lambda m: m[1] + members, pattern)
        pattern = pattern.replace(name, f"[{members}]")
    return pattern.replace(r"\S", r"[^\t-\r \x85\xa0]")


def _slot(token: bytes, shift: int, size: int) -> int:
    """Every shift is the seed of a hash of its own, so no two tokens clash under all of them."""
    return xxhash.xxh64_intdigest(token, shift) % size


def perfect_hash(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A minimal perfect hash of ``tokens``: ``shifts`` by bucket and ``ranks`` by slot.

    Tokens are dealt into as many buckets as there are tokens. Crowded buckets come
    first: each looks for a shift that moves all its tokens to free slots. A bucket with
    one token then takes any free slot, stored as its negative.
    """
    if len(set(tokens)) < len(tokens):
        raise ValueError("the vocabulary repeats a token")
    size = len(tokens)
    keys = [xxhash.xxh64_intdigest(t) for t in tokens]
    buckets: dict[int, list[int]] = {}
    for rank, key in enumerate(keys):
        buckets.setdefault(key % size, []).append(rank)
    shifts, ranks = np.zeros(size, np.int64), np.full(size, -1, np.int64)
    single = []
    for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
        if len(members) == 1:
            single.append((bucket, members[0]))
            continue
        for shift in range(1, _MOST_SHIFTS):
            slots = [_slot(tokens[m], shift, size) for m in members]
            if len(set(slots)) == len(slots) and all(ranks[s] < 0 for s in slots):
                break
        else:
            raise RuntimeError(f"no perfect hash of {size} tokens within {_MOST_SHIFTS} shifts")
        shifts[bucket] = shift
        ranks[slots] = members
    for (bucket, member), slot in zip(single, np.flatnonzero(ranks < 0).tolist()):
        shifts[bucket], ranks[slot] = -slot - 1, member
    return shifts, ranks


def merge_bytes(piece: bytes, ranks: dict[bytes, int], single: list[int]) -> list[int]:
    """Token ids of a piece that is no vocabulary entry; ``single`` has each byte's id.

    Parts are linked by where they start. ``join[i]`` is the rank of the entry made by
    the part at ``i`` and its right neighbour; a heap holds ``rank * n + i``, and an item
    whose rank is no longer in ``join`` is stale.
    """
    n, none, get = len(piece), -1, ranks.get
    part = [single[b] for b in piece]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    join = [get(piece[i:i + 2], none) for i in range(n - 1)]
    join.append(none)
    heap = [r * n + i for i, r in enumerate(join) if r >= 0]
    heapq.heapify(heap)
    while heap:
        rank, i = divmod(heapq.heappop(heap), n)
        if join[i] != rank:
            continue
        taken = after[i]
        stop = after[taken]
        part[i], part[taken], after[i], join[taken], join[i] = rank, none, stop, none, none
        if stop < n:
            before[stop] = i
            join[i] = rank = get(piece[i:after[stop]], none)
            if rank >= 0:
                heapq.heappush(heap, rank * n + i)
        left = before[i]
        if left >= 0:
            join[left] = rank = get(piece[left:stop], none)
            if rank >= 0:
                heapq.heappush(heap, rank * n + left)
    return [p for p in part if p >= 0]


class Encoder:
    """Splits and encodes texts inside one worker."""

    def __init__(self, tokens: list[bytes], shifts: np.ndarray, slots: np.ndarray, pattern: str = SPLIT_PATTERN):
        self.tokens, self.shifts, self.slots = tokens, shifts.tolist(), slots.tolist()
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.single = [self.ranks[bytes([b])] for b in range(256)]
        self.any_pieces = regex.compile(pattern).findall
        self.latin_pieces = re.compile(latin_pattern(pattern)).findall
        # Ids of each piece as packed 32-bit numbers: a fraction of a tuple's memory, and joined at once.
        self.memo: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.any_pieces(text)
        return self.latin_pieces(text)

    def whole(self, piece: bytes) -> int | None:
        """Rank of a piece that is a vocabulary entry: one probe and one comparison."""
        size = len(self.slots)
        key = xxhash.xxh64_intdigest(piece)
        shift = self.shifts[key % size]
        rank = self.slots[-shift - 1 if shift < 0 else _slot(piece, shift, size)]
        return rank if self.tokens[rank] == piece else None

    def resolve(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        rank = self.whole(data)
        return array("i", [rank] if rank is not None else merge_bytes(data, self.ranks, self.single)).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's token ids, packed like the memo's."""
        pieces = self.pieces(text or "")
        if len(self.memo) > MEMO_PIECES:
            self.memo.clear()
        for piece in set(pieces).difference(self.memo):
            self.memo[piece] = self.resolve(piece)
        return b"".join(map(self.memo.__getitem__, pieces))


def _encoder(held: dict, pattern: str) -> Encoder:
    """The worker's encoder, kept beside the tables it was built from for its next tasks."""
    if "encoder" not in held:
        held["encoder"] = Encoder(*held["tables"], pattern)
    return held["encoder"]


class Tokenizer:
    """Column functions over one rank file, whose tables are sent to the executors once."""

    def __init__(self, spark: SparkSession, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN):
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        tokens = read_ranks(path)
        self._shared = spark.sparkContext.broadcast({"tables": (tokens, *perfect_hash(tokens))})
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """``array<int>`` of token ids."""
        shared, pattern = self._shared, self._pattern

        @F.arrow_udf("array<int>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(shared.value, pattern)
            for texts in batches:
                packed = [encoder.encode(t.as_py()) for t in texts]
                stops = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
                yield pa.ListArray.from_arrays(pa.array(stops, pa.int32()), ids)

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the token ids stand for; null ids give empty bytes."""
        shared = self._shared

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = shared.value["tables"][0].__getitem__
            for rows in batches:
                ids = rows.flatten().to_numpy(zero_copy_only=False)
                stops = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))
                yield pa.array((b"".join(map(token, ids[a:b].tolist())) for a, b in zip([0, *stops[:-1]], stops)),
                               pa.binary())

        return decoded(ids)
