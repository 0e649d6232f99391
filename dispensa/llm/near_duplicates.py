"""Near-duplicate texts by SimHash, with pigeonring filtering of candidates.

A fingerprint has 64 bits; two texts are near duplicates if at most four differ. The bits
form a ring of five segments. If at most four bits differ in all, there is a segment from
which every chain of consecutive segments stays within its proportional budget: no
difference in the first, at most one in the first two, two in the first three, three in
the first four. Fingerprints therefore meet where a first segment agrees and the
following ones agree but for a few parts; pairs that meet must pass the chain budgets
before their full distance is computed.

Work is done on distinct fingerprints, so exact copies cost nothing extra. Groups report
links that connect them, not all their pairs, and a crowded group is dealt out in blocks
that meet two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensa.llm.components import component_roots
from dispensa.llm.text import Scratch

BITS, SEGMENTS, DISTANCE = 64, 5, 4
SHINGLE = 4
_ALL = (1 << BITS) - 1
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles, repeats included, A-Z lower-cased.

    A text of fewer words is one shingle; a null, empty or blank one has fingerprint 0.
    """
    words = (text or "").encode("utf-8").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(stops[:-1] + 1).tolist()]
    stops = stops[min(shingle, len(words)) - 1:].tolist()
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(stops), 1 << 14):
        pieces = [joined[a:b] for a, b in zip(starts[k:k + (1 << 14)], stops[k:k + (1 << 14)])]
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, pieces, repeat(42))), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(stops)).tobytes(), "big")


def _segment(i: int) -> range:
    """Bit positions of the ring's segment ``i``."""
    i %= SEGMENTS
    return range(i * BITS // SEGMENTS, (i + 1) * BITS // SEGMENTS)


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def chain_masks(start: int) -> list[tuple[int, int]]:
    """Chains of 1 to 5 segments from ``start``, each with the differences it may have."""
    return [(_mask(b for s in range(start, start + n) for b in _segment(s)), n * DISTANCE // SEGMENTS)
            for n in range(1, SEGMENTS + 1)]


def meeting_masks(chain: int) -> list[tuple[int, int]]:
    """``(start, mask)`` of the bits that fingerprints must share to meet.

    The first segment agrees. Those after it, up to ``chain`` in all, have a budget of
    differences; cut into three parts more than that, at least three agree.
    """
    masks = []
    for start in range(SEGMENTS):
        rest = [b for s in range(start + 1, start + chain) for b in _segment(s)]
        budget = chain * DISTANCE // SEGMENTS
        parts = [rest[i::budget + 3] for i in range(budget + 3)]
        for agreeing in combinations(parts, 3):
            masks.append((start, _mask([*_segment(start), *(b for part in agreeing for b in part)])))
    return masks


def connect(values: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Links that connect the near duplicates among ``values``.

    Values found leave the search, so a dense group costs about its size.
    """
    chains = [(np.uint64(mask), budget) for mask, budget in chain_masks(start)]
    left, links = np.unique(values), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            differing = left ^ value
            near = np.ones(len(left), bool)
            for mask, budget in chains:
                near &= np.bitwise_count(differing & mask) <= budget
            if near.any():
                found = left[near]
                links += [(int(f), int(value)) for f in found]
                reached += list(found)
                left = left[~near]
    return links


def _links(prints: DataFrame, scratch: Scratch, chain: int, block: int) -> DataFrame:
    """Links between distinct fingerprints that connect all near duplicates."""
    masks = meeting_masks(chain)
    starts = F.array(*[F.lit(start) for start, _ in masks])
    keyed = prints.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(_signed(mask))) for _, mask in masks])).alias("mask", "shared"))
    crowded = scratch.keep(keyed.groupBy("mask", "shared").agg(F.count("*").alias("n")).where(F.col("n") > block)
                           .select("mask", "shared", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "crowded")
    blocks = F.col("blocks")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    # In a crowded group, each block meets every other one; elsewhere all rows are block 0.
    meetings = F.transform(F.filter(F.sequence(F.lit(0), blocks - 1), lambda o: o != own),
                           lambda o: F.struct(F.least(o, own).alias("one"), F.greatest(o, own).alias("other")))
    alone = F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("other")))
    dealt = keyed.join(crowded, ["mask", "shared"], "left").select(
        "mask", "shared", "fp", F.explode(F.when(blocks.isNull(), alone).otherwise(meetings)).alias("pair"))
    groups = dealt.groupBy("mask", "shared", "pair").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)

    @F.pandas_udf("array<struct<a long, b long>>")
    def connected(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for ring_starts, members in batches:
            yield pd.Series([
                [{"a": _signed(a), "b": _signed(b)} for a, b in connect(np.asarray(m).view(np.uint64), s)]
                for s, m in zip(ring_starts, members)], dtype=object)

    found = groups.select(F.explode(connected(starts[F.col("mask")], "fps")).alias("link"))
    return found.select(F.greatest("link.a", "link.b").alias("a"), F.least("link.a", "link.b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    chain: int | None = None, block: int = 16384) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long), ``row_hash`` (of all
    columns), ``component_id``, the smallest id reachable over near duplicates, and
    ``root``, one fingerprint that stands for the component.

    ``chain`` is the number of segments that candidates agree on within budget; longer
    chains meet fewer strangers but list more keys, and all find the same links. By
    default it follows the number of distinct fingerprints. Null ids count as larger than
    any other: a component has a null id only if all its rows do. Rows that repeat an id
    keep their own fingerprints.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near_duplicates")

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    rows = scratch.keep(docs.select(
        F.col(row_id).alias("id"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("row_hash"),
        simhash(F.col(text)).alias("fp")), "fingerprints")
    prints = scratch.keep(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct")
    if chain is None:
        chain = 2 if prints.count() < 50_000_000 else 3
    links = scratch.keep(_links(prints.select("fp"), scratch, chain, block), "links")
    roots = component_roots(links, scratch).withColumnRenamed("node", "fp")
    rooted = scratch.keep(prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(smallest, "root").select("fp", "root", "component_id")
    return rows.join(members, "fp").select(
        F.col("id").alias(row_id), F.col("fp").alias("fingerprint"), "row_hash", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, then hash."""
    order = F.struct(F.col(row_id).isNull().alias("last"), F.col(row_id).alias("id"), "row_hash")
    kept = near_duplicates(docs, row_id, text, **options).groupBy("root").agg(F.min(order).alias("k")) \
        .select(F.col("k.id").alias("kept_id"), F.col("k.row_hash").alias("kept_hash"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    hashed = docs.select(F.struct(*columns).alias("row"), F.col(row_id).alias("row_id"),
                         F.xxhash64(*columns).alias("row_hash"))
    same_id = (F.col("row_id") == F.col("kept_id")) | (F.col("row_id").isNull() & F.col("kept_id").isNull())
    matched = hashed.join(kept, (F.col("row_hash") == F.col("kept_hash")) & same_id, "left_semi")
    # Rows equal in every column all match; the join has already brought them together.
    return matched.dropDuplicates(["row_hash", "row_id"]).select("row.*")
