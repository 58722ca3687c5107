"""Documents whose SimHash fingerprints differ in few bits, as connected groups.

A text's words (A to Z lower-cased, parted by blanks) form runs of ``shingle_words``, repeats
included; a shorter text is one run.  A bit of the 64-bit fingerprint is 1 if it is set in the
hashes of more than half of the runs.  Null text counts as empty.  Texts without words have the
fingerprint 0 and link like any other.

Two fingerprints link when at most two bits differ.  They are found by a range join:

* A fingerprint is cut into segments of four bits, and its place is the vector of their bit
  counts.  The Manhattan distance of two places is never more than the number of bits that
  differ, so places of linked fingerprints are at most two steps apart.
* Every fingerprint enters the grid cells at most one step from its place.  Two places at most
  two steps apart have such a cell in common, so each cell is joined with itself and the bits
  that differ are counted exactly.
* Cells with more than ``CROWDED`` fingerprints are not joined with themselves.  Theirs enter the
  finest grid, of segments of one bit.  There a place is the fingerprint itself, so all that
  share a cell of it differ in at most two bits from each other: each is linked with the lowest
  one, and rows grow with the fingerprints, not with their pairs.

Rows that repeat an id are separate documents.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from laborlens.llm.arrow import id_texts
from laborlens.llm.components import connected_components
from laborlens.llm.storage import saved

BITS = 64
SEGMENT_BITS = 4
MAX_DISTANCE = 2
CROWDED = 32
SEED = 42
RUNS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), RUNS_AT_ONCE):
        part = slice(at, at + RUNS_AT_ONCE)
        hashes = b"".join([xxh64_digest(joined[s:e], SEED) for s, e in zip(starts[part], ends[part], strict=True)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, its fingerprint, of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_texts(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())],
                names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id bigint, bits bigint")


def segment_counts(bits: Column) -> Column:
    """The number of ones in each segment of four bits, in that segment's own four bits."""
    last = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(bits, k).bitwiseAND(last) for k in range(1, SEGMENT_BITS)), bits.bitwiseAND(last))


def grid_cells(bits: Column) -> Column:
    """The cells at most one step from the fingerprint's place."""
    place = segment_counts(bits)
    cells = [place]
    for at in range(0, BITS, SEGMENT_BITS):
        count, step = F.shiftrightunsigned(place, at).bitwiseAND(F.lit(15)), F.shiftleft(F.lit(1).cast("long"), at)
        cells += [F.when(count < SEGMENT_BITS, place + step), F.when(count > 0, place - step)]
    return F.array_compact(F.array(*cells))


def finest_cells(bits: Column) -> Column:
    """The fingerprint and all that differ from it in one bit."""
    return F.array(bits, *(bits.bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), at)) for at in range(BITS)))


def links(distinct: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints ``bits`` linked with each other."""
    places = distinct.select("bits", F.explode(grid_cells(F.col("bits"))).alias("cell"))
    shared = saved(places.groupBy("cell").agg(F.count(F.lit(1)).alias("met")).filter("met > 1"), "shared_cells")
    members = saved(places.join(shared, "cell"), "cell_members")

    sparse = members.filter(F.col("met") <= CROWDED)
    near = sparse.select("cell", F.col("bits").alias("a")).join(sparse.select("cell", F.col("bits").alias("b")), "cell").filter(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)).select("a", "b")

    crowded = members.filter(F.col("met") > CROWDED).select("bits").distinct()
    finest = saved(crowded.select("bits", F.explode(finest_cells(F.col("bits"))).alias("cell")), "finest_cells")
    lowest = finest.groupBy("cell").agg(F.min("bits").alias("a"), F.max("bits").alias("last")).filter("a < last")
    return near.unionByName(finest.join(lowest, "cell").select("a", F.col("bits").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id it is linked with over any number of links."""
    rows = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    components = connected_components(links(distinct))
    named = distinct.join(components, distinct["bits"] == components["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(lowest, "component").select("bits", "component_id")
    return rows.join(found, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
