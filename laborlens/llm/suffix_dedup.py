"""Passages that repeat anywhere in a collection, removed byte by byte.

A byte goes when a string of LENGTH bytes that covers it also starts earlier: in a
document with a smaller id, or further up in the same one.  Strings never cross
documents, and all are judged on the texts as given.

Sorting the suffixes of a whole collection would move every text many times over.  Only
strings that can repeat are sorted:

1. Each string is filed under its anchor, the run of GRAM bytes in it with the lowest
   hash.  Equal strings have equal anchors, and neighbouring strings mostly share one, so
   there is an anchor for about every 35 bytes.  Anchors that occur once are done.
2. The strings of one anchor form a run.  Of equal runs only the first is looked at
   further; all strings of the others start earlier there.
3. The suffixes that begin the remaining runs' strings are put in order, deep-shallow: a
   multikey sort over eight bytes at a time to a shallow depth, and for those still equal
   then, blind tries that compare only where a group's members part.  Anchors with more than
   CONTEXTS runs, like a sentence that many documents share, are dealt out string by string
   instead, so no task has to hold all of an anchor's runs.

Null text counts as empty.  A null id ranks after all others.  Rows that repeat an id and
a text take nothing from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.llm.arrow import whole_groups
from laborlens.llm.decontamination import expand
from laborlens.llm.storage import row_hash, saved
from laborlens.llm.words import BYTE_VALUES, mix, prefix_hashes, text_bytes

LENGTH = 100
GRAM = 32
SHALLOW = 16
CONTEXTS = 1000
SEGMENT = 1 << 23
BATCH_BYTES = 8 << 20

_PLACE_BITS = np.uint64(24)
_PLACE = np.uint64((1 << 24) - 1)

RUN_FIELDS = ("key bigint, run bigint, doc_id bigint, row_hash bigint, start bigint, strings bigint,"
              " lead bigint, bytes binary")


def lowest_grams(grams: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes the place of the lowest, leftmost of equals."""
    low = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if width > span:
        low = np.minimum(low[:-(width - span)], low[width - span:])
    return (low & _PLACE).astype(np.int64)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Runs of neighbouring strings with one anchor: the text's ``row``, the anchor's hash
    ``key``, the hash of all their bytes ``run``, where the first starts in ``data``
    (``start``), how many they are (``strings``) and how far before the anchor the first
    starts (``lead``)."""
    for at in range(0, max(len(data) - LENGTH + 1, 0), SEGMENT):
        part = data[at:at + SEGMENT + LENGTH - 1]
        sums, inverse = prefix_hashes(BYTE_VALUES[part])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(part) - GRAM + 1])
        anchor = lowest_grams(grams, LENGTH - GRAM + 1)
        begin = np.clip(offsets[:-1] - at, 0, len(anchor))
        end = np.clip(offsets[1:] - at - LENGTH + 1, begin, len(anchor))
        start, row = expand(begin, end - begin)
        if not len(start):
            continue
        found = anchor[start]
        fresh = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (row[1:] != row[:-1])]))
        strings = np.diff(fresh, append=len(start))
        start, row, found = start[fresh], row[fresh], found[fresh]
        run = (sums[start + strings + LENGTH - 1] - sums[start]) * inverse[start]
        yield {"row": row, "key": grams[found].view(np.int64), "start": start + at, "strings": strings,
               "lead": found - start, "run": mix(run + (strings * LENGTH + found - start).astype(np.uint64)).view(np.int64)}


def anchors(docs: DataFrame) -> DataFrame:
    """``key`` and ``row_hash`` for every run."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row_hash").to_numpy()
            for first, data, offsets in text_bytes(batch.column("text")):
                for runs in anchored_runs(data, offsets):
                    yield pa.RecordBatch.from_arrays([pa.array(runs["key"]), pa.array(rows[first + runs["row"]])],
                                                     names=["key", "row_hash"])

    return docs.select(row_hash().alias("row_hash"), "text").mapInArrow(read, "key bigint, row_hash bigint")


def repeated_runs(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """RUN_FIELDS of all runs whose key is among their row's ``keys`` in ``wanted``.  Of equal
    runs in one chunk of texts only the first carries its bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            listed, bounds = keys.flatten().to_numpy(), np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())])
            for first, data, offsets in text_bytes(batch.column("text")):
                mine = np.unique(listed[bounds[first]:bounds[first + len(offsets) - 1]])
                for runs in anchored_runs(data, offsets):
                    keep = np.isin(runs["key"], mine)
                    runs = {k: v[keep] for k, v in runs.items()}
                    sizes = np.zeros(len(runs["run"]), np.int64)
                    once = np.unique(runs["run"], return_index=True)[1]
                    sizes[once] = runs["strings"][once] + LENGTH - 1
                    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                    text = data[expand(runs["start"], sizes)[0]]
                    rows = pa.array(first + runs["row"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(runs["key"]), pa.array(runs["run"]), batch.column("doc_id").take(rows),
                         batch.column("row_hash").take(rows), pa.array(runs["start"] - offsets[runs["row"]]),
                         pa.array(runs["strings"]), pa.array(runs["lead"]),
                         pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(text)])],
                        names=[f.split()[0] for f in RUN_FIELDS.split(", ")])

    texts = docs.select("doc_id", row_hash().alias("row_hash"), "text").join(wanted, "row_hash")
    return texts.select("doc_id", "row_hash", "text", "keys").mapInArrow(read, RUN_FIELDS)


def split_groups(order: np.ndarray, group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the members of each group by a value and number the groups anew."""
    by = np.lexsort((value, group))
    order, group, value = order[by], group[by], value[by]
    fresh = np.concatenate([[False], (group[1:] != group[:-1]) | (value[1:] != value[:-1])])
    return order, np.cumsum(fresh)


def equal_strings(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """A number for each string of LENGTH bytes, the same for equal strings of a group."""
    out, given = np.zeros(len(starts), np.int64), 0
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    order = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        eight = strings[starts[order], depth:depth + 8].copy().view(">u8")[:, 0]
        order, group = split_groups(order, group, eight)
    while len(order):
        heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(heads, append=len(order))
        head = np.repeat(heads, sizes)
        differs = strings[starts[order]] != strings[starts[order[head]]]
        part = np.where(differs.any(1), differs.argmax(1), LENGTH)
        parting = np.minimum.reduceat(part, heads)
        done = np.repeat(parting == LENGTH, sizes)
        number = np.cumsum(np.concatenate([[0], np.diff(group)]) != 0)
        out[order[done]] = given + number[done]
        given += int(number[-1]) + 1
        order, group, parting = order[~done], group[~done], np.repeat(parting, sizes)[~done]
        if len(order):
            order, group = split_groups(order, group, data[starts[order] + parting])
    return out


def earlier_strings(runs: pa.Table) -> pa.RecordBatch:
    """``row_hash``, ``start`` and ``end`` of the parts that strings starting earlier cover, for
    whole groups of first runs with equal keys."""
    key, start, strings, lead = (runs[c].to_numpy() for c in ("key", "start", "strings", "lead"))
    _, group, members = np.unique(key, return_inverse=True, return_counts=True)
    ids = runs["doc_id"].combine_chunks()
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    document = np.unique(np.stack([~known, ids.fill_null(0).to_numpy()], 1), axis=0, return_inverse=True)[1].ravel()
    texts = runs["bytes"].combine_chunks()
    data = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) else np.empty(0, np.uint8)
    begin = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts)]

    chosen = np.flatnonzero(members[group] > 1)
    nth, owner = expand(np.zeros(len(chosen), np.int64), strings[chosen])
    owner = chosen[owner]
    if not len(owner):
        return pa.RecordBatch.from_pydict({c: pa.array([], pa.int64()) for c in ("row_hash", "start", "end")})
    same = equal_strings(data, begin[owner] + nth, group[owner] * LENGTH + lead[owner] - nth)
    place = (document[owner] << 40) + start[owner] + nth
    first = np.full(same.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, same, place)
    covered = np.flatnonzero(place > first[same])
    owner, place = owner[covered], start[owner[covered]] + nth[covered]
    opens = np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)])[:len(owner)]
    closes = np.concatenate([opens[1:], [True]])[:len(owner)]
    return pa.RecordBatch.from_pydict({"row_hash": runs["row_hash"].combine_chunks().take(pa.array(owner[opens])),
                                       "start": pa.array(place[opens]), "end": pa.array(place[closes] + LENGTH)})


def compare_first_runs(firsts: DataFrame) -> DataFrame:
    """``earlier_strings`` of all first runs, brought together by key."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(earlier_strings, whole_groups(batches, "key", BATCH_BYTES))

    return (firsts.repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "row_hash bigint, start bigint, end bigint"))


def compare_strings(firsts: DataFrame) -> DataFrame:
    """The same as ``compare_first_runs``, with every string grouped on its own by its digest."""
    nth = F.explode(F.sequence(F.lit(0), F.col("strings").cast("int") - 1))
    strings = firsts.select("row_hash", "place", "bytes", nth.alias("nth")).select(
        "row_hash", F.unhex(F.md5(F.substring("bytes", F.col("nth") + 1, LENGTH))).alias("string"),
        F.struct("place.no_id", "place.doc_id", (F.col("place.start") + F.col("nth")).alias("start")).alias("place"))
    repeated = (strings.groupBy("string").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").drop("n"))
    return (strings.join(repeated, "string").filter(F.col("place") > F.col("first"))
            .select("row_hash", "place.start", (F.col("place.start") + LENGTH).alias("end")))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and
    ``kept_bytes``, the bytes that stay."""
    fields = ("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string,"
              " kept_bytes binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data, kept, at, removed, n_spans = (text or "").encode(), [], 0, 0, 0
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if span["start"] > at or not n_spans:
                        kept.append(data[at:span["start"]])
                        n_spans, at = n_spans + 1, span["start"]
                    removed += max(span["end"] - at, 0)
                    at = max(at, span["end"])
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), removed, n_spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=[f.split()[0] for f in fields.split(", ")])

    texts = docs.select("doc_id", row_hash().alias("row_hash"), "text").join(spans, "row_hash", "left")
    return texts.select("doc_id", "text", "spans").mapInArrow(cut, fields)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``remove_spans`` with all bytes that a string starting earlier covers."""
    keys = saved(anchors(docs).groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"),
                 "repeated_anchors")
    wanted = saved(anchors(docs).join(keys, "key", "left_semi").groupBy("row_hash")
                   .agg(F.collect_set("key").alias("keys")), "anchors_by_row")
    runs = saved(repeated_runs(docs, wanted), "repeated_runs")

    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "start")
    firsts = saved(
        runs.groupBy("key", "run", "strings", "lead")
        .agg(F.min(F.struct(place.alias("place"), "row_hash")).alias("first"), F.max("bytes").alias("bytes"))
        .select("key", "run", "strings", "lead", "bytes", F.col("first.place").alias("place"), "first.row_hash",
                "first.place.doc_id", "first.place.start"), "first_runs")
    later = (runs.join(firsts.select("key", "run", F.col("place").alias("first")), ["key", "run"])
             .filter(place > F.col("first"))
             .select("row_hash", "start", (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("end")))
    crowded = saved(firsts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CONTEXTS).select("key"),
                    "crowded_anchors")
    covered = (later.unionByName(compare_first_runs(firsts.drop("place").join(crowded, "key", "left_anti")))
               .unionByName(compare_strings(firsts.join(crowded, "key", "left_semi"))))
    spans = saved(covered.groupBy("row_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")
    return remove_spans(docs, spans)
