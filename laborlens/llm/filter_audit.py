"""How filters interact: what each removes at every place of every order.

Five filters look at whole texts (null counts as empty; words are runs without blanks,
case counts):

* A fails texts with fewer than 200 words.
* B fails texts of whose words fewer than half are distinct.
* C fails texts with more than 3 capitals (A to Z) in 100 characters.
* D fails texts with any of the characters ``#$%&*|``.
* E fails texts that a row with a smaller id has as well, in the whole table.

A document's failures make a mask of five bits, and the mask alone decides at which step
of each of the 120 orders the document goes.  Each mask is therefore mapped to one wide
integer with a field of 64 bits for each of the 600 steps (1 where the document goes) and
one that is always 1.  These integers are added up per part of the collection, as many
times as the mask occurs, so that one sum holds every count; a field can't overflow below
2**64 documents.  What remains, what a filter would have removed later and its Shapley sum
follow from these fields.

Of equal texts with equal ids one passes E; a null id ranks after all others.  Labels are
optional, and one of several labels of an id counts if it is 1.  A null ``lang`` is the part
with the empty name.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.llm.storage import saved

FILTERS = "ABCDE"
ORDERS = tuple("".join(p) for p in permutations(FILTERS))
STEPS = len(FILTERS)
TOTAL = len(ORDERS) * STEPS
LABELS = ("quality", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS)


def text_failures(text: Column) -> Column:
    """The bits of A to D."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = (F.size(words) < 200,
             100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.char_length(text),
             text.rlike("[#$%&*|]"))
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(fails)), F.lit(0))


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, ``quality``, ``toxic`` (1 or 0) and ``n``, the documents with all of them.

    All documents are counted as copies, and the first one of each text is then moved from
    the copies to the originals, so no text's rows ever meet in one task.
    """
    known = labels.groupBy("doc_id").agg(*((F.max(F.col(c) == 1)).alias(c) for c in LABELS))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(F.col("text")).alias("mask"),
                         F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    rows = saved(judged.join(known, "doc_id", "left").select(
        "doc_id", "digest", "part", "mask", *(F.coalesce(c, F.lit(False)).cast("int").alias(c) for c in LABELS)), "judged")
    keys, copy = ("part", "mask", *LABELS), 1 << FILTERS.index("E")
    first = (rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *keys)).alias("first"))
             .select("first.*").groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    moved = first.unionByName(first.withColumns({"mask": F.col("mask") + copy, "n": -F.col("n")}))
    copies = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("mask", F.col("mask") + copy)
    return copies.unionByName(moved).groupBy(*keys).agg(F.sum("n").alias("n")).filter("n > 0")


def packed_outcomes() -> list[int]:
    """For each mask the integer with its outcome at every step of every order."""
    packed = []
    for mask in range(1 << STEPS):
        steps = np.zeros(TOTAL + 1, "<u8")
        steps[TOTAL] = 1
        for number, order in enumerate(ORDERS):
            gone = next((k for k, f in enumerate(order) if mask >> FILTERS.index(f) & 1), None)
            if gone is not None:
                steps[number * STEPS + gone] = 1
        packed.append(int.from_bytes(steps.tobytes(), "little"))
    return packed


def unpacked(total: int) -> tuple[np.ndarray, int]:
    """Removed documents by order and step, and all documents, of a sum of packed outcomes."""
    fields = np.frombuffer(total.to_bytes(8 * (TOTAL + 1), "little"), "<u8").astype(np.int64)
    return fields[:TOTAL].reshape(len(ORDERS), STEPS), int(fields[TOTAL])


def audit_table(part: str, every: int, good: int, toxic: int) -> pa.RecordBatch:
    """All steps of one part from its three sums."""
    removed, documents = unpacked(every)
    filters = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
    # A filter removes all of its failures as the first one, and only its own as the last one.
    fails, unique, shapley = (np.zeros(STEPS, np.int64) for _ in range(3))
    fails[filters[:, 0]], unique[filters[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(shapley, filters, removed)
    columns = (documents - np.cumsum(removed, axis=1), removed, fails[filters] - removed, unique[filters],
               unpacked(good)[0], unpacked(toxic)[0], shapley[filters])
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * TOTAL, pa.string()), pa.array(np.repeat(ORDERS, STEPS), pa.string()),
         pa.array(np.tile(np.arange(1, STEPS + 1, dtype=np.int32), len(ORDERS))), *(pa.array(c.ravel()) for c in columns)],
        names=["part", "filter_order", "step", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order and step from documents (``doc_id``, ``text``, ``lang``) and
    labels (``doc_id``, ``quality``, ``toxic``).

    ``kept`` documents remain after the step and ``removed`` ones go there; ``redundant`` ones
    fail the step's filter but went earlier.  ``unique_fails`` fail this filter only.
    ``good_lost`` and ``toxic_lost`` are removed ones with that label.  ``shapley`` is what the
    filter removes, summed over all orders.
    """

    def add_up(part: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcomes, every, good, toxic = packed_outcomes(), 0, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                counted = outcomes[row["mask"]] * row["n"]
                every += counted
                good += counted * row["quality"]
                toxic += counted * row["toxic"]
        yield audit_table(part[0].as_py(), every, good, toxic)

    return mask_counts(docs, labels).groupBy("part").applyInArrow(add_up, SCHEMA)
