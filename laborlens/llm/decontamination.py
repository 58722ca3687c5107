"""Test items found in training documents.

The test items form a BM25 index: items of more than ENTRY_WORDS words are several
entries.  Every document is read in overlapping passages, each a query.  An entry's
score for a passage is divided by its score for itself, so 1 means that all its words
are there, whatever its length; entries of THRESHOLD or more are retrieved.

Most passages are dismissed by upper bounds.  Each word has the highest share that it
can add to any entry; a passage whose words' bounds stay below the threshold is done.
For the others the entries lie in blocks with bounds of their own, and only blocks that
can reach the threshold are scored (block-max WAND, for many passages at a time).
Bounds never drop an entry that reaches the threshold.

A retrieved item counts as leaked when the document also holds at least MIN_OVERLAP of
the five-word runs of its question, and as much of its answer if it has one.

Items without words never match, and neither do empty and null texts.  Repeated items
are reported one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from laborlens.llm.storage import saved
from laborlens.llm.words import NON_ALNUM, Words, find_words, text_bytes

ENTRY_WORDS = 64
BLOCK_ENTRIES = 32
THRESHOLD = 0.6
MIN_OVERLAP = 0.5
RUN_WORDS = 5
K1, B = 1.2, 0.75
#: Text of the test items that is sent to every task at once; more goes in turns, each over all documents.
INDEX_BYTES = 16 << 20

MATCHES = ArrayType(StructType([
    StructField("item_id", LongType()), StructField("score", DoubleType()),
    StructField("question_overlap", DoubleType()), StructField("answer_overlap", DoubleType())]))


def expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All indices of the ranges, and the range each belongs to."""
    owner = np.repeat(np.arange(len(starts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(owner)) - before[owner] + starts[owner], owner


def add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's values."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, values, minlength=len(found))


def read_words(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]), NON_ALNUM).hashes


def held_share(part: np.ndarray, document: np.ndarray) -> float:
    """The share of a part's runs of five words (fewer if it is shorter) that the
    document holds; 1 for a part without words."""
    size = min(RUN_WORDS, len(part))
    runs = [Words(w, np.ones(len(w), np.int64), np.array([0, len(w)])).shingles(size)[0] if size else w
            for w in (part, document)]
    return float(np.isin(*runs).mean()) if size else 1.0


@dataclass
class Postings:
    """For each word a range of places and the shares that it adds there."""

    first: np.ndarray
    places: np.ndarray
    shares: np.ndarray

    @staticmethod
    def of(words: np.ndarray, places: np.ndarray, shares: np.ndarray, n_words: int) -> Postings:
        return Postings(np.searchsorted(words, np.arange(n_words + 1)), places, shares)

    def gather(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, owner = expand(self.first[words], self.first[words + 1] - self.first[words])
        return owner, self.places[at], self.shares[at]


class ItemIndex:
    """The index over ``(item_id, question, answer)``."""

    def __init__(self, items: Iterable[tuple]):
        self.items = [(i, read_words(q), read_words(a)) for i, q, a in items]
        entries, self.item_of = [], []
        for number, (_, question, answer) in enumerate(self.items):
            words = np.concatenate([question, answer])
            for at in range(0, len(words), ENTRY_WORDS):
                entries.append(words[at:at + ENTRY_WORDS])
                self.item_of.append(number)
        self.vocabulary, ids = np.unique(np.concatenate([np.empty(0, np.uint64), *entries]), return_inverse=True)
        n, lengths = len(entries), np.array([len(e) for e in entries], np.int64)
        keys, often = add_up(ids * max(n, 1) + np.repeat(np.arange(n), lengths), np.ones(len(ids)))
        words, places = keys // max(n, 1), keys % max(n, 1)
        spread = np.bincount(words, minlength=len(self.vocabulary))
        rarity = np.log(1 + (n - spread + 0.5) / (spread + 0.5))
        length = lengths[places] / max(lengths.mean() if n else 1, 1)
        shares = rarity[words] * often * (K1 + 1) / (often + K1 * (1 - B + B * length))
        shares /= np.bincount(places, shares, minlength=n)[places]
        self.entries = Postings.of(words, places, shares, len(self.vocabulary))

        n_blocks = n // BLOCK_ENTRIES + 1
        blocks, at = np.unique(words * n_blocks + places // BLOCK_ENTRIES, return_inverse=True)
        highest = np.zeros(len(blocks))
        np.maximum.at(highest, at, shares)
        self.blocks = Postings.of(blocks // n_blocks, blocks % n_blocks, highest, len(self.vocabulary))
        self.bounds = np.zeros(len(self.vocabulary))
        np.maximum.at(self.bounds, words, shares)

    def retrieve(self, words: Words) -> list[tuple[int, int, float]]:
        """Document, item number and score wherever a passage reaches the threshold."""
        if not len(self.vocabulary) or not len(words.hashes):
            return []
        ids = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == words.hashes
        total = np.concatenate([[0], np.cumsum(np.where(known, self.bounds[ids], 0))])
        counts = np.diff(words.first)
        steps, document = expand(np.zeros(len(counts), np.int64), -(-counts // ENTRY_WORDS))
        start = words.first[document] + steps * ENTRY_WORDS
        end = np.minimum(start + 2 * ENTRY_WORDS, words.first[document + 1])
        able = total[end] - total[start] >= THRESHOLD - 1e-9
        start, end, document = start[able], end[able], document[able]

        at, passage = expand(start, end - start)
        pairs = np.unique((passage * len(self.vocabulary) + ids[at])[known[at]])
        passage, word = pairs // len(self.vocabulary), pairs % len(self.vocabulary)
        able = np.bincount(passage, self.bounds[word], minlength=len(start)) >= THRESHOLD - 1e-9
        passage, word = passage[able[passage]], word[able[passage]]

        n_blocks = len(self.item_of) // BLOCK_ENTRIES + 1
        owner, block, share = self.blocks.gather(word)
        keys, highest = add_up(passage[owner] * n_blocks + block, share)
        keys = keys[highest >= THRESHOLD - 1e-9]
        owner, entry, share = self.entries.gather(word)
        able = np.isin(passage[owner] * n_blocks + entry // BLOCK_ENTRIES, keys)
        n = len(self.item_of)
        keys, scores = add_up((passage[owner] * n + entry)[able], share[able])
        reached = scores >= THRESHOLD - 1e-9
        return [(int(document[k // n]), self.item_of[k % n], float(s))
                for k, s in zip(keys[reached], scores[reached], strict=True)]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text the leaked items with their scores and overlaps."""
        out: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, data, offsets in text_bytes(texts):
            words = find_words(data, offsets, NON_ALNUM)
            best: dict[tuple[int, int], float] = {}
            for document, item, score in self.retrieve(words):
                best[document, item] = max(score, best.get((document, item), 0))
            for (document, item), score in best.items():
                own = words.hashes[words.first[document]:words.first[document + 1]]
                item_id, question, answer = self.items[item]
                overlaps = held_share(question, own), held_share(answer, own)
                if min(overlaps) >= MIN_OVERLAP:
                    out[row + document].append((item_id, min(score, 1.0), *overlaps))
        return out


def item_indexes(items: DataFrame) -> Iterator[tuple[ItemIndex, bool]]:
    """Indexes over ``item_id``, ``question`` and ``answer``, one for each INDEX_BYTES of
    text, and whether it is the last.  Callers write what one index finds before they take
    the next, so only one is held at a time."""
    size = F.octet_length(F.coalesce("question", F.lit(""))) + F.octet_length(F.coalesce("answer", F.lit("")))
    turns = (items.agg(F.sum(size)).first()[0] or 0) // INDEX_BYTES + 1
    turn = F.pmod(F.xxhash64("item_id", "question"), F.lit(turns))
    for t in range(turns):
        yield ItemIndex(items.filter(turn == t).select("item_id", "question", "answer").collect()), t == turns - 1


def find_leaks(text: Column, index: ItemIndex) -> Column:
    """The items of one index that each text holds, as an array of MATCHES."""

    @F.arrow_udf(MATCHES)
    def leaks(texts: pa.Array) -> pa.Array:
        names = MATCHES.elementType.names
        kind = pa.list_(pa.struct([(names[0], pa.int64()), *((n, pa.float64()) for n in names[1:])]))
        return pa.array([[dict(zip(names, m, strict=True)) for m in found] for found in index.leaks(texts)], kind)

    return leaks(text)


def without_answers(items: DataFrame) -> DataFrame:
    """Items that are one ``text``: all of it is the question, and there is no answer."""
    return items.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``score``,
    ``question_overlap`` and ``answer_overlap``."""
    parts = []
    for index, is_last in item_indexes(items):
        found = docs.select("doc_id", F.explode(find_leaks(F.col("text"), index)).alias("leak")).select("doc_id", "leak.*")
        parts.append(found if is_last else saved(found, "leaks"))
    return reduce(DataFrame.unionByName, parts)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item, with all their columns."""
    for index, is_last in item_indexes(items):
        clean = docs.filter(F.size(find_leaks(F.col("text"), index)) == 0)
        docs = clean if is_last else saved(clean, "documents_without_leaks")
    return docs
