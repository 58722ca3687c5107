"""Token ids of texts, and how many tokens a collection holds at any context limit.

``WordEncoder`` gives the same ids as encoding each text whole, for tokenizers that
split texts at blanks before they merge characters.  It remembers the ids of words in use,
which is several times faster on prose.

``length_histogram`` counts documents by encoded length.  ``context_limits`` adds the
running sums that answer, for a limit at any of those lengths, how many documents fit
and how many tokens remain when longer ones are cut there.  Null text counts as empty
and has no tokens.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborlens.llm.decontamination import expand

WORD_END = "</w>"
WORDS_AT_ONCE = 64
TEXTS_AT_ONCE = 1000


def as_encoded(word: str) -> str:
    """A word as the tokenizer sees it, composed and in lower case."""
    if word.isascii():
        return word.lower()
    # Lower-casing whole words would give a final capital sigma another letter.
    return unicodedata.normalize("NFC", word).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}").lower()


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids.

    Words are remembered in two generations of about ``keep`` each.  A full young one
    replaces the old one, from which words come back when they occur again, so only
    words out of use are forgotten.
    """

    def __init__(self, path: str, keep: int = 160_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.keep = keep
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; null has none."""
        texts = pa.array(texts, pa.large_string()).fill_null("")
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        if len(self.known) > self.keep:
            self.known, self.old = {}, self.known
        distinct = words.dictionary.to_pylist()
        self._learn(self._forgotten(distinct))
        found = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, places = np.frombuffer(b"".join(found), "<u4"), words.indices.to_numpy()
        ids = ids[expand((np.cumsum(sizes) - sizes)[places], sizes[places])[0]]
        ends = np.concatenate([[0], np.cumsum(sizes[places])])[split.offsets.to_numpy()]
        encoded = [ids[start:end].tobytes() for start, end in pairwise(ends.tolist())]
        # Arrow would keep the memory of the largest batch for as long as the Python worker lives.
        del texts, split, words
        pa.default_memory_pool().release_unused()
        return encoded

    def _forgotten(self, words: Iterable[str]) -> list[str]:
        """The words that neither generation knows; those of the old one become young again."""
        known, old, missing = self.known, self.old, []
        for word in words:
            if word not in known:
                if word in old:
                    known[word] = old[word]
                else:
                    missing.append(word)
        return missing

    def _learn(self, chunks: list[str]) -> None:
        """Chunks of letters with at most a full stop or comma behind them are put
        together from their parts; all others are encoded as they are."""
        parts, other, letters = {}, [], set()
        for chunk in chunks:
            mark = chunk[-1:] if chunk[-1:] in (".", ",") else ""
            word = chunk[:-1] if mark else chunk
            word = as_encoded(word)
            if word.isalpha():
                parts[chunk] = word, mark
                letters.add(word)
            else:
                other.append(chunk)
        letters = self._forgotten(letters)
        groups = [letters[i:i + WORDS_AT_ONCE] for i in range(0, len(letters), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups]), strict=True):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids):
                data, at = ids.tobytes(), 0
                for word, end in zip(group, (ends * 4).tolist(), strict=True):
                    self.known[word] = data[at:end]
                    at = end
            else:
                other += group
        other += [m for m in (".", ",") if m not in self.known]
        for chunk, ids in zip(other, self._ids(other), strict=True):
            self.known[chunk] = ids.tobytes()
        for chunk, (word, mark) in parts.items():
            self.known[chunk] = self.known[word] + (self.known[mark] if mark else b"")

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, "<u4")


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` and ``documents``; ``tokenizer`` is a tokenizers file that every
    executor can read."""

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                found = encoder.encode(batch["text"].iloc[at:at + TEXTS_AT_ONCE])
                yield pd.DataFrame({"n_tokens": [len(x) // 4 for x in found]})

    return (docs.select("text").mapInPandas(lengths, "n_tokens bigint")
            .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For a context limit at each length that occurs: ``documents`` and ``tokens`` of
    exactly that length, ``documents_over`` it, the ``share_within`` it (so the first
    row with a share of q or more holds the q-quantile) and ``truncated_tokens``, the
    tokens left when every document is cut at the limit.

    The histogram has at most as many rows as the longest document has tokens, so
    the running sums are taken in one task.
    """
    upward = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    over = F.sum("documents").over(whole) - F.sum("documents").over(upward)
    return histogram.select(
        "n_tokens", "documents", tokens.alias("tokens"), over.alias("documents_over"),
        (F.sum("documents").over(upward) / F.sum("documents").over(whole)).alias("share_within"),
        (F.sum(tokens).over(upward) + F.col("n_tokens") * over).alias("truncated_tokens"))
