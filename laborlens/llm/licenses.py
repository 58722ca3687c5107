"""Licences that a text states: notice phrases, identifier tags and expressions.

One Aho-Corasick automaton finds all phrases in the text's words in a single
pass.  Words are runs of ASCII letters and digits and of all other non-ASCII
characters, with A to Z lower-cased, so punctuation and line breaks between the
words of a phrase don't matter.  Where the automaton finds an identifier tag, the
licence expression after it (``MIT OR (Apache-2.0 AND BSD-3-Clause)``), up to the next tag
or the line's end, is read by a shunting-yard parser.

The score says how freely the text may be reused: 1 for licences that ask for
attribution only, less for those with conditions, 0 where nothing is stated.  Of
several statements the strictest counts; inside an expression OR takes the freer
side, AND the stricter one, and an exception after WITH frees half of what its
licence holds back.

Null text counts as empty.  Malformed expressions count up to the first error, without an
operator that has nothing to join there.  Prose may follow an expression, so a lower-case
operator counts only if a known licence, or an exception for ``with``, comes after it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from laborlens.llm.arrow import id_texts, to_batch

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TAG = re.compile(r"(?i)spdx[\W_]*license[\W_]*identifier\s*:?[ \t]*")
LINE = re.compile(r"[^\r\n]*")
TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
LOWER_CASE_OPERATOR = re.compile(r"\s(and|or|with)\s[\s(]*([A-Za-z0-9.+:-]*)")

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices; they add labels only.
NOTICE_PHRASES = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "all rights reserved": "proprietary",
}
SPDX_WORDS = "spdx license identifier"

#: How freely text under a licence family may be reused.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by": 1.0,
    "mpl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "proprietary": 0.1,
}
UNKNOWN_FREEDOM = 0.1
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
          " base_labels string, labels string, score double")


def family(identifier: str) -> str:
    """``Apache-2.0`` -> ``apache``: the longest known family that it starts with."""
    name = identifier.translate(LOWER)
    known = [f for f in FREEDOM if name == f or name.startswith((f + "-", f + "+"))]
    return max(known, key=len, default=name)


def to_postfix(expression: str) -> list[str]:
    """Shunting-yard: operands and operators in the order of evaluation.  Reading
    stops at the first token that can't follow."""
    out, held, operand_next, at = [], [], True, 0
    while match := TOKEN.match(expression, at):
        token, at = match[1], match.end()
        word = token.translate(LOWER)
        if operand_next:
            if word in PRECEDENCE or token == ")":
                break
            if token == "(":
                held.append(token)
                continue
            out.append(token)
            operand_next = False
        elif word in PRECEDENCE:
            while held and held[-1] != "(" and PRECEDENCE[held[-1]] >= PRECEDENCE[word]:
                out.append(held.pop())
            held.append(word)
            operand_next = True
        elif token == ")" and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        else:
            break
    # The last operator has no right side, even if brackets were opened for it.
    while operand_next and held and held.pop() == "(":
        pass
    return out + [x for x in reversed(held) if x != "("]


def before_prose(line: str) -> str:
    """The line up to a lower-case operator that belongs to a sentence."""
    for found in LOWER_CASE_OPERATOR.finditer(line):
        operator, name = found.groups()
        if "exception" not in name.lower() if operator == "with" else family(name) not in FREEDOM:
            return line[:found.start()]
    return line


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """The licence families an expression names, and how free the whole is."""
    stack = []
    for token in to_postfix(expression):
        if token in PRECEDENCE and len(stack) > 1:
            (_, right), (name, left) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((name, left + (1 - left) / 2))
            else:
                stack.append((name, max(left, right) if token == "or" else min(left, right)))
        else:
            stack.append((token, FREEDOM.get(family(token), UNKNOWN_FREEDOM)))
    operands = [t for t in to_postfix(re.sub(r"(?i)\bwith\s+\S+", "", expression)) if t not in PRECEDENCE]
    return set(map(family, operands)), stack[-1][1] if stack else None


def build_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES, SPDX_WORDS: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """Everything SCHEMA lists after the id."""
    text = text or ""
    words = WORD.findall(text.translate(LOWER))
    joined = f" {' '.join(words)} "
    starts, base, noted, named, scores, tagged = [], set(), set(), set(), [], False
    at = place = 0
    for end, phrase in automaton.iter(joined):
        begin = end - len(phrase) - 1
        if phrase in BASE_PHRASES:
            place += joined.count(" ", at, begin) if begin >= at else -joined.count(" ", begin, at)
            at = begin
            starts.append(place)
            base.add(BASE_PHRASES[phrase])
        elif phrase in NOTICE_PHRASES:
            noted.add(NOTICE_PHRASES[phrase])
        else:
            tagged = True
    tags = list(TAG.finditer(text)) if tagged else []
    ends = [*(t.start() for t in tags[1:]), len(text)]
    for tag, end in zip(tags, ends, strict=False):
        families, free = evaluate(before_prose(LINE.match(text, tag.end(), end)[0]))
        named |= families
        scores += [] if free is None else [free]
    scores += [FREEDOM[x] for x in base | noted]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | noted | named)), min(scores, default=0.0))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the columns of SCHEMA: its number of words, the
    places of base phrases (their number, the first and last word they start at),
    the labels and the score."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for ids, texts in id_texts(batches):
            yield to_batch([(i, *scan_text(t, automaton)) for i, t in zip(ids, texts, strict=True)], SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
