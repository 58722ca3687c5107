"""The text collection operators against plain versions of what they compute, on small
invented rows that include nulls, empty and repeated texts and repeated ids."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laborlens.llm import (
    decontamination,
    exact_dedup,
    licenses,
    packing,
    preferences,
    suffix_dedup,
    tokens,
    url_rules,
)

SCHEMA = "doc_id bigint, text string, lang string, row_hash string, digest string"


def table(spark, rows):
    """Documents with extra columns, some named like those that operators add."""
    return spark.createDataFrame([(i, t, "en", "x", None) for i, t in rows], SCHEMA)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeé"), rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(k, 150) for k in range(4)]
    words = base[0].split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in range(0, 150, 15)]
    return [*base, *near, base[1].replace(" ", "\n"), base[1], None, "", "one", "two words", "The " * 400,
            base[2][:300] + prose(9, 80) + base[3][-300:], prose(10, 3000)]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.mark.parametrize("contexts", [suffix_dedup.CONTEXTS, 1])
def test_repeats_match_every_window(spark, texts, contexts, monkeypatch):
    """With the second number every anchor with several contexts is dealt out string by string."""
    monkeypatch.setattr(suffix_dedup, "CONTEXTS", contexts)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    got = suffix_dedup.remove_repeats(table(spark, enumerate(texts))).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in got} == expected


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda body: F.lit("same for all")])
def test_exact_copies(spark, texts, digest):
    """The second digest makes all texts collide, so the texts themselves must decide."""
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = exact_dedup.find_exact_copies(table(spark, enumerate(texts)), digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected


def test_packing_gives_back_every_token(spark, texts, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    ids = {i: [*encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts)}
    got = packing.pack_documents(table(spark, enumerate(texts)), tokenizer).collect()
    places, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[r.doc_id]))
        places[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, size in [*((p, len(ids[i])) for i, p in places.items()), *((p, None) for p in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == size if size else at <= 4096 and at & (at - 1) == 0
    assert places.keys() == ids.keys()


def test_token_histogram(spark, texts, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    lengths = [len(encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = tokens.context_limits(tokens.length_histogram(table(spark, enumerate(texts)), tokenizer)).collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.documents_over == sum(n > r.n_tokens for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)


def test_license_phrases_and_expressions(spark):
    rows = [(1, "Under the MIT-License, mit license"), (2, None), (3, "SPDX-License-Identifier: MIT OR (GPL-2.0 AND BSD-3-Clause)"),
            (4, "CC BY-NC 4.0"), (5, "SPDX-License-Identifier: (MIT AND")]
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert tuple(got[1])[1:7] == (6, 2, 2, 4, "mit", "mit")
    assert tuple(got[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert got[3].labels == "bsd,gpl,mit" and got[3].score == 1.0
    assert got[4].labels == "cc-by,cc-by-nc" and got[4].score == 0.2
    assert got[5].labels == "mit"
    assert licenses.to_postfix("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]


def test_every_identifier_tag_of_a_line_counts():
    text = "SPDX-License-Identifier: MIT some text SPDX-License-Identifier: GPL-3.0-only\nApache-2.0"
    assert licenses.scan_text(text, licenses.build_automaton())[-2:] == ("gpl,mit", 0.4)


def test_url_rules(spark):
    urls = ["http://x.example.org/es/1", "https://EXAMPLE.org/en/12?q#f", "http://a.com/de", "http://a.com/de/",
            "http://cheap-pills.net/", "example.org/es/", None, "ftp://notexample.org/es/1"]
    rules = [url_rules.Rule.site(*r) for r in (("org/", "allow"), ("example.org/es/", "block"),
                                               ("example.org/en/1", "block"), ("com/de/", "block"))]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict)
           for r in url_rules.judge_urls(pages, [*rules, *url_rules.DEFAULT_PATTERNS]).collect()}
    assert got == {
        urls[0]: ("x.example.org", "/es/1", "example.org/es/", "block"),
        urls[1]: ("example.org", "/en/12", "example.org/en/1", "block"),
        urls[2]: ("a.com", "/de", None, "allow"), urls[3]: ("a.com", "/de/", "com/de/", "block"),
        urls[4]: ("cheap-pills.net", "/", None, "block"), urls[5]: ("", "", None, "allow"),
        None: ("", "", None, "allow"), urls[7]: ("notexample.org", "/es/1", "org/", "allow")}


def test_default_patterns_block_words_written_together(spark):
    hosts = [f"www.{word}{hyphen}pills.com" for word in ("cheap", "buy", "discount") for hyphen in ("", "-")]
    pages = spark.createDataFrame([(f"http://{h}/x",) for h in [*hosts, "www.pills.com"]], "url string")
    judged = url_rules.judge_urls(pages, url_rules.DEFAULT_PATTERNS).filter("verdict = 'block'")
    assert sorted(r.host for r in judged.collect()) == sorted(hosts)


def test_leaks_are_found_inside_long_texts(spark):
    items = spark.createDataFrame([(k, prose(100 + k, 30)) for k in range(50)] + [(99, None)], "item_id bigint, text string")
    leaked = dict(items.collect())
    docs = [(1, prose(1, 500) + " " + leaked[7] + " " + prose(2, 500)), (2, prose(3, 900)), (3, leaked[8][:90]),
            (4, None), (5, leaked[9].upper().replace("É", "é"))]
    asked = decontamination.without_answers(items)
    found = decontamination.leaked_items(table(spark, docs), asked).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (5, 9)}
    left = decontamination.without_leaks(table(spark, docs), asked)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4] and left.columns[:2] == ["doc_id", "text"]


def test_most_of_an_item_without_answer_is_a_leak(spark):
    items = spark.createDataFrame([(k, prose(100 + k, 40)) for k in range(50)], "item_id bigint, text string")
    start = " ".join(dict(items.collect())[7].split()[:28])
    docs = table(spark, [(1, f"{prose(1, 200)} {start} {prose(2, 200)}")])
    found = decontamination.leaked_items(docs, decontamination.without_answers(items)).collect()
    assert [(r.item_id, r.question_overlap) for r in found] == [(7, 24 / 36)]


def test_preferences_share_one_prompt(spark):
    # Invented chat turns.
    rows = [(1, True, 0, "user", "hi"), (1, True, 1, "assistant", "hello"), (1, False, 0, "user", "hi"),
            (1, False, 1, "assistant", "no"), (1, False, 2, None, None), (2, True, 0, "user", "a"), (2, False, 0, "user", "a")]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(
        rows, "pair_id bigint, is_chosen boolean, turn bigint, role string, text string")).collect()}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and got[1].chosen == "<|assistant|>\nhello<|end|>\n"
    assert got[1].rejected == "<|assistant|>\nno<|end|>\n<|unknown|>\n<|end|>\n"
    assert [tuple(s) for s in got[1].rejected_segments] == [(0, 24, True), (24, len(got[1].rejected), False)]
    assert (got[2].prompt_turns, got[2].chosen, got[2].rejected_segments) == (1, "", [])


def test_preferences_keep_messages_that_share_a_turn_number(spark):
    # Invented chat turns.
    shared = [(None, "system", "be kind"), (0, "user", "hi"), (0, "user", None), (1, "assistant", "a")]
    rows = [(1, side, *m) for side in (True, False) for m in (*shared, shared[1])]
    rows += [(1, True, 1, "assistant", "b"), (1, False, 1, "assistant", "c"), (1, False, 1, "user", "d")]
    got, = preferences.format_preferences(spark.createDataFrame(
        rows, "pair_id bigint, is_chosen boolean, turn bigint, role string, text string")).collect()
    assert got.prompt == ("<|system|>\nbe kind<|end|>\n<|user|>\n<|end|>\n<|user|>\nhi<|end|>\n"
                          "<|assistant|>\na<|end|>\n") and got.prompt_turns == 4
    assert got.chosen == "<|assistant|>\nb<|end|>\n"
    assert got.rejected == "<|assistant|>\nc<|end|>\n<|user|>\nd<|end|>\n"
