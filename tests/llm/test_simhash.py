"""SimHash groups against comparing all pairs."""

import re

import numpy as np
import xxhash

from laborlens.llm import simhash

SCHEMA = "doc_id bigint, text string, bits bigint, cell string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest id that each (id, fingerprint) is connected with."""
    label = {i: i for i, _ in prints}
    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= 2 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_documents_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = [f"w{k}é" for k in range(400)]
    base = [" ".join(rng.choice(words, 300)) for _ in range(4)]
    texts = [*base, *(t + " " + extra for t in base for extra in ("more", "MORE", "one more\nword", "x y z")),
             None, "", " \t", "One", "one", "one two", "ONE  two", "É", "é", "long " * 100_000]
    rows = [(7 * k % 101, t, 1, "c") for k, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints}
    assert {i: r.component_id for i, r in found.items()} == components(prints)
    assert any(found[i].component_id != i for i, t, *_ in rows if t and t.endswith("more"))


def test_crowded_cells_lose_no_link(spark):
    """Chains and clusters of made-up fingerprints, with more in a cell than are joined."""
    rng = np.random.default_rng(6)
    centres = [int(c) for c in rng.integers(0, 1 << 62, 6)]
    prints = {c ^ 1 << a ^ 1 << b for c in centres[:3] for a in range(0, 64, 3) for b in range(0, 64, 5)}
    prints |= {c ^ 7 << a for c in centres[3:] for a in range(60)} | {(1 << 63) | 1, 3 << 62, 0}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "bits bigint")).distinct().collect()
    assert all(((e.a ^ e.b) & (1 << 64) - 1).bit_count() <= 2 for e in edges)
    found = {p: p for p in signed}
    for e in edges:
        low, high = sorted((found[e.a], found[e.b]))
        if low != high:
            found = {k: low if v == high else v for k, v in found.items()}
    assert found == components([(p, p & (1 << 64) - 1) for p in signed])
    assert len(edges) < 20 * len(signed)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (9, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect()) == [(0, 4), (4, 4), (4, 4), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
