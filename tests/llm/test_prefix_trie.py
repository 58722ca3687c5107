"""The prefix trie against a plain dictionary of prefixes, on made-up conversations."""

import hashlib
import random

import pytest

from laborlens.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, shard int, path string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n: sum(m[:-1] == n for m in members if m) for n in below}
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node],
                     sum(not n for n in children.values()),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found_trie(spark, conversations, **settings):
    rows = [(c, None if k == 0 else k, role or None, text or None, 1, "p")
            for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    trie = prefix_trie(spark.createDataFrame(rows, TURNS), ids, **settings)
    return sorted((tuple(r[c] for c in COLUMNS) for r in trie.collect()), key=str)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    said = [("user", "hé"), ("assistant", "hé"), ("", ""), ("user", "long " * 50)]
    found = {7 * c % 401: [rng.choice(said) for _ in range(rng.choice((0, 1, 2, 2, 3, 5)))] for c in range(120)}
    # A third of all conversations are the same one, and some go on from it.
    found |= {1000 + c: said[:3] for c in range(60)} | {2000 + c: said[:3] + said[c % 4:] for c in range(20)}
    return found | {5000: [said[k % 3] for k in range(60)], 5001: [said[k % 3] for k in range(50)]}


@pytest.mark.parametrize("shard_turns", [40, 1_000_000])
def test_trie_matches_plain_prefixes(spark, conversations, shard_turns):
    assert found_trie(spark, conversations, shard_turns=shard_turns) == plain_trie(conversations)


def test_conversations_without_turns_or_ids(spark):
    empty = hashlib.sha256(b"4").hexdigest()
    assert found_trie(spark, {4: []}) == [(4, 0, None, 1, 0, 1, 0, empty)]
    nobody = spark.createDataFrame([(None, 1, "user", "hi", 0, "")], TURNS)
    assert prefix_trie(nobody).count() == 0
    assert prefix_trie(nobody.limit(0), nobody.select("conv_id")).count() == 0


def test_repeated_rows_are_repeated_turns(spark):
    twice = spark.createDataFrame([(1, 1, "user", "hi", 0, "")] * 2 + [(2, 1, "user", "hi", 0, "")], TURNS)
    assert sorted((r.depth, r.n_convs) for r in prefix_trie(twice).collect()) == [(0, 2), (1, 2), (2, 1)]
