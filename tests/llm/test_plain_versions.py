"""Url rules, test items and preference pairs against plain versions, on invented rows."""

import math
import re
from collections import Counter

import numpy as np

from laborlens.llm import decontamination, preferences, url_rules

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def judged(url, sites, patterns):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    fits = []
    for name, verdict in sites:
        site, slash, start = name.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            fits.append((len(name), name, verdict))
    if fits:
        return host, path, *max(fits)[1:]
    blocked = any(re.search(p.pattern, host + path) for p in patterns)
    return host, path, None, "block" if blocked else "allow"


def test_urls_match_trying_every_rule(spark):
    rng = np.random.default_rng(5)
    hosts = ["Example.org", "a.example.org", "notexample.org", "x.com", "porn.net", "my-xxx.net", "pornography.net",
             "buy-pills.net", "buypills.net", "a_casino.net", "casino.net", ""]
    paths = ["", "/", "/es/", "/en/12", "/EN/1", "/de/cart", "/login", "/login.php", "/logins", "/a/checkout/b", "/fr/x?q=/cart", "#/login"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)] + [None, "", "x.com/login", "://", "http://"]
    sites = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    rules = [*(url_rules.Rule.site(*s) for s in sites), *url_rules.DEFAULT_PATTERNS]
    assert all(rule.words for rule in rules)
    pages = spark.createDataFrame(enumerate(urls), "page_id bigint, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: judged(u, sites, url_rules.DEFAULT_PATTERNS) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []


def words_of(text):
    return WORDS.findall((text or "").lower())


def share_held(part, document):
    size = min(decontamination.RUN_WORDS, len(part))
    if not size:
        return 1.0
    runs = {tuple(document[k:k + size]) for k in range(len(document))}
    mine = [tuple(part[k:k + size]) for k in range(len(part) - size + 1)]
    return sum(r in runs for r in mine) / len(mine)


def plain_leaks(docs, items):
    """Every passage scored against every entry."""
    k1, b, size = decontamination.K1, decontamination.B, decontamination.ENTRY_WORDS
    entries = [(i, Counter(words[at:at + size])) for i, q, a in items
               for words in [words_of(q) + words_of(a)] for at in range(0, len(words), size)]
    spread = Counter(w for _, e in entries for w in e)
    average, found = sum(e.total() for _, e in entries) / len(entries), {}
    shares = []
    for i, entry in entries:
        share = {w: math.log(1 + (len(entries) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (k1 + 1)
                 / (n + k1 * (1 - b + b * entry.total() / average)) for w, n in entry.items()}
        shares.append((i, {w: s / sum(share.values()) for w, s in share.items()}))
    parts = {i: (words_of(q), words_of(a)) for i, q, a in items}
    for doc_id, text in docs:
        words = words_of(text)
        for at in range(0, len(words), size):
            passage = set(words[at:at + 2 * size])
            for i, share in shares:
                score = sum(s for w, s in share.items() if w in passage)
                if score >= decontamination.THRESHOLD and min(share_held(p, words) for p in parts[i]) >= decontamination.MIN_OVERLAP:
                    found[doc_id, i] = max(score, found.get((doc_id, i), 0))
    return {key: round(score, 6) for key, score in found.items()}


def test_leaks_match_scoring_every_item(spark, monkeypatch):
    rng = np.random.default_rng(6)

    def text(n):
        return " ".join(f"w{int(k)}" for k in rng.zipf(1.3, n) % 900)

    items = [(k, text(rng.integers(5, 160)), text(rng.integers(1, 12)) if k % 3 else None) for k in range(60)] + [(60, None, None)]
    docs = []
    for k in range(150):
        whole = " ".join(filter(None, items[k % 60][1:])).split()
        part = " ".join(whole[:int(len(whole) * rng.uniform(0.3, 1.1))])
        docs.append((k, f"{text(rng.integers(0, 300))} {part.upper() if k % 2 else part}. {text(rng.integers(0, 90))}"))
    docs += [(150, None), (151, "")]
    expected = plain_leaks(docs, items)
    assert 30 < len(expected) < 150 and len({i for _, i in expected}) > 20
    monkeypatch.setattr(decontamination, "BLOCK_ENTRIES", 4)
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    asked = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    got = decontamination.leaked_items(table, asked).collect()
    assert {(r.doc_id, r.item_id): round(r.score, 6) for r in got} == expected


def test_many_indexes_find_each_item_once(spark, monkeypatch):
    items = [(k, " ".join(f"item{k}word{j}" for j in range(20)), None) for k in range(12)]
    docs = spark.createDataFrame([(k, q) for k, q, _ in items] + [(99, "clean")], "doc_id bigint, text string")
    asked = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 1500)
    assert sorted((r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, asked).collect()) == [(k, k) for k in range(12)]
    assert [r.doc_id for r in decontamination.without_leaks(docs, asked).collect()] == [99]


def test_preferences_match_a_plain_rendering(spark):
    # Made-up chat turns, dense enough for ties, repeats and nulls.
    rng = np.random.default_rng(7)
    rows = sorted({(int(rng.integers(0, 80)), bool(rng.integers(0, 2)), int(rng.integers(0, 3)),
                    ("user", "assistant", None)[rng.integers(0, 3)], ("a", "b", None)[rng.integers(0, 3)])
                   for _ in range(500)}, key=str)
    rows = [(p, c, t or None, role, text) for p, c, t, role, text in rows]

    def render(role, text):
        return f"<|{role}|>\n{text}<|end|>\n"

    expected = {}
    for pair in {r[0] for r in rows}:
        sides = [[m[1:] for m in sorted({(t or 0, role or "unknown", text or "") for p, c, t, role, text in rows
                                         if (p, c) == (pair, chosen)})] for chosen in (True, False)]
        shared = next((k for k, (a, b) in enumerate(zip(*sides)) if a != b), min(map(len, sides)))
        segments = []
        for side in sides:
            at, mine = 0, []
            for role, text in side[shared:]:
                mine.append((at, at + len(render(role, text)), role == "assistant"))
                at = mine[-1][1]
            segments.append(mine)
        expected[pair] = (shared, *("".join(render(*m) for m in part) for part in
                                    (sides[0][:shared], sides[0][shared:], sides[1][shared:])), *segments)
    turns = spark.createDataFrame([*rows, *rows[:50]], "pair_id bigint, is_chosen boolean, turn bigint, role string, text string")
    got = {r.pair_id: (r.prompt_turns, r.prompt, r.chosen, r.rejected, [tuple(s) for s in r.chosen_segments],
                       [tuple(s) for s in r.rejected_segments]) for r in preferences.format_preferences(turns).collect()}
    assert got == expected
    assert preferences.format_preferences(turns.limit(0)).collect() == []
