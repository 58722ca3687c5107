"""The filter audit against a version that applies every order to every document."""

import re
from collections import Counter
from itertools import permutations

import pytest

from laborlens.llm.filter_audit import COUNTS, audit_filters

DOCS = "doc_id bigint, text string, lang string, mask string, digest string, quality string"
LABELS = "doc_id bigint, quality int, toxic int, text string"


def failures(rows):
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and i < doc_id for i, t, _ in rows)})
    return found


def audited(rows, labels):
    fails, found, shapley = failures(rows), {}, Counter()
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    for part in {lang or "" for *_, lang in rows}:
        for order in permutations("ABCDE"):
            left = [k for k, row in enumerate(rows) if (row[2] or "") == part]
            own, gone = list(left), set()
            for step, f in enumerate(order, 1):
                removed = [k for k in left if fails[k][f]]
                left = [k for k in left if not fails[k][f]]
                shapley[part, f] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), sum(fails[k][f] for k in gone),
                    sum(fails[k][f] and sum(fails[k].values()) == 1 for k in own),
                    sum(rows[k][0] in good for k in removed), sum(rows[k][0] in toxic for k in removed)]
                gone.update(removed)
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


@pytest.fixture(scope="module")
def rows():
    plain = " ".join(f"word{k}" for k in range(250))
    texts = [plain, plain, plain + " $", "\t" + plain, "again " * 300, "again " * 300, "SHOUT " * 9, "a|b", None, "", " \n",
             " ".join(f"W{k}" for k in range(200)), "é " * 199 + "ü", "x" * 300_000, plain]
    return [(3 * k % 17, t, ("en", "de", None, "")[k % 4]) for k, t in enumerate(texts)]


def test_audit_matches_applying_every_order(spark, rows):
    labels = [(i, i % 2, i % 3 == 0) for i, *_ in rows[:9]] + [(rows[0][0], 1, None), (99, 1, 1)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)
    found = audit_filters(docs, spark.createDataFrame([(*r, "t") for r in labels], LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in found} == audited(rows, labels)
    assert len(found) == 3 * 600


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (None, None, "en")], "doc_id bigint, text string, lang string")
    none = spark.createDataFrame([], LABELS)
    last = audit_filters(docs, none).filter("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed) == (2, 2)
    assert audit_filters(docs.limit(0), none).count() == 0
