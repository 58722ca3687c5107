"""Licence phrases against a plain search, and expressions that prose or errors follow."""

import random
import re

import pytest

from laborlens.llm import licenses


@pytest.mark.parametrize("line, labels, score", [
    ("MIT AND (", "mit", 1.0), ("MIT AND ((GPL-2.0 OR", "gpl,mit", 0.4), ("MIT and other terms", "mit", 1.0),
    ("MIT or (see below)", "mit", 1.0), ("MIT and GPL-2.0 and so on", "gpl,mit", 0.4), ("(", "", 0.0), ("OR MIT", "", 0.0),
    ("GPL-2.0 with Classpath-exception-2.0", "gpl", 0.7), ("GPL-2.0 with thanks", "gpl", 0.4)])
def test_expressions_end_where_prose_or_an_error_begins(line, labels, score):
    found = licenses.scan_text(f"SPDX-License-Identifier: {line}\nmore", licenses.build_automaton())
    assert found[-2] == labels and found[-1] == pytest.approx(score)


def test_phrase_places_match_a_plain_search():
    rng = random.Random(7)
    pieces = ["GNU General", "public", "license", "Apache", "CC", "by", "by-CC", "mit", "MIT\nLicense", "é", "x.y", "-", "7"]
    for _ in range(500):
        text = rng.choice((" ", ", ")).join(rng.choices(pieces, k=rng.randrange(25)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert licenses.scan_text(text, licenses.build_automaton())[:5] == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
