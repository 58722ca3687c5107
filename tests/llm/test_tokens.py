"""Word-wise encoding against the tokenizer alone, on made-up words."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from laborlens.llm.tokens import WordEncoder

PARTS = ("ÜNİVERSİTESİ", "İ", "ΟΔΟΣ", "Σ", "a", "B", "é", "é", "̇", "क़", "ﬁ", "한", "ẞ", "it's", "9",
         ",", ".", "?", " ", " ", " ", "\n", "\t", " Ankara")


@pytest.mark.parametrize("keep", [20, 400_000])
def test_ids_are_those_of_the_tokenizer(keep):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    rng = random.Random(3)
    texts = ["ÜNİVERSİTESİ, Ankara", None, "",
             *("".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(3000))]
    encoder, plain = WordEncoder(path, keep), Tokenizer.from_file(path)
    found = [ids for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at:at + 100])]
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
