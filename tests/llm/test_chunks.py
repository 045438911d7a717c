"""Chunk by chunk, a tokenizer must give what it gives for the whole text."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from estatelens.llm.packing import _tokenizer

TEXTS = ["one two three", "one two three", "", "word", " a", "a  b", "x\n y", "a b\n", "tab\t x \x1c y", "it's 's a 1st, (b)",
         "<|endoftext|> a <|endoftext|>", "Ġ Ġa", "é  ü z   q", "a \x85b c", "many " * 2000]


def test_chunks_equal_whole_texts_also_when_all_are_known():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    expected = [x.ids for x in whole.encode_batch(TEXTS, add_special_tokens=False)]
    encode = _tokenizer(path)
    for _ in range(2):  # the second time, no chunk is new
        assert [np.array(memoryview(x).cast("I") if x else [], int).tolist() for x in encode(TEXTS)] == expected
    assert list(encode(["word"])) and list(encode([""])) == [b""]
