"""Token ids compared with the tokenizer library's; all texts are made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from rosterlink.llm.tokens import Encoder, read_ranks


def test_ids_equal_the_tokenizer_librarys():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, choose = Encoder(read_ranks()), random.Random(1)
    texts = ["", "ends with two spaces  ", "  ", "<|endoftext|>", "one  <|endoftext|> two<|endoftext|>", "a \n b", "x" * 5000, " " * 5000 + "x"]
    texts += ["".join(choose.choices(["a", " ", "\n", "b1", "'s", "\t", "é", "　", ".", "\x85"], k=8))
              for _ in range(5000)]
    for text in texts:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_white_space():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = Encoder(read_ranks())
    for space in (" " * 2_000_000, "\n" * 2_000_000, " \n\u3000" * 5000):
        for text in (space, f"a{space}", f"{space}b c", f"a {space}<|endoftext|>{space}.{space}", f"a{space}\x1c"):
            got = np.frombuffer(encoder.ids(text), "<u4")
            assert np.array_equal(got, library.encode(text, add_special_tokens=False).ids)
