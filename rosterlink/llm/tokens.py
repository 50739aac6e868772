"""Token ids of a byte-level BPE tokenizer file, fast enough for whole corpora.

The ids equal those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from itertools import chain

import tiktoken

# How such tokenizers split text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Runs of white space too long for that pattern's matcher, which remembers every character of them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(tokenizer_file: str | None = None) -> dict[bytes | str, int]:
    """The vocabulary of a byte-level BPE tokenizer file as bytes and ids.

    Defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR``
    names. The file is read once, where the job is planned. Its special
    tokens are strings, not bytes: each is one token wherever a text has it.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()
            if token not in special} | special


class Encoder:
    """Encodes texts; one per task."""

    def __init__(self, ranks: dict[bytes | str, int]):
        special = {token: i for token, i in ranks.items() if isinstance(token, str)}
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, special_tokens=special,
            mergeable_ranks={token: i for token, i in ranks.items() if isinstance(token, bytes)})
        self.special = tuple(special)

    def _parts(self, text: str) -> Iterator[list[int]]:
        """The ids of a text, long white space apart from the rest.

        The last character of white space belongs to the word after it, as in
        the split pattern, unless a special token or nothing follows.
        """
        at = 0
        for run in LONG_SPACE.finditer(text):
            yield self.encoding.encode(text[at:run.start()], allowed_special="all")
            at = run.end()
            if at < len(text) and not text.startswith(self.special, at):
                at -= 1
            yield self.encoding._encode_single_piece(text[run.start():at])
        yield self.encoding.encode(text[at:], allowed_special="all")

    def ids(self, text: str) -> bytes:
        """All ids of a text, as little-endian unsigned 32-bit integers."""
        ids = array("I", chain.from_iterable(self._parts(text)))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()
