"""Public tokenizer vocabularies and the word caches that make encoding them cheap.

A byte-level BPE tokenizer first cuts a text with a split pattern and encodes
each piece on its own.  A space that is followed by a visible character always
starts a new piece, so a text can be cut before such spaces and every *word*
(a space and what follows it, usually one or two pieces) encoded alone.  Words
repeat, so executors keep the encodings of the words they have met.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterable

PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WIDE_GAP = re.compile(r" \s")
_WORD_START = re.compile(r" (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    """Cut ``text`` before every space that starts a piece; all words but the first have lost that space."""
    return _WORD_START.split(text) if _WIDE_GAP.search(text) else text.split(" ")


class WordCache(dict):
    """What ``encode`` returns for words, computed once; emptied back to ``known`` when ``limit`` words are held."""

    def __init__(self, encode: Callable[[str], object], limit: int = 400_000, known: dict | None = None):
        super().__init__(known or {})
        self.encode, self.limit, self.known = encode, limit + len(self), known or {}

    def __missing__(self, word: str):
        value = self.encode(word)
        if len(self) >= self.limit:
            self.clear()
            self.update(self.known)
        if len(word) <= 64:
            self[word] = value
        return value


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in byte order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelVocabulary:
    """A byte-level BPE vocabulary: ranks by token bytes, and special strings with their ids."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self.ranks, self.special = ranks, special or {}

    @classmethod
    def from_json(cls, content: str) -> ByteLevelVocabulary:
        """From the JSON file of a byte-level BPE tokenizer without normaliser or prefix space."""
        spec = json.loads(content)
        before = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that strip white space or match whole words only are not supported")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = byte_characters()
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        return cls(ranks, special)

    @classmethod
    def from_ranks(cls, content: str) -> ByteLevelVocabulary:
        """From a rank file: one base64 token and its rank per line."""
        return cls({base64.b64decode(t): int(i) for t, i in (line.split() for line in content.splitlines() if line)})

    def piece_encoder(self) -> Callable[[str], list[int]]:
        """A function that encodes text without special strings."""
        import tiktoken

        return tiktoken.Encoding("vocabulary", pat_str=PIECE_PATTERN, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    def special_parts(self, text: str) -> Iterable[tuple[str, int | None]]:
        """Stretches of ordinary text, each with the id of the special string that ends it (None at the end)."""
        if not any(s in text for s in self.special):
            return [(text, None)]
        longest_first = sorted(self.special, key=len, reverse=True)
        parts = re.split("(" + "|".join(map(re.escape, longest_first)) + ")", text)
        return [(parts[i], self.special[parts[i + 1]] if i + 1 < len(parts) else None) for i in range(0, len(parts), 2)]


def read_vocabulary(path: str) -> ByteLevelVocabulary:
    """Read a vocabulary on Spark's driver; jobs broadcast it (a few MB, whatever the data's size)."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    return ByteLevelVocabulary.from_json(content) if path.endswith(".json") else ByteLevelVocabulary.from_ranks(content)
