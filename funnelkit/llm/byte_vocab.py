"""A byte-level BPE vocabulary in the ``tokenizers`` JSON format: bytes, merges, special tokens and text splitting."""

from __future__ import annotations

import json
from collections.abc import Iterator

import regex

#: How the byte-level scheme splits text before merging: contractions, words, numbers, symbols, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


def _byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte: itself where it is visible Latin-1, else the next free code from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteVocab:
    """Merges and tokens of one vocabulary file, with the lookahead that its merge list needs."""

    def __init__(self, file_text: str) -> None:
        spec = json.loads(file_text)
        byte_of = _byte_characters()
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes: list[bytes] = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [0] * 256
        for c, b in byte_of.items():
            self.byte_ids[b] = vocab[c]
        merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.lookahead = sufficient_lookahead(merges, self.token_bytes)
        #: Both parts of a merge in one integer, to its rank and the new token in one integer.
        self.pair_ranks = {a << 20 | b: rank << 20 | new for (a, b), (rank, new) in merges.items()}

    @classmethod
    def read(cls, spark, path: str) -> ByteVocab:
        """Read the vocabulary file through Spark, or from the machine that starts the job if Spark has no such file."""
        from pathlib import Path

        if Path(path).exists():
            return cls(Path(path).read_text(encoding="utf-8"))
        return cls(spark.read.text(path, wholetext=True).first()[0])

    def sections(self, text: str) -> Iterator[tuple[bool, str]]:
        """The text cut at special tokens: (is special, part)."""
        if not any(s in text for s in self.special):
            yield False, text
            return
        for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text):
            if part:
                yield part in self.special, part


def sufficient_lookahead(merges: dict[tuple[int, int], tuple[int, int]], token_bytes: list[bytes]) -> int:
    """Bytes after a token that decide it, whatever follows them.

    What follows can change a token only through a chain of merges: a merge that happens or not decides whether its
    left part is still free for a later merge with its own left neighbour, and so on. Ranks rise along a chain, so the
    longest one is found by going through the merges from the last to the first. ``reach[s]`` is the most bytes that
    a chain can span to the left of a symbol that begins like ``s``.
    """
    parts = {new: pair for pair, (_, new) in merges.items()}
    reach: dict[int, int] = {}
    longest = 0
    for (left, right), _ in sorted(merges.items(), key=lambda x: -x[1][0]):
        span = len(token_bytes[left]) + reach.get(left, 0)
        longest = max(longest, span)
        begins = right
        while True:
            reach[begins] = max(reach.get(begins, 0), span)
            if begins not in parts:
                break
            begins = parts[begins][0]
    return longest + max(map(len, token_bytes))
