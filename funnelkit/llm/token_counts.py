"""Token counts by rank-synchronous merging.

The distinct unseen words of a batch lie one after another in a single array of symbols. Each step finds the
lowest-ranked pair of every word and applies it to all words at once; a word without mergeable pairs is finished and
leaves the array. What is left of each word is its number of tokens.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from funnelkit.llm.batches import column_function
from funnelkit.llm.byte_vocab import SPLIT, ByteVocab

_NONE = np.int64(1) << 60


class TokenCounter:
    """Counts tokens of texts, remembering the counts of recent short words (a bounded number)."""

    def __init__(self, vocab: ByteVocab, window: int = 4096, kept_words: int = 1_000_000) -> None:
        # Beside the lookahead a window must hold at least one token, or no count would ever be final.
        self.vocab, self.window, self.limit = vocab, max(window, 2 * vocab.lookahead + max(map(len, vocab.token_bytes))), kept_words
        pairs = np.fromiter(vocab.pair_ranks, np.int64, len(vocab.pair_ranks))
        order = np.argsort(pairs)
        self.keys = np.append(pairs[order], np.iinfo(np.int64).max)
        self.values = np.append(np.fromiter(vocab.pair_ranks.values(), np.int64, len(pairs))[order], _NONE)
        self.first = np.array(vocab.byte_ids, dtype=np.int64)
        self.sizes = np.array([len(b) for b in vocab.token_bytes])
        self.findall = regex.compile(SPLIT).findall
        self.known: dict[str, int] = {}

    def __reduce__(self):
        return TokenCounter, (self.vocab, self.window, self.limit)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 20 | right
        at = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[at] == pairs, self.values[at], _NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The surviving symbols of all pieces, and the number of the piece that each belongs to."""
        symbols = self.first[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ranks = np.full(len(symbols), _NONE)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done_symbols, done_owner = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(starts, append=len(symbols))
            best = np.repeat(lowest, lengths)
            finished = best == _NONE
            if finished.any():
                done_symbols.append(symbols[finished])
                done_owner.append(owner[finished])
                going = ~finished
                symbols, owner, ranks, best = symbols[going], owner[going], ranks[going], best[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == best)
            # In a run of one symbol every second pair is merged, from the left.
            run = np.cumsum(np.diff(at, prepend=-2) != 1) - 1
            run_start = at[np.flatnonzero(np.diff(run, prepend=-1))]
            at = at[(at - run_start[run]) % 2 == 0]
            symbols[at] = best[at] & 0xFFFFF
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            ranks[at] = ranks[at + 1]
            moved = np.cumsum(keep)[at] - 1
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            touched = np.concatenate([moved, moved[moved > 0] - 1])
            touched = touched[touched + 1 < len(symbols)]
            touched = touched[owner[touched] == owner[touched + 1]]
            ranks[touched] = self._ranks(symbols[touched], symbols[touched + 1])
        owner = np.concatenate([*done_owner, np.empty(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([*done_symbols, np.empty(0, np.int64)])[order], owner[order]

    def _long_piece(self, piece: bytes) -> int:
        """Count a long piece window by window: tokens with the needed lookahead behind them are final."""
        count, start = 0, 0
        while len(piece) - start > self.window:
            symbols, _ = self.merge([piece[start : start + self.window]])
            ends = np.cumsum(self.sizes[symbols])
            final = int(np.searchsorted(ends, self.window - self.vocab.lookahead, side="right"))
            count += final
            start += int(ends[final - 1])
        return count + len(self.merge([piece[start:]])[0])

    def _learn(self, words: list[str]) -> dict[str, int]:
        pieces = [[p.encode() for p in self.findall(w)] for w in words]
        flat = [p for ps in pieces for p in ps]
        counts = np.zeros(len(flat), dtype=np.int64)
        short = [i for i, p in enumerate(flat) if len(p) <= self.window]
        if short:
            counts[short] = np.bincount(self.merge([flat[i] for i in short])[1], minlength=len(short))
        for i, p in enumerate(flat):
            if len(p) > self.window:
                counts[i] = self._long_piece(p)
        totals = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum([0, *map(len, pieces)])
        return dict(zip(words, (totals[ends[1:]] - totals[ends[:-1]]).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. A space before anything but white space starts a piece, so texts are cut there."""
        special, split_texts = [0] * len(texts), []
        for i, text in enumerate(texts):
            words: list[str] = []
            for is_special, part in self.vocab.sections(text):
                if is_special:
                    special[i] += 1
                else:
                    head, *rest = re.split(r" (?=\S)", part) if re.search(r" (?:\s|$)", part) else part.split(" ")
                    words.append(head)
                    words += map(" ".__add__, rest)
            split_texts.append(words)
        if len(self.known) > self.limit:
            self.known = {}
        unseen = list({w for words in split_texts for w in words}.difference(self.known))
        learned = self._learn(unseen)
        self.known.update(learned)
        get = self.known.__getitem__
        totals = [n + sum(map(get, words)) for n, words in zip(special, split_texts)]
        for word in [w for w in unseen if len(w) > 64]:
            del self.known[word]
        return totals


def count_tokens(df: DataFrame, vocab_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of ``text`` as column ``count`` (replacing a column of that name).

    Null and empty texts have none; special tokens inside a text count as one, none are added. The vocabulary goes to
    the executors as a broadcast of the file's fixed size.
    """
    counter = df.sparkSession.sparkContext.broadcast(TokenCounter(ByteVocab.read(df.sparkSession, vocab_file)))

    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count([t or "" for t in texts.to_pylist()]), pa.int64())

    return df.withColumn(count, column_function(counts, "bigint", df[text]))
