"""Byte-level BPE encoding and decoding as streaming transducers.

Encoding reads bytes in small chunks and emits a token as soon as it is stable: once the merge list's sufficient
lookahead has been read behind it, nothing that follows can change it. Memory is bounded by that lookahead, however
long a piece without white space is. Decoding feeds token bytes to an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import re
from array import array
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.batches import column_function
from funnelkit.llm.byte_vocab import SPLIT, ByteVocab

_NONE = 1 << 60
_ODD_SPACE = re.compile(r" (?:\s|$)")
_WORD = re.compile(r" (?=\S)")


class Transducer:
    """Encodes one piece of text fed chunk by chunk."""

    def __init__(self, vocab: ByteVocab) -> None:
        self.vocab = vocab
        self.pending = b""

    def feed(self, chunk: bytes) -> list[int]:
        """Take more bytes; return the tokens that have become stable."""
        self.pending += chunk
        settled = len(self.pending) - self.vocab.lookahead
        if settled <= 0:
            return []
        out, end = [], 0
        for token in merge(self.vocab, self.pending):
            if end + len(self.vocab.token_bytes[token]) > settled:
                break
            out.append(token)
            end += len(self.vocab.token_bytes[token])
        self.pending = self.pending[end:]
        return out

    def finish(self) -> list[int]:
        """The tokens of what is left, now that nothing follows."""
        rest, self.pending = self.pending, b""
        return merge(self.vocab, rest)


def merge(vocab: ByteVocab, piece: bytes) -> list[int]:
    """Apply the lowest-ranked merge, leftmost first, until none is left."""
    get, ids = vocab.pair_ranks.get, [vocab.byte_ids[b] for b in piece]
    pairs = [get(a << 20 | b, _NONE) for a, b in zip(ids, ids[1:])]
    while pairs:
        best = min(pairs)
        if best == _NONE:
            break
        i, new = pairs.index(best), best & 0xFFFFF
        ids[i] = new
        del ids[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = get(new << 20 | ids[i + 1], _NONE)
        if i:
            pairs[i - 1] = get(ids[i - 1] << 20 | new, _NONE)
    return ids


class Codec:
    """Encoder and decoder of one vocabulary, keeping the tokens of recent short words in a bounded number of bytes."""

    def __init__(self, vocab: ByteVocab, chunk_bytes: int = 1024, kept_bytes: int = 96 << 20) -> None:
        self.vocab, self.chunk, self.limit = vocab, chunk_bytes, kept_bytes
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.findall = regex.compile(SPLIT).findall

    def __reduce__(self):
        return Codec, (self.vocab, self.chunk, self.limit)

    def _keep(self, word: str, packed: bytes) -> None:
        if len(word) <= 32:
            # A place in the table takes about 100 bytes beside the word and its tokens.
            self.held += getsizeof(word) + getsizeof(packed) + 100
            if self.held > self.limit:
                self.known.clear()
                self.held = 0
            self.known[word] = packed

    def _piece(self, piece: str) -> list[int]:
        data, machine = piece.encode(), Transducer(self.vocab)
        ids = [x for i in range(0, len(data), self.chunk) for x in machine.feed(data[i : i + self.chunk])]
        return ids + machine.finish()

    def _word(self, word: str) -> bytes:
        """Packed ids of the text between two places where a space starts a new piece."""
        known, ids = self.known, b""
        for piece in [word] if word[1:].isalpha() and word[0] == " " else self.findall(word):
            packed = known.get(piece)
            if packed is None:
                packed = array("i", self._piece(piece)).tobytes()
                self._keep(piece, packed)
            ids += packed
        if word not in known:
            self._keep(word, ids)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text. A space before anything but white space always starts a piece, so the text is cut
        there first and the ids of frequent words are looked up."""
        out: list[bytes] = []
        get, word_ids = self.known.get, self._word
        for special, part in self.vocab.sections(text):
            if special:
                out.append(np.int32(self.vocab.special[part]).tobytes())
                continue
            first, *rest = _WORD.split(part) if _ODD_SPACE.search(part) else part.split(" ")
            out.append(word_ids(first))
            out += [get(w) or word_ids(w) for w in map(" ".__add__, rest)]
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray, batch: int = 1 << 16) -> str:
        """Text of the tokens; bytes that are no UTF-8 become replacement characters, unknown ids nothing."""
        table, machine = self.vocab.token_bytes, codecs.getincrementaldecoder("utf-8")("replace")
        parts = []
        for i in range(0, len(ids), batch):
            part = ids[i : i + batch]
            if part.min() < 0 or part.max() >= len(table):
                part = part[(part >= 0) & (part < len(table))]
            parts.append(machine.decode(b"".join(map(table.__getitem__, part.tolist()))))
        return "".join(parts) + machine.decode(b"", final=True)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.empty(0, np.int32)])))


def encode_text(df: DataFrame, vocab_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as an array column ``ids`` (replacing a column of that name).

    Null and empty texts give an empty array. Special tokens inside a text become their ids; none are added. The
    vocabulary goes to the executors as a broadcast of the file's fixed size.
    """
    codec = df.sparkSession.sparkContext.broadcast(Codec(ByteVocab.read(df.sparkSession, vocab_file)))

    def encode(texts: pa.Array) -> pa.Array:
        return _lists([codec.value.encode(t or "") for t in texts.to_pylist()])

    return df.withColumn(ids, column_function(encode, "array<int>", df[text]))


def decode_ids(df: DataFrame, vocab_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of the token ids as column ``text`` (replacing a column of that name); null ids give an empty text."""
    codec = df.sparkSession.sparkContext.broadcast(Codec(ByteVocab.read(df.sparkSession, vocab_file)))

    def decode(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.fill_null(-1).to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([codec.value.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return df.withColumn(text, column_function(decode, "string", df[ids]))


def round_trip(df: DataFrame, vocab_file: str, text: str = "text", ids: str = "token_ids", back: str = "decoded") -> DataFrame:
    """Add the token ids of ``text`` and the text that they decode to (replacing columns of these names).

    The same as ``encode_text`` and then ``decode_ids``, but in one function, so that each core holds the vocabulary once.
    """
    codec = df.sparkSession.sparkContext.broadcast(Codec(ByteVocab.read(df.sparkSession, vocab_file)))

    def both(texts: pa.Array) -> pa.Array:
        encoded = [codec.value.encode(t or "") for t in texts.to_pylist()]
        decoded = pa.array(map(codec.value.decode, encoded), pa.string())
        return pa.StructArray.from_arrays([_lists(encoded), decoded], ["ids", "back"])

    found = df.withColumn("_coded", column_function(both, "ids array<int>, back string", df[text]))
    return found.withColumns({ids: F.col("_coded.ids"), back: F.col("_coded.back")}).drop("_coded")
