"""Token ids, counts and decoding against the tokenizer library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from funnelkit.llm.bpe import Codec, Transducer, decode_ids, encode_text, merge, round_trip
from funnelkit.llm.byte_vocab import ByteVocab
from funnelkit.llm.token_counts import TokenCounter, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def vocab():
    with open(FILE, encoding="utf-8") as f:
        return ByteVocab(f.read())


def made_up_texts():
    """Random letters, long runs without spaces, odd white space and special tokens."""
    rng = np.random.default_rng(3)
    letters = ["a", "b", "the", "ing", "e", "s", "é", "日", " ", "  ", "\n", "'s", "7", "--", "<|endoftext|>"]
    for size in (0, 1, 7, 60, 900, 5000):
        for part in (letters[:8], letters, ["a"], ["=", "-"], list("etaoinshrdlu")):
            yield "".join(rng.choice(part, size))


def test_ids_counts_and_decoding_match_the_library(library, vocab):
    codec, counter, texts = Codec(vocab), TokenCounter(vocab), list(made_up_texts())
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [codec.encode(t).tolist() for t in texts] == expected
    assert counter.count(texts) == [len(e) for e in expected]
    assert [codec.decode(np.array(e, dtype=np.int32)) for e in expected] == texts


def test_transducer_emits_before_the_end_and_keeps_bounded_memory(vocab):
    piece = ("etaoinshrdlu" * 900).encode()
    machine, out, most = Transducer(vocab), [], 0
    for i in range(0, len(piece), 50):
        out += machine.feed(piece[i : i + 50])
        most = max(most, len(machine.pending))
    assert out
    assert most <= vocab.lookahead + 50 + 128
    assert out + machine.finish() == merge(vocab, piece)


def test_broken_bytes_decode_to_replacement_characters(vocab):
    half = vocab.byte_ids[0xC3]
    assert Codec(vocab).decode(np.array([half, vocab.byte_ids[65], -1, 10**6], dtype=np.int32)) == "�A"


def test_columns_for_null_and_empty_texts_and_clashing_names(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "the end", "x")], "id int, text string, token_ids string")
    ids = encode_text(df, FILE)
    rows = {r["id"]: r for r in count_tokens(decode_ids(ids, FILE), FILE).collect()}
    assert [(len(rows[i]["token_ids"]), rows[i]["decoded"], rows[i]["n_tokens"]) for i in (1, 2, 3)] == [(0, "", 0), (0, "", 0), (2, "the end", 2)]
    assert encode_text(df.limit(0), FILE).count() == 0


def test_round_trip_equals_encoding_and_decoding(spark, library):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*made_up_texts(), None])], "id int, text string, decoded string")
    rows = round_trip(df, FILE).orderBy("id").collect()
    for r in rows:
        assert r["token_ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")
    assert round_trip(df.limit(0), FILE).count() == 0


def test_kept_words_stay_within_their_bytes(vocab, library):
    codec, text = Codec(vocab, kept_bytes=20_000), " ".join(f"word{i} und{i}" for i in range(3000))
    assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(codec.known) < 200


def test_tiny_windows_count_every_token(vocab, library):
    texts = ["etaoinshrdlu" * 400, "=" * 5000, "the"]
    assert TokenCounter(vocab, window=10).count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
