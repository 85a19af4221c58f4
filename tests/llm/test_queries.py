"""The corpus jobs and the pipeline over small tables, against plain versions of what they compute."""

import os
import random
import re
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from funnelkit.llm import queries
from funnelkit.llm.chat import expand_replies

SEPARATORS = [" ", ", ", "\n", "-", ". ", "  "]


def digest(parts):
    return sha256(",".join(map(str, parts)).encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """Made up: texts with benchmark passages, contact data, copies, null and empty rows, and a column that jobs use inside."""
    rng, folder = random.Random(8), f"{scratch}/corpus-tables"
    vocabulary = [f"word{i}" for i in range(60)] + ["über", "日本", "A1", "x"]
    items = [(f"i{i}", " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([30, 12, 10, 9, 3, 1, 40, 25])]
    items += [("i8", items[0][1]), ("i9", None), ("ia", "?!"), ("i0", "word1 word2 word3 word4")]
    secrets = ["a.b+c@mail.example.org", "@@x@y.z", "10.0.0.255", "1.2.3.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
               "+49 (171) 234-5678", "+1 2", "5500000000000004x", "+4111111111111111"]
    texts = []
    for _ in range(150):
        parts = rng.choices(vocabulary, k=rng.choice([3, 40, 200]))
        for source in rng.choices([i[1] for i in items if i[1]], k=rng.choice([0, 0, 1, 3])):
            copied, at = source.split(), rng.randrange(len(parts))
            start = rng.randrange(len(copied))
            parts[at:at] = copied[start : start + rng.choice([5, 10, 11, 40])]
        for secret in rng.choices(secrets, k=rng.choice([0, 0, 2])):
            parts.insert(rng.randrange(len(parts)), secret)
        texts.append("".join(p + rng.choice(SEPARATORS) for p in parts))
    texts += [texts[3], texts[3].upper(), texts[5] + " end", None, "", " ", "?"]
    docs = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), len(t or ""), "x") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, shard string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {d[0]: d[1] for d in docs}, items


def test_benchmark_overlaps(spark, tables):
    folder, docs, items = tables
    split = lambda text: [w.decode() for w in re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())]
    windows = {}
    for name, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(name)
    expected = {}
    for key, text in docs.items():
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                names = windows.get(tuple(words[i : i + size]), ())
                found |= set(names)
                hit |= set(range(i, i + size)) if names else set()
        expected[key] = (len(words), len(hit), len(found), digest(sorted(found)), bool(hit))
    assert {r[0]: tuple(r)[1:6] for r in queries.benchmark_overlaps(spark, folder).collect()} == expected
    assert len({e[2] for e in expected.values()}) > 3


def plain_spans(text):
    """Leftmost matches of each form that pass its test."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    forms = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, form, able in forms for m in re.finditer(form, text or "") if able(m[0])]


def test_personal_data_spans(spark, tables):
    folder, docs, _ = tables
    found = {r["doc_id"]: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert found.keys() == docs.keys()
    for key, text in docs.items():
        spans, row = plain_spans(text), found[key]
        written = [":".join(map(str, s)) for s in spans]
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert row["base_sha256"] == digest(written) and set(written) <= set(row["spans"].split(","))
    assert sum(r["n_card"] + r["n_phone"] for r in found.values()) > 10


def test_token_counts_and_round_trip(spark, tables):
    folder, docs, _ = tables
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in docs.items()}
    trip = {r[0]: tuple(r)[1:] for r in queries.token_round_trip(spark, folder).collect()}
    assert trip == {k: (len(i), digest(i), sha256((docs[k] or "").encode()).hexdigest()) for k, i in ids.items()}
    counts = {r[0]: tuple(r)[1:] for r in queries.token_counts(spark, folder).collect()}
    assert counts == {k: (len((docs[k] or "").encode()), len(i), len(i) > 512) for k, i in ids.items()}


def test_shards_are_even_and_slots_gapless(spark, tables):
    folder, docs, _ = tables
    rows = queries.balanced_shards(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    shards = {s: [r for r in rows if r["shard"] == s] for s in range(16)}
    heaviest = max(r["size"] for r in rows)
    totals = [sum(r["size"] for r in members) for members in shards.values()]
    # Sixteen shards take four cuts, each of which can be off by one document.
    assert max(totals) - min(totals) <= 4 * heaviest
    for members in shards.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    assert all(r["size"] == len((docs[r["doc_id"]] or "").encode()) + 1 for r in rows)


def test_languages_learn_nothing_from_held_out_documents(spark, tables, scratch):
    folder, docs, _ = tables
    from pyspark.sql import functions as F
    found = queries.document_languages(spark, folder)
    table = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    table.withColumn("lang", F.when(held, "other").otherwise(F.col("lang"))).write.parquet(f"{scratch}/other-langs/documents.parquet")
    assert sorted(map(tuple, queries.document_languages(spark, f"{scratch}/other-langs").collect())) == sorted(map(tuple, found.collect()))
    letterless = {k for k, t in docs.items() if not any(c.isalpha() for c in t or "")}
    assert {r["doc_id"] for r in found.collect() if r["lang_pred"] == "und"} == letterless


def test_formatted_conversations_read_back(spark):
    # Made-up turns that hold marks of the format itself.
    talks = {1: [("user", "a|b\\"), ("assistant", "<|end|>"), ("assistant", ""), ("us>er", "x")], 2: [("assistant", "日\n")], 3: [("user", "q")] * 2, 4: [("", "")]}
    rows = [(c, i, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")
    found = {r["conv_id"]: tuple(r)[1:5] for r in queries.digest_examples(expand_replies(turns)).collect()}
    for c, all_turns in talks.items():
        whole, replies = "".join(f"{r}\n{t}\n" for r, t in all_turns), "".join(t for r, t in all_turns if r == "assistant")
        assert found[c] == (len(all_turns), sha256(whole.encode()).hexdigest(), len(replies), sha256(replies.encode()).hexdigest())
    assert queries.digest_examples(expand_replies(turns.limit(0))).count() == 0


def test_pipeline_stages(spark, tables):
    folder, docs, _ = tables
    kept, texts = spark.read.parquet(f"{folder}/documents.parquet").drop("shard"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, folder).checkpoint()
        if name != "tokens":
            assert kept.columns == before.columns
            texts[name] = {r["doc_id"]: r["text"] for r in kept.collect()}
    letters = {k for k, t in docs.items() if any(c.isalpha() for c in t or "")}
    assert texts["language"].keys() == letters
    assert texts["near copies"].keys() <= letters - {150, 151} and 3 in texts["near copies"]
    copied = {r["doc_id"] for r in queries.benchmark_overlaps(spark, folder).where("contaminated").collect()}
    assert texts["benchmark passages"].keys() == texts["near copies"].keys() - copied
    assert texts["personal data"].keys() == texts["benchmark passages"].keys() and not any(plain_spans(t) for t in texts["personal data"].values())
    assert {r["doc_id"] for r in kept.where("intact AND n_tokens > 0").collect()} == texts["personal data"].keys()


def test_pipeline_without_documents(spark, tables, scratch):
    folder, _, _ = tables
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/no-documents/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/no-documents").count() == 0
