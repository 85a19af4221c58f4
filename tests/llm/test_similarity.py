"""Near copies, benchmark passages and components against brute force over small made-up texts."""

import random

import pytest

from funnelkit.llm.components import connected_components
from funnelkit.llm.decontamination import find_overlaps, remove_contaminated, words_hit
from funnelkit.llm.ngram_join import keep_one_of_each, similar_texts


def made_up_docs():
    """Families of edited copies, exact copies, short, empty and null texts."""
    rng, docs = random.Random(5), []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            docs.append(" ".join(copy))
    docs += [docs[0], docs[0].upper(), "one two", "One\ttwo", "", " ", None, None, "a a a a a a a"]
    return list(enumerate(docs))


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected_groups(docs):
    sets, group = {i: shingles(t) for i, t in docs}, {i: i for i, _ in docs}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("group_rows", [2000, 3])
def test_groups_match_brute_force_also_when_cut_into_parts(spark, group_rows):
    docs = made_up_docs()
    found = similar_texts(spark.createDataFrame(docs, "doc_id long, text string"), group_rows=group_rows, broadcast_rows=0 if group_rows == 3 else 10)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected_groups(docs)


def test_one_of_each_group_stays_with_all_columns(spark):
    df = spark.createDataFrame([(3, "a b c d e f", 1), (1, "A b c d e f", 2), (2, None, 3)], "doc_id long, text string, component_id int")
    assert sorted(map(tuple, keep_one_of_each(df).collect())) == [(1, "A b c d e f", 2), (2, None, 3)]
    assert keep_one_of_each(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).selectExpr("id a", "id + 1 b")
    assert {r["component"] for r in connected_components(edges).collect()} == {1}


ITEMS = [(1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"), (2, "short item"), (2, "short item"), (3, None), (4, "?!")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_copied_passages(spark, block_bytes):
    long = "Alpha, beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    docs = [(1, f"intro {long} end"), (2, "alpha beta gamma delta epsilon zeta eta theta iota"), (3, f"a SHORT-item {long} {long}"), (4, None), (5, "")]
    found = find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string"), block_bytes=block_bytes)
    rows = {r[0]: r[1:] for r in found.select("doc_id", "overlap.n_words", words_hit(found["overlap.hits"]), "overlap.items", "overlap.longest.words").collect()}
    assert rows == {1: (14, 12, ["1"], 12), 2: (9, 0, [], None), 3: (27, 26, ["1", "2"], 12), 4: (0, 0, [], None), 5: (0, 0, [], None)}


def test_removal_keeps_clean_documents_and_columns(spark):
    docs = spark.createDataFrame([(1, "a short item"), (2, "clean"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert sorted(r[0] for r in remove_contaminated(docs, items).collect()) == [2, 3]
    assert remove_contaminated(docs, items.limit(0)).count() == 3
