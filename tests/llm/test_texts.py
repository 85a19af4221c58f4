"""Languages, personal data, pages and chats over small made-up rows."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import known_languages
from funnelkit.llm.chat import expand_replies, read_turns, unescape
from funnelkit.llm.html_text import best_region, extract_text, learn_weights, main_text
from funnelkit.llm.language import fit, identify_language, train
from funnelkit.llm.pii import formed_spans, mentions, personal_data, redact

WORDS = {"en": "the and with house water reading morning thing", "de": "und der nicht straße wasser schön morgen über", "fr": "les dans être maison leçon matin après où"}


def sentences(rng, lang, n):
    return [" ".join(rng.choices(WORDS[lang].split(), k=12)) for _ in range(n)]


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(1)
    model = fit([t for k in WORDS for t in sentences(rng, k, 20)], [k for k in WORDS for _ in range(20)])
    rows = [(k, t, 0) for k in WORDS for t in sentences(rng, k, 10)] + [("und", None, 0), ("und", "12 ?", 0), ("und", "", 0)]
    df = spark.createDataFrame(rows, "truth string, text string, language int")
    assert identify_language(df, model).where("truth <> language.lang OR language.score NOT BETWEEN 0 AND 1").count() == 0


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(None, "de"), ("hallo", None)], "text string, lang string")
    assert {r[0] for r in identify_language(df, train(df)).select("language.lang").collect()} == {"und"}


def test_every_language_is_learned_before_any_has_two_texts(spark):
    # Made-up languages, each with letters of its own.
    rows = [(chr(0x4E00 + 50 * i) * 20 + " " * n, f"l{i:03}") for i in range(250) for n in range(3)]
    assert len(train(spark.createDataFrame(rows, "text string, lang string"), max_rows=250).languages) == 250


def test_documents_without_any_known_language_are_kept(spark):
    docs = spark.createDataFrame([(1, "hallo", None), (2, "12 ?", None), (3, None, None), (4, "", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in known_languages(spark, docs, "").collect()] == [(1, "hallo", None)]


def test_known_forms():
    text = "a@@b.co @x.org@y.net 300.1.1.1 1.2.3.4.5 card 4111 1111 1111 1111 +1 (202) 555-0100 +12"  # made up
    assert [(k, text[a:b]) for k, a, b in formed_spans(text)] == [
        ("email", "x.org@y.net"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0100")]
    assert formed_spans("7" * 50_000) == []


def test_a_long_text_full_of_identifiers():
    # Made-up addresses, every second one without its local part.
    found = mentions("to ab@mail.example or @mail.example, " * 40_000)
    assert [m["kind"] for m in found] == ["email"] * 40_000 + [None] * 40_000
    assert found[40_000]["value"] == "@mail.example"


def test_contexts_hold_whole_words_and_short_values_count():
    long = "x" * 5000
    found = mentions(f"{long} code 42. {long}1 {' ' * 900}7")  # made up
    assert [(m["context"], m["value"]) for m in found] == [(f"{long} code", "42"), ("code 0.", f"{long}1"), (f"0. {long}0", "7")]


def test_short_identifiers_are_found_by_their_context(spark):
    # Made-up contacts: one phone is an extension of three digits.
    rows = [(i, f"please call +49 30 1234{i:04} today") for i in range(20)] + [(20, "please call 117 today"), (21, "take bus 117 home")]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("learned") > 0)
    assert [(r["doc_id"], [tuple(x) for x in r["learned"]]) for r in found.collect()] == [(20, [("phone", 12, 15)])]


def test_contexts_find_identifiers_without_a_known_form(spark):
    # Made-up contacts: most have a plain address, two hide it.
    rows = [(i, f"please write to user{i}@mail.example today") for i in range(20)]
    rows += [(20, "please write to user20(at)mail today"), (21, "room 4711 is free"), (22, None), (23, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data(docs)
    learned = {r[0]: [tuple(s) for s in r[1]] for r in found.where(F.size("learned") > 0).select("doc_id", "learned").collect()}
    assert learned == {20: [("email", 16, 30)]}
    assert found.count() == 24
    clean = docs.join(found, "doc_id").select("doc_id", redact(docs["text"], F.concat("formed", "learned")).alias("t"))
    texts = dict(map(tuple, clean.collect()))
    assert (texts[0], texts[20], texts[21], texts[22]) == ("please write to [EMAIL] today",) * 2 + ("room 4711 is free", None)
    assert personal_data(docs.limit(0)).count() == 0


def test_numbers_in_groups_are_found_whole(spark):
    # Made-up numbers: those with a country code teach the context, the others are written in groups.
    numbers = ["0171 2345678", "030 1234567", "(030) 123-4567", "0171 / 234 56 78"]
    rows = [(i, f"please call +49 171 23456{i:02}, thanks") for i in range(40)] + [(40 + i, f"please call {n}, thanks") for i, n in enumerate(numbers)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.join(personal_data(docs), "doc_id").select(redact(docs["text"], F.concat("formed", "learned")))
    assert {r[0] for r in found.collect()} == {"please call [PHONE], thanks"}
    values = [m["value"] for m in mentions("at 0171 2345678 10.0.0.1 5 77. 12 user20 45678") if not m["kind"]]
    assert values == ["0171 2345678", "2345678", "5 77", "77", "12", "user20", "45678"]


PAGE = "<html><head><title>T</title></head><body><nav><ul><li><a>Home</a></li></ul></nav>{}<footer>&copy; us all here</footer></body></html>"


def test_main_text_with_references_breaks_and_unclosed_tags(spark):
    learn = [PAGE.format("<article><h1>Head</h1><p>Some words of <b>text</b> here<p>and more</p></article>")] * 5
    pages = [(1, PAGE.format("<article><h1>A &amp;  B</h1><p>one<br>two <b>th</b>ree<script>x('</p>')</script><p>four</p>"), 0), (2, None, 0), (3, "", 0)]
    out = extract_text(spark.createDataFrame(pages, "id int, html string, text int"), learn_weights(learn))
    assert dict(out.select("id", "text").collect()) == {1: "A & B\none two three\nfour", 2: "", 3: ""}


def test_all_text_of_the_region_is_kept_whatever_the_sample_shows():
    weights = learn_weights([PAGE.format("<div class=menu><ul><li>many menu words</ul></div><article><h1>Head</h1><p>Some words of text</p></article>")] * 5)
    body = ("<p class='lead'>lead</p><h2>part</h2><p>one</p><ul><li>first<li>second</ul><p>two</p><blockquote>quote</blockquote>"
            "<pre>code</pre><table><tr><td>cell</td></tr></table>{}")
    lines = "lead part one first second two quote code cell".split()
    assert main_text(PAGE.format(f"<article>{body.format('<ul><li>last</ul>')}</article>"), weights).split() == [*lines, "last"]
    assert main_text(PAGE.format(f"<form><div>{body.format('')}</div></form>"), {"p": 5.0}).split() == lines
    assert main_text(PAGE.format(f"<div class=story>{'long text ' * 50}</div>"), weights).split() == ["long", "text"] * 50


def test_labels_reach_past_headers_and_asides_in_the_article():
    page = PAGE.format("<article><header><h1>Head</h1></header><p>one two</p><aside><p>skip</p></aside><p>three</p></article><div class=ad>buy</div>")
    weights = learn_weights([page] * 5)
    assert weights["p"] > 0 > weights["div.ad"]
    assert main_text(page, weights) == "Head\none two\nthree"


def test_best_region_matches_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        x = [rng.randint(-5, 5) for _ in range(rng.randrange(9))]
        a, b = best_region(x)
        assert sum(x[a:b]) == max((sum(x[i:j]) for i in range(len(x)) for j in range(i, len(x) + 1)), default=0)


def test_every_reply_becomes_an_example_and_texts_read_back(spark):
    # Made-up turns that imitate the template's own marks.
    odd = "a|b\\|<|end|><|user|>\\"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", "ok"), (1, 4, "u|>", "x"), (2, 0, None, "alone")]
    out = expand_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = out.withColumns({"turns": read_turns(F.col("text")), "reply": unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))})
    one, two, three = got.where("conv_id = 1").orderBy("example").collect()
    assert (one["reply"], two["reply"], three["reply"], three["whole"]) == (odd, "ok", "", True)
    assert [tuple(t) for t in three["turns"]] == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    assert [len(x["turns"]) for x in (one, two, three)] == [2, 4, 5]
    assert [tuple(t) for t in got.where("conv_id = 2").first()["turns"]] == [("", "alone")]
