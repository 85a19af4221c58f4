"""Personal data found by fixed forms and by bootstrapped contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their form. These seeds teach which words stand before
an identifier of their kind: patterns and the values they introduce make up a graph that is scored in rounds, so a pattern
counts as reliable when most of its values are seeds or are also introduced by other reliable patterns. Reliable patterns
then find identifiers that have no known form.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.batches import column_function

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word from its first digit or @ on; a word that begins with a number goes on over further groups of digits.
_TELLING = re.compile(r"""(?<![^\s("'\[+])[0-9]++(?:\)?(?: ?[/-] ?|[ .])?\(?[0-9]++)*+\S*|[0-9@]\S*""")
_SPACE = re.compile(r"\s")
_WORD = re.compile(r"\S+")
_MENTIONS = "array<struct<kind:string,start:int,stop:int,context:string,value:string>>"
_MENTION_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                                    ("context", pa.string()), ("value", pa.string())]))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def formed_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data of a known form, by kind and then start."""
    out, end = [], 0
    for m in _DOMAIN.finditer(text):
        before = text[end : m.start()]
        size = len(before) - len(before.rstrip(_LOCAL))
        if size:
            out.append(("email", m.start() - size, m.end()))
        end = m.end() if size else m.start() + 1
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _context(text: str, start: int, words: int) -> str:
    """The words before a place, lower-cased, with digits made equal."""
    reach = 40 * words
    while True:
        # The first word of the piece may be cut, so it must not be among those taken.
        before = text[max(0, start - reach) : start].split()
        if len(before) > words or reach >= start:
            return re.sub(r"[0-9]+", "0", " ".join(before[-words:]).lower())
        reach *= 4


def mentions(text: str, words: int = 2) -> list[dict]:
    """Seeds, and as mentions without a kind all other words that hold a digit or an @; only these can be discovered.

    Numbers written in groups are one mention. Their later groups are also mentions of their own, as the first group may
    belong to the words before them.
    """
    if not _TELLING.search(text):
        return []
    seeds = formed_spans(text)
    others: list[tuple[int, int]] = []
    taken, last = sorted((a, b) for _, a, b in seeds), 0
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for m in _TELLING.finditer(text):
        start = m.start() - len(_SPACE.split(text[last : m.start()])[-1])
        last, run = m.end(), None
        for word in _WORD.finditer(text, start, last):
            before = bisect_left(starts, word.end())
            if before and reach[before - 1] > word.start():
                run = None
            elif run is None:
                run = len(others)
                others.append(word.span())
            else:
                others[run] = (others[run][0], word.end())
                others.append(word.span())
    ends = ((a, a + len(text[a:b].rstrip(".,;:!?)\"'"))) for a, b in others)
    found = seeds + [(None, a, b) for a, b in ends if b > a]
    return [{"kind": k, "start": a, "stop": b, "context": _context(text, a, words), "value": text[a:b]} for k, a, b in found]


def learn_patterns(found: DataFrame, least_seeds: int = 5, confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """Reliable patterns (``context``, ``kind``, ``confidence``) from rows of mentions.

    Confidence is the mean score of a pattern's distinct values. Seeds score 1; another value scores by the other patterns
    that introduce it, never by the pattern in question, so a pattern can't confirm itself.
    """
    edges = found.where("context <> ''").select("context", "value", "kind").distinct()
    totals = edges.groupBy("context").agg(F.count_distinct("value").alias("n"))
    seeds = edges.where("kind IS NOT NULL").groupBy("context", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= least_seeds)
    patterns = seeds.join(totals, "context").withColumn("confidence", F.least(F.col("seeds") / F.col("n"), F.lit(0.999))).checkpoint()
    unseen = edges.where("kind IS NULL").select("context", "value")
    for _ in range(rounds):
        told = unseen.join(patterns, "context").withColumn("doubt", F.log(1 - F.col("confidence")))
        all_doubt = told.groupBy("value", "kind").agg(F.sum("doubt").alias("all_doubt"))
        scored = told.join(all_doubt, ["value", "kind"]).withColumn("score", 1 - F.exp(F.col("all_doubt") - F.col("doubt")))
        gained = scored.groupBy("context", "kind").agg(F.sum("score").alias("gained"))
        better = F.least((F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("n"), F.lit(0.999))
        patterns = patterns.join(gained, ["context", "kind"], "left").withColumn("confidence", better).drop("gained").checkpoint()
    best = F.row_number().over(Window.partitionBy("context").orderBy(F.desc("confidence"), "kind"))
    kept = patterns.where(F.col("confidence") >= confidence).withColumn("_n", best).where("_n = 1")
    return kept.select("context", "kind", "confidence")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``key``, ``formed`` and ``learned`` spans as arrays of structs ``kind``, ``start``, ``stop``.

    Positions count code points, ends are exclusive. Null and empty texts have no spans. Keys must be unique. The texts are
    read once; what is found is written to the checkpoint folder.
    """
    find = lambda texts: pa.array([mentions(t or "") for t in texts.to_pylist()], _MENTION_TYPE)
    staged = docs.select(F.col(key).alias("_key"), column_function(find, _MENTIONS, docs[text]).alias("found")).checkpoint()
    each = staged.select("_key", F.inline("found"))
    patterns = learn_patterns(each)
    learned = each.where("kind IS NULL").drop("kind").join(patterns, "context")
    learned = learned.groupBy("_key").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "stop"))).alias("learned"))
    span = lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["stop"].alias("stop"))
    formed = F.transform(F.filter("found", lambda m: m["kind"].isNotNull()), span)
    out = staged.select("_key", formed.alias("formed")).join(learned, "_key", "left")
    return out.select(F.col("_key").alias(key), "formed", F.coalesce("learned", F.array().cast("array<struct<kind:string,start:int,stop:int>>")).alias("learned"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; what overlaps an earlier span goes with it."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda s, x: F.struct(
        F.when(x["start"] >= s["at"], F.concat(s["done"], F.substr(text, s["at"] + 1, x["start"] - s["at"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(s["done"]).alias("done"),
        F.greatest(s["at"], x["stop"]).alias("at"))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, step, lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1)))).otherwise(text)
