"""Persons behind shared phones and emails, against a plain union of sets."""

import time
from hashlib import sha256

import pytest

from funnelkit.operators.components import connected_components
from funnelkit.operators.identity import unified_customers
from funnelkit.plans import identity_jobs


def smallest_of_each(links):
    """Union-find: the smallest member of each one's component."""
    up = {}

    def top(x):
        up.setdefault(x, x)
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        up[high] = low
    return {x: top(x) for x in up}


def plain_identifiers(source, line):
    """The phone and the email of a line, as they are identified."""
    fields = (line if source == "payments" else line.replace('"', "")).split("\t")
    if source == "members":
        return [k + f for k, f in zip("pe", fields) if f] if len(fields) >= 2 else []
    if len(fields) != 49 if source == "crm" else len(fields) < 5:
        return []
    phone, email = (fields[1], fields[6]) if source == "crm" else fields[3:5]
    phone = phone[2:] if len(phone) > 11 else phone
    email = "".join(c.lower() if "A" <= c <= "Z" else c for c in email)
    return [k + sha256(v.encode()).hexdigest() for k, v in (("p", phone if len(phone) == 11 else ""), ("e", email)) if v]


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_persons_equal_a_union_of_sets(spark, request, tables):
    folder, found, links = request.getfixturevalue(tables), {}, []
    for source in ("crm", "payments", "members"):
        table = source.removesuffix("s") + "_lines"
        for row in spark.read.parquet(f"{folder}/{table}.parquet").select("line").collect():
            ids = plain_identifiers(source, row["line"])
            links += [(ids[0], ids[-1])] if ids else []
            for i in ids:
                found.setdefault(i, set()).add(source)
    person = smallest_of_each(links)
    out = identity_jobs.unified_customers(spark, folder).collect()
    expected = {(i, person[i], *(int(s in sources) for s in ("crm", "payments", "members"))) for i, sources in found.items()}
    assert len(out) == len(expected) and set(map(tuple, out)) == expected


def test_long_chains_and_common_identifiers_finish(spark):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(1000)]
    common = [(f"h{i:05}", "hub") for i in range(20_000)]
    links = chain + common + [("z", "z"), ("y", "x"), ("x", "y")]
    begun = time.monotonic()
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links[::-1], "a string, b string")).collect()}
    assert found == smallest_of_each(links)
    assert time.monotonic() - begun < 180


def test_no_lines(spark):
    lines = spark.createDataFrame([], "line string")
    assert unified_customers(lines, lines, lines).count() == 0
