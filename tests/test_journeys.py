"""Visits, shared credit, keywords, tags and expected clicks: reference SQL, brute force on made-up logs, and their laws."""

import math
import random
from collections import Counter, defaultdict

import pytest

from funnelkit.operators import clicks, journeys
from funnelkit.plans import campaign_jobs
from funnelkit.schemas import LOG_SCHEMA

MINUTE, HOUR = journeys.MINUTE_MS, journeys.HOUR_MS
START = 1_772_380_800_000


def log(spark, rows):
    """A log table of made-up rows, given as dicts."""
    return spark.createDataFrame([tuple(r.get(name) for name in LOG_SCHEMA.names) for r in rows], LOG_SCHEMA)


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    times = [0, 30 * MINUTE, 60 * MINUTE, 90 * MINUTE + 1, 24 * HOUR - 1, 24 * HOUR + 1]
    asked = [dict(log_id=f"r{i}", user_id="u", log_ts=START + t) for i, t in enumerate(times)]
    asked += [asked[0], dict(log_id="r0", user_id="u", log_ts=START + 5 * HOUR), dict(log_id="x", user_id="u"),
              dict(log_id="y", log_ts=START), dict(log_id="z", user_id="", log_ts=START), dict(user_id="u", log_ts=START + 9 * HOUR)]
    # A time before 1970 is odd but has its place in the order too.
    asked += [dict(log_id="o1", user_id="old", log_ts=-1), dict(log_id="o2", user_id="old", log_ts=30 * MINUTE - 1)]
    acted = [dict(log_id="a", user_id="u", log_ts=START + 90 * MINUTE + 2, action_type=3), dict(log_id="b", user_id="u", log_ts=START + 120 * MINUTE, action_type=9)]
    out = journeys.user_visits(log(spark, asked), log(spark, []), log(spark, acted))
    got = {(r["user_id"], r["visit_start"]): (r["visit_end"], r["requests"], r["downloads"], r["first_download"]) for r in out.collect()}
    assert got == {
        ("u", START): (START + 60 * MINUTE, 3, 0, None),
        ("u", START + 90 * MINUTE + 1): (START + 120 * MINUTE, 1, 1, START + 90 * MINUTE + 2),
        ("u", START + 24 * HOUR - 1): (START + 24 * HOUR + 1, 2, 0, None),
        ("old", -1): (30 * MINUTE - 1, 2, 0, None)}


@pytest.mark.parametrize("window", [0, 1, 72])
def test_credit_equals_all_pairs_compared(spark, window):
    pick = random.Random(window)
    # Few users, apps and places, and times on whole half hours, so that ties and both ends of the window occur often.
    asked = [dict(log_id=str(i), user_id=pick.choice(["hot", "hot", "u", "", None]), app_id=pick.choice([1, 1, 2, None]),
                  campaign_id=pick.choice([1, 2, None]), media_id=pick.choice([1, None]),
                  log_ts=pick.choice([None] + [START + pick.randrange(200) * HOUR // 2] * 9)) for i in range(600)]
    seen = [dict(refer_log_id=str(pick.randrange(700))) for _ in range(500)] + [dict()]
    acted = [dict(refer_log_id=str(pick.randrange(700)), action_type=pick.choice([1, 3, 3]),
                  log_ts=pick.choice([None] + [START + pick.randrange(250) * HOUR // 2] * 9)) for _ in range(400)]
    got_at = {}
    for a in acted:
        if a["action_type"] == 3 and a["log_ts"] is not None:
            got_at[a["refer_log_id"]] = min(a["log_ts"], got_at.get(a["refer_log_id"], a["log_ts"]))
    usable = [r for r in asked if r["user_id"] and r["app_id"] is not None and r["log_ts"] is not None]
    shown = {s.get("refer_log_id") for s in seen}
    place = lambda r: (r["campaign_id"], r["media_id"])
    assisted, own, credit = Counter(), Counter(), defaultdict(float)
    for d in usable:
        at = got_at.get(d["log_id"])
        before = [place(c) for c in usable if at is not None and c["log_id"] in shown and (c["user_id"], c["app_id"]) == (d["user_id"], d["app_id"])
                  and 0 <= at - c["log_ts"] <= window * HOUR]
        assisted.update(set(before))
        own.update({place(d)} & set(before))
        for p in before:
            credit[p] += 1 / len(before)
    rows = journeys.shared_download_credit(log(spark, asked + asked[:50]), log(spark, seen), log(spark, acted), window).collect()
    assert {(r[0], r[1]): (r[2], r[3], round(r[4], 9)) for r in rows} == {p: (n, own[p], round(credit[p], 9)) for p, n in assisted.items()}


def test_keywords_differ_by_all_but_case_and_outer_spaces(spark):
    words = [" Chat ", "cHAT", "ch at", "\tchat", "CHÂT", "châT", "  ", "", None]
    asked = [dict(log_id=str(i), user_id=u, search_keywords=w, is_matched=m)
             for i, (w, u, m) in enumerate((w, u, m) for w in words for u, m in [("a", 0), ("a", None), ("", 0), ("b", 1)])]
    days = spark.createDataFrame([("CHAT ", 4, 10), ("chat", None, None), ("other", 1, 1), (None, 1, 1), ("ch at", 0, 5)],
                                 "keyword string, clicks bigint, cost bigint")
    rows = campaign_jobs.campaigns.keyword_opportunities(log(spark, asked), days).collect()
    # A capital letter beyond A-Z stays another letter.
    assert {tuple(r) for r in rows} == {("chat", 8, 6, 1, 4, 10, 2.5), ("ch at", 4, 3, 1, 0, 5, None), ("\tchat", 4, 3, 1, 0, 0, None),
                                        ("chÂt", 4, 3, 1, 0, 0, None), ("chât", 4, 3, 1, 0, 0, None)}


def error(rows):
    return sum(-math.log(r["p"] if r["clicked"] else 1 - r["p"]) for r in rows) / len(rows)


def test_expected_clicks_match_the_best_simple_predictor(spark, sf):
    day = "2026-03-08"
    scored = campaign_jobs.click_prediction(spark, sf, day).withColumnRenamed("click_probability", "p").collect()
    tables = [spark.read.parquet(f"{sf}/{name}.parquet") for name in ("ad_requests", "ad_actions")]
    known = clicks.request_clicks(*tables).collect()
    past, new = [r for r in known if r["report_date"] < day], [r for r in known if r["report_date"] == day]
    assert {r["log_id"]: r["clicked"] for r in scored} == {r["log_id"]: r["clicked"] for r in new} and len(scored) == len(new) >= 1000
    usual, errors = sum(r["clicked"] for r in past) / len(past), []
    for feature in ("is_matched", "campaign_id", "creative_id", "media_id", "ad_pos_id"):
        asked, clicked = Counter(r[feature] for r in past), Counter(r[feature] for r in past if r["clicked"])
        errors.append(error([dict(clicked=r["clicked"], p=(clicked[r[feature]] + 20 * usual) / (asked[r[feature]] + 20)) for r in new]))
    assert error(scored) <= 1.05 * min(errors)


def test_clicks_of_the_scored_day_change_no_probability(spark, odd, scratch):
    requests, actions = [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("ad_requests", "ad_actions")]
    day = "2026-03-06"
    new = clicks.request_clicks(requests, actions).where(f"report_date = '{day}'").select("log_id")
    fewer = actions.join(new, actions["refer_log_id"] == new["log_id"], "left_anti")
    out = [{r[0]: r[1:] for r in campaign_jobs.run_click_prediction(requests, a, day, f"{scratch}/clicks-{i}").collect()} for i, a in enumerate((actions, fewer))]
    assert out[0].keys() == out[1].keys() and sum(r[0] for r in out[0].values()) > 0 == sum(r[0] for r in out[1].values())
    assert all(0 < out[0][k][1] < 1 and abs(out[0][k][1] - out[1][k][1]) < 1e-6 for k in out[0])


def test_days_without_a_past_and_pasts_without_clicks(spark, scratch):
    asked = [dict(log_id=str(i), log_ts=START + i * 24 * HOUR, is_matched=1) for i in range(3)] + [dict(log_id="n")]
    job = lambda day, name: [tuple(r) for r in campaign_jobs.run_click_prediction(
        log(spark, asked), log(spark, [dict(refer_log_id="2", action_type=1)]), day, f"{scratch}/model-{name}").collect()]
    assert job("2026-03-02", "first") == [("0", 0, None)]
    (only,) = job("2026-03-04", "last")
    assert only[:2] == ("2", 1) and 0 < only[2] < 0.01
    assert job("2026-03-09", "none") == []
