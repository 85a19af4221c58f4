import pytest

QUERIES = [
    "first_request_per_id", "dedupe_actions", "request_facts", "funnel_wide", "attach_impressions",
    "collapse_actions", "decode_actions", "valid_requests", "valid_referrals", "backfill_request_times",
    "funnel_by_action", "funnel_engaged", "user_funnel_reports", "funnel_report_extended", "funnel_detail_rows",
    "rejected_log_rows",
]


def test_valid_and_rejected_requests_add_up(spark, sf):
    from funnelkit.operators import logs
    from funnelkit.plans.common import ad_logs
    requests, impressions, actions = ad_logs(spark, sf)
    rejected = logs.rejected_log_rows(requests, impressions, actions)
    assert logs.valid_requests(requests).count() + rejected.where("kind = 'request'").count() == requests.count()
    strict = logs.valid_referrals(actions, strict=True).count()
    assert strict + rejected.where("kind = 'action'").count() == actions.count()
