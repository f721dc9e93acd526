import datetime as dt

from ledgerlake.operators.retention import active_months, cohort_retention, invoice_funnel, lifecycle

SCHEMA = "event_type string, event_time timestamp, account_id_full string, platform_user_id string, master_user_id string"


def _events(spark, rows):
    return spark.createDataFrame([(kind, dt.datetime(2024, *at), who, who, None) for kind, who, *at in rows], SCHEMA)


def test_cohorts_and_states_cover_every_month(spark):
    rows = [("invoice_sent", "a", 1, 5), ("invoice_sent", "a", 1, 9), ("invoice_sent", "b", 1, 31), ("invoice_sent", "a", 4, 1), ("invoice_sent", "c", 2, 1), ("invoice_sent", None, 6, 1), ("opened", "a", 2, 1)]
    active = active_months(_events(spark, rows), "invoice_sent")
    got = {(r.cohort.month, r.months_since): (r.people, r.returned, r.share) for r in cohort_retention(active).collect()}
    assert got == {(1, 0): (2, 2, 1.0), (1, 1): (2, 0, 0.0), (1, 2): (2, 0, 0.0), (1, 3): (2, 1, 0.5), (2, 0): (1, 1, 1.0), (2, 1): (1, 0, 0.0), (2, 2): (1, 0, 0.0)}
    states = {(r.month.month, r.state): r.people for r in lifecycle(active).collect()}
    assert len(states) == 16
    assert {k: n for k, n in states.items() if n} == {(1, "new"): 2, (2, "new"): 1, (2, "dormant"): 2, (3, "dormant"): 1, (4, "resurrected"): 1}
    assert lifecycle(active.limit(0)).count() == cohort_retention(active.limit(0)).count() == 0


def test_funnel_takes_the_next_event_in_time(spark):
    rows = [
        ("invoice_sent", "a", 1, 10, 8), ("invoice_created", "a", 1, 10, 9), ("invoice_sent", "a", 1, 10, 11), ("payment_received", "a", 2, 9, 9),
        ("invoice_created", "b", 1, 1), ("invoice_sent", "b", 1, 5), ("payment_received", "b", 2, 1),  # paid after 31 days
        ("invoice_created", "c", 3, 1),
    ]
    got = {(r.month.month, r.step): r[2:] for r in invoice_funnel(_events(spark, rows)).collect()}
    assert got[1, "invoice_created"] == (2, 1.0, 1.0, None)
    assert got[1, "invoice_sent"] == (2, 1.0, 1.0, 49.0)  # 2 and 96 hours
    assert got[1, "payment_received"] == (1, 0.5, 0.5, 30 * 24 - 2.0)
    assert got[3, "invoice_sent"] == (0, 0.0, 0.0, None) and got[3, "payment_received"] == (0, 0.0, None, None)
