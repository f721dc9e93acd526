import datetime as dt
from decimal import Decimal

from ledgerlake.operators import identity as I


def test_document_links_normalise_guids_within_account(spark):
    inv = spark.createDataFrame(
        [("AB-CD", "acc1", "C-1"), ("ef01", "acc2", None)], "id string, account_id string, client_id string"
    )
    clients = spark.createDataFrame(
        [("acc1|c1", "acc1", "c1", [], None), ("acc2|c1", "acc2", "c1", [], None)],
        "id string, account_id string, client_key string, info array<struct<name:string,address:string>>, email string",
    )
    estimates = spark.createDataFrame([("e2", "acc1", "abcd"), ("e1", "acc1", "ABCD"), ("e3", "acc2", "abcd")], "id string, account_id string, invoice_id string")
    payments = spark.createDataFrame(
        [(2, "ACC1", 3, 1, "A-B-C-D", Decimal("10.00")), (1, "acc1", 4, 1, "abcd", Decimal("5.00")), (3, "acc1", 3, 2, "abcd", Decimal("7.00"))],
        "id bigint, account_id string, status int, entity_type int, entity_id string, amount decimal(18,2)",
    )
    rows = {r.invoice_id: r for r in I.link_documents(inv, clients, estimates, payments).collect()}
    a = rows["AB-CD"]
    assert a.client_found is True and a.estimate_ids == ["e1", "e2"] and a.payment_order_ids == [1, 2] and a.paid_by_orders == Decimal("10.00")
    b = rows["ef01"]
    assert b.client_found is False and b.estimate_ids == [] and b.paid_by_orders is None


def test_canonical_link_prefers_first_link_then_earliest(spark):
    links = spark.createDataFrame(
        [("m1", "p-late", "p-late", 1, "invoices", True, dt.datetime(2024, 2, 1), False),
         ("m1", "p-early", "p-early", 1, "invoices", False, dt.datetime(2023, 1, 1), False),
         ("m2", "q1", "q1", 3, "invoices", False, None, False), ("m2", "q0", "q0", 3, "invoices", False, dt.datetime(2024, 1, 1), False)],
        "master_user_id string, platform_user_id string, public_id string, platform bigint, product string, is_first_link boolean, created_at timestamp, user_deleted boolean",
    )
    canon = {(r.master_user_id, r.public_id): r.first_link_platform_user_id for r in I.canonical_identity(links).collect()}
    assert canon[("m1", "p-early")] == "p-late" and canon[("m2", "q1")] == "q0"
    owners = {r.platform_user_id: r for r in I.first_owner(links.unionByName(links.limit(0))).collect()}
    assert owners["q1"].owner_master_id == "m2" and owners["q1"].contested is False


def test_subjects_of_every_kind_are_looked_up(spark):
    t = dt.datetime(2024, 6, 1)
    accounts = spark.createDataFrame([("a1", "u1"), ("a2", None)], "account_id string, platform_user_id string")
    users = spark.createDataFrame([("u1", "m", "x@example.com"), ("u2", "m", None), ("u3", None, None)], "platform_user_id string, master_user_id string, email string")
    subs = spark.createDataFrame(
        [("u1", True, "t1", t, "app", "p", "active"), ("u2", True, "t1", t + dt.timedelta(days=9), "app", "p", "active"), ("u2", False, "t2", t, "app", "p", "expired")],
        "platform_user_id string, is_active boolean, original_transaction_id string, expires_at timestamp, app_name string, product_id string, status string",
    )
    events = spark.createDataFrame([("u1", "e1", t, "open"), ("u2", "e2", t, "open"), ("u2", "e3", t, "send")], "platform_user_id string, insert_id string, event_time timestamp, event_type string")
    kinds = [("account", "a1"), ("account", "a2"), ("user", "u1"), ("user", "u2"), ("user", "u3"), ("master", "m"), ("email", "x@example.com"), ("user", "m"), ("user", "u1")]
    found = I.lookup_subjects(spark.createDataFrame(kinds, "kind string, subject string"), accounts, users, subs, events, "2024-07-01 00:00:00", n=2).collect()
    got = {}
    for r in found:
        got.setdefault((r.kind, r.subject), []).append((r.ref, r["at"].day))
    one = [("e1", 1), ("t1", 1)]
    assert {k: sorted(v) for k, v in got.items()} == {
        ("account", "a1"): one, ("user", "u1"): one, ("email", "x@example.com"): one,
        ("user", "u2"): [("e2", 1), ("e3", 1), ("t1", 10)], ("master", "m"): [("e1", 1), ("e2", 1), ("t1", 10)],
    }
