import datetime as dt

from ledgerlake.operators import metrics as M

AS_OF = "2024-07-01 00:00:00"


def _invoices(spark, rows):
    schema = "id string, account_id string, date timestamp, created_time timestamp, total_amount double, line_item_count bigint, item_names array<string>, notes string, client_id string"
    return spark.createDataFrame(rows, schema)


def test_repeat_gap_is_mean_of_spans(spark):
    d0 = dt.datetime(2024, 3, 1)
    rows = [(f"i{k}", "a", d0 + dt.timedelta(days=k), d0, 10.0, 1, ["x"], None, "C-1") for k in (0, 10, 30)]
    rows.append(("j", "a", d0, d0, 10.0, 1, ["x"], None, "c1"))  # same client, other spelling
    rows.append(("k", "a", d0, d0, 10.0, 1, ["x"], None, "other"))
    r = M.repeat_clients(_invoices(spark, rows[:3]), AS_OF).collect()[0]
    assert r.avg_days_between_repeats == 15.0 and r.repeat_customer_ratio == 1.0
    r2 = M.repeat_clients(_invoices(spark, rows), AS_OF).collect()[0]
    assert r2.repeat_customer_ratio == 0.5


def test_addresses_and_b2b(spark):
    clients = spark.createDataFrame(
        [("c1", "a", "k1", [("Incline Homes", " 1 Main St "), ("Bob", "1 MAIN ST\t")], None), ("c2", "a", "k2", [("Ann", "")], None)],
        "id string, account_id string, client_key string, info array<struct<name:string,address:string>>, email string",
    )
    r = M.client_signals(clients).collect()[0]
    assert r.b2b_clients_present is True and r.distinct_addresses == 1 and r.multi_address_work is False


def test_top_names_ties_by_name(spark):
    d = dt.datetime(2024, 1, 1)
    inv = _invoices(spark, [("i1", "a", d, d, 1.0, 3, ["b", "a", "b"], "n", None), ("i2", "a", d, d, 1.0, 1, ["a"], " ", None)])
    r = M.top_values(inv, 2, 2).collect()[0]
    assert [(x.name, x["count"]) for x in r.top_item_names] == [("a", 2), ("b", 2)]
    assert [(x.value, x["count"]) for x in r.top_notes] == [("n", 1)]


def test_metrics_empty_and_deleted_accounts(spark):
    accounts = spark.createDataFrame(
        [("a", "Active", False, False, None), ("d", "Deleted", True, False, None), ("e", "Empty", False, None, None)],
        "account_id string, business_name string, is_deleted boolean, is_technical boolean, created_time timestamp",
    ).fillna(False, ["is_technical"])
    d = dt.datetime(2024, 6, 20)
    inv = _invoices(spark, [("i1", "a", d, d, 100.0, 2, ["x"], None, "c"), ("i2", "d", d, d, 50.0, 1, ["y"], None, "c")])
    est = spark.createDataFrame([], "id string, account_id string, date timestamp, invoice_id string")
    cl = spark.createDataFrame([], "id string, account_id string, client_key string, info array<struct<name:string,address:string>>, email string")
    rows = {r.account_id: r for r in M.account_metrics(accounts, inv, est, cl, AS_OF).collect()}
    assert set(rows) == {"a", "e"}
    assert rows["e"].invoice_count_30d == 0 and rows["e"].avg_invoice_amount is None and rows["e"].top_item_names is None
    assert rows["a"].invoice_count_30d == 1 and rows["a"].avg_invoice_amount == 100.0
    assert [x.name for x in rows["a"].top_item_names] == ["x"]
    assert str(rows["a"].expires_at) == "2024-07-02 00:00:00"
