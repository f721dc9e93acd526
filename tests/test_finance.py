import datetime as dt
import json
from decimal import Decimal

from ledgerlake.operators import documents as D
from ledgerlake.operators import finance as FN
from tests.conftest import snapshot


def _details(spark, doc):
    return D.invoice_documents(snapshot(spark, [("invoices", json.dumps(doc))]))


def test_worked_invoice_example(spark):
    doc = {
        "_id": "i1", "AccountId": "a", "TotalAmount": {"$numberDecimal": "1546.13"},
        "Items": [{"Name": "Work", "UnitPrice": {"$numberDecimal": "150"}, "Quantity": {"$numberInt": "10"}}],
        "Discount": {"Value": 5, "Type": 0}, "Tax": {"PercentValue": {"$numberDouble": "8.5"}, "Type": 0},
        "ReceivedPayments": [{"Amount": {"$numberDecimal": "500"}}],
    }
    r = FN.invoice_totals(_details(spark, doc)).collect()[0]
    assert r.subtotal == Decimal("1500.00") and r.discount == Decimal("75.00")
    assert r.tax == Decimal("121.13") and r.total == Decimal("1546.13")
    assert r.received == Decimal("500.00") and r.amount_due == Decimal("1046.13") and r.drift == Decimal("0.00")


def test_inclusive_tax_is_not_added(spark):
    doc = {"_id": "i2", "AccountId": "a", "Items": [{"UnitPrice": 110, "Quantity": 1, "IsTaxApplied": True}, {"UnitPrice": 50, "Quantity": 1}],
           "Tax": {"PercentValue": 10, "Type": 1}}
    r = FN.invoice_totals(_details(spark, doc)).collect()[0]
    assert r.subtotal == Decimal("160.00") and r.tax == Decimal("10.00") and r.total == Decimal("160.00")


def test_work_counts_total_row(spark):
    jobs = spark.createDataFrame(
        [("j1", False, [("w1", "Scheduled", None), ("w1", "Completed", None), (None, "Skipped", None)]), ("j2", True, [("w2", "Completed", None)])],
        "id string, is_deleted boolean, visits array<struct<worker_id:string,status:string,scheduled_at:timestamp>>",
    )
    rows = {r.worker_id: r for r in FN.work_counts(jobs).collect()}
    assert rows["(total)"].visits == 3 and rows["w1"].scheduled == 1 and rows["w1"].completed == 1
    assert rows[None].skipped == 1 and "w2" not in rows


def test_pnl_buckets(spark):
    inv = spark.createDataFrame(
        [("i1", dt.datetime(2024, 1, 5), "Paid", 10.0, 7), ("i2", dt.datetime(2024, 6, 28), "NotPaid", 5.0, 30), ("i3", dt.datetime(2024, 2, 1), "NotPaid", 1.0, 1)],
        "id string, date timestamp, status string, total_amount double, due_days bigint",
    )
    rows = {(r.period, r.kind): (r.invoices, r.amount) for r in FN.pnl(inv, "2024-01-01", "2024-06-30", "2024-07-01 00:00:00").collect()}
    assert rows[("2024-01", "paid")] == (1, 10.0)
    assert rows[("2024-06", "not_yet_due")] == (1, 5.0)
    assert rows[("2024-02", "overdue")] == (1, 1.0)
    assert rows[("2024-03", "paid")] == (0, 0.0)
    assert rows[("all", "overdue")] == (1, 1.0)


def test_job_status_and_amounts(spark):
    v = "array<struct<worker_id:string,status:string,scheduled_at:timestamp>>"
    jobs = spark.createDataFrame(
        [("j1", "a", "Done", None, "USD", Decimal("10.00"), False, []),
         ("j2", "a", None, "INV-1", "USD", Decimal("20.00"), False, [("w", "Scheduled", dt.datetime(2024, 6, 1))]),
         ("j3", "a", None, None, "USD", Decimal("30.00"), False, [("w", "Scheduled", dt.datetime(2024, 8, 1))]),
         ("j4", "a", None, None, "USD", Decimal("40.00"), False, []),
         ("j5", "a", None, None, "USD", Decimal("50.00"), True, [])],
        f"id string, account_id string, manual_status string, invoice_id string, currency_code string, scope_total decimal(18,2), is_deleted boolean, visits {v}",
    )
    details = spark.createDataFrame(
        [("inv1", "a", "NotPaid", 100.0, '[{"Amount": 30}]')], "id string, account_id string, status string, total_amount double, received_payments_text string"
    )
    js = {r.id: r for r in FN.job_status(jobs, details, "2024-07-01 00:00:00").collect()}
    assert js["j1"].status == "done" and js["j1"].amount == Decimal("10.00")
    assert js["j2"].status == "awaiting_completion" and js["j2"].overdue is True and js["j2"].amount == Decimal("70.00")
    assert js["j3"].status == "scheduled" and js["j3"].overdue is False
    assert js["j4"].status == "unscheduled" and "j5" not in js


def test_one_bad_invoice_stops_no_other(spark):
    item = {"UnitPrice": 110, "Quantity": 1}
    docs = [
        {"_id": "undefined tax", "AccountId": "a", "Items": [item], "Tax": {"PercentValue": -100, "Type": 1}},
        {"_id": "huge payments", "AccountId": "a", "Items": [item], "ReceivedPayments": [{"Amount": 9e15}, {"Amount": 9e15}]},
        {"_id": "huge item", "AccountId": "a", "Items": [{"UnitPrice": 9e11, "Quantity": 9e11}]},
        {"_id": "good", "AccountId": "a", "Items": [item, {"UnitPrice": "junk", "Quantity": 2}], "Tax": {"PercentValue": 10, "Type": 0}},
    ]
    details = D.invoice_documents(snapshot(spark, [("invoices", json.dumps(d)) for d in docs]))
    got = {r.invoice_id: r for r in FN.invoice_totals(details).collect()}
    assert got["undefined tax"].tax is None and got["undefined tax"].total == Decimal("110.00")
    assert got["huge payments"].received is None and got["huge payments"].total == Decimal("110.00")
    assert got["huge item"].subtotal is None and got["huge item"].total is None
    assert got["good"].total == got["good"].amount_due == Decimal("121.00")
