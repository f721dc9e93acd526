import json

from ledgerlake.operators import documents as D
from tests.conftest import snapshot


def test_invoice_from_extended_json(spark):
    raw = (
        '{"_id":"i1","AccountId":"A1","Date":{"$date":{"$numberLong":"1704067200000"}},'
        '"TotalAmount":{"$numberDecimal":"120.50"},"Items":[{"Name":"Mowing"},{"Name":""}],"Client":{"CatalogId":"AB-12"}}'
    )
    row = D.build_invoices(snapshot(spark, [("invoices", raw)])).collect()[0]
    assert row.line_item_count == 2
    assert row.item_names == ["Mowing"]
    assert row.client_id == "AB-12"
    assert row.account_id == "a1"
    assert row.total_amount == 120.5
    assert str(row.date) == "2024-01-01 00:00:00"


def test_rejects_repeats_and_deletes(spark):
    live = '{"_id":"i1","AccountId":"a","IsDeleted":false,"Status":{"$numberInt":"1"},"MailStatus":3}'
    gone = '{"_id":"i2","AccountId":"a","IsDeleted":true}'
    lines = snapshot(spark, [("invoices", live), ("invoices", live), ("invoices", gone), ("invoices", ""), ("invoices", "[1]"), ("invoices", '{"_id": "x", trunc')])
    inv = D.build_invoices(lines).collect()
    assert [r.id for r in inv] == ["i1"]
    assert inv[0].status == "Paid" and inv[0].mail_status == "MarkedAsSent" and inv[0].sent_method == "Manual"
    counts, quarantine = D.snapshot_rejects(lines)
    c = counts.collect()[0]
    assert (c.lines, c.not_json, c.repeated, c.accepted) == (6, 3, 1, 2)
    assert quarantine.count() == 3


def test_junk_values_become_null(spark):
    raw = json.dumps({"_id": "i1", "AccountId": "a", "TotalAmount": "abc", "Date": {"$date": {"$numberLong": "-2208988800000"}},
                      "CreatedTime": {"$date": "2024-02-03T04:05:06Z"}, "Items": "junk"})
    r = D.build_invoices(snapshot(spark, [("invoices", raw)])).collect()[0]
    assert r.total_amount is None and r.date is None
    assert str(r.created_time) == "2024-02-03 04:05:06"
    assert r.line_item_count == 0 and r.item_names == []


def test_clients_keys_and_deleted(spark):
    docs = [
        ("clients", '{"_id":"acc|AB-CD","AccountId":"ACC","Info":[{"Name":"X LLC","Address":" 1 Main "}]}'),
        ("clients", '{"_id":"acc|ef","AccountId":"acc","DeletedAt":{"$date":"2024-01-01T00:00:00Z"}}'),
    ]
    rows = D.build_clients(snapshot(spark, docs)).collect()
    assert len(rows) == 1 and rows[0].client_key == "abcd" and rows[0].info[0].address == " 1 Main "


def test_text_that_looks_like_json_stays(spark):
    names = ["[2] Mowing", "[] box", "{} x", "[1, 2] fence panels", "[2]", "{}", '{"a": 1}', ' [x]', 'a, "[b]"']
    invoice = json.dumps({"_id": "[i]", "AccountId": "a", "Notes": "[3]", "ClientId": {"x": 1}, "Items": [{"Name": n, "Quantity": 1, "UnitPrice": 2} for n in names] + [{"Name": ["x"]}]})
    lines = snapshot(spark, [
        ("invoices", invoice), ("clients", json.dumps({"_id": "a|[b]", "AccountId": "a", "Info": [{"Name": "[N]", "Address": "{home}"}], "Email": "[e]"})),
        ("accounts", json.dumps({"_id": "a", "BusinessName": "{B}", "Onboarding": {"TeamSize": "[1-2]", "JobMix": ["[x]", "y"]}})),
    ])
    r = D.build_invoices(lines).collect()[0]
    assert (r.id, r.notes, r.client_id, r.item_names, r.line_item_count) == ("[i]", "[3]", None, names, 10)
    assert [x.item_name for x in D.build_line_items(lines).orderBy("position").collect()] == [*names, None]
    c = D.build_clients(lines).collect()[0]
    assert (c.client_key, c.info[0].name, c.info[0].address, c.email) == ("[b]", "[N]", "{home}", "[e]")
    a = D.build_accounts(lines).collect()[0]
    assert (a.business_name, a.team_size, a.job_mix) == ("{B}", "[1-2]", ["[x]", "y"])
