import datetime as dt

from ledgerlake.operators.timeline import document_timeline, typed_versions, with_unlogged


def test_events_between_versions(spark):
    t = dt.datetime(2024, 1, 1)
    v = spark.createDataFrame(
        [("invoice", "i1", "a", 1, t, "NotPaid", "Sent", "Email", 0.0), ("invoice", "i1", "a", 2, t + dt.timedelta(days=1), "Paid", "Opened", "Email", 100.0),
         ("estimate", "e1", "a", 1, t, "Draft", None, None, None), ("estimate", "e1", "a", 2, t + dt.timedelta(days=1), "Done", None, None, None)],
        "doc_type string, id string, account_id string, version long, version_at timestamp, status string, mail_status string, sent_method string, received_total double",
    )
    ev = sorted((r.id, r.event, r.from_value, r.to_value, r.unexpected) for r in document_timeline(v).collect())
    assert ev == [
        ("e1", "created", None, "Draft", False),
        ("e1", "status_changed", "Draft", "Done", True),
        ("i1", "created", None, "NotPaid", False),
        ("i1", "mail_status_changed", "Sent", "Opened", False),
        ("i1", "payment", "0.0", "100.0", False),
        ("i1", "status_changed", "NotPaid", "Paid", False),
    ]


def test_versions_are_read_once_and_cut_off_ones_are_skipped(spark):
    t = dt.datetime(2024, 1, 1)
    paid = '{"_id": "i", "AccountId": "ACC", "Status": {"$numberInt": "2"}, "MailStatus": 2, "ReceivedPayments": [{"Amount": {"$numberDecimal": "12.50"}}]}'
    rows = [
        ("invoices", "i", 1, t, '{"_id": "i", "AccountId": "ACC", "Status": 0}'), ("invoices", "i", 1, t, '{"_id": "i", "AccountId": "ACC", "Status": 0}'),
        ("invoices", "i", 2, t, '{"_id": "i", "AccountId": "ACC", "Status": 1, "Mai'), ("invoices", "i", 3, t, paid),
        ("estimates", "e", 1, t, '{"_id": "e", "Status": 1}'), ("estimates", "e", 2, t, None), ("jobs", "j", 1, t, "{}"),
    ]
    versions = typed_versions(spark.createDataFrame(rows, "collection string, doc_id string, version long, changed_at timestamp, raw string"))
    got = sorted((r.id, r.account_id, r.event, r.from_value, r.to_value) for r in document_timeline(versions).collect())
    assert got == [
        ("e", None, "created", None, "Draft"),
        ("i", "acc", "created", None, "NotPaid"),
        ("i", "acc", "mail_status_changed", None, "Opened"),
        ("i", "acc", "payment", "0.0", "12.5"),
        ("i", "acc", "sent_method_changed", None, "Email"),
        ("i", "acc", "status_changed", "NotPaid", "PaidByCard"),
    ]


def test_documents_missing_from_the_log_come_from_the_snapshot(spark):
    t = dt.datetime(2024, 1, 1)
    changes = [("invoices", "new", 1, t, '{"_id": "new", "Status": 0}'), ("invoices", "new", 2, t, '{"_id": "new", "Status": 1}'), ("estimates", "cut", 1, t, '{"_id": "cu')]
    day = '{"$date": "2020-05-01T10:00:00Z"}'
    lines = [
        ("invoices", '{"_id": "new", "Status": 1}'), ("invoices", f'{{"_id": "old", "AccountId": "ACC", "Status": 1, "CreatedTime": {day}}}'),
        ("estimates", f'{{"_id": "new", "Status": 1, "Date": {day}}}'), ("estimates", '{"_id": "cut", "Status": 1}'), ("invoices", '{"_id": "br'), ("clients", '{"_id": "c"}'),
    ]
    log = spark.createDataFrame(changes, "collection string, doc_id string, version long, changed_at timestamp, raw string")
    versions = typed_versions(with_unlogged(log, spark.createDataFrame(lines, "collection string, raw string")))
    got = sorted((r.doc_type, r.id, r.event, r.at and r.at.year) for r in document_timeline(versions).collect())
    assert got == [
        ("estimate", "cut", "created", None), ("estimate", "new", "created", 2020),
        ("invoice", "new", "created", 2024), ("invoice", "new", "status_changed", 2024), ("invoice", "old", "created", 2020),
    ]
