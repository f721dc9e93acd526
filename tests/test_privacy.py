import random
import re

from ledgerlake.operators.privacy import redact_notes


def test_redaction_probe(spark):
    # Made-up note, client and contact details for the test.
    inv = spark.createDataFrame(
        [("i1", "a", "Call Vera Lind at (555) 228-9656 or vera.lind@example.org; site 12 Oak Rd, card 4111 1111 1111 1111, acct 123456789"),
         ("i2", "b", "Vera Lind is another account's client"), ("i3", "a", "   ")],
        "id string, account_id string, notes string",
    )
    clients = spark.createDataFrame(
        [("c1", "a", "k", [("  Vera Lind ", "12 Oak Rd"), ("Al", None)], None)],
        "id string, account_id string, client_key string, info array<struct<name:string,address:string>>, email string",
    )
    rows = {r.invoice_id: r for r in redact_notes(inv, clients).collect()}
    assert set(rows) == {"i1", "i2"}
    r = rows["i1"]
    assert r.redacted_notes == "Call [PERSON] at [PHONE] or [EMAIL]; site [LOCATION], card [CARD], acct [BANK]"
    assert r.entity_count == 6 and r.failed is False
    assert rows["i2"].redacted_notes == "Vera Lind is another account's client" and rows["i2"].entity_count == 0


def test_tokens_are_never_searched_again(spark):
    # Made-up note and client for the test.
    inv = spark.createDataFrame([("i1", "a", "Cat at 12 Oak Rd, de89370400440532013000; no more")], "id string, account_id string, notes string")
    clients = spark.createDataFrame([("c1", "a", "k", [("Cat", "12 Oak Rd")], None)], "id string, account_id string, client_key string, info array<struct<name:string,address:string>>, email string")
    assert redact_notes(inv, clients).first().redacted_notes == "[PERSON] at [LOCATION], [IBAN]; no more"


def test_terms_of_large_accounts_equal_one_pattern_of_all(spark):
    # Made-up names; one account has thousands of clients, and names also stand inside other words.
    rng = random.Random(4)
    name = lambda: "".join(rng.choices(["Al", "be", "Ço", "dan", "el", " ", "(x)"], k=rng.randrange(1, 7)))
    info = [(name(), None) for _ in range(3000)]
    clients = spark.createDataFrame([(f"c{i}", "a", "k", [e], None) for i, e in enumerate(info)], "id string, account_id string, client_key string, info array<struct<name:string,address:string>>, email string")
    notes = ["".join(rng.choice([name(), name().upper(), " - "]) for _ in range(8)) for _ in range(60)] + ["ab", "Al"]
    notes = [n for n in notes if n.strip()]
    got = {r.invoice_id: r for r in redact_notes(spark.createDataFrame([(str(i), "a", n) for i, n in enumerate(notes)], "id string, account_id string, notes string"), clients).collect()}
    terms = sorted({n.strip() for n, _ in info if len(n.strip()) >= 3}, key=lambda t: (-len(t), t))
    ignoring_case = "|".join("".join(f"[{c.lower()}{c.upper()}]" if c.isascii() and c.isalpha() else re.escape(c) for c in t) for t in terms)
    want = [re.subn(ignoring_case, "[PERSON]", n) for n in notes]
    assert [(got[str(i)].redacted_notes, got[str(i)].entity_count) for i in range(len(notes))] == want
    assert sum(n for _, n in want) > 100


def test_stretches_of_notes_are_not_broadcast(spark):
    # Made-up note and client for the test.
    inv = spark.createDataFrame([("i1", "a", "Vera Lind called")], "id string, account_id string, notes string")
    clients = spark.createDataFrame([("c1", "a", "k", [("Vera Lind", None)], None)], "id string, account_id string, client_key string, info array<struct<name:string,address:string>>, email string")
    redacted = redact_notes(inv, clients)
    assert redacted.first().redacted_notes == "[PERSON] called"
    assert "Broadcast" not in redacted._jdf.queryExecution().executedPlan().toString()
