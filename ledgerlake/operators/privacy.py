"""Redaction of personal data in free-text notes before they leave the warehouse.

Patterns (e-mail, IBAN, card, phone, other long digit runs) are replaced with entity tokens, and
so are the account's own client names and addresses, matched as literal text ignoring case. The
terms that occur in a note are found by a join and applied as one quoted alternation, longest
first, so a term that contains another is replaced whole.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IBAN = r"\b[A-Za-z]{2}[0-9]{2}[A-Za-z0-9]{10,30}\b"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
PHONE = r"(?<![0-9+])\+?\(?[0-9](?:[ .()-]*[0-9]){9,10}(?![0-9])"
BANK = r"(?<![0-9])[0-9]{8,17}(?![0-9])"

#: Characters that a client term is looked up by; shorter terms than SHORT are not replaced.
SHORT, LONG = 3, 8

# All kinds are looked for in one pass, so replaced text is never searched again. Where several begin at
# the same place, e-mails come first, then known terms, then digit patterns from the most specific on.
PATTERNS = [("IBAN", IBAN), ("CARD", CARD), ("PHONE", PHONE), ("BANK", BANK)]


def _quoted_alternation(terms: Column) -> Column:
    """Alternation of terms quoted literally, longest first; NULL when there are none."""
    ordered = F.array_sort(
        F.array_distinct(terms),
        lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a)).otherwise(
            F.when(a < b, -1).when(a > b, 1).otherwise(0)
        ).cast("int"),
    )
    quoted = F.transform(ordered, lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.when(F.size(ordered) > 0, F.concat(F.lit("(?i:"), F.array_join(quoted, "|"), F.lit(")")))


def client_terms(clients: DataFrame, min_len: int = SHORT) -> DataFrame:
    """(account_id, term, is_name): names and addresses of each account's live clients, trimmed, at least
    ``min_len`` characters."""
    e = clients.select("account_id", F.explode("info").alias("e"))
    both = F.array(F.struct(F.col("e.name").alias("term"), F.lit(True).alias("is_name")), F.struct(F.col("e.address").alias("term"), F.lit(False).alias("is_name")))
    terms = e.select("account_id", F.explode(both).alias("t")).select("account_id", F.regexp_replace("t.term", r"^\s+|\s+$", "").alias("term"), "t.is_name")
    return terms.filter(F.length("term") >= min_len).distinct()


def _folded(text: str | Column) -> Column:
    """A-Z in lower case, as the patterns ignore case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def terms_in_notes(notes: DataFrame, terms: DataFrame) -> DataFrame:
    """(invoice_id, account_id, terms): for each note the terms that may occur in it.

    A term is looked up by its first LONG characters, or SHORT ones if it has no more, among all stretches of
    that length in the account's notes. So a note meets only terms that begin like a part of it, however many
    clients the account has. Both sides are shuffled: the stretches take a hundred times the notes' own size,
    which is what a choice of the join by size would go by.
    """
    text = _folded("notes")

    def stretches(size: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(places, lambda i: F.substring(text, i, F.lit(size)))

    pieces = F.array_distinct(F.concat(stretches(SHORT), stretches(LONG)))
    start = F.substring(_folded("term"), F.lit(1), F.when(F.length("term") < LONG, SHORT).otherwise(LONG))
    found = notes.select("invoice_id", "account_id", F.explode(pieces).alias("start")).join(terms.withColumn("start", start).hint("merge"), ["account_id", "start"])
    return found.groupBy("invoice_id", "account_id").agg(F.collect_set(F.struct("term", "is_name")).alias("terms"))


def redact_notes(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per live invoice with a non-blank note: the note with entities replaced, the number
    of replacements, and ``failed`` (the note is withheld) when it could not be processed."""
    notes = invoices.filter(F.col("notes").rlike(r"\S")).select(F.col("id").alias("invoice_id"), "account_id", "notes")
    known = terms_in_notes(notes, client_terms(clients)).select(F.col("invoice_id").alias("of_invoice"), F.col("account_id").alias("of_account"), "terms")
    j = notes.join(known.hint("merge"), F.col("invoice_id").eqNullSafe(F.col("of_invoice")) & (F.col("account_id") == F.col("of_account")), "left")
    occurring = lambda names: F.transform(F.filter("terms", lambda t: (t.is_name == names) & F.contains(_folded("notes"), _folded(t.term))), lambda t: t.term)
    j = j.withColumn("name_re", _quoted_alternation(occurring(True))).withColumn("addr_re", _quoted_alternation(occurring(False)))
    kinds = [("EMAIL", F.lit(EMAIL)), ("LOCATION", F.col("addr_re")), ("PERSON", F.col("name_re")), *((token, F.lit(p)) for token, p in PATTERNS)]
    j = j.withColumn("any", F.concat_ws("|", *[F.concat(F.lit("(?:"), p, F.lit(")")) for _, p in kinds]))

    def token(found: Column) -> Column:
        is_kind = lambda p: F.coalesce(F.regexp_like(found, F.concat(F.lit("^(?:"), p, F.lit(")$"))), F.lit(False))
        return F.coalesce(*[F.when(is_kind(p), F.lit(f"[{name}]")) for name, p in kinds], F.lit("[BANK]"))

    j = j.withColumn("found", F.regexp_extract_all("notes", F.col("any"), F.lit(0))).withColumn("between", F.split("notes", F.col("any"), -1))
    text = F.array_join(F.transform("between", lambda part, i: F.concat(part, F.when(i < F.size("found"), token(F.get("found", i))).otherwise(""))), "")
    text = F.when(F.size("found") == 0, F.col("notes")).otherwise(text)
    count = F.size("found")
    out = j.select("invoice_id", "account_id", text.alias("redacted_notes"), count.cast("bigint").alias("entity_count"))
    return out.withColumn("failed", F.col("redacted_notes").isNull()).withColumn(
        "entity_count", F.when(F.col("failed"), F.lit(None).cast("bigint")).otherwise(F.col("entity_count"))
    )
