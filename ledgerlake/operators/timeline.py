"""Activity timelines from successive versions of invoice and estimate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import enums, extjson as X
from ledgerlake.operators.documents import sent_method
from ledgerlake.operators.finance import received_total_decimal

# Estimate status moves a user can make; anything else is flagged.
ALLOWED_ESTIMATE_MOVES = [
    ("Draft", "Sent"), ("Sent", "Approved"), ("Approved", "Done"), ("Draft", "Approved"),
    ("Draft", "Canceled"), ("Sent", "Canceled"), ("Approved", "Canceled"), ("Sent", "Draft"),
]


def with_unlogged(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """The change log and, as their first version, those invoices and estimates of the snapshot ``lines``
    (collection, raw) of which it has no readable one. Invoices date from their creation, estimates from
    the day they bear."""
    readable = F.col("collection").isin("invoices", "estimates") & F.try_parse_json("raw").isNotNull()
    own = X.struct_of("raw", ["_id", "CreatedTime", "Date"])
    at = F.when(F.col("collection") == "invoices", F.col("own.CreatedTime")).otherwise(F.col("own.Date"))
    documents = lines.filter(readable).select("collection", "raw", own.alias("own")).select(
        "collection", F.col("own._id").alias("doc_id"), F.lit(1).cast("bigint").alias("version"), X.bounded(X.timestamp(at)).alias("changed_at"), "raw"
    )
    logged = changes.filter(readable).select("collection", "doc_id")
    unlogged = documents.filter(F.col("doc_id").isNotNull()).join(logged, ["collection", "doc_id"], "left_anti")
    columns = ["collection", "doc_id", "version", "changed_at", "raw"]
    return changes.select(*columns).unionByName(unlogged.select(*columns))


def typed_versions(changes: DataFrame) -> DataFrame:
    """Each document version once, with the fields that the timeline compares, from a change log of
    (collection, doc_id, version, changed_at, raw). Versions whose text is cut off are left out, so the
    next readable one is compared with the last readable one."""
    fields = X.struct_of("raw", ["AccountId", "Status", "MailStatus", "SentMethod", "ReceivedPayments"])
    d = changes.filter(F.col("collection").isin("invoices", "estimates") & F.try_parse_json("raw").isNotNull())
    d = d.dropDuplicates(["collection", "doc_id", "version"]).select("collection", "doc_id", "version", "changed_at", fields.alias("f")).select("*", "f.*")
    invoice = F.col("collection") == "invoices"
    status, mail_status = X.integer("Status"), enums.decode(X.integer("MailStatus"), enums.MAIL_STATUS)
    return d.select(
        F.when(invoice, "invoice").otherwise("estimate").alias("doc_type"),
        F.col("doc_id").alias("id"),
        F.lower(X.string("AccountId")).alias("account_id"),
        "version",
        F.col("changed_at").alias("version_at"),
        F.when(invoice, enums.decode(status, enums.INVOICE_STATUS)).otherwise(enums.decode(status, enums.ESTIMATE_STATUS)).alias("status"),
        mail_status.alias("mail_status"),
        F.when(invoice, sent_method("SentMethod", mail_status)).alias("sent_method"),
        F.when(invoice, received_total_decimal("ReceivedPayments").cast("double")).alias("received_total"),
    )


def document_timeline(versions: DataFrame, payment_step: float = 1.0) -> DataFrame:
    """Events between consecutive versions of each document.

    ``versions``: doc_type, id, account_id, version, version_at, status, mail_status, sent_method,
    received_total. Emits ``created`` for the first version, a change event per field whose value
    moved (from/to), and ``payment`` when an invoice becomes PaidByCard or its received total moves
    by more than ``payment_step``. Estimate status moves outside the allowed set are flagged.
    """
    w = Window.partitionBy("doc_type", "id").orderBy("version")
    v = versions.withColumn("_n", F.row_number().over(w))
    for c in ["status", "mail_status", "sent_method", "received_total"]:
        v = v.withColumn(f"_prev_{c}", F.lag(c).over(w))
    first = v.filter(F.col("_n") == 1)
    later = v.filter(F.col("_n") > 1)
    created = first.select("doc_type", "id", "account_id", F.col("version_at").alias("at"), F.lit("created").alias("event"),
                           F.lit(None).cast("string").alias("from_value"), F.col("status").alias("to_value"))
    parts = [created]
    for c in ["status", "mail_status", "sent_method"]:
        parts.append(
            later.filter(~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))).select(
                "doc_type", "id", "account_id", F.col("version_at").alias("at"), F.lit(f"{c}_changed").alias("event"),
                F.col(f"_prev_{c}").alias("from_value"), F.col(c).alias("to_value"),
            )
        )
    paid = (F.col("doc_type") == "invoice") & (
        ((F.col("status") == "PaidByCard") & ~F.col("_prev_status").eqNullSafe(F.lit("PaidByCard")))
        | (F.abs(F.coalesce(F.col("received_total"), F.lit(0.0)) - F.coalesce(F.col("_prev_received_total"), F.lit(0.0))) > payment_step)
    )
    parts.append(
        later.filter(paid).select(
            "doc_type", "id", "account_id", F.col("version_at").alias("at"), F.lit("payment").alias("event"),
            F.col("_prev_received_total").cast("string").alias("from_value"), F.col("received_total").cast("string").alias("to_value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, b in ALLOWED_ESTIMATE_MOVES])
    unexpected = (F.col("doc_type") == "estimate") & (F.col("event") == "status_changed") & ~F.array_contains(
        allowed, F.concat_ws(">", F.coalesce("from_value", F.lit("")), F.coalesce("to_value", F.lit("")))
    )
    return out.withColumn("unexpected", unexpected)
