"""Typing of document-snapshot collections into warehouse tables.

Every builder takes the ``(collection, raw)`` lines and returns one typed row per live document.
Values are unwrapped from Extended JSON; unreadable values become NULL. Account references are
lower-cased so joins across collections line up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import enums, extjson as X
from ledgerlake.functions.keys import guid
from ledgerlake.sources.snapshot import CORRUPT, documents

INVOICE_FIELDS = [
    "AccountId", "Number", "Date", "CreatedTime", "TotalAmount", "Items", "ClientId", "Client", "Status",
    "MailStatus", "SentMethod", "CurrencyCode", "DueDays", "PaidDate", "MarkAsPaidDate", "ReceivedPayments",
    "Discount", "Tax", "Notes", "IsDeleted",
]
ITEM_FIELDS = ["Name", "UnitPrice", "Quantity", "Discount", "IsTaxApplied"]

ITEM_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("unit_price_text", T.StringType()),
        T.StructField("quantity_text", T.StringType()),
        T.StructField("discount_text", T.StringType()),
        T.StructField("is_tax_applied", T.BooleanType()),
    ]
)


def _alive(deleted_leaf) -> F.Column:
    """Live unless the flag is a JSON true (absent, null or false is alive)."""
    return F.coalesce(X.boolean(deleted_leaf), F.lit(False)) == F.lit(False)


def sent_method(sent_method_leaf, mail_status: F.Column) -> F.Column:
    return F.coalesce(
        enums.decode(X.integer(sent_method_leaf), enums.SENT_METHOD),
        F.when(mail_status.isin("Sent", "Opened"), F.lit("Email")).when(mail_status == "MarkedAsSent", F.lit("Manual")),
    )


def invoice_documents(lines: DataFrame) -> DataFrame:
    """Live invoices with every field reports need: typed scalars plus raw-typed items.

    Items keep their money leaves as text so callers can read them as doubles or as decimals.
    """
    d = documents(lines, "invoices", INVOICE_FIELDS).filter(_alive("IsDeleted"))
    items = X.array_of("Items", ITEM_FIELDS)
    client = X.struct_of("Client", ["CatalogId"])
    mail_status = enums.decode(X.integer("MailStatus"), enums.MAIL_STATUS)
    return d.select(
        F.col("_id").alias("id"),
        F.lower(X.string("AccountId")).alias("account_id"),
        X.bounded(X.timestamp("Date")).alias("date"),
        X.bounded(X.timestamp("CreatedTime")).alias("created_time"),
        X.number("TotalAmount").alias("total_amount"),
        F.coalesce(F.size(items), F.lit(0)).cast("bigint").alias("line_item_count"),
        F.transform(
            F.coalesce(items, F.array().cast(T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS])))),
            lambda it: F.struct(
                X.string(it["Name"]).alias("name"),
                it["UnitPrice"].alias("unit_price_text"),
                it["Quantity"].alias("quantity_text"),
                it["Discount"].alias("discount_text"),
                X.boolean(it["IsTaxApplied"]).alias("is_tax_applied"),
            ),
        ).alias("items"),
        X.string("Notes").alias("notes"),
        F.coalesce(X.string("ClientId"), X.string(client["CatalogId"])).alias("client_id"),
        enums.decode(X.integer("Status"), enums.INVOICE_STATUS).alias("status"),
        X.string("CurrencyCode").alias("currency_code"),
        mail_status.alias("mail_status"),
        sent_method("SentMethod", mail_status).alias("sent_method"),
        X.string("Number").alias("number"),
        X.integer("DueDays").alias("due_days"),
        X.timestamp("PaidDate").alias("paid_date"),
        X.timestamp("MarkAsPaidDate").alias("mark_as_paid_date"),
        F.col("ReceivedPayments").alias("received_payments_text"),
        X.struct_of("Discount", ["Value", "Type"]).alias("discount_leaf"),
        X.struct_of("Tax", ["PercentValue", "Type"]).alias("tax_leaf"),
    )


def build_invoices(lines: DataFrame) -> DataFrame:
    """The invoices table: one row per live invoice."""
    return invoices_of(invoice_documents(lines))


def invoices_of(details: DataFrame) -> DataFrame:
    """The invoices table from typed invoice documents."""
    return details.select(
        "id", "account_id", "date", "created_time", "total_amount", "line_item_count",
        F.filter(F.transform("items", lambda it: it["name"]), lambda n: n.isNotNull() & (n != "")).alias("item_names"),
        "notes", "client_id", "status", "currency_code", "mail_status", "sent_method",
    )


def build_line_items(lines: DataFrame) -> DataFrame:
    """One row per item of each live invoice, unnamed items included."""
    return line_items_of(invoice_documents(lines))


def line_items_of(details: DataFrame) -> DataFrame:
    """The line items table from typed invoice documents."""
    exploded = details.select("id", "account_id", "date", F.posexplode("items").alias("position", "it"))
    quantity = X.number(F.col("it.quantity_text"))
    unit_price = X.number(F.col("it.unit_price_text"))
    return exploded.select(
        F.col("id").alias("invoice_id"),
        F.col("position").cast("int").alias("position"),
        "account_id",
        "date",
        F.col("it.name").alias("item_name"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        X.number(F.col("it.discount_text")).alias("discount"),
        (quantity * unit_price).alias("item_gross"),
        F.coalesce(F.col("it.is_tax_applied"), F.lit(False)).alias("is_tax_applied"),
    )


ESTIMATE_FIELDS = ["AccountId", "Date", "Status", "InvoiceId", "TotalAmount", "MailStatus", "CurrencyCode", "ClientId", "IsDeleted"]


def build_estimates(lines: DataFrame) -> DataFrame:
    """The estimates table with the invoice conversion link."""
    d = documents(lines, "estimates", ESTIMATE_FIELDS).filter(_alive("IsDeleted"))
    return d.select(
        F.col("_id").alias("id"),
        F.lower(X.string("AccountId")).alias("account_id"),
        X.bounded(X.timestamp("Date")).alias("date"),
        X.string("InvoiceId").alias("invoice_id"),
        enums.decode(X.integer("Status"), enums.ESTIMATE_STATUS).alias("status"),
        X.number("TotalAmount").alias("total_amount"),
        X.string("CurrencyCode").alias("currency_code"),
        enums.decode(X.integer("MailStatus"), enums.MAIL_STATUS).alias("mail_status"),
        X.string("ClientId").alias("client_id"),
    )


def build_clients(lines: DataFrame) -> DataFrame:
    """Live clients with their (name, address) entries as stored."""
    d = documents(lines, "clients", ["AccountId", "Info", "DeletedAt", "Email"])
    d = d.filter(d["DeletedAt"].isNull())
    info = X.array_of("Info", ["Name", "Address"])
    # The client key is the part of the composite id after the first pipe.
    rest = F.when(F.instr(F.col("_id"), "|") > 0, F.expr("substr(_id, instr(_id, '|') + 1)"))
    return d.select(
        F.col("_id").alias("id"),
        F.lower(X.string("AccountId")).alias("account_id"),
        guid(rest).alias("client_key"),
        F.transform(
            info, lambda e: F.struct(X.string(e["Name"]).alias("name"), X.string(e["Address"]).alias("address"))
        ).alias("info"),
        X.string("Email").alias("email"),
    )


ONBOARDING = ["TeamSize", "JobMix"]


def build_accounts(lines: DataFrame) -> DataFrame:
    """Accounts with flags and onboarding answers, deleted ones included."""
    d = documents(
        lines, "accounts", ["BusinessName", "CreatedTime", "IsDeleted", "IsTechnical", "CurrencyCode", "Country", "Onboarding"]
    )
    onboarding = X.struct_of("Onboarding", ONBOARDING)
    return d.select(
        F.lower(F.col("_id")).alias("account_id"),
        X.string("BusinessName").alias("business_name"),
        F.coalesce(X.boolean("IsDeleted"), F.lit(False)).alias("is_deleted"),
        F.coalesce(X.boolean("IsTechnical"), F.lit(False)).alias("is_technical"),
        X.timestamp("CreatedTime").alias("created_time"),
        X.string("CurrencyCode").alias("currency_code"),
        X.string("Country").alias("country"),
        X.string(onboarding["TeamSize"]).alias("team_size"),
        X.array_of(onboarding["JobMix"]).alias("job_mix"),
    )


def build_account_identifiers(lines: DataFrame) -> DataFrame:
    """Account to platform user and device identifiers."""
    d = documents(lines, "identifiers", ["UserId", "FirebaseId", "Idfa", "AppsflyerId", "VendorId"])
    return d.select(
        F.lower(F.col("_id")).alias("account_id"),
        X.string("UserId").alias("user_id"),
        F.upper(X.string("FirebaseId")).alias("firebase_id"),
        F.upper(X.string("Idfa")).alias("idfa"),
        X.string("AppsflyerId").alias("appsflyer_id"),
        X.string("VendorId").alias("vendor_id"),
    )


def build_jobs(lines: DataFrame) -> DataFrame:
    """Field-service jobs with their visits; deleted jobs are kept and flagged."""
    d = documents(
        lines,
        "jobs",
        ["AccountId", "Title", "CreatedAt", "ManualStatus", "InvoiceId", "ScopeTotal", "CurrencyCode", "CompletionTime", "IsDeleted", "Visits"],
    )
    visits = X.array_of("Visits", ["WorkerId", "Status", "ScheduledAt"])
    return d.select(
        F.col("_id").alias("id"),
        F.lower(X.string("AccountId")).alias("account_id"),
        X.string("Title").alias("title"),
        X.string("ManualStatus").alias("manual_status"),
        X.string("InvoiceId").alias("invoice_id"),
        X.string("CurrencyCode").alias("currency_code"),
        X.decimal("ScopeTotal", 18, 2).alias("scope_total"),
        X.timestamp("CreatedAt").alias("created_at"),
        X.timestamp("CompletionTime").alias("completion_time"),
        F.coalesce(X.boolean("IsDeleted"), F.lit(False)).alias("is_deleted"),
        F.coalesce(
            F.transform(
                visits,
                lambda v: F.struct(
                    X.string(v["WorkerId"]).alias("worker_id"),
                    X.string(v["Status"]).alias("status"),
                    X.timestamp(v["ScheduledAt"]).alias("scheduled_at"),
                ),
            ),
            F.array().cast(
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("worker_id", T.StringType()),
                            T.StructField("status", T.StringType()),
                            T.StructField("scheduled_at", T.TimestampType()),
                        ]
                    )
                )
            ),
        ).alias("visits"),
    )


def build_payout_accounts(lines: DataFrame) -> DataFrame:
    """Card-payout onboarding accounts with outstanding requirements."""
    d = documents(
        lines,
        "payout_accounts",
        ["AccountId", "Created", "TosDate", "Country", "DetailsSubmitted", "ChargesEnabled", "HasCharge", "Status", "Requirements"],
    )
    req = X.struct_of("Requirements", ["CurrentlyDue", "PastDue"])
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return d.select(
        F.col("_id").alias("id"),
        F.lower(X.string("AccountId")).alias("account_id"),
        X.timestamp("Created").alias("created"),
        X.timestamp("TosDate").alias("tos_date"),
        X.string("Country").alias("country"),
        F.coalesce(X.boolean("DetailsSubmitted"), F.lit(False)).alias("details_submitted"),
        F.coalesce(X.boolean("ChargesEnabled"), F.lit(False)).alias("charges_enabled"),
        F.coalesce(X.boolean("HasCharge"), F.lit(False)).alias("has_charge"),
        enums.decode(X.integer("Status"), enums.PAYOUT_STATUS).alias("status"),
        F.coalesce(X.array_of(req["CurrentlyDue"]), empty).alias("currently_due"),
        F.coalesce(X.array_of(req["PastDue"]), empty).alias("past_due"),
    )


def build_grants(lines: DataFrame) -> DataFrame:
    """Free plan grants as stored."""
    d = documents(lines, "grants", ["PlatformUserId", "ProductType", "StartTime", "ExpirationTime", "Revoked", "Reason"])
    return d.select(
        F.col("_id").alias("grant_id"),
        X.string("PlatformUserId").alias("platform_user_id"),
        X.string("ProductType").alias("tier"),
        X.timestamp("StartTime").alias("started_at"),
        X.timestamp("ExpirationTime").alias("expires_at"),
        F.coalesce(X.boolean("Revoked"), F.lit(False)).alias("revoked"),
        X.string("Reason").alias("reason"),
    )


def build_agreements(lines: DataFrame) -> DataFrame:
    """Service agreements with their recurrence rule and billable items."""
    d = documents(
        lines,
        "agreements",
        ["AccountId", "ClientId", "TimeZone", "Status", "BillingPeriod", "Rule", "Items", "GeneratedThrough", "BilledThrough"],
    )
    rule = X.struct_of("Rule", ["Frequency", "Interval", "ByWeekday", "ByMonthDay", "BySetPos", "Start", "Until"])
    items = X.array_of("Items", ["Name", "UnitPrice", "Quantity"])
    return d.select(
        F.col("_id").alias("id"),
        F.lower(X.string("AccountId")).alias("account_id"),
        X.string("ClientId").alias("client_id"),
        X.string("TimeZone").alias("time_zone"),
        X.string("Status").alias("status"),
        X.string("BillingPeriod").alias("billing_period"),
        F.struct(
            X.string(rule["Frequency"]).alias("frequency"),
            F.coalesce(X.integer(rule["Interval"]), F.lit(1)).alias("interval"),
            X.array_of(rule["ByWeekday"]).alias("by_weekday"),
            F.transform(X.array_of(rule["ByMonthDay"]), lambda x: X.integer(x)).alias("by_month_day"),
            X.integer(rule["BySetPos"]).alias("by_set_pos"),
            X.timestamp(rule["Start"]).alias("start"),
            X.timestamp(rule["Until"]).alias("until"),
        ).alias("rule"),
        F.transform(
            items,
            lambda it: F.struct(
                X.string(it["Name"]).alias("name"),
                X.decimal(it["UnitPrice"], 18, 2).alias("unit_price"),
                X.decimal(it["Quantity"], 18, 4).alias("quantity"),
            ),
        ).alias("items"),
        X.timestamp("GeneratedThrough").alias("generated_through"),
        X.timestamp("BilledThrough").alias("billed_through"),
    )


MASTER_FIELDS = ["Email", "DeletedAt", "PlatformUserLinks", "OwnedAccounts", "MemberAccounts"]


def master_documents(lines: DataFrame) -> DataFrame:
    """Masters (cross-platform users) with their links and account lists as arrays of structs."""
    d = documents(lines, "masters", MASTER_FIELDS)
    return d.select(
        F.col("_id").alias("master_user_id"),
        X.string("Email").alias("email"),
        F.col("DeletedAt").isNotNull().alias("user_deleted"),
        X.array_of("PlatformUserLinks", ["PlatformId", "Platform", "Product", "IsFirstLink", "CreatedAt"]).alias("links"),
        X.array_of("OwnedAccounts", ["AccountId"]).alias("owned"),
        X.array_of("MemberAccounts", ["AccountId"]).alias("members"),
    )


def snapshot_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per collection: all lines, lines that are not JSON objects, exact repeats, accepted lines and
    accepted lines without a string ``_id``. Also returns the rejected lines for quarantine."""
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json("raw", schema, {"columnNameOfCorruptRecord": CORRUPT})
    tagged = lines.select(
        "collection",
        "raw",
        (
            ~F.coalesce(F.col("raw").startswith("{"), F.lit(False))
            | parsed.isNull()
            | parsed[CORRUPT].isNotNull()
        ).alias("not_json"),
        # The document's own _id, not that of something inside it.
        F.coalesce(F.schema_of_variant(F.try_variant_get(F.try_parse_json("raw"), "$._id", "variant")) == "STRING", F.lit(False)).alias("string_id"),
    )
    # Exact copies: every line of a (collection, raw) group after the first.
    # Lines are grouped by a SHA-256 of their text so the shuffle carries 32 bytes, not the document.
    per_line = tagged.groupBy("collection", F.sha2("raw", 256).alias("line_hash")).agg(
        F.count(F.lit(1)).alias("n"), F.first("not_json").alias("not_json"), F.first("string_id").alias("string_id")
    )
    counts = per_line.groupBy("collection").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("not_json"), F.col("n")).otherwise(0)).alias("not_json"),
        F.sum(F.when(~F.col("not_json"), F.col("n") - 1).otherwise(0)).alias("repeated"),
        F.sum(F.when(~F.col("not_json") & ~F.col("string_id"), F.lit(1)).otherwise(0)).alias("missing_id"),
    )
    result = counts.select(
        "collection",
        F.col("lines").cast("bigint"),
        F.col("not_json").cast("bigint"),
        F.col("repeated").cast("bigint"),
        (F.col("lines") - F.col("not_json") - F.col("repeated")).cast("bigint").alias("accepted"),
        F.col("missing_id").cast("bigint"),
    )
    quarantine = tagged.filter("not_json").select("collection", "raw")
    return result, quarantine


def invoice_changes(lines: DataFrame) -> DataFrame:
    """Every invoice document, deleted ones included, as change records keyed by account."""
    d = documents(lines, "invoices", ["AccountId", "CreatedTime", "TotalAmount", "IsDeleted"])
    return d.select(
        F.col("_id").alias("id"),
        F.lower(X.string("AccountId")).alias("account_id"),
        X.bounded(X.timestamp("CreatedTime")).alias("modified"),
        F.coalesce(X.boolean("IsDeleted"), F.lit(False)).alias("deleted"),
        X.number("TotalAmount").alias("total_amount"),
    )
