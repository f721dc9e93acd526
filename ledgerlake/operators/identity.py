"""Identity resolution: accounts, platform users and master users, and the bridges between them.

The graph has fixed depth (account -> platform user -> optional master), so everything is
equi-joins over edge tables; no graph library. Bridges are reduced to one row per key before
they are joined, which keeps fan-out out of the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import extjson as X
from ledgerlake.functions.keys import guid, public_id, short_id


def master_owned_accounts(masters: DataFrame) -> DataFrame:
    """One row per (master, account, role) for owned and member accounts; null account ids dropped."""
    owned = masters.select(
        "master_user_id", F.explode("owned").alias("a"), F.lit("owned").alias("role"), "user_deleted"
    )
    member = masters.select(
        "master_user_id", F.explode("members").alias("a"), F.lit("member").alias("role"), "user_deleted"
    )
    rows = owned.unionByName(member).select(
        "master_user_id", F.lower(X.string(F.col("a.AccountId"))).alias("account_id"), "role", "user_deleted"
    )
    return rows.filter(F.col("account_id").isNotNull()).dropDuplicates(["master_user_id", "account_id", "role"])


def master_platform_links(masters: DataFrame) -> DataFrame:
    """One row per (master, platform id) link with its public id (whole on web, else 25 characters)."""
    links = masters.select("master_user_id", "user_deleted", F.explode("links").alias("l"))
    platform = X.integer(F.col("l.Platform"))
    typed = links.select(
        "master_user_id",
        X.string(F.col("l.PlatformId")).alias("platform_user_id"),
        platform.alias("platform"),
        X.string(F.col("l.Product")).alias("product"),
        F.coalesce(X.boolean(F.col("l.IsFirstLink")), F.lit(False)).alias("is_first_link"),
        X.timestamp(F.col("l.CreatedAt")).alias("created_at"),
        "user_deleted",
    ).filter(F.col("platform_user_id").isNotNull())
    # A link repeated inside one master is kept once: its first-link flag and earliest creation win.
    best = typed.groupBy("master_user_id", "platform_user_id").agg(
        F.min_by(
            F.struct("platform", "product", "is_first_link", "created_at", "user_deleted"),
            F.struct((~F.col("is_first_link")).alias("nf"), F.col("created_at").isNull().alias("nc"), "created_at"),
        ).alias("b")
    )
    return best.select(
        "master_user_id",
        "platform_user_id",
        public_id(F.col("platform_user_id"), F.col("b.platform")).alias("public_id"),
        F.col("b.platform").alias("platform"),
        F.col("b.product").alias("product"),
        F.col("b.is_first_link").alias("is_first_link"),
        F.col("b.created_at").alias("created_at"),
        F.col("b.user_deleted").alias("user_deleted"),
    )


def _canonical_order() -> F.Column:
    return F.struct(
        (~F.col("is_first_link")).alias("not_first"),
        F.col("created_at").isNull().alias("no_date"),
        F.col("created_at"),
        F.col("platform_user_id"),
    )


def canonical_links(links: DataFrame) -> DataFrame:
    """The canonical link per master: first-link flag first, then earliest creation, then id."""
    return links.groupBy("master_user_id").agg(
        F.min_by(F.struct("platform_user_id", "public_id", "product"), _canonical_order()).alias("c")
    ).select(
        "master_user_id",
        F.col("c.platform_user_id").alias("first_link_platform_user_id"),
        F.col("c.public_id").alias("first_link_public_id"),
    )


def canonical_identity(links: DataFrame) -> DataFrame:
    """Every (master, public id) of a master's links mapped to the master's canonical link."""
    pairs = links.select("master_user_id", "public_id").distinct()
    return pairs.join(canonical_links(links), "master_user_id")


def first_owner(links: DataFrame) -> DataFrame:
    """Each platform id owned by the earliest master that linked it (undated links last, then id)."""
    return links.groupBy("platform_user_id").agg(
        F.min_by(
            F.col("master_user_id"),
            F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("master_user_id")),
        ).alias("owner_master_id"),
        F.count_distinct("master_user_id").alias("link_count"),
    ).select("platform_user_id", "owner_master_id", "link_count", (F.col("link_count") > 1).alias("contested"))


def identity_hub_accounts(accounts: DataFrame, identifiers: DataFrame, owned: DataFrame, links: DataFrame) -> DataFrame:
    """Account dimension: short id, platform user, and master through ownership and through links."""
    owned_only = owned.filter(F.col("role") == "owned")
    ids = (
        accounts.select("account_id")
        .unionByName(identifiers.select("account_id"))
        .unionByName(owned_only.select("account_id"))
        .filter(F.col("account_id").isNotNull())
        .distinct()
    )
    ident = identifiers.groupBy("account_id").agg(F.min("user_id").alias("platform_user_id"))
    via_owner = owned_only.groupBy("account_id").agg(F.min("master_user_id").alias("master_via_owner"))
    via_link = links.groupBy("platform_user_id").agg(F.min("master_user_id").alias("master_via_platform_link"))
    present = accounts.select("account_id").distinct().withColumn("in_accounts_snapshot", F.lit(True))
    hub = (
        ids.join(ident, "account_id", "left")
        .join(via_owner, "account_id", "left")
        .join(via_link, "platform_user_id", "left")
        .join(present, "account_id", "left")
    )
    hub = hub.withColumn("account_short", short_id("account_id"))
    collisions = hub.groupBy("account_short").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return hub.join(collisions.select("account_short", F.lit(True).alias("short_collision")), "account_short", "left").select(
        "account_id",
        "account_short",
        "platform_user_id",
        "master_via_owner",
        "master_via_platform_link",
        F.coalesce("in_accounts_snapshot", F.lit(False)).alias("in_accounts_snapshot"),
        F.coalesce("short_collision", F.lit(False)).alias("short_collision"),
    )


def identity_hub_users(identifiers: DataFrame, links: DataFrame, owned: DataFrame, masters: DataFrame) -> DataFrame:
    """Platform user dimension: short id, master, accounts and login e-mail; link-only users included."""
    ident_users = identifiers.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("platform_user_id"))
    users = ident_users.unionByName(links.select("platform_user_id")).distinct()
    link_agg = links.groupBy("platform_user_id").agg(
        F.min("master_user_id").alias("master_user_id"),
        F.count_distinct("master_user_id").alias("master_count"),
        F.bool_or(F.col("platform") == 3).alias("is_web"),
    )
    ident_accounts = identifiers.filter(F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").alias("platform_user_id")
    ).agg(F.array_sort(F.collect_set("account_id")).alias("ident_accounts"))
    owned_by_master = owned.filter(F.col("role") == "owned").groupBy("master_user_id").agg(
        F.array_sort(F.collect_set("account_id")).alias("master_accounts")
    )
    master_email = links.select("platform_user_id", "master_user_id").distinct().join(
        masters.filter(F.col("email").isNotNull()).select("master_user_id", "email"), "master_user_id"
    ).groupBy("platform_user_id").agg(F.min_by("email", "master_user_id").alias("email"))
    u = (
        users.join(link_agg, "platform_user_id", "left")
        .join(ident_accounts, "platform_user_id", "left")
        .join(owned_by_master, "master_user_id", "left")
        .join(master_email, "platform_user_id", "left")
    )
    accounts = F.coalesce(F.col("ident_accounts"), F.col("master_accounts"), F.array().cast("array<string>"))
    u = u.withColumn("account_ids", accounts)
    return u.select(
        "platform_user_id",
        F.when(F.coalesce("is_web", F.lit(False)), F.col("platform_user_id")).otherwise(short_id("platform_user_id")).alias("user_short"),
        "master_user_id",
        F.coalesce("master_count", F.lit(0)).cast("bigint").alias("master_count"),
        F.size("account_ids").cast("bigint").alias("account_count"),
        F.when(F.size("account_ids") == 1, F.col("account_ids")[0]).alias("sole_account_id"),
        "account_ids",
        "email",
    )


def dedupe_events(exports: DataFrame) -> DataFrame:
    """One row per ``insert_id``: the earliest-received copy, with its UTC event day."""
    cols = [c for c in exports.columns if c != "insert_id"]
    first = exports.groupBy("insert_id").agg(F.min_by(F.struct(*cols), F.col("server_received_time")).alias("e"))
    return first.select("insert_id", *[F.col(f"e.{c}").alias(c) for c in cols]).withColumn(
        "event_date", F.to_date("event_time")
    )


def resolve_events(events: DataFrame, hub_accounts: DataFrame, hub_users: DataFrame, masters: DataFrame) -> DataFrame:
    """Full account, platform user and master for each event through short ids; unresolved rows kept."""
    acc = hub_accounts.groupBy("account_short").agg(F.min("account_id").alias("account_id_full"))
    usr = hub_users.groupBy("user_short").agg(
        F.min_by(F.struct("platform_user_id", "master_user_id"), "platform_user_id").alias("u")
    ).select("user_short", F.col("u.platform_user_id").alias("platform_user_id"), F.col("u.master_user_id").alias("user_master"))
    mids = masters.select(F.col("master_user_id").alias("mid")).distinct()
    e = events.withColumn("_acc_key", F.coalesce("account_id", "user_id"))
    out = (
        e.join(acc, e["_acc_key"] == acc["account_short"], "left")
        .join(usr, e["user_id"] == usr["user_short"], "left")
        .join(mids, e["user_id"] == mids["mid"], "left")
    )
    return out.select(
        "insert_id",
        "event_time",
        "event_type",
        "source_project",
        "account_id_full",
        "platform_user_id",
        F.coalesce("user_master", "mid").alias("master_user_id"),
        *[c for c in events.columns if c in ("event_properties", "user_properties", "platform", "user_id", "account_id")
          and c not in ("insert_id", "event_time", "event_type", "source_project")],
    )


def attribute_server_events(events: DataFrame, owned: DataFrame, links: DataFrame, identifiers: DataFrame) -> DataFrame:
    """User id for backend events carrying only an account and a product.

    The owner's earliest link for the product, else the owner's master id, else the short id of
    the account's identifier user.
    """
    owner = owned.filter(F.col("role") == "owned").groupBy("account_id").agg(F.min("master_user_id").alias("owner"))
    earliest = links.groupBy("master_user_id", "product").agg(
        F.min_by(F.col("public_id"), F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("platform_user_id"))).alias("link_id")
    )
    ident = identifiers.groupBy("account_id").agg(F.min("user_id").alias("ident_user"))
    e = events.select(
        "message_id",
        "account_id",
        F.when(F.col("event_type").startswith("Job"), F.lit("field_service")).otherwise(F.lit("invoices")).alias("product"),
    )
    j = (
        e.join(owner, "account_id", "left")
        .join(earliest, (F.col("owner") == earliest["master_user_id"]) & (e["product"] == earliest["product"]), "left")
        .join(ident, "account_id", "left")
    )
    user = F.coalesce(F.col("link_id"), F.col("owner"), short_id("ident_user"))
    via = (
        F.when(F.col("link_id").isNotNull(), "link")
        .when(F.col("owner").isNotNull(), "owner")
        .when(F.col("ident_user").isNotNull(), "identifier")
    )
    return j.select("message_id", e["account_id"], user.alias("attributed_user_id"), via.alias("via"))


def link_documents(invoices: DataFrame, clients: DataFrame, estimates: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices with their client, converting estimates and payment orders, joined on normalised GUIDs
    within the account."""
    inv = invoices.select(F.col("id").alias("invoice_id"), "account_id", guid("id").alias("k"), guid("client_id").alias("ck"))
    cl = clients.select("account_id", F.col("client_key").alias("ck")).distinct().withColumn("client_found", F.lit(True))
    est = estimates.filter(F.col("invoice_id").isNotNull()).groupBy("account_id", guid("invoice_id").alias("k")).agg(
        F.array_sort(F.collect_list("id")).alias("estimate_ids")
    )
    pay = payments.filter(F.col("entity_type") == 1).groupBy(
        F.lower("account_id").alias("account_id"), guid("entity_id").alias("k")
    ).agg(
        F.array_sort(F.collect_list("id")).alias("payment_order_ids"),
        F.sum(F.when(F.col("status") == 3, F.col("amount"))).cast("decimal(18,2)").alias("paid_by_orders"),
    )
    out = inv.join(cl, ["account_id", "ck"], "left").join(est, ["account_id", "k"], "left").join(pay, ["account_id", "k"], "left")
    return out.select(
        "invoice_id",
        "account_id",
        F.coalesce("client_found", F.lit(False)).alias("client_found"),
        F.coalesce("estimate_ids", F.array().cast("array<string>")).alias("estimate_ids"),
        F.coalesce("payment_order_ids", F.array().cast("array<bigint>")).alias("payment_order_ids"),
        "paid_by_orders",
    )


def lookup_subjects(
    keys: DataFrame, hub_accounts: DataFrame, hub_users: DataFrame, subs: DataFrame, events: DataFrame, as_of: str, n: int = 50, days: int = 90
) -> DataFrame:
    """For a table of (kind, subject) keys — accounts, platform users, masters or e-mails — the active
    subscriptions and the latest ``n`` product events of the platform users they resolve to.

    The key table may be of any size. Of several subscriptions with one transaction id the latest counts;
    the per-subject top-``n`` runs as a group-limited window.
    """
    from ledgerlake.functions.time import in_window

    by_user = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("subject"))
        for kind, column in (("user", "platform_user_id"), ("master", "master_user_id"), ("email", "email"))
    ])
    subjects = hub_accounts.select(F.lit("account").alias("kind"), F.col("account_id").alias("subject"), "platform_user_id").unionByName(
        hub_users.select(F.explode(by_user).alias("key"), "platform_user_id").select("key.*", "platform_user_id")
    )
    users = subjects.filter(F.col("platform_user_id").isNotNull()).join(keys.select("kind", "subject"), ["kind", "subject"], "left_semi").distinct()
    latest = F.max(F.struct(F.col("expires_at").alias("at"), F.concat_ws(" ", "app_name", "product_id", "status").alias("detail")))
    sub_rows = subs.filter("is_active").join(users, "platform_user_id").groupBy("kind", "subject", F.col("original_transaction_id").alias("ref")).agg(latest.alias("s")).select(
        "kind", "subject", F.lit("sub").alias("item"), "ref", "s.at", "s.detail"
    )
    ev = events.filter(in_window("event_time", as_of, days)).join(users, "platform_user_id")
    rk = F.row_number().over(Window.partitionBy("kind", "subject").orderBy(F.col("event_time").desc(), F.col("insert_id")))
    ev_rows = ev.withColumn("rk", rk).filter(F.col("rk") <= n).select(
        "kind", "subject", F.lit("event").alias("item"), F.col("insert_id").alias("ref"), F.col("event_time").alias("at"), F.col("event_type").alias("detail")
    )
    return sub_rows.unionByName(ev_rows)
