"""Account feature jobs: eligibility, the per-account metrics table and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import metrics as M
from ledgerlake.plans.context import AS_OF, Inputs, warehouse_dir
from ledgerlake.plans.documents import SNAPSHOT_INVOICES_SQL
from ledgerlake.sources import store
from ledgerlake.sources.keyed import merge


def eligible_accounts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.eligible_accounts(i.accounts, i.invoices, AS_OF)


def invoice_volume_30d(spark: SparkSession, root: str) -> DataFrame:
    return M.invoice_volume(Inputs(spark, root).recent("invoices", AS_OF, 30), AS_OF)


def repeat_clients_365d(spark: SparkSession, root: str) -> DataFrame:
    return M.repeat_clients(Inputs(spark, root).recent("invoices", AS_OF, 365), AS_OF)


def estimate_conversion_365d(spark: SparkSession, root: str) -> DataFrame:
    return M.estimate_conversion(Inputs(spark, root).recent("estimates", AS_OF, 365), AS_OF)


def client_signals(spark: SparkSession, root: str) -> DataFrame:
    return M.client_signals(Inputs(spark, root).clients)


def top_item_names(spark: SparkSession, root: str) -> DataFrame:
    return M.top_values(Inputs(spark, root).invoices)


def metrics_frame(spark: SparkSession, root: str, as_of: str = AS_OF, require_recent_invoice: bool = False) -> DataFrame:
    """The metrics table as computed (not stored) at ``as_of``."""
    return metrics_of(Inputs(spark, root), as_of, require_recent_invoice)


def metrics_of(i: Inputs, as_of: str = AS_OF, require_recent_invoice: bool = False) -> DataFrame:
    return M.account_metrics(
        i.accounts, i.invoices, i.estimates, i.clients, as_of, require_recent_invoice,
        invoices_30d=i.recent("invoices", as_of, 30), invoices_365d=i.recent("invoices", as_of, 365),
        estimates_365d=i.recent("estimates", as_of, 365),
    )


def account_metrics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Compute account metrics at the snapshot instant and upsert them into the metrics table; accounts
    that no longer qualify leave it.

    The upsert writes nothing when no row changes, so rerunning with the same inputs is a no-op.
    """
    fresh = metrics_frame(spark, root)
    path = store.table_path(spark, warehouse_dir(spark, root), "account_metrics")
    table, _ = merge(fresh, path, ["account_id"], order_by="updated_at", complete=True)
    return table.select(*M.METRIC_COLUMNS)


def metrics_parity(spark: SparkSession, root: str) -> DataFrame:
    """Compare the ungated metrics build with the build gated on a recent invoice."""
    left = metrics_frame(spark, root)
    right = metrics_frame(spark, root, require_recent_invoice=True)
    return M.table_parity(left, right, "account_id")


def activity_summary_90d(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.activity_summary(i.accounts, i.invoices, i.estimates, AS_OF)


def account_dimension(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.account_dimension(i.accounts, i.table("fit_labels"))


def workflow_signals(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return M.workflow_signals(i.invoices, i.estimates)


# Reference SQL (DuckDB dialect) for the 30-day invoice volume, over the typed invoices.
INVOICE_VOLUME_30D_SQL = "WITH inv AS (" + SNAPSHOT_INVOICES_SQL + """)
SELECT account_id, count(*) AS invoice_count_30d, avg(total_amount) AS avg_invoice_amount,
  CASE WHEN avg(total_amount) > 0 THEN stddev_pop(total_amount) / avg(total_amount) END AS invoice_amount_variance_cv,
  avg(line_item_count) AS avg_line_items_per_invoice
FROM inv WHERE date >= TIMESTAMP '2024-06-01' AND date < TIMESTAMP '2024-07-01'
GROUP BY account_id
"""

# Reference SQL for repeat clients over the last 365 days.
REPEAT_CLIENTS_365D_SQL = "WITH inv AS (" + SNAPSHOT_INVOICES_SQL + """),
per AS (
  SELECT account_id, replace(lower(client_id), '-', '') AS client, count(*) AS n, min(date) AS first, max(date) AS last
  FROM inv WHERE date >= TIMESTAMP '2023-07-02' AND date < TIMESTAMP '2024-07-01' AND client_id IS NOT NULL
  GROUP BY ALL)
SELECT account_id, count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_customer_ratio,
  avg(CASE WHEN n >= 2 THEN (epoch_us(last) - epoch_us(first)) / 86400e6 / (n - 1) END) AS avg_days_between_repeats
FROM per GROUP BY account_id
"""


# Reference SQL for estimates of the last 365 days and the share converted to an invoice, typing
# the estimate documents independently of the Spark reader.
ESTIMATE_CONVERSION_365D_SQL = r"""
WITH lines AS (
  SELECT DISTINCT raw FROM doc_snapshot
  WHERE collection = 'estimates' AND starts_with(raw, '{') AND json_valid(raw) AND json_type(raw) = 'OBJECT'),
docs AS (
  SELECT json_extract_string(raw, '$._id') AS id, min(raw) AS raw FROM lines
  WHERE json_type(json_extract(raw, '$._id')) = 'VARCHAR' GROUP BY 1),
e AS (
  SELECT lower(json_extract_string(raw, '$.AccountId')) AS account_id, json_extract(raw, '$.Date') AS dt,
    CASE WHEN json_type(json_extract(raw, '$.InvoiceId')) NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(raw, '$.InvoiceId') END AS invoice_id,
    json_extract_string(raw, '$.IsDeleted') AS del
  FROM docs),
d AS (
  SELECT *,
    CASE WHEN json_type(dt) = 'OBJECT' THEN
      CASE WHEN json_type(json_extract(dt, '$."$date"')) = 'OBJECT' THEN make_timestamp(TRY_CAST(json_extract_string(dt, '$."$date"."$numberLong"') AS BIGINT) * 1000)
           WHEN json_type(json_extract(dt, '$."$date"')) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(TRY_CAST(json_extract_string(dt, '$."$date"') AS BIGINT) * 1000)
           ELSE TRY_CAST(TRY_CAST(json_extract_string(dt, '$."$date"') AS TIMESTAMPTZ) AS TIMESTAMP) END
         WHEN json_type(dt) = 'VARCHAR' THEN TRY_CAST(TRY_CAST(json_extract_string(dt, '$') AS TIMESTAMPTZ) AS TIMESTAMP) END AS date
  FROM e WHERE coalesce(lower(del), 'false') <> 'true')
SELECT account_id, count(*) AS estimate_count, avg(CASE WHEN invoice_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS estimate_to_invoice_rate
FROM d WHERE date >= TIMESTAMP '2023-07-02' AND date < TIMESTAMP '2024-07-01'
GROUP BY account_id
"""

# Reference SQL for business-looking clients and distinct work addresses per account.
CLIENT_SIGNALS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT raw FROM doc_snapshot
  WHERE collection = 'clients' AND starts_with(raw, '{') AND json_valid(raw) AND json_type(raw) = 'OBJECT'),
docs AS (
  SELECT json_extract_string(raw, '$._id') AS id, min(raw) AS raw FROM lines
  WHERE json_type(json_extract(raw, '$._id')) = 'VARCHAR' GROUP BY 1),
c AS (
  SELECT lower(json_extract_string(raw, '$.AccountId')) AS account_id,
    CASE WHEN json_type(json_extract(raw, '$.Info')) = 'ARRAY' THEN CAST(json_extract(raw, '$.Info') AS JSON[]) ELSE [] END AS info
  FROM docs WHERE json_extract(raw, '$.DeletedAt') IS NULL OR json_type(json_extract(raw, '$.DeletedAt')) = 'NULL'),
e AS (SELECT account_id, unnest(CASE WHEN len(info) = 0 THEN [NULL::JSON] ELSE info END) AS it FROM c),
v AS (
  SELECT account_id,
    CASE WHEN json_type(json_extract(it, '$.Name')) NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(it, '$.Name') END AS name,
    lower(regexp_replace(CASE WHEN json_type(json_extract(it, '$.Address')) NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(it, '$.Address') END,
                         '^\s+|\s+$', '', 'g')) AS address
  FROM e)
SELECT account_id,
  coalesce(bool_or(regexp_matches(lower(name), 'llc|inc|corp|property management|llp|ltd')), false) AS b2b_clients_present,
  count(DISTINCT CASE WHEN address <> '' THEN address END) AS distinct_addresses,
  count(DISTINCT CASE WHEN address <> '' THEN address END) >= 2 AS multi_address_work
FROM v GROUP BY account_id
"""


# Reference SQL for each account's 50 most used item names and 20 most used notes.
TOP_ITEM_NAMES_SQL = "WITH inv AS (" + SNAPSHOT_INVOICES_SQL + r"""),
names AS (SELECT account_id, unnest(item_names) AS name FROM inv),
nc AS (SELECT account_id, name, count(*) AS c FROM names GROUP BY ALL),
nr AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY c DESC, name) AS rk FROM nc),
tn AS (SELECT account_id, list({'name': name, 'count': c} ORDER BY rk) AS top_item_names FROM nr WHERE rk <= 50 GROUP BY account_id),
oc AS (SELECT account_id, notes AS value, count(*) AS c FROM inv WHERE regexp_matches(notes, '\S') GROUP BY ALL),
orr AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY c DESC, value) AS rk FROM oc),
tt AS (SELECT account_id, list({'value': value, 'count': c} ORDER BY rk) AS top_notes FROM orr WHERE rk <= 20 GROUP BY account_id)
SELECT account_id,
  CASE WHEN top_item_names IS NULL THEN [] ELSE top_item_names END AS top_item_names,
  CASE WHEN top_notes IS NULL THEN [] ELSE top_notes END AS top_notes
FROM tn FULL JOIN tt USING (account_id)
"""


# Common table expressions typing the account documents independently of the Spark reader.
ACCOUNTS_TYPED_CTES = r"""lines AS (
  SELECT DISTINCT raw FROM doc_snapshot
  WHERE collection = 'accounts' AND starts_with(raw, '{') AND json_valid(raw) AND json_type(raw) = 'OBJECT'),
docs AS (
  SELECT json_extract_string(raw, '$._id') AS id, min(raw) AS raw FROM lines
  WHERE json_type(json_extract(raw, '$._id')) = 'VARCHAR' GROUP BY 1),
acc AS (
  SELECT lower(id) AS account_id,
    CASE WHEN json_type(json_extract(raw, '$.BusinessName')) NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(raw, '$.BusinessName') END AS business_name,
    coalesce(lower(trim(json_extract_string(raw, '$.IsDeleted'))) = 'true', false) AS is_deleted,
    coalesce(lower(trim(json_extract_string(raw, '$.IsTechnical'))) = 'true', false) AS is_technical
  FROM docs)
"""

# Reference SQL for eligible accounts and whether each created a live invoice in the last 90 days.
ELIGIBLE_ACCOUNTS_SQL = "WITH " + ACCOUNTS_TYPED_CTES + """,
inv AS (""" + SNAPSHOT_INVOICES_SQL + """)
SELECT a.account_id, EXISTS (
    SELECT 1 FROM inv i WHERE lower(i.account_id) = a.account_id
      AND i.created_time >= TIMESTAMP '2024-04-02' AND i.created_time < TIMESTAMP '2024-07-01') AS has_recent_invoice
FROM acc a WHERE NOT a.is_deleted AND NOT a.is_technical
"""

# Reference SQL for the metrics table: eligible accounts (typed independently) joined with the
# 30-day volume, repeat clients, estimate conversion, client signals and top item names.
ACCOUNT_METRICS_SQL = "WITH " + ACCOUNTS_TYPED_CTES + r"""
SELECT a.account_id, a.business_name, coalesce(v.invoice_count_30d, 0) AS invoice_count_30d, v.avg_invoice_amount,
  v.invoice_amount_variance_cv, v.avg_line_items_per_invoice, r.repeat_customer_ratio, r.avg_days_between_repeats,
  e.estimate_count, e.estimate_to_invoice_rate, c.b2b_clients_present, c.distinct_addresses, c.multi_address_work,
  CASE WHEN len(t.top_item_names) > 0 THEN t.top_item_names END AS top_item_names,
  TIMESTAMP '2024-07-02 00:00:00' AS expires_at, TIMESTAMP '2024-07-01 00:00:00' AS updated_at
FROM acc a
LEFT JOIN (""" + INVOICE_VOLUME_30D_SQL + """) v USING (account_id)
LEFT JOIN (""" + REPEAT_CLIENTS_365D_SQL + """) r USING (account_id)
LEFT JOIN (""" + ESTIMATE_CONVERSION_365D_SQL + """) e USING (account_id)
LEFT JOIN (""" + CLIENT_SIGNALS_SQL + """) c USING (account_id)
LEFT JOIN (""" + TOP_ITEM_NAMES_SQL + """) t USING (account_id)
WHERE NOT a.is_deleted AND NOT a.is_technical
"""
