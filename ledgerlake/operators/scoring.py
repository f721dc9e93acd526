"""Segment-fit scoring: classifier evidence plus backend metrics give a score, a tier and an offer;
plus the audience, payload and re-scoring plan around the classifier, and its evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.time import days_before, in_window, ts
from ledgerlake.operators.metrics import FSM_INDUSTRIES

FLAGS = ["on_site_work", "labour_billing", "scheduling", "recurring_billing", "complex_multi_line_jobs", "contract_based_billing"]
# Signal weights in hundredths of a point, and the industry bonus.
WEIGHTS = {
    "on_site_work": 40, "labour_billing": 25, "scheduling": 15, "recurring_billing": 10, "complex_multi_line_jobs": 15,
    "contract_based_billing": 10, "b2b_clients_present": 10, "multi_address_work": 5,
}
INDUSTRY_BONUS = 15
WEAK_FROM, STRONG_FROM = 30, 65


def evidence(labels: DataFrame, source: str = "run_a") -> DataFrame:
    """Classifier evidence of one run, one row per account, NULL flags as false."""
    run = labels.filter(F.col("source") == source).dropDuplicates(["account_id", "source"])
    return run.select(
        F.lower("account_id").alias("account_id"), "industry", "specialization", "labeled_at",
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAGS],
    )


def resolve_conflict(ev: DataFrame, metrics: DataFrame) -> DataFrame:
    """When complex and contract billing are both set, mean lines >= 3 keeps complex only; else <= 2
    lines with mean amount >= 2000 keeps contract only; else both stay."""
    j = ev.join(
        metrics.select("account_id", "avg_line_items_per_invoice", "avg_invoice_amount", "b2b_clients_present", "multi_address_work"),
        "account_id", "left",
    )
    both = F.col("complex_multi_line_jobs") & F.col("contract_based_billing")
    keep_complex = both & F.coalesce(F.col("avg_line_items_per_invoice") >= 3, F.lit(False))
    keep_contract = both & ~keep_complex & F.coalesce((F.col("avg_line_items_per_invoice") <= 2) & (F.col("avg_invoice_amount") >= 2000), F.lit(False))
    return j.withColumns(
        {
            "complex_multi_line_jobs": F.col("complex_multi_line_jobs") & ~keep_contract,
            "contract_based_billing": F.col("contract_based_billing") & ~keep_complex,
        }
    )


def score_hundredths(weights: dict = WEIGHTS, bonus: int = INDUSTRY_BONUS) -> F.Column:
    total = F.lit(0)
    for name, w in weights.items():
        total = total + F.when(F.coalesce(F.col(name), F.lit(False)), F.lit(w)).otherwise(F.lit(0))
    total = total + F.when(F.col("industry").isin(FSM_INDUSTRIES), F.lit(bonus)).otherwise(F.lit(0))
    return F.least(total, F.lit(100))


def tier_of(hundredths: F.Column, weak_from: int = WEAK_FROM, strong_from: int = STRONG_FROM) -> F.Column:
    return F.when(hundredths < weak_from, "none").when(hundredths < strong_from, "weak").otherwise("strong")


def fit_scores(ev: DataFrame, metrics: DataFrame) -> DataFrame:
    """Score in integer hundredths (no floating sums at tier boundaries) and tier per account."""
    r = resolve_conflict(ev, metrics).withColumn("_h", score_hundredths())
    return r.select(
        "account_id", "industry", "complex_multi_line_jobs", "contract_based_billing",
        (F.col("_h") / 100).cast("double").alias("score"), tier_of(F.col("_h")).alias("tier"),
        *[c for c in r.columns if c in FLAGS and c not in ("complex_multi_line_jobs", "contract_based_billing")],
        "b2b_clients_present", "multi_address_work", "labeled_at",
    )


def offer_routes(scored: DataFrame, metrics: DataFrame) -> DataFrame:
    """The first matching product offer per scored account (comparisons with NULL are false)."""
    m = metrics.select("account_id", "avg_invoice_amount", "invoice_count_30d", "repeat_customer_ratio", "estimate_to_invoice_rate")
    j = scored.drop("b2b_clients_present", "multi_address_work").join(
        metrics.select("account_id", "b2b_clients_present"), "account_id", "left"
    ).join(m, "account_id", "left")

    def t(c):
        return F.coalesce(c, F.lit(False))

    c = F.col
    offer = (
        F.when(t(c("b2b_clients_present") & (c("avg_invoice_amount") >= 2000) & (c("invoice_count_30d") >= 15)), "workers_team")
        .when(t(c("recurring_billing") & c("on_site_work") & (c("repeat_customer_ratio") >= 0.5)), "recurring_automation")
        .when(t(c("contract_based_billing") & c("on_site_work") & (c("avg_invoice_amount") >= 2000)), "contract_deposits")
        .when(t(c("complex_multi_line_jobs") & c("on_site_work")), "jobs_as_folders")
        .when(t(c("scheduling") & c("on_site_work")), "schedule_visits")
        .when(t(c("labour_billing") & (c("estimate_to_invoice_rate") < 0.6)), "estimate_workflow")
        .otherwise("none")
    )
    return j.select("account_id", offer.alias("offer"))


def fit_view(metrics: DataFrame, scored: DataFrame, offers: DataFrame) -> DataFrame:
    j = metrics.select("account_id", "invoice_count_30d", "updated_at").join(
        scored.select("account_id", "score", "tier", F.col("labeled_at").alias("scored_at")), "account_id", "left"
    ).join(offers, "account_id", "left")
    return j.select(
        "account_id", "invoice_count_30d", "score", "tier", "offer", "scored_at",
        F.greatest("updated_at", "scored_at").alias("updated_at"),
    )


def scoring_audience(metrics: DataFrame, accounts: DataFrame, labels: DataFrame, as_of: str, days: int = 90, min_invoices_30d: int | None = None) -> DataFrame:
    """Accounts to classify: not scored by a classifier run in the last ``days`` and older than ``days``."""
    recent = labels.filter((F.col("source") != "gold") & in_window("labeled_at", as_of, days)).select(F.lower("account_id").alias("account_id"))
    young = accounts.filter(F.col("created_time") > days_before(as_of, days)).select("account_id")
    out = metrics.join(recent, "account_id", "left_anti").join(young, "account_id", "left_anti")
    if min_invoices_30d is not None:
        out = out.filter(F.col("invoice_count_30d") >= min_invoices_30d)
    return out.select("account_id", "invoice_count_30d")


BACKEND_FIELDS = [
    "invoice_count_30d", "avg_invoice_amount", "invoice_amount_variance_cv", "avg_line_items_per_invoice",
    "repeat_customer_ratio", "avg_days_between_repeats", "estimate_to_invoice_rate", "estimate_count",
]


def build_payloads(metrics: DataFrame, audience: DataFrame, prompt_version: str, model_id: str) -> DataFrame:
    """Canonical JSON of the allow-listed metric fields, NULLs kept, with a SHA-256 input hash over
    payload, prompt version and model (the rule version is not part of it)."""
    m = metrics.join(audience.select("account_id"), "account_id", "left_semi")
    payload = F.to_json(
        F.struct(
            "business_name",
            F.col("top_item_names"),
            F.struct(*BACKEND_FIELDS).alias("backend_metrics"),
            "b2b_clients_present", "multi_address_work", "distinct_addresses",
        ),
        {"ignoreNullFields": "false"},
    )
    p = m.select("account_id", payload.alias("payload"))
    return p.select(
        "account_id", "payload", F.lit(prompt_version).alias("prompt_version"), F.lit(model_id).alias("model_id"),
        F.sha2(F.concat_ws("|", "payload", F.lit(prompt_version), F.lit(model_id)), 256).alias("input_hash"),
    )


def rescore_plan(current: DataFrame, stored: DataFrame, rule_version: str, as_of: str) -> DataFrame:
    """classify (new or input drift), rederive (rule changed), touch (expired, same input) or keep."""
    s = stored.select("account_id", F.col("input_hash").alias("s_hash"), F.col("rule_version").alias("s_rule"), F.col("expires_at").alias("s_exp"))
    j = current.select("account_id", "input_hash").join(s, "account_id", "left")
    action = (
        F.when(F.col("s_hash").isNull() | (F.col("s_hash") != F.col("input_hash")), "classify")
        .when(~F.col("s_rule").eqNullSafe(F.lit(rule_version)), "rederive")
        .when(F.col("s_exp") <= ts(as_of), "touch")
        .otherwise("keep")
    )
    return j.select("account_id", action.alias("action"))


def _gold(labels: DataFrame) -> DataFrame:
    g = labels.filter(F.col("source") == "gold").dropDuplicates(["account_id", "source"])
    return g.select(
        F.lower("account_id").alias("account_id"), F.col("industry").alias("g_industry"), "dims",
        *[F.coalesce(F.col(f), F.lit(False)).alias(f"g_{f}") for f in FLAGS],
    )


def evaluate_classifier(labels: DataFrame, source: str = "run_a") -> DataFrame:
    """Industry accuracy and macro-F1, per-flag quality, per-dimension pass rates, exact match and gates."""
    g = _gold(labels)
    p = evidence(labels, source).select("account_id", F.col("industry").alias("p_industry"), *[F.col(f).alias(f"p_{f}") for f in FLAGS])
    j = g.join(p.withColumn("_has", F.lit(True)), "account_id", "left").withColumn("_has", F.coalesce("_has", F.lit(False)))
    j = j.withColumn("ind_ok", F.coalesce(F.col("p_industry") == F.col("g_industry"), F.lit(False)))
    flag_ok = {f: F.col(f"p_{f}") == F.col(f"g_{f}") for f in FLAGS}
    j = j.withColumn("exact", F.col("ind_ok") & F.col("_has") & F.coalesce(F.expr(" AND ".join(f"(p_{f} = g_{f})" for f in FLAGS)), F.lit(False)))
    rows = []
    head = j.agg(F.count(F.lit(1)).alias("cases"), F.avg(F.col("ind_ok").cast("double")).alias("acc"), F.avg(F.col("exact").cast("double")).alias("exact"))
    rows.append(head.select(F.lit("cases").alias("metric"), F.lit("").alias("subject"), F.col("cases").cast("double").alias("value")))
    rows.append(head.select(F.lit("industry_accuracy").alias("metric"), F.lit("").alias("subject"), F.col("acc").alias("value")))
    rows.append(head.select(F.lit("exact_match").alias("metric"), F.lit("").alias("subject"), F.col("exact").alias("value")))
    classes = j.select(F.col("g_industry").alias("c")).distinct()
    tp = j.filter("ind_ok").groupBy(F.col("g_industry").alias("c")).agg(F.count(F.lit(1)).alias("tp"))
    fp = j.filter(F.col("_has") & ~F.col("ind_ok")).groupBy(F.col("p_industry").alias("c")).agg(F.count(F.lit(1)).alias("fp"))
    fn = j.filter(~F.col("ind_ok")).groupBy(F.col("g_industry").alias("c")).agg(F.count(F.lit(1)).alias("fn"))
    f1 = classes.join(tp, "c", "left").join(fp, "c", "left").join(fn, "c", "left").na.fill(0, ["tp", "fp", "fn"])
    f1 = f1.select(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))
    rows.append(f1.agg(F.avg(F.coalesce("f1", F.lit(0.0))).alias("value")).select(F.lit("industry_macro_f1").alias("metric"), F.lit("").alias("subject"), "value"))
    have = j.filter("_has")
    for f in FLAGS:
        pf, gf = F.col(f"p_{f}"), F.col(f"g_{f}")
        a = have.agg(
            F.avg(flag_ok[f].cast("double")).alias("flag_accuracy"),
            F.coalesce(F.try_divide(F.count_if(pf & gf).cast("double"), F.count_if(pf)), F.lit(0.0)).alias("flag_precision"),
            F.coalesce(F.try_divide(F.count_if(pf & gf).cast("double"), F.count_if(gf)), F.lit(0.0)).alias("flag_recall"),
            F.count_if(pf & ~gf).cast("double").alias("flag_over"),
            F.count_if(~pf & gf).cast("double").alias("flag_under"),
        )
        for m in ["flag_accuracy", "flag_precision", "flag_recall", "flag_over", "flag_under"]:
            rows.append(a.select(F.lit(m).alias("metric"), F.lit(f).alias("subject"), F.col(m).alias("value")))
    dims = j.select("*", F.explode(F.when(F.size("dims") > 0, F.col("dims")).otherwise(F.array(F.lit("(none)")))).alias("dim"))
    judge = F.col("ind_ok")
    skip = F.lit(False)
    for f in FLAGS:
        judge = F.when(F.col("dim") == f, flag_ok[f]).otherwise(judge)
        skip = skip | ((F.col("dim") == f) & ~F.col("_has"))
    dp = dims.filter(~skip).groupBy("dim").agg(F.avg(F.coalesce(judge, F.lit(False)).cast("double")).alias("value"))
    rows.append(dp.select(F.lit("dim_pass_rate").alias("metric"), F.col("dim").alias("subject"), "value"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    gate = (
        F.when(F.col("metric") == "industry_accuracy", F.col("value") >= 0.90)
        .when(F.col("metric") == "flag_accuracy", F.col("value") >= 0.85)
        .when(F.col("metric") == "dim_pass_rate", F.col("value") >= 0.80)
    )
    out = out.withColumn("passed", gate)
    summary = out.filter(F.col("passed").isNotNull()).agg(F.bool_and("passed").alias("all_ok"))
    gate_row = summary.select(F.lit("gate_all").alias("metric"), F.lit("").alias("subject"), F.col("all_ok").cast("double").alias("value"), F.col("all_ok").alias("passed"))
    return out.unionByName(gate_row)


def compare_runs(labels: DataFrame, metrics: DataFrame, runs: list[str] = ("run_a", "run_b", "run_c")) -> DataFrame:
    """Majority vote, instability, tier flips between two runs and fixes or regressions against gold."""
    r = labels.filter(F.col("source").isin(list(runs))).dropDuplicates(["account_id", "source"]).select(
        F.lower("account_id").alias("account_id"), "source", "industry", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAGS]
    )
    votes = r.groupBy("account_id", "industry").agg(F.count(F.lit(1)).alias("n"))
    major = votes.groupBy("account_id").agg(F.min_by("industry", F.struct((-F.col("n")).alias("n"), F.col("industry").alias("i"))).alias("majority_industry"))
    diff = r.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        (F.count_distinct("industry") > 1).alias("ind_diff"),
        *[(F.count_distinct(f) > 1).alias(f"d_{f}") for f in FLAGS],
        (F.count_distinct("industry") > 1).cast("int").alias("k_ind"),
    )
    difficulty = F.col("k_ind")
    for f in FLAGS:
        difficulty = difficulty + F.col(f"d_{f}").cast("int")
    unstable = F.col("ind_diff")
    for f in FLAGS:
        unstable = unstable | F.col(f"d_{f}")
    diff = diff.select("account_id", "runs", unstable.alias("unstable"), difficulty.cast("int").alias("difficulty"))

    def tier(source):
        s = fit_scores(evidence(labels, source), metrics)
        return s.select("account_id", F.col("tier").alias(f"tier_{source[-1]}"))

    ea = evidence(labels, "run_a").select("account_id", F.col("industry").alias("ia"))
    eb = evidence(labels, "run_b").select("account_id", F.col("industry").alias("ib"))
    gold = _gold(labels).select("account_id", "g_industry")
    j = diff.join(major, "account_id").join(tier("run_a"), "account_id", "left").join(tier("run_b"), "account_id", "left")
    j = j.join(ea, "account_id", "left").join(eb, "account_id", "left").join(gold, "account_id", "left")
    a_ok = F.coalesce(F.col("ia") == F.col("g_industry"), F.lit(False))
    b_ok = F.coalesce(F.col("ib") == F.col("g_industry"), F.lit(False))
    has_gold = F.col("g_industry").isNotNull()
    return j.select(
        "account_id", "runs", "majority_industry", "unstable", "tier_a", "tier_b",
        F.coalesce(F.col("tier_a") != F.col("tier_b"), F.lit(False)).alias("tier_flip"),
        F.when(has_gold, ~a_ok & b_ok).alias("fix"),
        F.when(has_gold, a_ok & ~b_ok).alias("regression"),
        "difficulty", has_gold.alias("has_gold"),
    )


def review_sample(comparison: DataFrame, metrics: DataFrame, per_class: int = 8, target: int = 200) -> DataFrame:
    """Up to ``target`` hard unreviewed accounts, the ``per_class`` hardest of each industry first.

    The pool is the set of disagreeing accounts without a gold label, a small table by design; the
    pick is a global ordering over it."""
    pool = comparison.filter(~F.col("has_gold") & (F.col("difficulty") >= 1)).select(
        "account_id", F.col("majority_industry").alias("industry"), "difficulty"
    )
    # SHA-1 hex digests have a fixed width, so their text order is their unsigned integer order.
    fp = F.sha1("account_id")
    pool = pool.withColumn("fp", fp)
    order = [F.col("difficulty").desc(), F.col("fp").desc()]
    pool = pool.withColumn("rk", F.row_number().over(Window.partitionBy("industry").orderBy(*order)))
    pool = pool.withColumn("first", F.col("rk") <= per_class)
    ranked = pool.withColumn(
        "pick_order",
        F.row_number().over(
            Window.orderBy(
                F.col("first").desc(), F.when(F.col("first"), F.col("industry")), F.when(F.col("first"), F.col("rk")), *order
            )
        ),
    ).filter(F.col("pick_order") <= target)
    items = metrics.select(
        "account_id", "business_name",
        F.array_join(
            F.transform(
                F.array_sort(F.coalesce("top_item_names", F.array()), lambda a, b: F.when(a["count"] != b["count"], b["count"] - a["count"]).otherwise(
                    F.when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0)
                ).cast("int")),
                lambda s: F.concat(s["name"], F.lit(" x"), s["count"].cast("string")),
            ),
            " | ",
        ).alias("items_str"),
    )
    return ranked.join(items, "account_id", "left").select(
        "account_id", "industry", "difficulty", F.col("pick_order").cast("int"), "business_name", "items_str"
    )


def long_tail_labels(scored: DataFrame, labels: DataFrame, metrics: DataFrame, min_count: int = 5) -> DataFrame:
    """Specializations seen at least ``min_count`` times among strong accounts classed as other."""
    cohort = scored.filter((F.col("tier") == "strong") & (F.col("industry") == "other")).select("account_id")
    size = cohort.count()
    spec = evidence(labels, "run_a").select("account_id", F.trim("specialization").alias("specialization"))
    spec = spec.filter(F.col("specialization").isNotNull() & (F.col("specialization") != "") & (F.lower("specialization") != "unspecified"))
    c = cohort.join(spec, "account_id").join(metrics.select("account_id", "business_name", "top_item_names"), "account_id", "left")
    w = Window.partitionBy("specialization").orderBy("account_id")
    c = c.withColumn("rk", F.row_number().over(w))
    g = c.groupBy("specialization").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("rk") <= 5, F.struct("account_id", "business_name")))), lambda s: s["business_name"]).alias("example_names"),
    ).filter(F.col("accounts") >= min_count)
    firsts = c.filter(F.col("rk") <= 5).select("specialization", F.explode("top_item_names").alias("t"))
    it = firsts.groupBy("specialization", F.col("t.name").alias("name")).agg(F.sum("t.count").alias("n"))
    it = it.withColumn("r", F.row_number().over(Window.partitionBy("specialization").orderBy(F.col("n").desc(), "name"))).filter("r <= 5")
    top = it.groupBy("specialization").agg(F.transform(F.array_sort(F.collect_list(F.struct("r", "name"))), lambda s: s["name"]).alias("top_items"))
    return g.join(top, "specialization", "left").select(
        "specialization", "accounts", (F.col("accounts") / F.lit(float(size) if size else float("nan"))).alias("share"), "example_names",
        F.coalesce("top_items", F.array().cast("array<string>")).alias("top_items"),
    )


# Keyword classes matched as substrings of lower-cased item names.
KEYWORD_CLASSES = {
    "labour": ["labor", "labour", "hour", "service call"],
    "materials": ["material", "parts", "supplies"],
    "recurring": ["weekly", "monthly", "bi-weekly", "quarterly"],
}


def keyword_audit(items: DataFrame, dimension: DataFrame, classes: dict = KEYWORD_CLASSES) -> DataFrame:
    """Per industry and keyword class: accounts with named items, with any, a majority or a dominant share."""
    named = items.filter(F.col("item_name").isNotNull() & (F.trim("item_name") != "")).select("account_id", F.lower("item_name").alias("n"))
    hits = {k: F.exists(F.array(*[F.lit(w) for w in ws]), lambda w: F.col("n").contains(w)) for k, ws in classes.items()}
    per = named.groupBy("account_id").agg(F.count(F.lit(1)).alias("items"), *[F.count_if(h).alias(k) for k, h in hits.items()])
    per = per.join(dimension.select("account_id", "industry"), "account_id", "left")
    rows = []
    names = list(classes)
    for k in names:
        others = [o for o in names if o != k]
        dominant = F.lit(True)
        for o in others:
            dominant = dominant & (F.col(k) > F.col(o))
        rows.append(
            per.groupBy("industry").agg(
                F.count(F.lit(1)).alias("accounts"),
                F.count_if(F.col(k) > 0).alias("any_accounts"),
                F.count_if(F.col(k) / F.col("items") > 0.5).alias("majority_accounts"),
                F.count_if(dominant).alias("dominant_accounts"),
            ).withColumn("keyword_class", F.lit(k))
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("industry", "keyword_class", "accounts", "any_accounts", "majority_accounts", "dominant_accounts")


def top_items_by_segment(items: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` normalised item names per industry by line count, with distinct accounts.

    Counts are pre-aggregated per (industry, name) before the ranking window, so a hot industry
    ranks its distinct names, not its lines."""
    named = items.select("account_id", F.lower(F.trim("item_name")).alias("name")).filter(F.col("name").isNotNull() & (F.col("name") != ""))
    j = named.join(dimension.filter(F.col("industry").isNotNull()).select("account_id", "industry"), "account_id")
    g = j.groupBy("industry", "name").agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("account_id").alias("accounts"))
    r = g.withColumn("rank", F.row_number().over(Window.partitionBy("industry").orderBy(F.col("line_count").desc(), "name")).cast("int"))
    return r.filter(F.col("rank") <= k).select("industry", "rank", "name", "line_count", "accounts")


def tune_rule(labels: DataFrame, metrics: DataFrame, step: int = 5, folds: int = 5, penalty: float = 0.05, top: int = 20) -> DataFrame:
    """Rank alternative weight sets by cross-validated tier macro-F1 against gold labels.

    Candidates vary each of the eight signal weights by -step, 0 or +step hundredths (3^8 sets).
    Labelled accounts are first reduced to counts per (signal pattern, industry bonus, gold tier,
    fold); every candidate is then scored against those patterns with plain aggregates, so the
    work is candidates x patterns, not candidates x accounts. The objective is the mean fold
    macro-F1 minus ``penalty`` times the squared distance (in points) from the baseline.
    """
    names = list(WEIGHTS)
    base = [WEIGHTS[n] for n in names]
    gold_raw = labels.filter(F.col("source") == "gold").dropDuplicates(["account_id", "source"]).select(
        F.lower("account_id").alias("account_id"), "industry", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAGS]
    )
    gold = resolve_conflict(gold_raw, metrics).withColumn("_h", score_hundredths()).select("account_id", tier_of(F.col("_h")).alias("gold_tier"))
    pred = resolve_conflict(evidence(labels, "run_a"), metrics)
    sig = pred.join(gold, "account_id").select(
        "account_id", "gold_tier",
        *[F.coalesce(F.col(n), F.lit(False)).cast("int").alias(n) for n in names],
        F.when(F.col("industry").isin(FSM_INDUSTRIES), F.lit(INDUSTRY_BONUS)).otherwise(F.lit(0)).alias("bonus"),
        F.pmod(F.crc32(F.col("account_id")), F.lit(folds)).alias("fold"),
    )
    patterns = sig.groupBy("gold_tier", "fold", "bonus", *names).agg(F.count(F.lit(1)).alias("n"))
    n_cand = 3 ** len(names)
    cand = patterns.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_cand - 1))).alias("cand"))
    weights = [F.lit(b) + F.lit(step) * (F.floor(F.col("cand") / (3 ** k)) % 3 - 1) for k, b in enumerate(base)]
    score = F.lit(0)
    for n, w in zip(names, weights):
        score = score + F.col(n) * w
    score = F.least(score + F.col("bonus"), F.lit(100))
    cand = cand.withColumn("pred_tier", tier_of(score))
    tiers = ["none", "weak", "strong"]
    per_fold = cand.groupBy("cand", "fold").agg(
        *[F.sum(F.when((F.col("gold_tier") == t) & (F.col("pred_tier") == t), F.col("n")).otherwise(0)).alias(f"tp_{t}") for t in tiers],
        *[F.sum(F.when((F.col("gold_tier") != t) & (F.col("pred_tier") == t), F.col("n")).otherwise(0)).alias(f"fp_{t}") for t in tiers],
        *[F.sum(F.when((F.col("gold_tier") == t) & (F.col("pred_tier") != t), F.col("n")).otherwise(0)).alias(f"fn_{t}") for t in tiers],
    )
    present = [F.col(f"tp_{t}") + F.col(f"fn_{t}") > 0 for t in tiers]
    f1 = [F.try_divide(2.0 * F.col(f"tp_{t}"), 2 * F.col(f"tp_{t}") + F.col(f"fp_{t}") + F.col(f"fn_{t}")) for t in tiers]
    num = sum((F.when(p, F.coalesce(f, F.lit(0.0))).otherwise(0.0) for p, f in zip(present, f1)), F.lit(0.0))
    den = sum((F.when(p, 1).otherwise(0) for p in present), F.lit(0))
    per_fold = per_fold.withColumn("macro_f1", F.try_divide(num, den))
    per_cand = per_fold.filter(F.col("macro_f1").isNotNull()).groupBy("cand").agg(F.avg("macro_f1").alias("mean_macro_f1"))
    dist = sum(((F.lit(step) * (F.floor(F.col("cand") / (3 ** k)) % 3 - 1)) / 100.0) ** 2 for k in range(len(names)))
    w_arr = F.array(*[(w / 100.0).cast("double") for w in weights])
    ranked = per_cand.select("cand", "mean_macro_f1", (F.col("mean_macro_f1") - F.lit(penalty) * dist).alias("objective"), w_arr.alias("weights"))
    top_rows = ranked.orderBy(F.col("objective").desc(), F.col("weights")).limit(top)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(F.col("objective").desc(), F.col("weights"))).cast("int")).select(
        "rank", "weights", "mean_macro_f1", "objective"
    )
