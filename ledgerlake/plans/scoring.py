"""Segment-fit jobs: audience, payloads, scores, offers, the fit view and classifier evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import metrics as M
from ledgerlake.operators import scoring as SC
from ledgerlake.functions.time import days_before, ts
from ledgerlake.operators.privacy import redact_notes as redact
from ledgerlake.operators.verdicts import refresh_verdicts
from ledgerlake.plans.accounts import account_metrics_refresh, metrics_frame
from ledgerlake.plans.context import AS_OF, Inputs, warehouse_dir

PROMPT_VERSION = "v3"
MODEL_ID = "model-a"
RULE_VERSION = "r4"


def _scored(spark: SparkSession, root: str):
    i = Inputs(spark, root)
    metrics = metrics_frame(spark, root)
    scored = SC.fit_scores(SC.evidence(i.table("fit_labels"), "run_a"), metrics)
    return i, metrics, scored


def tune_fit_weights(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return SC.tune_rule(i.table("fit_labels"), metrics_frame(spark, root))


def redact_notes(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return redact(i.invoices, i.clients)


def classify_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Classify the audience's payloads with the offline keyword classifier."""
    from ledgerlake.operators.classify import classify_accounts as classify

    return classify(scoring_payloads(spark, root))


def fit_scores(spark: SparkSession, root: str) -> DataFrame:
    _, _, scored = _scored(spark, root)
    return scored.select("account_id", "industry", "complex_multi_line_jobs", "contract_based_billing", "score", "tier")


def offer_routes(spark: SparkSession, root: str) -> DataFrame:
    _, metrics, scored = _scored(spark, root)
    return SC.offer_routes(scored, metrics)


def fit_view(spark: SparkSession, root: str) -> DataFrame:
    _, metrics, scored = _scored(spark, root)
    return SC.fit_view(metrics, scored, SC.offer_routes(scored, metrics))


def scoring_audience(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return SC.scoring_audience(metrics_frame(spark, root), i.accounts, i.table("fit_labels"), AS_OF)


def payloads_at(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    metrics = metrics_frame(spark, root, as_of)
    audience = SC.scoring_audience(metrics, i.accounts, i.table("fit_labels"), as_of)
    return SC.build_payloads(metrics, audience, PROMPT_VERSION, MODEL_ID)


def scoring_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads_at(spark, root, AS_OF)


def classifier_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return SC.evaluate_classifier(Inputs(spark, root).table("fit_labels"), "run_a")


def run_comparison(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    cmp = SC.compare_runs(i.table("fit_labels"), metrics_frame(spark, root))
    return cmp.drop("difficulty", "has_gold")


def review_sample(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    metrics = metrics_frame(spark, root)
    return SC.review_sample(SC.compare_runs(i.table("fit_labels"), metrics), metrics)


def long_tail_specializations(spark: SparkSession, root: str) -> DataFrame:
    i, metrics, scored = _scored(spark, root)
    return SC.long_tail_labels(scored, i.table("fit_labels"), metrics)


def keyword_audit(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return SC.keyword_audit(i.line_items, M.account_dimension(i.accounts, i.table("fit_labels")))


def top_items_by_industry(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return SC.top_items_by_segment(i.line_items, M.account_dimension(i.accounts, i.table("fit_labels")), 10)


def account_fit_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole scoring run: accounts without a recent verdict or field job are classified, scored and routed to
    an offer. The answers are those that the outside classifier sent back, read from ``classifier_replies``."""
    i = Inputs(spark, root)
    metrics = account_metrics_refresh(spark, root)
    audience = SC.scoring_audience(metrics, i.accounts, i.table("fit_labels"), AS_OF)
    recent = F.col("completion_time").between(days_before(AS_OF, 90), ts(AS_OF)) & ~F.col("is_deleted")
    audience = audience.join(i.jobs.filter(recent).select("account_id"), "account_id", "left_anti")
    payloads = SC.build_payloads(metrics, audience, PROMPT_VERSION, MODEL_ID)
    replies = i.table("classifier_replies").select(F.lower("account_id").alias("account_id"), "reply")
    base = warehouse_dir(spark, root)
    return refresh_verdicts(payloads, metrics, lambda asked: replies.join(asked, "account_id", "left_semi"), f"{base}/classifier_answers", f"{base}/account_fit", RULE_VERSION, AS_OF)
