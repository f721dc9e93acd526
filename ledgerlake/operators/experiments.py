"""Experiment assignment, attribution and readout, and the payout onboarding funnel."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.time import fractional_days, ts

# Two-sided 95% normal quantile, and its sum with the 80%-power quantile.
Z_95 = 1.959964
Z_95_PLUS_POWER_80 = 2.801585


def hash_bucket(text: F.Column, modulo: int = 100) -> F.Column:
    """The first 8 hex digits of SHA-256 of the text, as an unsigned integer, modulo ``modulo``."""
    return F.pmod(F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("bigint"), F.lit(modulo)).cast("int")


def assign_cohorts(accounts: DataFrame, seed: str = "fit_offer_v1", holdout_pct: int = 10) -> DataFrame:
    """Stable control/treatment assignment by a seeded hash."""
    b = hash_bucket(F.concat(F.col("account_id"), F.lit(":" + seed)))
    return accounts.select("account_id", b.alias("bucket")).withColumn(
        "cohort", F.when(F.col("bucket") < holdout_pct, "control").otherwise("treatment")
    )


def attribute_conversions(events: DataFrame, cohorts: DataFrame, days: int = 30, entry_path: str = "fsm_fit_proposal") -> DataFrame:
    """Trials attributed to the in-app offer: a treatment account with a proposal seen in the window
    before the trial (bounds inclusive), or an explicit entry path."""
    trials = events.filter((F.col("event_type") == "trial_started") & F.col("account_id_full").isNotNull()).select(
        "insert_id", F.col("account_id_full").alias("account_id"), F.col("event_time").alias("trial_at"),
        F.get_json_object("event_properties", "$.entry_path").alias("entry_path"),
    )
    expo = events.filter((F.col("event_type") == "fsm_fit_proposal_shown") & F.col("account_id_full").isNotNull()).select(
        F.col("account_id_full").alias("account_id"), F.col("event_time").alias("seen_at")
    )
    band = (F.col("seen_at") >= F.timestamp_add("DAY", F.lit(-days), F.col("trial_at"))) & (F.col("seen_at") <= F.col("trial_at"))
    last = trials.join(expo, "account_id", "left").groupBy("insert_id").agg(F.max(F.when(band, F.col("seen_at"))).alias("last_exposure_at"))
    j = trials.join(last, "insert_id", "left").join(cohorts.select("account_id", "cohort"), "account_id", "left")
    by_path = F.coalesce(F.col("entry_path") == entry_path, F.lit(False))
    treat = F.coalesce(F.col("cohort") == "treatment", F.lit(False))
    attributed = treat & (by_path | F.col("last_exposure_at").isNotNull())
    via = F.when(attributed & by_path, "entry_path").when(attributed, "window")
    return j.select("insert_id", "account_id", "trial_at", "last_exposure_at", attributed.alias("attributed"), via.alias("via"))


def experiment_readout(cohorts: DataFrame, converted: DataFrame) -> DataFrame:
    """Conversion per arm over all assigned accounts, lift with a 95% interval, detectable effect at
    80% power and a verdict."""
    c = cohorts.join(converted.select("account_id").distinct().withColumn("conv", F.lit(1)), "account_id", "left")
    a = c.agg(
        F.count_if(F.col("cohort") == "control").alias("n_control"),
        F.count_if(F.col("cohort") == "treatment").alias("n_treatment"),
        F.count_if((F.col("cohort") == "control") & (F.col("conv") == 1)).alias("x_c"),
        F.count_if((F.col("cohort") == "treatment") & (F.col("conv") == 1)).alias("x_t"),
    )
    pc = F.try_divide(F.col("x_c"), F.col("n_control"))
    pt = F.try_divide(F.col("x_t"), F.col("n_treatment"))
    a = a.withColumns({"rate_control": pc, "rate_treatment": pt})
    se = F.sqrt(
        F.col("rate_control") * (1 - F.col("rate_control")) / F.col("n_control")
        + F.col("rate_treatment") * (1 - F.col("rate_treatment")) / F.col("n_treatment")
    )
    mde = F.lit(Z_95_PLUS_POWER_80) * F.sqrt(
        F.col("rate_control") * (1 - F.col("rate_control")) * (F.lit(1.0) / F.col("n_control") + F.lit(1.0) / F.col("n_treatment"))
    )
    a = a.withColumn("lift", F.col("rate_treatment") - F.col("rate_control")).withColumn("se", se)
    a = a.withColumn("ci_low", F.col("lift") - Z_95 * F.col("se")).withColumn("ci_high", F.col("lift") + Z_95 * F.col("se"))
    verdict = F.when(F.col("ci_low") > 0, "win").when(F.col("ci_high") < 0, "loss").otherwise("no_effect")
    return a.select(
        F.col("n_control").cast("bigint"), F.col("n_treatment").cast("bigint"), "rate_control", "rate_treatment", "lift", "ci_low", "ci_high",
        mde.alias("mde"), verdict.alias("verdict"),
    )


STAGES = ["charged", "enabled", "requirements_due", "review", "started", "not_started"]


def onboarding_stage(payouts: DataFrame) -> F.Column:
    due = (F.size("currently_due") > 0) | (F.size("past_due") > 0)
    return (
        F.when(F.col("has_charge"), "charged")
        .when(F.col("charges_enabled"), "enabled")
        .when(F.col("details_submitted") & due, "requirements_due")
        .when(F.col("details_submitted"), "review")
        .when(F.col("tos_date").isNotNull(), "started")
        .otherwise("not_started")
    )


def state_funnel(payouts: DataFrame, as_of: str, young_days: int = 14) -> DataFrame:
    """One exclusive stage per payout account; stage shares per creation-month cohort and overall,
    with discrete percentiles of days from creation to terms acceptance."""
    p = payouts.select(
        F.date_format("created", "yyyy-MM").alias("month"), onboarding_stage(payouts).alias("stage"),
        fractional_days("tos_date", "created").alias("days"),
    )
    p = p.select(F.explode(F.array(F.col("month"), F.lit("all"))).alias("cohort"), "stage", "days").filter(F.col("cohort").isNotNull())
    sizes = p.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY days)").alias(f"p{int(q * 100)}_days") for q in (0.1, 0.5, 0.75, 0.9)],
    )
    counts = p.groupBy("cohort", "stage").agg(F.count(F.lit(1)).alias("accounts"))
    grid = sizes.select("cohort", F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage"))
    j = grid.join(counts, ["cohort", "stage"], "left").join(sizes, "cohort")
    start = F.try_to_date(F.concat(F.col("cohort"), F.lit("-01")), "yyyy-MM-dd")
    lo = F.to_date(F.timestamp_add("DAY", F.lit(-young_days), ts(as_of)))
    hi = F.to_date(ts(as_of))
    young = (F.col("cohort") != "all") & (F.last_day(start) >= lo) & (start < hi)
    return j.select(
        "cohort", "stage", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        (F.coalesce("accounts", F.lit(0)) / F.col("n")).alias("share"), F.coalesce(young, F.lit(False)).alias("young"),
        F.col("p10_days").cast("double"), F.col("p50_days").cast("double"), F.col("p75_days").cast("double"), F.col("p90_days").cast("double"),
    )


def funnel_blockers(payouts: DataFrame) -> DataFrame:
    """Per requirement: how often it is missing and how often it is the only blocker, overall and
    among converted (charges-enabled) accounts."""
    p = payouts.select("id", F.array_distinct(F.concat("currently_due", "past_due")).alias("missing"), F.col("charges_enabled").alias("conv"))
    total = payouts.count()
    e = p.select("id", "conv", F.size("missing").alias("k"), F.explode("missing").alias("requirement"))
    g = e.groupBy("requirement").agg(
        F.count(F.lit(1)).alias("missing"),
        F.count_if(F.col("k") == 1).alias("only_blocker"),
        F.count_if(F.col("conv")).alias("missing_converted"),
        F.count_if(F.col("conv") & (F.col("k") == 1)).alias("only_blocker_converted"),
    )
    return g.withColumn("share", F.col("missing") / F.lit(float(total) if total else math.nan))
