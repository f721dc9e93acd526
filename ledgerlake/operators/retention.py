"""How accounts and people come back: monthly cohorts, lifecycle states and the invoice funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps of the invoice funnel, in order, and the days after its start in which an account may reach them.
FUNNEL_STEPS = ["invoice_created", "invoice_sent", "payment_received"]
FUNNEL_DAYS = 30


def active_months(events: DataFrame, event_type: str) -> DataFrame:
    """(person, month) for every calendar month in which a person has an event of the type. A person is
    a master user, else a platform user; events of nobody don't count."""
    months = events.filter(F.col("event_type") == event_type).select(
        F.coalesce("master_user_id", "platform_user_id").alias("person"), F.trunc(F.to_date("event_time"), "month").alias("month")
    )
    return months.dropna().distinct()


def cohort_retention(active: DataFrame) -> DataFrame:
    """Per cohort of people with the same first month: how many are active each month after it, up to
    the last month with anyone active."""
    first = active.withColumn("cohort", F.min("month").over(Window.partitionBy("person")))
    returned = first.groupBy("cohort", "month").agg(F.count("*").alias("returned"))
    sizes = returned.filter("month = cohort").select("cohort", F.col("returned").alias("people"))
    last = active.agg(F.max("month").alias("last"))
    months = sizes.join(F.broadcast(last)).withColumn("month", F.explode(F.expr("sequence(cohort, last, INTERVAL 1 MONTH)")))
    return months.join(returned, ["cohort", "month"], "left").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "people",
        F.coalesce("returned", F.lit(0)).alias("returned"),
        (F.coalesce("returned", F.lit(0)) / F.col("people")).alias("share"),
    )


def lifecycle(active: DataFrame) -> DataFrame:
    """People per month who are new, current (active the month before too), resurrected (active earlier)
    or dormant (active only the month before)."""
    by_time = Window.partitionBy("person").orderBy("month")
    seen = active.withColumns({"before": F.lag("month").over(by_time), "after": F.lead("month").over(by_time)})
    next_month = F.add_months("month", 1)
    state = F.when(F.col("before").isNull(), "new").when(F.add_months("before", 1) == F.col("month"), "current").otherwise("resurrected")
    left = F.col("after").isNull() | (F.col("after") != next_month)
    states = seen.select("month", state.alias("state")).unionByName(seen.filter(left).select(next_month.alias("month"), F.lit("dormant").alias("state")))
    people = states.groupBy("month", "state").agg(F.count("*").alias("people"))
    span = active.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    every = every.withColumn("state", F.explode(F.array(*[F.lit(s) for s in ("new", "current", "resurrected", "dormant")])))
    return every.join(people, ["month", "state"], "left").select("month", "state", F.coalesce("people", F.lit(0)).alias("people"))


def _reach(reached: DataFrame, events: DataFrame, before: str, name: str) -> DataFrame:
    """Add ``name``: the earliest of an account's ``events`` at or after ``before`` and in time.

    Later days take part with their first event alone, so an account with very many events joins with
    one row a day, and with single events only on the day of ``before``.
    """
    daily = events.groupBy("account_id_full", "day").agg(F.min("at").alias("at"))
    waiting = reached.filter(F.col(before).isNotNull()).select("account_id_full", "start", F.col(before).alias("since"))
    same = waiting.withColumn("day", F.to_date("since")).join(events, ["account_id_full", "day"]).filter("at >= since")
    later = waiting.join(daily, "account_id_full").filter("day > to_date(since)")
    found = same.select("account_id_full", "start", "at").unionByName(later.select("account_id_full", "start", "at"))
    found = found.filter(F.col("at") <= F.col("start") + F.expr(f"INTERVAL {FUNNEL_DAYS} DAYS"))
    return reached.join(found.groupBy("account_id_full", "start").agg(F.min("at").alias(name)), ["account_id_full", "start"], "left")


def invoice_funnel(events: DataFrame) -> DataFrame:
    """Accounts that create, send and get paid, by the month of their first invoice created in it.

    Events without an account don't count. Shares are NULL where nobody reached the step before."""
    known = events.filter(F.col("account_id_full").isNotNull() & F.col("event_time").isNotNull())
    known = known.select("account_id_full", "event_type", F.col("event_time").alias("at"), F.to_date("event_time").alias("day"))
    of = lambda step: known.filter(F.col("event_type") == step).drop("event_type")
    created, sent, paid = FUNNEL_STEPS
    starts = of(created).groupBy("account_id_full", F.trunc("day", "month").alias("month")).agg(F.min("at").alias("start"))
    reached = _reach(_reach(starts, of(sent), "start", "sent"), of(paid), "sent", "paid")
    hours = lambda a, b: F.percentile((F.unix_micros(b) - F.unix_micros(a)) / 3.6e9, F.lit(0.5))
    months = reached.groupBy("month").agg(
        F.count("*").alias("n0"), F.count("sent").alias("n1"), F.count("paid").alias("n2"), hours("start", "sent").alias("h1"), hours("sent", "paid").alias("h2")
    )
    row = lambda i, previous, h: F.struct(
        F.lit(FUNNEL_STEPS[i]).alias("step"),
        F.col(f"n{i}").alias("accounts"),
        F.try_divide(f"n{i}", "n0").alias("share_of_start"),
        F.try_divide(f"n{i}", previous).alias("share_of_previous"),
        h.cast("double").alias("median_hours"),
    )
    steps = F.array(row(0, "n0", F.lit(None)), row(1, "n0", F.col("h1")), row(2, "n1", F.col("h2")))
    return months.select("month", F.explode(steps).alias("s")).select("month", "s.*")
