import itertools

from pyspark.sql import functions as F

from ledgerlake.operators import scoring as SC


def _metrics(spark, rows):
    return spark.createDataFrame(
        rows,
        "account_id string, avg_line_items_per_invoice double, avg_invoice_amount double, b2b_clients_present boolean, multi_address_work boolean, "
        "invoice_count_30d bigint, repeat_customer_ratio double, estimate_to_invoice_rate double",
    )


def _evidence(spark, rows):
    return spark.createDataFrame(
        rows,
        "account_id string, industry string, specialization string, labeled_at timestamp, on_site_work boolean, labour_billing boolean, "
        "scheduling boolean, recurring_billing boolean, complex_multi_line_jobs boolean, contract_based_billing boolean",
    )


def test_score_is_capped_and_strong(spark):
    ev = _evidence(spark, [("a", "plumbing", None, None, True, True, False, False, True, False)])
    m = _metrics(spark, [("a", 4.0, 100.0, True, True, 12, 0.1, 0.9)])
    s = SC.fit_scores(ev, m)
    r = s.collect()[0]
    assert r.score == 1.0 and r.tier == "strong"
    assert SC.offer_routes(s, m).collect()[0].offer == "jobs_as_folders"


def test_conflict_resolution(spark):
    ev = _evidence(spark, [("a", "other", None, None, False, False, False, False, True, True), ("b", "other", None, None, False, False, False, False, True, True)])
    m = _metrics(spark, [("a", 3.0, 10.0, False, False, 0, None, None), ("b", 2.0, 2500.0, False, False, 0, None, None)])
    rows = {r.account_id: r for r in SC.fit_scores(ev, m).collect()}
    assert (rows["a"].complex_multi_line_jobs, rows["a"].contract_based_billing) == (True, False)
    assert (rows["b"].complex_multi_line_jobs, rows["b"].contract_based_billing) == (False, True)


def test_integer_scores_on_every_flag_pattern(spark):
    names = list(SC.WEIGHTS)
    combos = list(itertools.product([False, True], repeat=len(names)))
    df = spark.createDataFrame([tuple(c) + ("other",) for c in combos], ", ".join(f"{n} boolean" for n in names) + ", industry string")
    got = [r.h for r in df.select(SC.score_hundredths().alias("h")).collect()]
    expected = [min(sum(SC.WEIGHTS[n] for n, on in zip(names, c) if on), 100) for c in combos]
    assert got == expected


def test_cohort_hash_is_stable(spark):
    from ledgerlake.operators.experiments import assign_cohorts

    df = spark.createDataFrame([("acct-1",), ("acct-2",)], "account_id string")
    a = assign_cohorts(df).orderBy("account_id").collect()
    b = assign_cohorts(df).orderBy("account_id").collect()
    assert a == b and all(0 <= r.bucket < 100 for r in a)
    import hashlib

    assert a[0].bucket == int(hashlib.sha256(b"acct-1:fit_offer_v1").hexdigest()[:8], 16) % 100
    assert df.select(F.lit(1)).count() == 2
