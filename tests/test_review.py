"""Reports for reviewers against rows worked out by hand or in plain Python."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pandas as pd
from pyspark.sql import functions as F

from spendlens.operators import evaluate, review
from spendlens.operators.examples import keyword_classify
from spendlens.plans import detection, jobs
from tests.conftest import ODD, SF


def test_suppliers_merge_spellings(spark):
    # company names made up for this test
    payments = spark.createDataFrame(
        [("Café Noir, LLC", 10.5), ("CAFE NOIR", 1.25), ("CAFE NOIR", float("nan")), (None, 9.0), ("Inc.", 2.0), ("!!!", 3.0)],
        "vendor_name string, amount double",
    )
    ledger = spark.createDataFrame([("cafe  noir co. inc",), ("Inc",), (None,)], "PAYEE string")
    payloads = ['{"vendor_name": "Café Noir, LLC"}', '{"vendor_name": 5}', "[1]", '{"vendor_name": null}', '{"vendor_name": "Ｃafe Noir"} x']
    submissions = spark.createDataFrame([(p,) for p in payloads], "payload string")
    spellings = review.supplier_spellings(payments, ledger, submissions)
    assert {r.spelling: r.match_key for r in spellings.collect()} == {
        "Café Noir, LLC": "cafe noir", "CAFE NOIR": "cafe noir", "cafe  noir co. inc": "cafe noir", "Inc.": "inc", "Inc": "inc", "!!!": "",
    }
    assert Counter(tuple(r) for r in review.consolidate_vendors(spellings).collect()) == Counter(
        [("cafe noir", "CAFE NOIR", 3, 3, 11.75, 1, 1), ("inc", "Inc", 2, 1, 2.0, 1, 0)]
    )


def plain_edits(text, pattern):
    """The same by a full table of letters against letters."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (t != p)))
        row = new
    return min(row)


def test_respelled_names_are_screened(spark):
    # company names made up for this test
    names = ["Gray Harbor Holdings", "GRÄY-HARBOR  holdings ltd", "Grey Harbor Holdings", "Gr8y Harbr Holdings", "Grey Harbour Holding", "Gray", "!!!", "",
             "The Zed Co", "zde", "Harbor Gray Holdings", "x" * 3000 + "gray harborholdings", "Ｚｅｄ", "ze d"]
    patterns = ["Gray Harbor Holdings", "zed", "...", "harbor", "Gray Harbor", "no such company whatever it is"]
    rows = [(n, 1 + i, 0, i, float(i)) for i, n in enumerate(names)]
    spellings = spark.createDataFrame(rows, "spelling string, payments long, ledger_rows long, submissions long, spend double")
    restricted = spark.createDataFrame([(p,) for p in [*patterns, "zed", None]], "vendor_pattern string")
    got = review.screen_payees(review.with_letters(spellings, "spelling"), restricted).collect()
    want = {}
    for i, n in enumerate(names):
        for p in patterns:
            sought = review.name_letters(p)
            edits = plain_edits(review.name_letters(n), sought)
            if sought and edits <= len(sought) // 10:
                want[n, p] = (edits, p.lower() in n.lower(), 1 + i, float(i), 0, i)
    assert {(r.payee, r.vendor_pattern): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert want["Grey Harbor Holdings", patterns[0]][:2] == (1, False) and ("Grey Harbour Holding", patterns[0]) not in want
    assert review.screen_payees(review.with_letters(spellings, "spelling").where("false"), restricted).isEmpty()


def test_screened_payees_of_all_tables(spark):
    payments, ledger = stored(ODD, "spend_transactions"), stored(ODD, "ledger_lines")
    found = {(r.payee, r.vendor_pattern): r for r in jobs.screen_payees(spark, ODD).collect()}
    names = {n for n in [*payments.vendor_name, *ledger.PAYEE] if n is not None}
    for n, p in product(names, stored(ODD, "restricted_vendors").vendor_pattern):
        sought = review.name_letters(p or "")
        edits = plain_edits(review.name_letters(n), sought)
        assert ((n, p) in found) == (bool(sought) and edits <= len(sought) // 10)
        if (n, p) in found:
            own = payments[payments.vendor_name == n]
            total = sum(in_cents(None if a != a else a) for a in own.amount) / 100
            r = found[n, p]
            assert (r.edits, r.payments, r.ledger_rows, r.total_spend) == (edits, len(own), (ledger.PAYEE == n).sum(), total)


def test_split_purchases_at_the_edges(spark):
    rows = [
        ("a", 3000.0, "2025-11-01 00:00:00", None), ("b", 2000.0, "2025-11-03 00:00:00", None),  # together exactly the limit
        ("c", 0.01, "2025-11-03 00:00:00", None),  # of the same moment as b, which it lifts over the limit
        ("d", 4999.0, "2025-11-05 00:00:01", None),  # b and c are a second too old
        ("e", 5000.0, "2025-11-06 00:00:00", " "), ("e", 5000.01, "2025-11-06 00:00:00", None), ("f", 4000.0, "unknown", None),
    ]
    df = spark.createDataFrame([("E", "V", *r) for r in rows + rows[:1]],
                               "employee_id string, vendor_name string, transaction_id string, amount double, timestamp string, po_number string")
    got = {r.transaction_id: (r.window_payments, r.window_total) for r in review.split_purchases(df).collect()}
    assert got == {"b": (3, 5000.01), "c": (3, 5000.01)}


# --- the reports below are compared with plain Python over the same rows


def stored(folder, name):
    df = pd.read_parquet(f"{folder}/{name}.parquet").astype(object)
    return df.where(df.notna(), None)


def in_cents(amount):
    return 0 if amount is None else int((Decimal(repr(float(amount))) * 100).to_integral_value(ROUND_HALF_UP))


def test_spend_cube(spark):
    rows = {tuple(r) for r in stored(ODD, "spend_transactions").itertuples(index=False)}
    at = {c: i for i, c in enumerate(stored(ODD, "spend_transactions").columns)}
    want = {}
    for r in rows:
        name = r[at["vendor_name"]]
        member = (("supplier", review.match_key(name) or None if name is not None else None), ("category", r[at["category"]]), ("department", r[at["department"]]))
        for kept in product((True, False), repeat=3):
            level = "+".join(n for (n, _), k in zip(member, kept) if k) or "total"
            cell = want.setdefault((level, *[v if k else None for (_, v), k in zip(member, kept)]), [0, 0, set()])
            cell[0] += 1
            cell[1] += in_cents(r[at["amount"]])
            cell[2].add(r[at["employee_id"]])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in detection.spend_cube(spark, ODD).collect()}
    assert got == {k: (n, c / 100, len(who)) for k, (n, c, who) in want.items()}
    assert review.spend_cube(detection.transactions(spark, ODD).where("false")).count() == 0


def test_reconcile_payment_feed(spark):
    rows, log = defaultdict(Counter), Counter(stored(ODD, "payment_arrivals").transaction_id)
    for r in stored(ODD, "spend_transactions").to_dict("records"):
        rows[r["transaction_id"]][tuple(r.values())] += 1
    amount = list(stored(ODD, "spend_transactions").columns).index("amount")
    want = {}
    for i in rows.keys() | log.keys():
        n, versions, logged = sum(rows[i].values()), len(rows[i]), log[i]
        if (n, logged) != (1, 1):
            status = "NOT_STORED" if not n else "CONFLICT" if versions > 1 else "LOG_GAP" if logged < n else "LOG_SURPLUS" if logged > n else "REPEATED"
            want[i] = (status, n, versions, logged, sum((k - 1) * in_cents(r[amount]) for r, k in rows[i].items()) / 100)
    assert {r[0]: tuple(r)[1:] for r in detection.reconcile_payment_feed(spark, ODD).collect()} == want


def test_policy_gaps_follow_from_the_rules(spark):
    found = detection.policy_gap_report(spark, SF).cache()
    labels = {r.objected_by: set(r.labels) for r in found.groupBy("objected_by").agg(F.collect_set("spark_risk_flag").alias("labels")).collect()}
    assert labels["audit"] == {"NORMAL"} and labels["detector"] <= {"DUPLICATE_INVOICE", "STATISTICAL_OUTLIER"}
    assert found.where("(objected_by = 'audit') <> (risk_score >= 15)").isEmpty()


def test_every_dollar_has_the_same_chance(spark):
    df = detection.transactions(spark, ODD)
    a, b = (sorted(map(tuple, review.draw_audit_sample(d, 300, 5).collect())) for d in (df, df.repartition(7)))
    assert a == b and sum(r[4] for r in a) == 300
    total = sum(in_cents(r.amount) for r in set(stored(ODD, "spend_transactions").itertuples(index=False)) if r.amount is not None and r.amount > 0)
    assert all(abs(r[5] - total / 30_000) < 1e-6 and abs(r[4] - r[3] / r[5]) < 1 for r in a)
    large = df.where(F.col("amount") >= a[0][5]).where("NOT isnan(amount)").select("transaction_id").distinct()
    assert {r[0] for r in large.collect()} <= {r[0] for r in a}
    assert review.draw_audit_sample(df.where("amount < 0")).count() == 0


def test_published_classifications(spark):
    # Replies and taxonomy made up for the test.
    def reply(i, example, model, category, code, day):
        return i, example, model, f'{{"category": "{category}", "unspsc_code": "{code}", "risk_assessment": null}}', f"2025-12-0{day} 00:00:00"

    tuned, base = "tuned-adapter", "base-zero-shot"
    replies = [
        reply(1, 1, tuned, " office supplies ", "44120000", 1), reply(2, 1, tuned, "Office Supplies", "441", 2), reply(3, 1, base, "Travel", "78111500", 3),
        reply(4, 2, tuned, "Unknown", "44120000", 1), reply(5, 2, base, "TRAVEL", "78111500", 1), reply(6, 2, base, "Travel", "78111501", 1),
        reply(7, 3, "other", "Travel", "78111500", 1), reply(8, 3, tuned, "Travel", "99999900", 1), reply(9, 9, tuned, "Travel", "78111500", 1),
    ]
    replies = spark.createDataFrame(replies, "reply_id long, example_id long, model_name string, reply_text string, at string").selectExpr("*", "timestamp(at) AS created_at")
    taxonomy = spark.createDataFrame([("Travel",), ("Office Supplies",), ("OFFICE supplies",)], "spend_category string")
    examples = spark.createDataFrame([(1, "x"), (2, "x"), (3, "hotel"), (4, None)], "example_id long, input string")
    got = {r[0]: tuple(r)[1:] for r in evaluate.publish_classifications(examples, replies, taxonomy).collect()}
    words = {r.example_id: (r.category, r.unspsc_code, r.risk_assessment, "keywords") for r in keyword_classify(examples).where("rule_set = 'detailed'").collect()}
    assert got == {1: ("OFFICE supplies", "44120000", None, tuned), 2: ("Travel", "78111501", None, base), 3: words[3], 4: words[4]}
