"""Removing cancelled purchases, against a matching written as a plain loop."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from basketlens import schema as S
from basketlens.operators.cancellations import remove_cancelled_purchases
from basketlens.plans import lines
from tests.conftest import data_dir


def standing_purchases(rows) -> list[tuple]:
    """Let every cancellation, in order of time, take the latest fitting purchase."""
    purchases, cancellations = defaultdict(list), []
    for row in rows:
        if any(v is None or v != v for v in row):
            continue
        invoice, code, _, quantity, _, price, customer = row[:7]
        if "C" in invoice and quantity < 0:
            cancellations.append(row)
        elif "C" not in invoice and quantity > 0:
            purchases[customer, price, code.lower(), quantity].append(row)
    for row in sorted(cancellations, key=lambda r: r[4]):
        group = purchases[row[6], row[5], row[1].lower(), -row[3]]
        fitting = [p for p in group if p[4] <= row[4]]
        if fitting:
            # Byte order of the texts breaks ties between purchases of one time.
            group.remove(max(fitting, key=lambda p: (p[4], *[p[i].encode() for i in (0, 1, 2, 7)], p[8])))
    return [p for group in purchases.values() for p in group]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    given = [tuple(r) for r in lines.load_invoice_lines(spark, data_dir(folder)).collect()]
    left = [tuple(r) for r in lines.remove_cancelled_purchases(spark, data_dir(folder)).collect()]
    assert Counter(left) == Counter(standing_purchases(given))
    purchases = [r for r in given if None not in r and "C" not in r[0] and r[3] > 0]
    assert len(left) < len(purchases)


def test_ties_and_repeats(spark):
    """Made-up lines of few products and days, so that most groups hold ties, repeats and surplus cancellations."""
    rng, day = random.Random(5), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        back = rng.random() < 0.45
        rows.append((("C" if back else "") + str(rng.randrange(6)), rng.choice(["85a", "85A", "90"]), rng.choice("xyé"),
                     (-1 if back else 1) * rng.randrange(0, 3), day + dt.timedelta(days=rng.randrange(9)),
                     rng.choice([0.0, -0.0, 2.5, None]), rng.choice([1, 2, None]), "EIRE", day))
    got = remove_cancelled_purchases(spark.createDataFrame(rows, S.INVOICE_LINES).repartition(5)).collect()
    assert Counter(map(tuple, got)) == Counter(standing_purchases(rows))


def test_cancellation_before_its_purchase_takes_nothing(spark):
    day = dt.datetime(2024, 1, 1)
    line = ("1", "85", "cup", 2, day, 1.0, 7, "EIRE", day)
    early = ("C2", "85", "cup", -2, day - dt.timedelta(minutes=1), 1.0, 7, "EIRE", day)
    same_time = ("C3", "85", "cup", -2, day, 1.0, 7, "EIRE", day)
    assert remove_cancelled_purchases(spark.createDataFrame([line, early], S.INVOICE_LINES)).count() == 1
    assert remove_cancelled_purchases(spark.createDataFrame([line, same_time], S.INVOICE_LINES)).count() == 0
    assert remove_cancelled_purchases(spark.createDataFrame([], S.INVOICE_LINES)).count() == 0


def test_one_shuffle(spark):
    plan = lines.remove_cancelled_purchases(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
