"""Small hand-made tables for the tests. All names, places and amounts are
made up for the tests."""

import datetime
from decimal import Decimal

from ledgerlens.schemas import INVOICES, PLAN_TIERS, QUESTIONS

EXTRACTED = datetime.datetime(2024, 1, 15, 12, 0, 0)


def _d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


# invoice_id, customer_id, city, plan, billing_month, usage, gst
HAND_MADE = [
    (1, "CUST001", "Pune", "Silver", "November 2022", 100, 18),
    (2, "CUST001", "Pune", "Gold", "December 2022", 200, 36),
    (3, "CUST001", "Pune", "Platinum", "January 2023", 300, 54),
    (4, "CUST001", "Pune", "Gold", "December 2023", 200, 36),
    (5, "CUST002", "Delhi", "Silver", "January 2023", 100, 18),
    (6, "CUST002", "Delhi", "Platinum", "June 2023", 1000, 180),
    (7, "CUST003", "Delhi", "Gold", "April 2023", 200, 36),
    (8, "CUST003", "Pune", "Gold", "July 2023", 200, None),
    (9, "CUST004", "Agra", "Bronze", "August 2023", 50, 9),
    (10, "CUST004", "Agra", "Silver", "September 2023", 100, 18),
    (11, "CUST005", None, "Silver", "Jan 2023", None, None),
    (12, None, "Agra", "Gold", "March 2023", 200, 36),
]


def invoice_rows(rows=HAND_MADE, extracted=EXTRACTED):
    out = []
    for inv, cust, city, plan, month, usage, gst in rows:
        bill = None if usage is None or gst is None else usage + gst
        out.append((inv, f"/inbox/INV{inv:016d}.pdf", extracted, cust, "Test Person", city, plan,
                    month, _d(usage), _d(gst), _d(bill), _d(bill)))
    return out


def invoices_df(spark, rows=HAND_MADE):
    return spark.createDataFrame(invoice_rows(rows), INVOICES)


def plan_tiers_df(spark):
    return spark.createDataFrame(
        [("Silver", 1, Decimal("399.00")), ("Gold", 2, Decimal("799.00")),
         ("Platinum", 3, Decimal("1499.00"))], PLAN_TIERS)


def questions_df(spark, texts):
    asked = datetime.datetime(2024, 2, 1)
    return spark.createDataFrame([(i + 1, asked, t) for i, t in enumerate(texts)], QUESTIONS)
