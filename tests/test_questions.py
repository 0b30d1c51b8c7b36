"""Routing, slots and answers for a table of questions over the hand-made
invoices."""

import pytest
from ledgerlens.operators import questions as q_ops
from tests.fixtures import  questions_df

UNSUPPORTED = "This analytical question is not supported yet."
CASES = [
    ("How many customers upgraded in 2023", "1 customers upgraded in 2023.",
     "1 customers upgraded in 2023."),
    ("How many customers upgraded in 2023?", "2 customers upgraded.", "1 customers upgraded in 2023."),
    ("How many upgraded from silver to gold", "1 customers upgraded from silver to gold.",
     "1 customers upgraded from silver to gold."),
    ("How many upgraded from silver to platinum", "0 customers upgraded from silver to platinum.",
     "0 customers upgraded from silver to platinum."),
    ("How many upgraded to gold", "2 customers upgraded.", "2 customers upgraded."),
    ("How many downgraded from platinum to gold", "1 customers downgraded from gold to platinum.",
     "1 customers downgraded from platinum to gold."),
    ("Total revenue in 2023", "Total revenue in 2023 is 387.00", "Total revenue in 2023 is 2537.00"),
    ("Total revenue in 2023?", UNSUPPORTED, "Total revenue in 2023 is 2537.00"),
    ("Total revenue in 1999", "Total revenue in 1999 is 0.00", "Total revenue in 1999 is 0.00"),
    ("Which year had the highest revenue", "The highest revenue was in 2023 with 387.00",
     "The highest revenue was in 2023 with 2537.00"),
    ("Who is the top customer in 2022",
     "Customer ID CUST002 is the highest contributor with total payment of 1298.00",
     "Customer ID CUST002 is the highest contributor with total payment of 1298.00"),
    ("How many names are in the city list", "The cities are: Agra, Delhi, Pune",
     "The cities are: Agra, Delhi, Pune"),
    ("List all cities", "RAG", "The cities are: Agra, Delhi, Pune"),
    ("How many customers churned", UNSUPPORTED, UNSUPPORTED),
    ("What is the average bill in Pune", "RAG", "RAG"),
]


def test_slots_years(spark):
    qs = questions_df(spark, ["top 5 customers", "revenue in 20231 or 2024?", "in ２０２３ please",
                              "total revenue 0 then 2022", None])
    default = {r.question_id: r.year for r in q_ops.tag_question_slots(qs).collect()}
    compat = {r.question_id: r.year for r in q_ops.tag_question_slots(qs, compat=True).collect()}
    assert default == {1: None, 2: 2024, 3: None, 4: 2022, 5: None}
    assert compat == {1: 5, 2: 20231, 3: 2023, 4: None, 5: None}


def test_frequent_questions_rank_by_count_then_text(spark):
    qs = questions_df(spark, ["B?", "b?", "a", "  A ", "c", None, "   "])
    got = [(r.rank, r.normalized, r.n_questions) for r in q_ops.frequent_questions(qs, 2).collect()]
    assert got == [(1, "a", 2), (2, "b?", 2)]
