"""The invoice events table: every dated invoice with its plan history and
its customer's churn status."""

from pyspark.sql import DataFrame, functions as F

from ..schemas import EVENT_COLUMNS
from . import churn, history
from .key_marks import mark_rows


def dated_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices whose billing period holds a year, with the period parsed.

    Adds ``billing_year``, ``month_num`` and ``time_index`` and replaces
    ``billing_month`` by its month name. Rows without a year are dropped
    here rather than failing the job.
    """
    parsed = history.split_billing_period(invoices)
    parsed = parsed.where(F.col("billing_year").isNotNull())
    return history.month_index(parsed)


def invoice_events(invoices: DataFrame, plan_tiers: DataFrame,
                   gap_months: int = churn.CHURN_GAP_MONTHS,
                   ids_per_segment: int = history.IDS_PER_SEGMENT) -> DataFrame:
    """Build the events table from the invoice table and the plan ladder.

    One row per invoice with a billing year, repeats kept: the period
    parsed, ``plan_rank`` from the ladder, the previous plan in history
    order, the movement and transition, and the customer's recency and
    churn label attached to every row.
    """
    dated = dated_invoices(invoices)
    ranked = history.rank_plans(dated, plan_tiers)
    ordered = history.order_history(ranked, ids_per_segment)
    moved = history.plan_transition(history.plan_movement(ordered))
    labelled = churn.label_churn(moved, "last_seen_time", churn.data_clock(dated), gap_months)
    return _finish(labelled)


def refresh_events(stored: DataFrame, merged_invoices: DataFrame, changed_invoices: DataFrame,
                   plan_tiers: DataFrame, gap_months: int = churn.CHURN_GAP_MONTHS) -> DataFrame:
    """Bring a stored events table up to date after a merge, equal to a full
    rebuild over ``merged_invoices``.

    ``changed_invoices`` are the rows the merge added or removed. Only their
    customers' histories, and those of the few others that ``mark_rows`` marks
    with them, are recomputed (from the merged invoices); all other
    customers keep their stored history, and rows without a customer,
    which carry no history, are taken from the merged invoices. The churn
    columns are then relabelled for everyone from the stored last-seen
    months and the new clock, a projection with no shuffle of the kept rows.
    """
    touched = (mark_rows(merged_invoices, changed_invoices, "customer_id")
               .where(F.col("_marked") | F.col("customer_id").isNull()).drop("_marked"))
    rebuilt = history.order_history(history.rank_plans(dated_invoices(touched), plan_tiers))
    rebuilt = history.plan_transition(history.plan_movement(rebuilt))
    kept = (mark_rows(stored, changed_invoices, "customer_id")
            .where(~F.col("_marked") & F.col("customer_id").isNotNull()))
    history_cols = EVENT_COLUMNS[:EVENT_COLUMNS.index("last_seen_time") + 1]
    combined = kept.select(*history_cols).unionByName(rebuilt.select(*history_cols))
    clock = churn.data_clock(dated_invoices(merged_invoices))
    return _finish(churn.label_churn(combined, "last_seen_time", clock, gap_months))


def _finish(labelled: DataFrame) -> DataFrame:
    return labelled.select(*[F.col(c) for c in EVENT_COLUMNS]).withColumns({
        "billing_year": F.col("billing_year").cast("int"),
        "month_num": F.col("month_num").cast("int"),
        "plan_rank": F.col("plan_rank").cast("int"),
        "prev_plan_rank": F.col("prev_plan_rank").cast("int"),
        "plan_change": F.col("plan_change").cast("int"),
        "time_index": F.col("time_index").cast("int"),
        "last_seen_time": F.col("last_seen_time").cast("int"),
    })
