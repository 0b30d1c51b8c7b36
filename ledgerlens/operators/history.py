"""Plan history: billing periods, tier ranks, previous plan and movement.

Ordering a customer's invoices and looking one row back is a window
function. A single window partitioned by customer would send every
invoice of a very large account (one corporate account can hold a tenth of
all rows) to one task, so the lag is computed in two levels:

1. Each customer-month segment's last plan is found with ``max_by``, a
   partial aggregate that shrinks before its shuffle. A segment is further
   cut into invoice-id ranges, so even one account's busiest month is
   spread over tasks. A window over these segment rows, a handful per
   customer and month, gives every segment the last plan of the segment
   before it.
2. That value travels as a carrier row, unioned with the invoices and
   sorted first in its segment. One window over customer-month segments,
   ordered by ``invoice_id, extracted_at`` (then the other columns), lags
   by one: the first invoice of a segment sees its carrier, the others the
   invoice before them.

The invoices are shuffled once, on the segment key; only the much smaller
segment table is shuffled on its own. Rows without a customer are given
singleton segments, so they never pile up in one task, and get no previous
plan.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import periods

SEGMENT = ["_ckey", "billing_year", "_mkey", "_sub"]
# Invoice ids per sub-segment of a customer-month. The id is the next order
# key after the month, so id ranges keep the order while splitting a very
# busy account's month over many tasks; ordinary customer-months stay whole.
IDS_PER_SEGMENT = 1 << 16
# Order inside a customer-month. Beyond invoice id and extraction time, the
# remaining columns break ties so that the result never depends on how rows
# were partitioned.
_IN_SEGMENT_ORDER = ["invoice_id", "extracted_at", "plan", "source_path", "customer_name",
                     "city", "usage_charges", "gst_amount", "bill_due", "printed_total"]


def split_billing_period(df: DataFrame) -> DataFrame:
    """``billing_year`` from the first four digits; ``billing_month`` becomes
    the first run of letters. A period without a year gives a NULL year."""
    return df.withColumns({
        "billing_year": periods.billing_year(F.col("billing_month")),
        "billing_month": periods.month_name(F.col("billing_month")),
    })


def month_index(df: DataFrame) -> DataFrame:
    """``month_num`` (1-12, case-sensitive full names) and ``time_index``."""
    df = df.withColumn("month_num", periods.month_number(F.col("billing_month")))
    return df.withColumn("time_index", periods.time_index(F.col("billing_year"), F.col("month_num")))


def rank_plans(df: DataFrame, plan_tiers: DataFrame) -> DataFrame:
    """``plan_rank``: the tier rank of the exactly equal plan, else NULL.

    The tier table has one row per plan, so the join never adds rows; Spark
    broadcasts it when its measured size is under the broadcast threshold.
    """
    tiers = plan_tiers.select(F.col("plan").alias("_tier_plan"),
                              F.col("tier_rank").cast("int").alias("plan_rank"))
    return (df.join(tiers, df["plan"] == tiers["_tier_plan"], "left")
              .drop("_tier_plan"))


def _segment_keys(df: DataFrame, ids_per_segment: int = IDS_PER_SEGMENT) -> DataFrame:
    # A row without a customer gets a key of its own so that such rows
    # spread over tasks; the prefix cannot begin a real customer id.
    ckey = F.coalesce(
        F.col("customer_id"),
        F.concat(F.lit("\u0000"), F.coalesce(F.col("invoice_id").cast("string"), F.lit("")), F.lit("\u0000"),
                 F.coalesce(F.col("extracted_at").cast("string"), F.lit(""))))
    return df.withColumns({"_ckey": ckey,
                           "_mkey": periods.month_sort_key(F.col("month_num")),
                           # Invoices without an id sort first, in a segment of their own.
                           "_sub": F.coalesce(F.floor(F.col("invoice_id") / F.lit(ids_per_segment)), F.lit(-1))})


def order_history(df: DataFrame, ids_per_segment: int = IDS_PER_SEGMENT,
                  with_runs: bool = False) -> DataFrame:
    """Add the plan held on each customer's previous invoice.

    Order: ``billing_year``, ``month_num`` (unknown months last),
    ``invoice_id``, ``extracted_at``. The previous row is the one before in
    that order, however long ago; rows without a customer get none.
    Also adds ``last_seen_time``, the customer's greatest ``time_index``.
    Expects ``billing_year``, ``month_num``, ``time_index`` and ``plan_rank``.
    """
    keyed = _segment_keys(df, ids_per_segment)
    state = F.struct(F.col("plan"), F.col("plan_rank"))

    # One row per customer-month (and id range): its last plan and its month. max_by only
    # orders by invoice id, extraction time and plan; rows tied on all three
    # carry the same plan, so this agrees with the full in-segment order.
    segments = keyed.groupBy(*SEGMENT).agg(
        F.max_by(state, F.struct("invoice_id", "extracted_at", "plan")).alias("_last"),
        F.max("time_index").alias("_segment_time"))
    by_customer = Window.partitionBy("_ckey").orderBy("billing_year", "_mkey", "_sub")
    carriers = segments.select(
        *SEGMENT,
        F.lag("_last", 1).over(by_customer).alias("_carried"),
        F.max("_segment_time").over(Window.partitionBy("_ckey")).alias("_last_seen"),
        F.lit(True).alias("_is_carrier"))

    # Each segment's carrier sorts before its invoices, so a lag by one hands
    # the previous segment's last plan to the segment's first invoice.
    rows = keyed.withColumns({"_carried": state,
                              "_last_seen": F.lit(None).cast("int"),
                              "_is_carrier": F.lit(False)})
    stacked = rows.unionByName(carriers, allowMissingColumns=True)
    order = [c for c in _IN_SEGMENT_ORDER if c in df.columns]
    in_segment = Window.partitionBy(*SEGMENT).orderBy(
        F.desc("_is_carrier"), *[F.asc(c) for c in order])
    whole_segment = in_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lagged = stacked.withColumns({
        "_prev": F.lag("_carried", 1).over(in_segment),
        "last_seen_time": F.first("_last_seen", ignorenulls=True).over(whole_segment),
    }).where(~F.col("_is_carrier"))

    if with_runs:
        lagged = _number_runs(lagged, in_segment)

    known = F.col("customer_id").isNotNull()
    prev = F.when(known, F.col("_prev"))
    return (lagged.withColumns({
                "prev_plan": prev.getField("plan"),
                "prev_plan_rank": prev.getField("plan_rank"),
                "last_seen_time": F.when(known, F.col("last_seen_time")),
            })
            .drop("_ckey", "_mkey", "_sub", "_carried", "_last_seen", "_is_carrier", "_prev"))


def _number_runs(lagged: DataFrame, in_segment) -> DataFrame:
    """Add ``plan_run``: 1 for a customer's first invoice, one more at every
    change of plan (NULL-safe). Counts run within each segment with the
    window already used for the lag (no new sort); each segment's offset is
    the number of run starts in the customer's earlier segments, from a
    small window over segment totals."""
    start = (F.col("_prev").isNull()
             | ~F.col("plan").eqNullSafe(F.col("_prev").getField("plan"))).cast("int")
    running = in_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = lagged.withColumn("_start", start).withColumn("_in_segment", F.sum("_start").over(running))
    totals = rows.groupBy(*SEGMENT).agg(F.sum("_start").alias("_starts"))
    before = (Window.partitionBy("_ckey").orderBy("billing_year", "_mkey", "_sub")
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*SEGMENT, F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, SEGMENT, "inner")
    return (numbered.withColumn("plan_run", F.when(F.col("customer_id").isNotNull(),
                                                   (F.col("_offset") + F.col("_in_segment")).cast("int")))
                    .drop("_start", "_in_segment", "_offset"))


def movement_type(change: Column) -> Column:
    return (F.when(change.isNull(), F.lit("new_customer"))
             .when(change > 0, F.lit("upgrade"))
             .when(change < 0, F.lit("downgrade"))
             .otherwise(F.lit("no_change")))


def plan_movement(df: DataFrame) -> DataFrame:
    """``plan_change`` and ``movement_type`` from the two ranks."""
    change = F.col("plan_rank") - F.col("prev_plan_rank")
    return df.withColumn("plan_change", change).withColumn(
        "movement_type", movement_type(F.col("plan_change")))


def plan_transition(df: DataFrame) -> DataFrame:
    """``<prev>_to_<plan>`` with ``NONE`` for no previous plan; NULL plan
    gives NULL."""
    return df.withColumn("transition", F.concat(
        F.coalesce(F.col("prev_plan"), F.lit("NONE")), F.lit("_to_"), F.col("plan")))
