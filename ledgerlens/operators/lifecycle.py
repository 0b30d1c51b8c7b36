"""How customers come, stay and go: revenue bridge, cohorts, churn and value forecasts.

All start from one row per customer and billed month. A customer has at
most twelve of these a year, so windows over a customer stay small, also for an
account with millions of invoices.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..schemas import MONEY_SUM
from .churn import CHURN_GAP_MONTHS, data_clock

#: Customers whose churn counts as much as the rate of their whole gap group.
SMOOTHING = 20.0


def customer_months(dated: DataFrame) -> DataFrame:
    """``(customer_id, time_index, amount)`` for every month in which a
    customer was billed; ``amount`` is 0.00 if all its bills are NULL."""
    return (dated.where(F.col("customer_id").isNotNull() & F.col("time_index").isNotNull())
                 .groupBy("customer_id", F.col("time_index").cast("int").alias("time_index"))
                 .agg(_money(F.sum("bill_due")).alias("amount")))


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)


def _calendar(time_index: Column, year: str = "billing_year", month: str = "month_num") -> list[Column]:
    return [F.floor((time_index - 1) / 12).cast("int").alias(year), (F.pmod(time_index - 1, F.lit(12)) + 1).cast("int").alias(month)]


def revenue_bridge(dated: DataFrame) -> DataFrame:
    """What new, returning, growing, shrinking and lapsed customers did to
    each month's revenue, for every calendar month from the first to the last.

    Each billed month of a customer is compared with the one before, and a
    month that no bill follows at once also counts against the next month. So
    one pass over the customers gives all parts, and months need no join.
    """
    months = customer_months(dated)
    own = Window.partitionBy("customer_id").orderBy("time_index")
    t, amount = F.col("time_index"), F.col("amount")
    zero = F.lit(0).cast(MONEY_SUM)
    placed = months.withColumns({"_last": F.lag("time_index").over(own), "_before": F.lag("amount").over(own),
                                 "_next": F.lead("time_index").over(own)})
    change = amount - F.col("_before")
    kind = (F.when(F.col("_last").isNull(), "new").when(F.col("_last") < t - 1, "returning")
             .when(change > 0, "expansion").otherwise("contraction"))
    moves = placed.select(F.explode(F.array(
        F.struct(t.alias("time_index"), kind.alias("kind"), amount.alias("closing"),
                 F.when(F.col("_last") == t - 1, change).otherwise(amount).cast(MONEY_SUM).alias("part")),
        F.struct((t + 1).alias("time_index"), F.when(F.coalesce(F.col("_next") > t + 1, F.lit(True)), "lapsed").alias("kind"),
                 zero.alias("closing"), (-amount).cast(MONEY_SUM).alias("part")))).alias("m")).select("m.*").where("kind is not null")
    part = lambda name: _money(F.sum(F.when(F.col("kind") == name, F.col("part"))))
    count = lambda name: F.count_if(F.col("kind") == name)
    monthly = moves.groupBy("time_index").agg(
        part("new").alias("new_revenue"), part("returning").alias("returning_revenue"), part("expansion").alias("expansion"),
        part("contraction").alias("contraction"), part("lapsed").alias("lapsed_revenue"), _money(F.sum("closing")).alias("closing"),
        count("new").alias("n_new"), count("returning").alias("n_returning"), count("lapsed").alias("n_lapsed"))
    # A month after everybody left has no rows of its own but stays in the series.
    span = months.agg(F.explode(F.sequence(F.min("time_index"), F.max("time_index"))).alias("time_index"))
    filled = span.join(monthly, "time_index", "left")
    opening = F.lag("closing").over(Window.orderBy("time_index"))
    money = ["new_revenue", "returning_revenue", "expansion", "contraction", "lapsed_revenue", "closing"]
    counts = ["n_new", "n_returning", "n_lapsed"]
    filled = filled.withColumns({c: _money(F.col(c)) for c in money} | {c: F.coalesce(F.col(c), F.lit(0)) for c in counts})
    return filled.select(*_calendar(t), _money(opening).alias("opening"), *money, *counts)


def cohort_retention(dated: DataFrame) -> DataFrame:
    """Of the customers first billed in a month, how many are billed, and for
    how much, in each month after, up to the latest month in the data."""
    months = customer_months(dated)
    first = months.withColumn("cohort", F.min("time_index").over(Window.partitionBy("customer_id")))
    active = first.groupBy("cohort", "time_index").agg(F.count("*").alias("n_active"), F.sum("amount").alias("revenue"))
    # At most one row per pair of calendar months from here on.
    sizes = active.where("cohort = time_index").select("cohort", F.col("n_active").alias("n_customers"))
    grid = sizes.withColumn("time_index", F.explode(F.sequence(F.col("cohort"), data_clock(dated).cast("int"))))
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["cohort", "time_index"], "left").select(
        *_calendar(F.col("cohort"), "cohort_year", "cohort_month"), (F.col("time_index") - F.col("cohort")).alias("months_since"),
        "n_customers", n_active.alias("n_active"), (n_active / F.col("n_customers")).alias("retention_rate"),
        _money(F.col("revenue")).alias("revenue"))


def _standings(months: DataFrame, as_of: Column, gap_months: int) -> DataFrame:
    """Where each customer stood at the end of every month up to ``as_of``, as
    long as it was not churned: months since the last bill (``gap``), how often
    it had skipped months before, how long it had been billed, and the month of
    its next bill up to ``as_of``."""
    own = Window.partitionBy("customer_id").orderBy("time_index")
    t = F.col("time_index")
    known = months.where(t <= as_of).withColumns({
        "_next": F.lead("time_index").over(own), "_billed": F.row_number().over(own), "_first": F.min("time_index").over(own)})
    span = t - F.col("_first") + 1
    return known.select(
        "customer_id", F.col("_next").alias("next"),
        # Shares of skipped months and billed months in classes that double.
        F.least(F.floor(F.log2(1 + 40 * (span - F.col("_billed")) / span)), F.lit(5)).alias("skips"),
        F.least(F.floor(F.log2("_billed")), F.lit(5)).alias("tenure"), t.alias("last"),
        F.explode(F.sequence(t, F.least(t + gap_months - 1, F.coalesce(F.col("_next") - 1, as_of), as_of))).alias("month")
    ).withColumn("gap", F.col("month") - F.col("last"))


def churn_forecast(dated: DataFrame, gap_months: int = CHURN_GAP_MONTHS) -> DataFrame:
    """The probability that a customer who is not churned has no invoice in the
    next ``gap_months``, now and as it would have been forecast that long ago.

    The hazard is learned from every earlier month whose outcome was known at
    the time of the forecast: the share of customers that churned, by months
    since the last bill, skipped months and length of the relation. Small
    classes lean on the share of all customers with the same gap. For the
    earlier forecast, ``churned`` tells what happened. A gap that was never seen
    before has probability ``(gap + 1) / (gap_months + 1)``.
    """
    months, now = customer_months(dated), data_clock(dated).cast("int")
    forecasts = None
    for back in (gap_months, 0):
        as_of = now - back
        standings = _standings(months, as_of, gap_months)
        past = standings.where(F.col("month") <= as_of - gap_months)
        churned = F.coalesce(F.col("next") > F.col("month") + gap_months, F.lit(True)).cast("double")
        # At most gap_months * 36 classes.
        classes = past.groupBy("gap", "skips", "tenure").agg(F.sum(churned).alias("lost"), F.count("*").alias("n"))
        gaps = classes.groupBy("gap").agg((F.sum("lost") / F.sum("n")).alias("share"))
        prior = F.coalesce("share", (F.col("gap") + 1) / F.lit(gap_months + 1.0))
        found = (standings.where(F.col("month") == as_of)
                 .join(F.broadcast(gaps), "gap", "left").join(F.broadcast(classes), ["gap", "skips", "tenure"], "left")
                 .select(F.col("month").cast("int").alias("as_of"), "customer_id", F.col("gap").cast("int").alias("months_since_last_seen"),
                         ((F.coalesce("lost", F.lit(0.0)) + SMOOTHING * prior) / (F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("churn_probability")))
        if back:
            later = months.where(F.col("time_index") > as_of).select("customer_id").distinct().withColumn("_seen", F.lit(True))
            found = found.join(later, "customer_id", "left").withColumn("churned", F.col("_seen").isNull()).drop("_seen")
        else:
            found = found.withColumn("churned", F.lit(None).cast("boolean"))
        forecasts = found if forecasts is None else forecasts.unionByName(found)
    return forecasts.select("as_of", "customer_id", "months_since_last_seen", "churn_probability", "churned")


def _spending(months: DataFrame, as_of: Column, horizon: int) -> DataFrame:
    """One row per customer billed in the ``horizon`` months up to ``as_of``:
    its revenue then (``recent``) and in the ``horizon`` months after
    (``later``), its revenue per billed month up to ``as_of`` (``rate``), and
    the terms that the forecast weighs."""
    age, amount = F.col("_age"), F.col("amount").cast("double")
    within = lambda low, high, value=F.col("amount"): F.sum(F.when(age.between(low, high), value))
    spent = (months.withColumn("_age", as_of - F.col("time_index")).groupBy("customer_id").agg(
        _money(within(0, horizon - 1)).alias("recent"), _money(within(-horizon, -1)).alias("later"),
        (F.sum(F.when(age >= 0, amount)) / F.count_if(age >= 0)).alias("rate"),
        F.coalesce(within(0, horizon // 2 - 1, amount), F.lit(0.0)).alias("_half"),
        F.min(F.when(age >= 0, age)).alias("_gap")).where(F.col("_gap") < horizon))
    rate = F.when(F.col("rate") > 0, F.col("rate"))
    return spent.withColumn("terms", F.array(F.col("recent") / rate, F.lit(1.0), F.col("_half") / rate, F.col("_gap").cast("double")))


def _fit(past: DataFrame) -> np.ndarray:
    """Least-squares weights of the terms for later revenue over ``rate``, drawn
    towards "the same revenue again", which is also the answer without data.
    Only the sums of products leave the executors."""
    plain = np.array([1.0, 0.0, 0.0, 0.0])
    term = [F.get("terms", i) for i in range(len(plain))]
    surplus = F.col("later") / F.col("rate") - term[0]
    sums = past.where("rate > 0").agg(*[F.sum(a * b) for a in term for b in [*term, surplus]]).first()
    table = np.array([float(v or 0) for v in sums]).reshape(len(term), len(term) + 1)
    return plain + np.linalg.solve(table[:, :-1] + np.eye(len(term)), table[:, -1])


def value_forecast(months: DataFrame, now: Column, horizon: int = 6) -> DataFrame:
    """What each customer billed in the last ``horizon`` months will pay in the
    next ``horizon``, now and as it would have been forecast that long ago.

    ``months`` are ``customer_months``, best stored, and ``now`` is the latest
    month in the data. The weights come from the customers' standing one
    horizon before each forecast, whose outcome was known by then. A customer
    without positive revenue so far is expected to pay the same again, at
    least nothing.
    """
    forecasts = []
    for back in (horizon, 0):
        as_of = now - back
        weights = _fit(_spending(months, as_of - horizon, horizon))
        expected = sum(F.get("terms", i) * float(w) for i, w in enumerate(weights)) * F.col("rate")
        forecasts.append(_spending(months, as_of, horizon).select(
            as_of.cast("int").alias("as_of"), "customer_id", F.col("recent").alias("recent_revenue"),
            F.greatest(F.coalesce(expected, F.col("recent").cast("double")), F.lit(0.0)).alias("expected_revenue"),
            (F.col("later") if back else F.lit(None)).cast(MONEY_SUM).alias("actual_revenue")))
    return forecasts[0].unionByName(forecasts[1])
