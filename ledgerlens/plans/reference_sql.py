"""Reference SQL for the jobs, written for DuckDB over the same tables
registered as views under their names. Tests run both and compare; the SQL
states each result directly, without the partitioning tricks the Spark
jobs use to stay balanced at scale."""

_MONTH_CASE = (
    "CASE {c} WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 "
    "WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 "
    "WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10 "
    "WHEN 'November' THEN 11 WHEN 'December' THEN 12 END")

# Invoices with a billing year, the period parsed.
DATED_INVOICES_CTE = f"""
WITH parsed AS (
  SELECT * REPLACE (NULLIF(regexp_extract(billing_month, '([A-Za-z]+)', 1), '') AS billing_month),
         TRY_CAST(NULLIF(regexp_extract(billing_month, '([0-9]{{4}})', 1), '') AS INTEGER) AS billing_year
  FROM invoices
), dated AS (
  SELECT *, {_MONTH_CASE.format(c='billing_month')} AS month_num
  FROM parsed WHERE billing_year IS NOT NULL
), dated_t AS (
  SELECT *, billing_year * 12 + month_num AS time_index FROM dated
)
"""

# The events table: plan history by a plain window per customer.
INVOICE_EVENTS_CTE = DATED_INVOICES_CTE + """
, ranked AS (
  SELECT d.*, t.tier_rank AS plan_rank FROM dated_t d LEFT JOIN plan_tiers t ON d.plan = t.plan
), hist AS (
  SELECT *,
    CASE WHEN customer_id IS NOT NULL THEN lag(plan) OVER w END AS prev_plan,
    CASE WHEN customer_id IS NOT NULL THEN lag(plan_rank) OVER w END AS prev_plan_rank,
    CASE WHEN customer_id IS NOT NULL THEN max(time_index) OVER (PARTITION BY customer_id) END AS last_seen_time
  FROM ranked
  WINDOW w AS (PARTITION BY customer_id ORDER BY billing_year, month_num NULLS LAST,
               invoice_id, extracted_at, plan NULLS FIRST, source_path NULLS FIRST,
               customer_name NULLS FIRST, city NULLS FIRST, usage_charges NULLS FIRST,
               gst_amount NULLS FIRST, bill_due NULLS FIRST, printed_total NULLS FIRST)
), clock AS (SELECT max(time_index) AS now_t FROM dated_t
), events AS (
  SELECT invoice_id, extracted_at, customer_id, customer_name, city, plan, usage_charges,
    gst_amount, bill_due, printed_total, billing_month, billing_year, month_num, plan_rank,
    prev_plan, prev_plan_rank, plan_rank - prev_plan_rank AS plan_change,
    CASE WHEN plan_rank - prev_plan_rank IS NULL THEN 'new_customer'
         WHEN plan_rank - prev_plan_rank > 0 THEN 'upgrade'
         WHEN plan_rank - prev_plan_rank < 0 THEN 'downgrade' ELSE 'no_change' END AS movement_type,
    coalesce(prev_plan, 'NONE') || '_to_' || plan AS transition,
    time_index, last_seen_time,
    (SELECT now_t FROM clock) - last_seen_time AS months_since_last_seen,
    coalesce((SELECT now_t FROM clock) - last_seen_time >= 6, false) AS is_churned,
    CASE WHEN last_seen_time IS NOT NULL THEN
      least(greatest(((SELECT now_t FROM clock) - last_seen_time) / 6.0, 0.0), 1.0) END AS churn_confidence
  FROM hist
)
"""

BUILD_INVOICE_EVENTS_SQL = INVOICE_EVENTS_CTE + "SELECT * FROM events"

CUSTOMER_CHURN_SQL = DATED_INVOICES_CTE + """
, clock AS (SELECT max(time_index) AS now_t FROM dated_t)
SELECT customer_id, max(time_index) AS last_seen_time,
  (SELECT now_t FROM clock) - max(time_index) AS months_since_last_seen,
  coalesce((SELECT now_t FROM clock) - max(time_index) >= 6, false) AS is_churned,
  CASE WHEN max(time_index) IS NOT NULL THEN
    least(greatest(((SELECT now_t FROM clock) - max(time_index)) / 6.0, 0.0), 1.0) END AS churn_confidence
FROM dated_t WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_REVENUE_SQL = DATED_INVOICES_CTE + """
SELECT customer_id, CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS total_paid,
  CAST(sum(bill_due) AS DOUBLE) / NULLIF(count(bill_due), 0) AS avg_monthly_bill,
  count(bill_due) AS active_months, max(bill_due) AS max_bill, min(bill_due) AS min_bill
FROM dated_t WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CITY_SUMMARY_SQL = DATED_INVOICES_CTE + """
SELECT city, count(DISTINCT customer_id) AS total_users,
  CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(bill_due) AS DOUBLE) / NULLIF(count(bill_due), 0) AS avg_bill
FROM dated_t WHERE city IS NOT NULL GROUP BY city
"""

CITY_YEAR_REVENUE_SQL = DATED_INVOICES_CTE + """
SELECT city, billing_year, count(*) AS n_invoices, count(DISTINCT customer_id) AS total_users,
  CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(bill_due) AS DOUBLE) / NULLIF(count(bill_due), 0) AS avg_bill
FROM dated_t WHERE city IS NOT NULL GROUP BY city, billing_year
"""

CUSTOMER_YEAR_REVENUE_SQL = DATED_INVOICES_CTE + """
SELECT customer_id, billing_year, CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS total_paid,
  count(bill_due) AS active_months,
  CAST(sum(bill_due) AS DOUBLE) / NULLIF(count(bill_due), 0) AS avg_bill
FROM dated_t WHERE customer_id IS NOT NULL GROUP BY customer_id, billing_year
"""

REVENUE_BY_YEAR_SQL = DATED_INVOICES_CTE + """
SELECT billing_year, CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS total_revenue
FROM dated_t GROUP BY billing_year
"""

REVENUE_BY_YEAR_TAX_SQL = DATED_INVOICES_CTE + """
SELECT billing_year, CAST(coalesce(sum(gst_amount), 0) AS DECIMAL(28,2)) AS total_gst
FROM dated_t GROUP BY billing_year
"""

REVENUE_IN_YEAR_SQL = DATED_INVOICES_CTE + """
SELECT 2023 AS billing_year, CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS total_revenue
FROM dated_t WHERE billing_year = 2023
"""

PEAK_REVENUE_YEAR_SQL = DATED_INVOICES_CTE + """
SELECT billing_year, CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS total_revenue
FROM dated_t GROUP BY billing_year ORDER BY total_revenue DESC, billing_year LIMIT 1
"""

TOP_CUSTOMER_SQL = DATED_INVOICES_CTE + """
SELECT customer_id, CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS total_paid
FROM dated_t WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY total_paid DESC, customer_id LIMIT 1
"""

TOP_CUSTOMERS_BY_CITY_SQL = DATED_INVOICES_CTE + """
, paid AS (
  SELECT city, customer_id, CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS paid
  FROM dated_t WHERE city IS NOT NULL AND customer_id IS NOT NULL GROUP BY city, customer_id
)
SELECT city, rank, customer_id, paid FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY paid DESC, customer_id) AS INTEGER) AS rank
  FROM paid) WHERE rank <= 3
"""

LIST_CITIES_SQL = DATED_INVOICES_CTE + """
SELECT coalesce(string_agg(city, ', ' ORDER BY city COLLATE "C"), '') AS cities
FROM (SELECT DISTINCT city FROM dated_t WHERE city IS NOT NULL)
"""

MONTHLY_REVENUE_SQL = DATED_INVOICES_CTE + """
, m AS (
  SELECT billing_year, month_num, count(*) AS n_invoices,
    CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS total_revenue
  FROM dated_t WHERE month_num IS NOT NULL GROUP BY billing_year, month_num
)
SELECT a.billing_year, a.month_num, a.n_invoices, a.total_revenue,
  CAST(a.total_revenue - b.total_revenue AS DECIMAL(28,2)) AS change_from_prev
FROM m a LEFT JOIN m b ON b.billing_year * 12 + b.month_num = a.billing_year * 12 + a.month_num - 1
"""

MONTHLY_ACTIVE_BY_PLAN_SQL = DATED_INVOICES_CTE + """
SELECT billing_year, month_num, plan, count(DISTINCT customer_id) AS n_customers, count(*) AS n_invoices
FROM dated_t WHERE month_num IS NOT NULL AND plan IS NOT NULL GROUP BY billing_year, month_num, plan
"""

_MOVES = """
, years AS (SELECT DISTINCT billing_year FROM events UNION ALL SELECT NULL),
grid AS (SELECT billing_year, d.direction FROM years,
         (VALUES ('upgrade'), ('downgrade')) d(direction)),
moves AS (SELECT *, CASE WHEN {up} THEN 'upgrade' WHEN {down} THEN 'downgrade' END AS direction
          FROM events),
counted AS (
  SELECT billing_year, direction, count(*) AS n_events, count(DISTINCT customer_id) AS n_customers
  FROM moves WHERE direction IS NOT NULL GROUP BY billing_year, direction
  UNION ALL
  SELECT NULL, direction, count(*), count(DISTINCT customer_id)
  FROM moves WHERE direction IS NOT NULL GROUP BY direction
)
SELECT g.billing_year, g.direction, coalesce(c.n_events, 0) AS n_events,
  coalesce(c.n_customers, 0) AS n_customers
FROM grid g LEFT JOIN counted c
  ON g.direction = c.direction AND g.billing_year IS NOT DISTINCT FROM c.billing_year
"""

PLAN_MOVE_COUNTS_SQL = INVOICE_EVENTS_CTE + _MOVES.format(
    up="plan_change = 1", down="plan_change = -1")

PLAN_MOVE_COUNTS_ANY_STEPS_SQL = INVOICE_EVENTS_CTE + _MOVES.format(
    up="plan_change > 0", down="plan_change < 0")

TRANSITION_COUNTS_SQL = INVOICE_EVENTS_CTE + """
, years AS (SELECT DISTINCT billing_year FROM events UNION ALL SELECT NULL),
pairs AS (SELECT * FROM (VALUES ('silver', 'gold'), ('silver', 'platinum'), ('gold', 'platinum')) p(plan_a, plan_b)),
grid AS (SELECT billing_year, d.direction, p.plan_a, p.plan_b FROM years,
         (VALUES ('upgrade'), ('downgrade')) d(direction), pairs p),
moves AS (SELECT billing_year, CASE WHEN plan_change = 1 THEN 'upgrade' WHEN plan_change = -1 THEN 'downgrade' END AS direction,
          lower(transition) AS t FROM events),
matched AS (SELECT m.billing_year, m.direction, p.plan_a, p.plan_b FROM moves m JOIN pairs p
            ON contains(m.t, p.plan_a) AND contains(m.t, p.plan_b) WHERE m.direction IS NOT NULL),
counted AS (
  SELECT billing_year, direction, plan_a, plan_b, count(*) AS n FROM matched GROUP BY ALL
  UNION ALL
  SELECT NULL, direction, plan_a, plan_b, count(*) FROM matched GROUP BY direction, plan_a, plan_b)
SELECT g.billing_year, g.direction, g.plan_a, g.plan_b, coalesce(c.n, 0) AS n_events
FROM grid g LEFT JOIN counted c ON g.direction = c.direction AND g.plan_a = c.plan_a
  AND g.plan_b = c.plan_b AND g.billing_year IS NOT DISTINCT FROM c.billing_year
"""

PLAN_TRANSITION_MATRIX_SQL = INVOICE_EVENTS_CTE + """
SELECT transition, max(movement_type) AS movement_type, count(*) AS n_events,
  count(DISTINCT customer_id) AS n_customers FROM events GROUP BY transition
"""

SILVER_TO_GOLD_UPGRADES_SQL = INVOICE_EVENTS_CTE + """
SELECT 2023 AS billing_year, count(*) AS n_events, count(DISTINCT customer_id) AS n_customers
FROM events WHERE billing_year = 2023 AND plan_change = 1
  AND contains(lower(transition), 'silver') AND contains(lower(transition), 'gold')
"""

INVOICE_GAPS_SQL = INVOICE_EVENTS_CTE + """
, m AS (SELECT DISTINCT customer_id, time_index FROM events
        WHERE customer_id IS NOT NULL AND time_index IS NOT NULL),
l AS (SELECT customer_id, lag(time_index) OVER (PARTITION BY customer_id ORDER BY time_index) AS gap_from,
      time_index AS gap_to FROM m)
SELECT customer_id, gap_from, gap_to, gap_to - gap_from - 1 AS missing_months
FROM l WHERE gap_to - gap_from > 1
"""

_CURRENT = """
, cur AS (
  SELECT customer_id, arg_max_null(plan, k) AS plan, arg_max_null(city, k) AS city, count(*) AS n_invoices
  FROM (SELECT *, struct_pack(y := billing_year, m := coalesce(month_num, 13), i := invoice_id,
                              e := extracted_at, p := plan) AS k FROM events)
  WHERE customer_id IS NOT NULL GROUP BY customer_id
), churn AS (SELECT DISTINCT customer_id, is_churned FROM events WHERE customer_id IS NOT NULL)
"""

CHURN_BY_CITY_SQL = INVOICE_EVENTS_CTE + _CURRENT + """
SELECT city, count(*) AS n_customers, count(*) FILTER (WHERE is_churned) AS n_churned,
  (count(*) FILTER (WHERE is_churned)) / count(*) AS churn_rate
FROM cur JOIN churn USING (customer_id) WHERE city IS NOT NULL GROUP BY city
"""

CHURN_BY_LAST_PLAN_SQL = INVOICE_EVENTS_CTE + _CURRENT + """
SELECT plan, count(*) AS n_customers, count(*) FILTER (WHERE is_churned) AS n_churned,
  (count(*) FILTER (WHERE is_churned)) / count(*) AS churn_rate
FROM cur JOIN churn USING (customer_id) GROUP BY plan
"""

_Q = "lower(question)"
_ANALYTICAL = ["total revenue in", "highest revenue", "max revenue", "which year", "how many",
               "top customer", "highest contributor"]
_CITY_LIST = ["all cities", "list cities", "show cities"]


def _any(phrases):
    return " OR ".join(f"contains({_Q}, '{p}')" for p in phrases)


QUESTION_INTENTS_SQL = f"""
SELECT question_id, CASE WHEN question IS NULL THEN NULL
  WHEN {_any(_ANALYTICAL + _CITY_LIST)} THEN 'ANALYTICAL' ELSE 'RAG' END AS intent
FROM questions
"""

QUESTION_INTENTS_COMPAT_SQL = f"""
SELECT question_id, CASE WHEN question IS NULL THEN NULL
  WHEN {_any(_ANALYTICAL)} THEN 'ANALYTICAL' ELSE 'RAG' END AS intent
FROM questions
"""

QUESTION_SLOTS_SQL = f"""
WITH q AS (
  SELECT question_id, {_Q} AS q,
    TRY_CAST(NULLIF(regexp_extract({_Q}, '(^|[^0-9])([0-9]{{4}})([^0-9]|$)', 2), '') AS INTEGER) AS year
  FROM questions
), s AS (
  SELECT *, CASE WHEN contains(q, 'upgrade') THEN 'upgrade'
                 WHEN contains(q, 'downgrade') THEN 'downgrade' END AS direction,
    list_filter(['silver', 'gold', 'platinum'], lambda p: contains(q, p)) AS plans
  FROM q
)
SELECT question_id,
  CASE WHEN q IS NULL THEN NULL
       WHEN direction IS NOT NULL AND len(plans) >= 2 THEN 'transition'
       WHEN direction IS NOT NULL THEN 'plan_moves'
       WHEN (contains(q, 'city') AND (contains(q, 'list') OR contains(q, 'all')))
            OR contains(q, 'all cities') OR contains(q, 'list cities') OR contains(q, 'show cities') THEN 'cities'
       WHEN contains(q, 'total revenue') AND year IS NOT NULL THEN 'year_revenue'
       WHEN contains(q, 'highest revenue') OR contains(q, 'max revenue') THEN 'peak_year'
       WHEN contains(q, 'top customer') OR contains(q, 'highest contributor') THEN 'top_customer'
       ELSE 'unsupported' END AS topic,
  year, direction,
  CASE WHEN len(plans) >= 2 THEN plans[1] END AS plan_a,
  CASE WHEN len(plans) >= 2 THEN plans[-1] END AS plan_b
FROM s
"""

NORMALIZED_QUESTIONS_SQL = """
SELECT question_id,
  regexp_replace(
    replace(replace(translate(lower(question), '→_-', '   '), 'to', ' '), '  ', ' '),
    '^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$',
    '', 'g') AS normalized
FROM questions WHERE question IS NOT NULL
"""

INVOICE_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM invoices GROUP BY ALL HAVING count(*) > 1
"""

INVOICE_TOTAL_MISMATCH_SQL = """
SELECT invoice_id, extracted_at, customer_id, bill_due, printed_total,
  CAST(printed_total - bill_due AS DECIMAL(19,2)) AS difference
FROM invoices WHERE bill_due IS NOT NULL AND printed_total IS NOT NULL AND bill_due <> printed_total
"""

INVOICE_FILE_LISTING_SQL = """
SELECT path, modification_time, length FROM invoice_files
WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.pdf'
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
  AND length > 0
"""

_USABLE = ("(embedding IS NOT NULL AND len(embedding) = 64 "
           "AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) "
           "AND list_bool_or(list_transform(embedding, lambda x: x <> 0)))")

CURRENT_SUMMARY_VECTORS_SQL = f"""
SELECT doc_id, model, arg_max_null(text, added_at) AS text, arg_max(embedding, added_at) AS embedding,
  max(added_at) AS added_at
FROM summary_vectors WHERE {_USABLE} GROUP BY doc_id, model
"""

VECTOR_QUALITY_SQL = f"""
WITH v AS (
  SELECT 'summary_vectors' AS source, model, embedding FROM summary_vectors
  UNION ALL SELECT 'question_vectors', model, embedding FROM question_vectors
), c AS (
  SELECT *, embedding IS NOT NULL AND len(embedding) = 64 AS ok_len,
    list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) AS bad,
    NOT list_bool_or(list_transform(embedding, lambda x: x <> 0)) AS zero,
    sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
  FROM v
)
SELECT source, model, count(*) AS n_rows, count(*) FILTER (WHERE embedding IS NULL) AS n_null,
  count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 64) AS n_wrong_length,
  count(*) FILTER (WHERE ok_len AND bad) AS n_bad_value,
  count(*) FILTER (WHERE ok_len AND NOT bad AND zero) AS n_zero,
  count(*) FILTER (WHERE ok_len AND NOT bad AND NOT zero AND abs(norm - 1) > 0.001) AS n_not_unit
FROM c GROUP BY source, model
"""

NEAREST_SUMMARIES_SQL = f"""
WITH q AS (SELECT DISTINCT question_id, embedding FROM question_vectors WHERE model = 'enc-a' AND {_USABLE}),
q1 AS (SELECT question_id, any_value(embedding) AS embedding FROM q GROUP BY question_id HAVING count(*) = 1),
c AS (SELECT doc_id, arg_max(embedding, added_at) AS embedding FROM summary_vectors
      WHERE model = 'enc-a' AND {_USABLE} GROUP BY doc_id),
d AS (SELECT q1.question_id, c.doc_id,
        list_sum(list_transform(list_zip(q1.embedding, c.embedding),
                 lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
      FROM q1 CROSS JOIN c)
SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id COLLATE "C") AS rank FROM d)
WHERE rank <= 5
"""

MONTHLY_REVENUE_STREAM_SQL = DATED_INVOICES_CTE + """
, f AS (
  SELECT *, extracted_at >= make_timestamptz(billing_year + month_num // 12, month_num % 12 + 1, 1, 0, 0, 0, 'UTC')
            + INTERVAL 45 DAY AS is_late
  FROM dated_t WHERE month_num IS NOT NULL
)
SELECT billing_year, month_num, count(*) FILTER (WHERE NOT is_late) AS n_invoices,
  CAST(coalesce(sum(bill_due) FILTER (WHERE NOT is_late), 0) AS DECIMAL(28,2)) AS total_revenue,
  count(*) FILTER (WHERE is_late) AS n_late
FROM f GROUP BY billing_year, month_num
"""

QUESTION_INTENT_STREAM_SQL = f"""
WITH i AS ({QUESTION_INTENTS_SQL}), s AS ({QUESTION_SLOTS_SQL})
SELECT i.question_id, i.intent, s.topic, s.year, s.direction, s.plan_a, s.plan_b
FROM i JOIN s USING (question_id)
"""

PLAN_REVENUE_BY_YEAR_SQL = DATED_INVOICES_CTE + """
SELECT d.billing_year, d.plan, t.tier_rank, count(*) AS n_invoices,
  count(DISTINCT d.customer_id) AS n_customers,
  CAST(coalesce(sum(d.bill_due), 0) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(d.bill_due) AS DOUBLE) / NULLIF(count(d.bill_due), 0) AS avg_bill, t.monthly_fee
FROM dated_t d JOIN plan_tiers t ON d.plan = t.plan
GROUP BY d.billing_year, d.plan, t.tier_rank, t.monthly_fee
"""

LATE_INVOICE_REPORT_SQL = DATED_INVOICES_CTE + """
, f AS (
  SELECT *, make_timestamptz(billing_year + month_num // 12, month_num % 12 + 1, 1, 0, 0, 0, 'UTC') AS closed
  FROM dated_t WHERE month_num IS NOT NULL AND city IS NOT NULL
)
SELECT billing_year, month_num, city, count(*) AS n_invoices,
  count(*) FILTER (WHERE extracted_at >= closed + INTERVAL 45 DAY) AS n_late,
  max((epoch_us(extracted_at) - epoch_us(closed)) / 86400000000.0) AS max_delay_days
FROM f GROUP BY billing_year, month_num, city
"""

CUSTOMER_PLAN_TENURE_SQL = DATED_INVOICES_CTE + """
SELECT customer_id, plan, min(time_index) AS first_time_index, max(time_index) AS last_time_index,
  count(DISTINCT time_index) AS n_months, count(*) AS n_invoices
FROM dated_t WHERE customer_id IS NOT NULL AND plan IS NOT NULL GROUP BY customer_id, plan
"""

QUESTION_TOPIC_MIX_SQL = f"""
WITH i AS ({QUESTION_INTENTS_SQL}), s AS ({QUESTION_SLOTS_SQL})
SELECT date_trunc('month', q.asked_at AT TIME ZONE 'UTC') AS month_start, i.intent, s.topic,
  count(*) AS n_questions
FROM questions q JOIN i USING (question_id) JOIN s USING (question_id)
GROUP BY ALL
"""

_TRIM_LOW = "NULLIF(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"

CUSTOMER_IDENTITY_CONFLICTS_SQL = f"""
WITH c AS (
  SELECT customer_id, {_TRIM_LOW.format(c='customer_name')} AS name, {_TRIM_LOW.format(c='city')} AS city
  FROM invoices WHERE customer_id IS NOT NULL
)
SELECT customer_id,
  coalesce(list_sort(list_distinct(list(name))), []) AS names,
  coalesce(list_sort(list_distinct(list(city))), []) AS cities
FROM c GROUP BY customer_id
HAVING len(list_distinct(list(name))) > 1 OR len(list_distinct(list(city))) > 1
"""

INVOICE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE regexp_full_match({c}, '[\\x00-\\x20]*')) AS n_blank FROM invoices"
       if c in ("source_path", "customer_id", "customer_name", "city", "plan", "billing_month")
       else "0 AS n_blank FROM invoices")
    for c in ["invoice_id", "source_path", "extracted_at", "customer_id", "customer_name", "city", "plan",
              "billing_month", "usage_charges", "gst_amount", "bill_due", "printed_total"])

PLAN_RUNS_SQL = INVOICE_EVENTS_CTE.replace(
    "max(time_index) OVER (PARTITION BY customer_id) END AS last_seen_time",
    "max(time_index) OVER (PARTITION BY customer_id) END AS last_seen_time, "
    "row_number() OVER w AS _rn") + """
, starts AS (
  SELECT customer_id, plan, time_index, invoice_id, extracted_at,
    CASE WHEN _rn = 1 OR prev_plan IS DISTINCT FROM plan THEN 1 ELSE 0 END AS st, _rn
  FROM hist WHERE customer_id IS NOT NULL
), runs AS (
  SELECT *, sum(st) OVER (PARTITION BY customer_id ORDER BY _rn ROWS UNBOUNDED PRECEDING) AS run FROM starts
)
SELECT customer_id, CAST(run AS INTEGER) AS run, any_value(plan) AS plan, min(time_index) AS first_time_index,
  max(time_index) AS last_time_index, count(DISTINCT time_index) AS n_months, count(*) AS n_invoices
FROM runs GROUP BY customer_id, run
"""

_CUSTOMER_MONTHS = DATED_INVOICES_CTE + """
, m AS (
  SELECT customer_id, time_index AS t, CAST(coalesce(sum(bill_due), 0) AS DECIMAL(28,2)) AS amount
  FROM dated_t WHERE customer_id IS NOT NULL AND time_index IS NOT NULL GROUP BY ALL
)
"""

# Compares every month with the one before by a full join of customers.
MONTHLY_REVENUE_BRIDGE_SQL = _CUSTOMER_MONTHS + """
, firsts AS (SELECT customer_id, min(t) AS first_t FROM m GROUP BY customer_id
), series AS (SELECT unnest(range((SELECT min(t) FROM m), (SELECT max(t) FROM m) + 1)) AS t
), pairs AS (
  SELECT coalesce(a.t, b.t + 1) AS t, a.amount AS cur, b.amount AS prev, f.first_t
  FROM m a FULL JOIN m b ON a.customer_id = b.customer_id AND a.t = b.t + 1
  JOIN firsts f ON f.customer_id = coalesce(a.customer_id, b.customer_id)
), parts AS (
  SELECT t,
    sum(cur) FILTER (prev IS NULL AND first_t = t) AS new_revenue,
    sum(cur) FILTER (prev IS NULL AND first_t < t) AS returning_revenue,
    sum(cur - prev) FILTER (cur > prev) AS expansion, sum(cur - prev) FILTER (cur < prev) AS contraction,
    -sum(prev) FILTER (cur IS NULL) AS lapsed_revenue, sum(cur) AS closing, sum(prev) AS opening,
    count(*) FILTER (prev IS NULL AND first_t = t) AS n_new, count(*) FILTER (prev IS NULL AND first_t < t) AS n_returning,
    count(*) FILTER (cur IS NULL) AS n_lapsed
  FROM pairs GROUP BY t
)
SELECT CAST((t - 1) // 12 AS INT) AS billing_year, CAST((t - 1) % 12 + 1 AS INT) AS month_num,
  coalesce(opening, 0) AS opening, coalesce(new_revenue, 0) AS new_revenue, coalesce(returning_revenue, 0) AS returning_revenue,
  coalesce(expansion, 0) AS expansion, coalesce(contraction, 0) AS contraction, coalesce(lapsed_revenue, 0) AS lapsed_revenue,
  coalesce(closing, 0) AS closing, coalesce(n_new, 0) AS n_new, coalesce(n_returning, 0) AS n_returning, coalesce(n_lapsed, 0) AS n_lapsed
FROM series LEFT JOIN parts USING (t)
"""

COHORT_RETENTION_SQL = _CUSTOMER_MONTHS + """
, cohorts AS (SELECT customer_id, min(t) AS c FROM m GROUP BY customer_id
), sizes AS (SELECT c, count(*) AS n_customers FROM cohorts GROUP BY c
), grid AS (SELECT c, n_customers, unnest(range(0, (SELECT max(time_index) FROM dated_t) - c + 1)) AS k FROM sizes)
SELECT CAST((g.c - 1) // 12 AS INT) AS cohort_year, CAST((g.c - 1) % 12 + 1 AS INT) AS cohort_month, CAST(k AS INT) AS months_since,
  any_value(n_customers) AS n_customers, count(m.customer_id) AS n_active,
  count(m.customer_id) / CAST(any_value(n_customers) AS DOUBLE) AS retention_rate, coalesce(sum(amount), 0) AS revenue
FROM grid g JOIN cohorts USING (c) LEFT JOIN m ON m.customer_id = cohorts.customer_id AND m.t = g.c + k
GROUP BY g.c, k
"""
