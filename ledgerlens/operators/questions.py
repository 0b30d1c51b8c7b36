"""Tagging a table of business questions.

Every question is routed (``ANALYTICAL`` or ``RAG``) and tagged with the
slots the analytical answerer reads: topic, year, direction and plan pair.
``compat=True`` reproduces the legacy rules, quirks included; the default
fixes their routing of city lists and their year reading.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.text import UNICODE_SPACE_CLASS, ascii_digits, normalize_text

# Phrases that route a question to the analytical answerer (legacy list).
ANALYTICAL_PHRASES_COMPAT = (
    "total revenue in", "highest revenue", "max revenue", "which year", "how many",
    "top customer", "highest contributor",
)
# The default also routes requests for the city list.
CITY_LIST_PHRASES = ("all cities", "list cities", "show cities")
ANALYTICAL_PHRASES = ANALYTICAL_PHRASES_COMPAT + CITY_LIST_PHRASES

PLAN_NAMES = ("silver", "gold", "platinum")


def _contains_any(text: Column, phrases) -> Column:
    cond = F.lit(False)
    for p in phrases:
        cond = cond | text.contains(p)
    return cond


def lowered(question: Column) -> Column:
    return F.lower(question)


def intent(question: Column, compat: bool = False) -> Column:
    """``ANALYTICAL`` when the lowercased text holds a routing phrase, else
    ``RAG``; NULL for a NULL question."""
    q = lowered(question)
    phrases = ANALYTICAL_PHRASES_COMPAT if compat else ANALYTICAL_PHRASES
    return F.when(q.isNull(), F.lit(None).cast("string")).when(
        _contains_any(q, phrases), F.lit("ANALYTICAL")).otherwise(F.lit("RAG"))


def tag_intent(questions: DataFrame, compat: bool = False) -> DataFrame:
    return questions.withColumn("intent", intent(F.col("question"), compat))


def question_year(q: Column) -> Column:
    """The first standalone run of exactly four ASCII digits."""
    y = F.regexp_extract(q, r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return F.nullif(y, F.lit("")).try_cast("int")


def question_year_compat(q: Column) -> Column:
    """The legacy reading: the first white-space separated token made only
    of decimal digits (any script), as an integer; 0 counts as no year."""
    tokens = F.split(q, f"{UNICODE_SPACE_CLASS}+")
    numeric = F.filter(tokens, lambda t: t.rlike(r"^\p{Nd}+$"))
    first = F.get(numeric, 0)
    value = F.regexp_replace(ascii_digits(first), r"^0+(?=[0-9])", "").try_cast("int")
    return F.nullif(value, F.lit(0))


def direction(q: Column) -> Column:
    return (F.when(q.contains("upgrade"), F.lit("upgrade"))
             .when(q.contains("downgrade"), F.lit("downgrade")))


def plans_mentioned(q: Column) -> Column:
    """Plan names found in the text, in tier order."""
    return F.filter(F.array(*[F.lit(p) for p in PLAN_NAMES]), lambda p: q.contains(p))


def _cities_topic(q: Column, compat: bool) -> Column:
    listed = q.contains("city") & (q.contains("list") | q.contains("all"))
    return listed if compat else listed | _contains_any(q, CITY_LIST_PHRASES)


def question_slots(question: Column, compat: bool = False) -> Column:
    """A struct of ``topic``, ``year``, ``direction``, ``plan_a``, ``plan_b``.

    Topics are tried in order and the first that applies wins:
    ``transition`` (a direction and two or more plans), ``plan_moves`` (a
    direction), ``cities``, ``year_revenue`` (``total revenue`` and a
    year), ``peak_year``, ``top_customer``, else ``unsupported``.
    """
    q = lowered(question)
    year = question_year_compat(q) if compat else question_year(q)
    move = direction(q)
    plans = plans_mentioned(q)
    two_plans = F.size(plans) >= 2
    topic = (F.when(move.isNotNull() & two_plans, F.lit("transition"))
              .when(move.isNotNull(), F.lit("plan_moves"))
              .when(_cities_topic(q, compat), F.lit("cities"))
              .when(q.contains("total revenue") & year.isNotNull(), F.lit("year_revenue"))
              .when(q.contains("highest revenue") | q.contains("max revenue"), F.lit("peak_year"))
              .when(q.contains("top customer") | q.contains("highest contributor"),
                    F.lit("top_customer"))
              .otherwise(F.lit("unsupported")))
    slots = F.struct(
        topic.alias("topic"), year.alias("year"), move.alias("direction"),
        F.when(two_plans, F.get(plans, 0)).alias("plan_a"),
        F.when(two_plans, F.element_at(plans, -1)).alias("plan_b"))
    return F.when(q.isNotNull(), slots)


def tag_question_slots(questions: DataFrame, compat: bool = False) -> DataFrame:
    s = question_slots(F.col("question"), compat)
    return questions.withColumns({
        "topic": s["topic"], "year": s["year"], "direction": s["direction"],
        "plan_a": s["plan_a"], "plan_b": s["plan_b"]})


def normalized_questions(questions: DataFrame) -> DataFrame:
    return (questions.where(F.col("question").isNotNull())
                     .select("question_id", normalize_text(F.col("question")).alias("normalized")))


def frequent_questions(questions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most asked normalized questions, ties by text in code-point
    order, with their count and first asking time.

    Counting is a partial aggregate per normalized text; only the top ``k``
    rows reach the final ordering and ranking step.
    """
    keyed = (questions.where(F.col("question").isNotNull())
                      .select(normalize_text(F.col("question")).alias("normalized"), "asked_at"))
    counted = (keyed.where(F.col("normalized") != F.lit(""))
                    .groupBy("normalized")
                    .agg(F.count(F.lit(1)).alias("n_questions"),
                         F.min("asked_at").alias("first_asked")))
    top = counted.orderBy(F.desc("n_questions"), F.asc("normalized")).limit(k)
    # Ranks are numbered over the k rows left, so this window has k rows.
    w = Window.orderBy(F.desc("n_questions"), F.asc("normalized"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "normalized", "n_questions", "first_asked")
