"""Secret scan: credentials named in the text, and strings too random to be words.

Three patterns find assignments to credential names, access key ids and long
hexadecimal runs. Beside them, every candidate string of key characters is
scored by the Shannon entropy of a window that slides over it. The window keeps
one count per character of its class, updated for the character that enters
and the one that leaves. A candidate whose peak is high for its class is a
secret unless the allow-list knows its form. Everything runs as built-in SQL
functions; positions count code points, with an exclusive end.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from ..sources.workspace import materialize, run_folder
from .texts import free_names, merged_spans, text_key


class Kind(NamedTuple):
    """A pattern; where ``group`` is set, that group needs ``least``
    characters, and a match that has fewer is dropped after it was found."""
    name: str
    pattern: str
    group: int = 0
    least: int = 1


KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Kind("access", "AKIA[A-Z0-9]{16,}"),
    Kind("hex", "[0-9a-f]{24,}"),
)

#: Whole runs of 20 or more key characters.
CANDIDATE = Kind("entropy", "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20

#: Character classes, narrowest first, with the entropy in bits from which a
#: window of ``WINDOW`` characters counts as random.
CLASSES = (
    ("0123456789abcdef", 3.0),
    ("0123456789ABCDEF", 3.0),
    ("0123456789abcdefABCDEF", 3.4),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", 3.7),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.7),
)

#: A short name before a key, such as that of the service it opens. Keys of
#: hexadecimal digits are judged without it.
ISSUER = "^[A-Za-z]{2,8}[_-]"

#: Forms that look random but are no secrets: numbers, identifiers of records,
#: words joined by marks, and placeholders.
ALLOWED = (
    "^[0-9+/_=-]*$",
    "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    "^(?=[^0-9]*[0-9])(?:[A-Za-z]*|[0-9]*)(?:[/_=-]+(?:[A-Za-z]*|[0-9]*))+$",
    "(?i)example|placeholder|changeme|xxxx",
)

#: What names made of words consist of, and runs of consonants that words lack.
WORDS = "[A-Z]?[a-z]{3,}|[A-Z]{4,}|[+/_=-]"
CONSONANTS = "[bcdfghjklmnpqrstvwxz]{6}|[BCDFGHJKLMNPQRSTVWXZ]{8}"
#: The number of a version or a copy after a word.
NUMBERED = "(?<=[a-z]{3})[0-9]{1,2}(?![0-9])"


def is_words(string: Column) -> Column:
    """Whether a string is made of words, joined by marks, capitals or nothing,
    without digits but for short numbers after words. Short words and initials
    may be a quarter of it."""
    string = F.regexp_replace(string, NUMBERED, "")
    rest = F.length(F.regexp_replace(string, WORDS, ""))
    return ~string.rlike("[0-9]") & (rest * 4 <= F.length(string)) & ~string.rlike(CONSONANTS)


def peak_entropy(string: Column, alphabet: str, width: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of ``width`` consecutive characters of
    ``string``, all of them from ``alphabet``; 0 for a shorter string."""
    codes = F.transform(F.sequence(F.lit(1), F.length(string)),
                        lambda i: F.instr(F.lit(alphabet), F.substr(string, i, F.lit(1))))
    weight = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)).cast("double"))).otherwise(0.0)
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("n"), F.lit(0.0).alias("peak"))

    def step(state: Column, pair: Column) -> Column:
        enters, leaves = pair["enters"], pair["leaves"]
        more = F.get(state["counts"], enters - 1)
        less = F.coalesce(F.get(state["counts"], leaves - 1), F.lit(0)) + (enters == leaves).cast("int")
        total = (state["total"] + weight(more + 1) - weight(more)
                 + F.when(leaves > 0, weight(less - 1) - weight(less)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda n, at: n + (at + 1 == enters).cast("int") - (at + 1 == leaves).cast("int"))
        n = state["n"] + 1
        entropy = F.when(n >= width, math.log2(width) - total / width).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), n.alias("n"),
                        F.greatest(state["peak"], entropy).alias("peak"))

    left = F.concat(F.array_repeat(F.lit(0), width), codes)
    pairs = F.zip_with(codes, F.slice(left, 1, F.size(codes)),
                       lambda e, l: F.struct(e.alias("enters"), l.alias("leaves")))
    return F.aggregate(pairs, start, step, lambda state: state["peak"])


def is_random(string: Column) -> Column:
    """Whether a candidate reaches the threshold of the narrowest class that
    holds all its characters, and is not on the allow-list."""
    verdict, key = F.lit(False), F.regexp_replace(string, ISSUER, "")
    for alphabet, threshold in reversed(CLASSES):
        judged = string if "z" in alphabet else F.when(F.length(key) >= WINDOW, key).otherwise(string)
        verdict = F.when(F.translate(judged, alphabet, "") == "",
                         peak_entropy(judged, alphabet) >= threshold).otherwise(verdict)
    allowed = is_words(string)
    for form in ALLOWED:
        allowed = allowed | string.rlike(form)
    return F.when(allowed, False).otherwise(verdict)


def matches(texts: DataFrame, kind: Kind) -> DataFrame:
    """``(text_key, kind, start, end, value)``: leftmost non-overlapping
    matches of ``kind`` in ``texts(text_key, text)``, too short ones dropped."""
    parts = rf"(?s)(.*?)(?:({kind.pattern})|\z)"
    pieces = F.arrays_zip(F.regexp_extract_all("text", F.lit(parts), F.lit(1)).alias("gap"),
                          F.regexp_extract_all("text", F.lit(parts), F.lit(2)).alias("value"))
    before = Window.partitionBy("text_key").orderBy("at")
    judged = F.regexp_extract("value", kind.pattern, kind.group) if kind.group else F.col("value")
    return (texts.where(F.col("text").rlike(kind.pattern))
            .select("text_key", F.posexplode(pieces).alias("at", "piece"))
            .select("text_key", "at", F.length("piece.gap").alias("gap"), F.col("piece.value").alias("value"))
            .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(before))
            .where(F.length(judged) >= kind.least)
            .select("text_key", F.lit(kind.name).alias("kind"), (F.col("end") - F.length("value")).alias("start"),
                    "end", "value"))


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(text_key, spans)`` for every distinct text with a secret; ``spans``
    are ``(start, rank, end, kind)`` in order of start, then of kind."""
    folder = run_folder(docs.sparkSession, "secrets")
    column = F.col(f"`{text}`")
    suspect = column.rlike(CANDIDATE.pattern)
    for kind in KINDS:
        suspect = suspect | column.rlike(kind.pattern)
    suspects = materialize(docs.where(suspect).select(text_key(column).alias("text_key"), column.alias("text"))
                           .dropDuplicates(["text_key"]), f"{folder}/suspects")
    found = matches(suspects, CANDIDATE).where(is_random(F.col("value")))
    for kind in KINDS:
        found = found.unionByName(matches(suspects, kind))
    ranks = F.array_position(F.array(*[F.lit(k.name) for k in (*KINDS, CANDIDATE)]), F.col("kind"))
    span = F.struct("start", ranks.cast("int").alias("rank"), "end", "kind")
    return found.groupBy("text_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def label_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``docs`` with the array ``spans`` of secrets, empty where there are none.
    A NULL text has none. An input column of that name is replaced."""
    docs = docs.select([c for c in docs.columns if c.lower() != spans.lower()])
    (key,) = free_names(docs, "text_key")
    found = secret_spans(docs, text).select(F.col("text_key").alias(key), F.col("spans").alias(spans))
    none = F.array().cast(found.schema[spans].dataType)
    return (docs.withColumn(key, text_key(F.col(f"`{text}`"))).join(found, key, "left").drop(key)
            .withColumn(spans, F.coalesce(spans, none)))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every stretch of text covered by secrets replaced by
    ``mark``. All rows stay and columns are unchanged."""
    key, covered = free_names(docs, "text_key", "covered")
    found = secret_spans(docs, text).select("text_key", F.explode("spans").alias("span"))
    merged = merged_spans(found.select("text_key", "span.start", "span.end"))
    column, spans = F.col(f"`{text}`"), F.col(covered)
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(column).cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substr(column, (a + 1).cast("int"), (b - a).cast("int")))
    return (docs.withColumn(key, text_key(column))
            .join(merged.select(F.col("text_key").alias(key), F.col("spans").alias(covered)), key, "left")
            .withColumn(text, F.when(spans.isNull(), column).otherwise(F.array_join(kept, mark)))
            .select(docs.columns))
