"""Finding the names of cities and customers inside question texts.

Names are looked up by equality: every run of neighbouring words in a text
that is as long as some name becomes a key and meets the names in one
equi-join. No text is compared with every name.
"""

from pyspark.sql import Column, DataFrame, functions as F


def words_of(text: Column) -> Column:
    """The runs of ``a``-``z`` and ``0``-``9`` in the lowercased text."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))


def document_names(corpus: DataFrame) -> DataFrame:
    """``doc_id, kind, name`` of summary documents: the city or customer id
    behind the kind in their ``doc_id``."""
    return corpus.select("doc_id", "kind", F.substr("doc_id", F.length("kind") + 2).alias("name"))


def find_names(texts: DataFrame, names: DataFrame, text: str = "question") -> DataFrame:
    """Every pair of a row of ``texts`` and a row of ``names`` whose ``name``
    stands in the text: its words next to each other in the same order.

    Case, spacing and punctuation play no part. A NULL text names nothing, and
    a name without words is never named. Returns the columns of both without
    the text. Each distinct text should be passed once, and ``names`` should be
    stored, since it is read twice.
    """
    phrases = (names.withColumn("_words", words_of(F.col("name"))).where(F.size("_words") > 0)
                    .withColumns({"_length": F.size("_words"), "_phrase": F.array_join("_words", " ")}).drop("_words"))
    # A few small numbers: the word counts that names have.
    lengths = sorted(r[0] for r in phrases.select("_length").distinct().collect())

    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - length + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.array_join(F.slice("_words", start, length), " "))

    found = F.array_distinct(F.flatten(F.array(*map(runs, lengths)))) if lengths else F.array().cast("array<string>")
    keys = (texts.where(F.col(text).isNotNull()).withColumn("_words", words_of(F.col(text)))
                 .withColumn("_phrase", F.explode(found)).drop("_words", text))
    return keys.join(phrases, "_phrase").drop("_phrase", "_length")
