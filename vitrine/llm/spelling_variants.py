"""Group spelling variants: words that differ by one letter, with the common form of each.

Pivotal grams find the pairs. All bigrams are ordered from the rarest to the most
frequent. A word's *prefix* holds its three rarest bigrams; its two *pivots* are
the rarest pair of them that doesn't overlap. One edit breaks one pivot at most,
so of two near words one has a pivot in the other's prefix, moved by one place at
most. The edit also leaves the first or the second half of the letters alone. Pairs
that share a bigram and a half are verified by their edit distance inside the join,
and only near ones leave it.

Null texts have no words; an empty table gives an empty result.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import arrow_column
from vitrine.sources.storage import materialize

LEAST_LETTERS = 6
LEAST_COUNT = 5
COMMONER = 5
"""A word's form is at least so many times as frequent."""
PREFIX = 3
PIVOTS = 2
CLASSES = 1 << 16
"""Bigrams are counted in so many classes at most, which bounds the table of their frequencies."""
SHUFFLED = "merge"
"""Join hint for tables of words. Their files are small, but not the rows made of them, so none is sent whole to every task."""


def text_words(text: str | Column, least: int = LEAST_LETTERS) -> Column:
    """The runs of at least ``least`` Latin letters in a text, A to Z in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """How often each long and common enough ``word`` occurs: ``word``, ``n``."""
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def choose_pivots(grams: list[tuple[int, int]], count: int = PIVOTS) -> list[int]:
    """Places of the ``count`` bigrams that don't overlap and are rarest together.

    ``grams`` has (place, frequency). Dynamic programming by place: the best choice
    of k bigrams either leaves the last one out, or adds it to the best choice of
    k - 1 among those that end before it.
    """
    grams = sorted(grams)
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * count]
    for i, (place, frequency) in enumerate(grams):
        before = best[sum(p <= place - 2 for p, _ in grams[:i])]
        row = list(best[-1])
        for k in range(1, count + 1):
            if before[k - 1] is not None:
                taken = (before[k - 1][0] + frequency, [*before[k - 1][1], place])
                row[k] = taken if row[k] is None else min(row[k], taken)
        best.append(row)
    chosen = next(found for found in reversed(best[-1]) if found is not None)
    return chosen[1]


def _pivots(prefixes: pa.Array) -> pa.Array:
    return pa.array([choose_pivots([(g["place"], g["frequency"]) for g in word]) for word in prefixes.to_pylist()], pa.list_(pa.int32()))


def _indexed(words: DataFrame) -> DataFrame:
    """Each word with its length, prefix and the places of its pivots."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select("word", F.explode(places).alias("place")).withColumn("gram", F.substring("word", F.col("place"), F.lit(2)))
    grams = grams.withColumn("class", F.pmod(F.hash("gram"), F.lit(CLASSES)))
    frequency = grams.groupBy("class").agg(F.count("*").alias("frequency"))
    ordered = F.array_sort(F.collect_list(F.struct("frequency", "gram", "place")))
    found = grams.join(F.broadcast(frequency), "class").groupBy("word").agg(ordered.alias("grams"))
    last = F.get("grams", F.least(F.size("grams"), F.lit(PREFIX)) - 1)
    # A bigram that occurs again later in the word belongs to the prefix with all its places.
    within = F.filter("grams", lambda g: F.struct(g["frequency"], g["gram"]) <= F.struct(last["frequency"], last["gram"]))
    return found.select("word", F.length("word").alias("letters"), within.alias("prefix"), arrow_column(_pivots, "array<int>", F.slice("grams", 1, PREFIX)).alias("pivots"))


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, both ways: ``word``, ``other``.

    Words need at least five letters, so that two pivots don't overlap.
    """
    indexed = materialize(_indexed(words), spark, "bigrams")
    half = (F.col("letters") / 2).cast("int")
    side = F.explode(F.array(F.left("word", half), F.concat(F.lit("-"), F.right("word", half))))
    key = F.xxhash64("gram", "place", "letters", "side").alias("key")
    held = indexed.select("word", "letters", F.explode("prefix").alias("held")).select("word", "letters", "held.gram", "held.place")
    held = held.withColumn("side", side).select("word", key)
    chosen = indexed.select("word", "letters", F.explode(F.filter("prefix", lambda g: F.array_contains("pivots", g["place"]))).alias("pivot"))
    # Where a pivot can stand in a near word: (letters more, places later).
    moves = F.explode(F.array(*[F.struct(F.lit(a).alias("more"), F.lit(b).alias("later")) for a, b in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))]))
    sought = chosen.withColumn("move", moves).select(
        "word", "pivot.gram", (F.col("letters") + F.col("move.more")).alias("letters"), (F.col("pivot.place") + F.col("move.later")).alias("place")
    )
    sought = sought.withColumn("side", side).select(F.col("word").alias("other"), key)
    a, b = sought.alias("a"), held.alias("b").hint(SHUFFLED)
    pairs = a.join(b, [F.col("a.key") == F.col("b.key"), F.levenshtein("a.other", "b.word", 1) == 1]).select("word", "other")
    return pairs.union(pairs.select("other", "word")).distinct()


def spelling_variants(spark: SparkSession, words: DataFrame) -> DataFrame:
    """The common form of each word: ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.

    ``words`` has distinct words with their counts. The form is the most frequent
    near word (of equally frequent ones the first), if it is ``COMMONER`` times as
    frequent. The root is reached by following forms; counts grow on the way, so
    there are few steps and no circles.
    """
    words = materialize(words, spark, "words")
    near = near_words(spark, words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")).hint(SHUFFLED), "other")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near.hint(SHUFFLED), "word", "left").withColumn("common", -F.col("best.less") >= COMMONER * F.col("n"))
    known = known.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("common"), F.col("best.form")).alias("form"),
        F.when(F.col("common"), -F.col("best.less")).alias("form_n"),
    )
    known = materialize(known, spark, "forms")
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next")).hint(SHUFFLED)
        steps = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), spark, "roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return known.join(steps.drop("moved").hint(SHUFFLED), "word", "left").withColumn("root", F.coalesce("root", "word"))
