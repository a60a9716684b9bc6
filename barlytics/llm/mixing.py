"""Mixing sources to target weights: how often every document is taken.

Sources share the words of the corpus by weight. A source gives at most ``max_passes`` times its own
size; what it can't give goes to the others by weight, until none is asked for more than it has.

A source that is asked for 2.4 times its size is passed through twice, and then the first 0.4 of it
once more, in an order that the seed shuffles. So only one document of a source is ever cut, and the
source gives its target to the word. Everything is DataFrame work: words are counted once, and later
steps see one small row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.tables import store

#: A word and the white space before it.
WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
#: The shuffled order of a source is cut into 2^12 parts. Only the part where the last pass ends is sorted.
PART_BITS = 12


def target_sizes(sources: DataFrame, max_passes: int) -> DataFrame:
    """``sources`` (source, source_size, weight; stored) with ``target``, the words that the mix takes of each.

    All sources share the sum of all sizes. A missing or negative weight counts as 0 and takes nothing.
    Every round fixes the sources that have reached their limit and shares the rest among the others; the
    driver sees four numbers of a round.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = sources.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(max_passes))})
    level, full_before = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * level
        total, given, open_weight, n_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count(F.when(full, 1))).first()
        if not open_weight or n_full == full_before:
            break
        level, full_before = (total - given) / open_weight, n_full
    return sources.withColumn("target", F.least("limit", F.col("weight") * level)).drop("limit")


def mix_sources(docs: DataFrame, weights: DataFrame, max_passes: int = 3, seed: int = 1, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per document: id, source, size, source_size, target, passes, last_words, taken.

    ``weights`` has one row per source: source, weight. ``passes`` is how often the whole document is taken,
    ``last_words`` how many of its first words once more, and ``taken`` the words of both. A null text has no
    words, and a null source is a source like any other. Equal seeds give equal results, however the rows are
    split. Of rows that share an id, the shorter comes first in the order.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col(id_column))
    sized = store(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), shuffled.alias("place"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("part", F.shiftrightunsigned("place", 64 - PART_BITS)), "sized")
    parts = store(sized.groupBy("source", "part").agg(F.sum("size").alias("words")), "source_parts")
    sizes = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    named = weights.select(F.col("source").alias("named"), "weight")
    plan = target_sizes(store(sizes.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named"), "sources"), max_passes)
    wanted = F.round("target").cast("long")
    plan = (plan.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0))
            .withColumn("rest", wanted - F.col("passes") * F.col("source_size")))

    # The part of the shuffled order where the last pass ends, and what the pass has left when it gets there.
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
    ends = parts.withColumn("before", so_far - F.col("words")).withColumnsRenamed({"source": "of", "part": "last_part"})
    last = (ends.join(plan.select("source", "rest"), F.col("of").eqNullSafe(F.col("source")))
            .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
            .select("of", "last_part", (F.col("rest") - F.col("before")).alias("left")))
    plan = store(plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
                 .select(F.col("source").alias("of"), "source_size", "target", "passes", "last_part", "left"), "mix_plan")

    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    cut = F.coalesce(F.col("part") == F.col("last_part"), F.lit(False))
    earlier = F.sum("size").over(Window.partitionBy("source").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1))
    whole = rows.where(~cut).withColumn("last_words", F.when(F.col("part") < F.col("last_part"), F.col("size")).otherwise(0))
    split = rows.where(cut).withColumn("last_words", F.greatest(F.lit(0), F.least("size", F.col("left") - F.coalesce(earlier, F.lit(0)))))
    return whole.unionByName(split).select("id", "source", "size", "source_size", "target", "passes", "last_words",
                                           (F.col("passes") * F.col("size") + F.col("last_words")).alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The training rows of a mix: every document as often as ``mix`` takes it, all columns and ``pass_no`` from 1.

    The last pass holds the first ``last_words`` words where it ends within a document. Ids must be unique.
    """
    takes = mix.select(F.col("id").alias("__id"), F.col("size").alias("__size"), F.col("passes").alias("__passes"),
                       F.col("last_words").alias("__last")).where("__passes > 0 or __last > 0")
    n = F.col("__passes") + F.when(F.col("__last") > 0, 1).otherwise(0)
    start = F.array_join(F.slice(F.regexp_extract_all(text_column, F.lit(WORD), F.lit(0)), F.lit(1), F.col("__last").cast("int")), "")
    shortened = (F.col("pass_no") > F.col("__passes")) & (F.col("__last") < F.col("__size"))
    return (docs.join(takes, F.col(id_column).eqNullSafe(F.col("__id")))
            .withColumn("pass_no", F.explode(F.sequence(F.lit(1).cast("long"), n)))
            .withColumn(text_column, F.when(shortened, start).otherwise(F.col(text_column)))
            .drop("__id", "__size", "__passes", "__last"))
