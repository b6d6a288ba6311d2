"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis). A source first gives as many whole epochs as its
target holds; the rest are its documents of smallest key, as far as the word
budget reaches. Keys depend on the data and the seed alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.frames import broadcast_up_to, written
from reelscope.llm.words import words_of
from reelscope.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
#: Words in the mix for each word of the corpus, and the most epochs of one source.
MIX_SHARE = 1.5
MAX_EPOCHS = 2
#: Documents of fewer words are drawn in proportion to their length.
FULL_WEIGHT_WORDS = 50
#: Bins are steps of the key's logarithm, so that texts of any weight spread alike: a bin holds under 0.1 % of them.
BINS_PER_LOG = 1024
BROADCAST_SOURCES = 100_000


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Add word count ``size``, sampling ``key`` and the key's ``bin`` to ``docs``."""
    sized = docs.withColumn("size", F.size(words_of(F.col("text"))).cast("long"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / F.lit(float(1 << 53))
    weight = F.greatest(F.least(F.col("size") / FULL_WEIGHT_WORDS, F.lit(1.0)), F.lit(0.01))
    keyed = sized.withColumn("key", -F.log(uniform) / weight)
    return keyed.withColumn("bin", F.floor(F.log("key") * BINS_PER_LOG).cast("int"))


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share=MIX_SHARE, epochs=MAX_EPOCHS) -> DataFrame:
    """Add each source's word ``target`` to ``sizes`` (``source``, ``source_size``).

    Weights go to the sources in code point order, NULL last, and repeat. A
    target stops at ``epochs`` times its source's size; the excess is shared
    out again by weight. Sorted by size for weight, the full sources come
    first, so running sums give the level at which the others share the rest.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights) + 1)
    sources = sizes.withColumn("weight", weight).withColumn("full", F.col("source_size") * float(epochs))
    order = Window.orderBy(F.col("full") / F.col("weight"), F.asc_nulls_last("source"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = sources.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") < F.col("full"), F.col("level"))
    shared = F.first(open_level, ignorenulls=True).over(everything)
    target = F.when(shared.isNull(), F.col("full")).otherwise(F.least("full", shared * F.col("weight")))
    return levelled.select("source", "source_size", target.alias("target"))


def _cutoffs(keyed: DataFrame) -> DataFrame:
    """Per source: its target, whole epochs, and the largest key that the partial epoch takes.

    Sums by key bin find the one bin in which the budget ends; only that
    bin's documents are sorted, so a source of any size is spread over tasks.
    Repeated rows share a key: of the ``rows`` of the last key the partial
    epoch takes ``copies``.
    """
    bins = keyed.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    sources = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    ends = (
        bins.withColumn("reached", so_far)
        .alias("b")
        .join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
        .where((F.col("reached") > F.col("budget")) & (F.col("reached") - F.col("words") <= F.col("budget")))
        .select("s.source", "bin", (F.col("budget") - F.col("reached") + F.col("words")).alias("left"))
    )
    left = F.col("left") - F.col("reached") + F.col("rows") * F.col("size")
    copies = F.when(F.col("size") == 0, F.when(left >= 0, F.col("rows"))).otherwise(
        F.least(F.col("rows"), F.floor(left / F.greatest("size", F.lit(1)) + 0.5))
    )
    last = (
        keyed.alias("k")
        .join(ends.alias("e"), F.col("k.source").eqNullSafe(F.col("e.source")) & (F.col("k.bin") == F.col("e.bin")))
        .groupBy("k.source", "key", "size", "left")
        .agg(F.count("*").alias("rows"))
        .withColumn("reached", F.sum(F.col("rows") * F.col("size")).over(Window.partitionBy("source").orderBy("key")))
        .withColumn("copies", copies)
        .where("copies > 0")
        .groupBy("source")
        .agg(F.max(F.struct("key", "rows", "copies")).alias("last"))
    )
    return (
        sources.alias("s")
        .join(ends.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")), "left")
        .join(last.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")), "left")
        .select(F.col("s.source").alias("of_source"), "source_size", "target", "epochs", F.col("bin").alias("end_bin"), "last")
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``copy``, which counts the rows of each source from 1.

    Rows are counted per stored partition first, so that no task numbers a whole source.
    """
    stored = written(rows.withColumn("part", F.spark_partition_id()), "copies")
    before = F.sum("n").over(Window.partitionBy("of_source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored.groupBy("of_source", "part").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
    parts = parts.select(F.col("of_source").alias("counted"), F.col("part").alias("counted_part"), "before")
    same = F.col("of_source").eqNullSafe(F.col("counted")) & (F.col("part") == F.col("counted_part"))
    place = F.row_number().over(Window.partitionBy("of_source", "part").orderBy("key"))
    return stored.withColumn("place", place).join(parts, same).withColumn("copy", F.col("before") + F.col("place")).select(*rows.columns, "copy")


def _with_epochs(keyed: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join every document with its source's plan and count how often the mix takes it."""
    joined = keyed.join(broadcast_up_to(cutoffs, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of_source")))

    def counted(rows: DataFrame, partial) -> DataFrame:
        partial = F.coalesce((F.col("bin") < F.col("end_bin")) | partial, F.lit(False))
        return rows.withColumn("times", F.least(F.col("epochs") + partial.cast("long"), F.lit(MAX_EPOCHS)).cast("long"))

    if cutoffs.where("last.copies < last.rows").isEmpty():
        return counted(joined, F.col("key") <= F.col("last.key"))
    shared = F.coalesce((F.col("key") == F.col("last.key")) & (F.col("last.copies") < F.col("last.rows")), F.lit(False))
    some = counted(_numbered(joined.where(shared)), F.col("copy") <= F.col("last.copies")).drop("copy")
    return counted(joined.where(~shared), F.col("key") <= F.col("last.key")).unionByName(some)


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words taken.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a NULL source is a source
    of its own, and NULL or blank texts hold no words. Rows that repeat both id
    and length share a key; the mix takes as many of them as its budget holds.
    """
    keyed = written(_sized(docs.select("doc_id", "source", "text"), seed).drop("text"), "mixing")
    taken = _with_epochs(keyed, written(_cutoffs(keyed), "cutoffs"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it.

    All columns are kept, whatever their names; an empty table gives an empty mix.
    """
    rows = docs.select(F.struct("*").alias("row"), *[F.col(c).alias(c) for c in ("doc_id", "source", "text")])
    sized = _sized(rows, seed)
    keyed = written(sized.drop("text", "row"), "mixing")
    taken = _with_epochs(sized, written(_cutoffs(keyed), "cutoffs")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch")).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share out the documents' sources 5 to 2 to 1, for a mix half as large again as the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents"))
