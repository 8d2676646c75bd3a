"""Mix sources to target weights with weighted random sampling.

Every source gets a share of the mix by its weight, but no more than a few
passes over its own documents. A source first gives its complete passes; the
rest of its share is a sample without replacement in which good documents are
likelier: each document draws an exponential key divided by its quality
weight, and documents are taken in key order until the share is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import WORD, own_columns
from ledgerline.sources.tables import materialize

#: A source is repeated at most this often.
MAX_PASSES = 3
#: Weights of the sources, in the order of their names, repeating.
SOURCE_WEIGHTS = (1, 2, 3)
#: Documents of a source whose keys are put in order together.
SORTED_TOGETHER = 1000
SYMBOLS = "#*$%&|<>"


def text_quality(text: Column) -> Column:
    """A quality weight from 0.05 to 1: the less of the text is symbols, the higher."""
    length = F.greatest(F.char_length(text), F.lit(1))
    plain = text
    for c in SYMBOLS:
        plain = F.replace(plain, F.lit(c), F.lit(""))
    return F.greatest(F.lit(0.05), 1 - 5 * (1 - F.char_length(plain) / length))


def source_targets(sizes: DataFrame, source_weights: tuple[float, ...] = SOURCE_WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    The targets add up to all sizes, follow the weights, and stop at
    ``max_passes`` times a source's size; what is cut off goes to the other
    sources by weight. So there is one level with target = min(limit, level x
    weight), and sources reach their limits in the order of limit / weight.
    One row per source is all that meets in one task here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in source_weights])
    limit = F.col("source_size") * float(max_passes)
    ranked = sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(source_weights))).withColumn(
        "reach", limit / F.col("weight")
    )
    order = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stepped = ranked.withColumn("total", F.sum("source_size").over(everything).cast("double")).withColumn(
        # the level if exactly the sources before this one are at their limits
        "level",
        (F.col("total") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
    )
    place = F.row_number().over(order)
    stepped = stepped.withColumn("open", F.when(F.col("level") <= F.col("reach"), F.struct(place.alias("place"), "level")))
    open_level = F.min("open").over(everything)
    return stepped.withColumn("level", open_level["level"]).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")
    )


def _fill(last: DataFrame) -> DataFrame:
    """Which documents of each source's last part are taken: in key order, every
    one that still fits in what is left of the share."""
    in_order = F.sort_array(F.collect_list(F.struct("draw", "doc_id", "size")))
    left = (F.first("rest") - F.first("before")).alias("left")
    start = F.struct(F.col("left"), F.array().cast("array<boolean>").alias("taken"))

    def step(done: Column, doc: Column) -> Column:
        fits = doc["size"] <= done["left"]
        return F.struct(
            (done["left"] - F.when(fits, doc["size"]).otherwise(0)).alias("left"),
            F.concat(done["taken"], F.array(fits)).alias("taken"),
        )

    grouped = last.groupBy("source").agg(in_order.alias("docs"), left)
    return grouped.select(F.col("source").alias("name"), F.aggregate("docs", start, step)["taken"].alias("taken"))


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    quality: Column | None = None,
    seed: int = 7,
    carry: bool = False,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies``, one row per input row; with ``carry`` also the
    input row as the struct ``row``. Null texts have size 0 and aren't taken;
    null sources are one source, the last by name. Draws depend on the seed
    and the id alone, so reruns agree; repeated rows draw the same key and are
    taken in any order. ``quality`` (a column of ``text``) replaces
    the default quality weight.

    Where a source's share ends, a document too long for what is left is
    passed over for the next ones.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / float(1 << 53)
    weight = text_quality(text) if quality is None else F.greatest(quality.cast("double"), F.lit(1e-6))
    drawn = own_columns(docs, carry, doc_id=id_column, text=text_column, source=source_column).select(
        "doc_id",
        "source",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (-F.ln(uniform) / weight).alias("draw"),
        *(["row"] if carry else []),
    )
    drawn = materialize(drawn, "drawn-documents")
    sources = drawn.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"), F.avg("draw").alias("mean_draw")
    )
    sources = materialize(sources, "source-sizes")
    targets = source_targets(sources.select("source", "source_size"))
    shares = (
        sources.withColumnRenamed("source", "name")
        .join(targets.withColumnRenamed("source_size", "size_again"), F.col("name").eqNullSafe(F.col("source")))
        .select(
            "source",
            "source_size",
            "target",
            "mean_draw",
            F.ceil(F.col("n_docs") / SORTED_TOGETHER).alias("parts"),
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("passes"),
        )
        .withColumn("rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)))
    )
    shares = materialize(shares, "source-shares")

    # Keys are cut into parts of about equal numbers of documents, in key order; only
    # the part in which a source's share ends has to be sorted.
    part = F.floor((1 - F.exp(-F.col("draw") / F.col("mean_draw"))) * F.col("parts"))
    renamed = shares.withColumnRenamed("source", "name")
    placed = drawn.join(renamed, drawn["source"].eqNullSafe(renamed["name"])).drop("name").withColumn("part", part)
    sizes = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"), F.first("rest").alias("rest"))
    up_to = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        sizes.withColumn("before", F.coalesce(F.sum("part_size").over(up_to), F.lit(0)))
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("part_size")))
        .select(F.col("source").alias("name"), F.col("part").alias("last_part"), "before")
    )
    ends = materialize(ends, "share-ends")
    placed = placed.join(ends, placed["source"].eqNullSafe(ends["name"]), "left").drop("name")
    inside = F.coalesce(F.col("part") == F.col("last_part"), F.lit(False))
    kept = ["doc_id", "source", "size", "source_size", "target"] + (["row"] if carry else [])
    whole = placed.filter(~inside).select(
        *kept, (F.col("passes") + (F.col("part") < F.col("last_part")).cast("long")).alias("copies")
    )
    last = placed.filter(inside)
    in_order = Window.partitionBy("source").orderBy("draw", "doc_id", "size")
    last = last.withColumn("place", F.row_number().over(in_order))
    filled = materialize(_fill(last), "filled-shares")
    last = last.join(filled, last["source"].eqNullSafe(filled["name"])).select(
        *kept, (F.col("passes") + F.get("taken", F.col("place") - 1).cast("long")).alias("copies")
    )
    counted = whole.unionByName(last)
    return counted.withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(0).cast("long"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it."""
    return (
        mix(docs, carry=True)
        .filter("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .select("row.*")
    )
