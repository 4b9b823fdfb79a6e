"""Mixing of sources to target weights, written out as evenly mixed shards.

Every source's documents fall into BLOCKS blocks by a hash of the document, so a
source that holds a third of the corpus is already split. A source's target is
met by whole passes over its blocks plus a permuted selection of blocks whose
sizes add up to the rest. The block copies are then dealt to the output shards
by a splitting tree: at each node a multivariate hypergeometric draw divides the
exact number of blocks of every source between the two halves of the shards, as
if all blocks had been shuffled and cut in the middle. Each shard takes the next
unused blocks of each source in permuted order and is shuffled locally.

All randomness comes from hashes of the seed, so reruns agree. The plan has a
row per source and block; documents meet it in one join on that pair.
"""

from __future__ import annotations

from math import lgamma, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmart.llm.text import read_table, word_count
from clinmart.sources.sinks import materialize

BLOCKS = 1024
SHARDS = 64
#: Text that a task shuffles and writes at a time, about.
PIECE_BYTES = 1 << 28
MAX_REPEATS = 3
SEED = 7


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds target to (source, source_size): the words that the mix takes from the source.

    Sources in code-point order, NULL last, take the weights in turn, repeating,
    and share the total size. No target exceeds max_repeats times its source; the
    excess goes to the others by weight. With the sources in the order in which
    they reach that limit, the final share per unit of weight is the largest of
    the shares left after each of them. Only the list of sources meets in one task.
    """
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    limit = max_repeats * F.col("source_size")
    by_limit = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    return (
        sizes.withColumn("_weight", F.get(table, F.pmod(at, F.lit(len(weights)))))
        .withColumn("_ratio", limit / F.col("_weight"))
        .withColumn("_share", left / F.sum("_weight").over(after))
        .withColumn("target", F.least(limit.cast("double"), F.max("_share").over(everything) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def _log_factorial(n: Column) -> Column:
    """ln(n!), from a table below 16 and by Stirling's series above."""
    small = F.array(*[F.lit(lgamma(i + 1.0)) for i in range(16)])
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n < 16, F.get(small, n.cast("int"))).otherwise(series)


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of the marked items are among those drawn from the total, by inverting the distribution.

    Values further than 12 standard deviations from the mean are left out; their
    joint probability is below the precision of a double.
    """
    n, m, d = (x.cast("double") for x in (total, marked, drawn))
    safe = F.greatest(n, F.lit(2.0))
    mean = m * d / safe
    spread = 12 * F.sqrt(F.greatest(mean * (1 - m / safe) * (safe - d) / (safe - 1), F.lit(0.0))) + 2
    lowest, highest = F.greatest(F.lit(0), drawn - (total - marked)), F.least(marked, drawn)
    low = F.greatest(lowest, F.least(highest, F.floor(mean - spread)))
    high = F.greatest(low, F.least(highest, F.ceil(mean + spread)))

    def log_choose(a: Column, b: Column) -> Column:
        return _log_factorial(a) - _log_factorial(b) - _log_factorial(a - b)

    whole = log_choose(total, drawn)
    chances = F.transform(
        F.sequence(low, high),
        lambda k: F.exp(log_choose(marked, k) + log_choose(total - marked, drawn - k) - whole),
    )
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("k"))
    step = lambda a, p: F.struct(
        (a["sum"] + p).alias("sum"), (a["k"] + F.when(a["sum"] + p < uniform, 1).otherwise(0)).alias("k")
    )
    return F.least(high, low + F.aggregate(chances, start, step, lambda a: a["k"]))


def split_quotas(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """(shard, quotas): the exact block quotas of every source, divided among the shards.

    quotas has one row with an array<long> of blocks per source, in a fixed order.
    """
    nodes = quotas.select(F.lit(0).alias("lo"), F.lit(shards).alias("hi"), "quotas")
    total = lambda q: F.aggregate(q, F.lit(0).cast("long"), lambda a, x: a + x)
    for _ in range((shards - 1).bit_length()):
        nodes = nodes.withColumn("mid", F.expr("lo + (hi - lo) DIV 2")).withColumn("all", total(F.col("quotas")))
        part = F.round(F.col("all") * (F.col("mid") - F.col("lo")) / (F.col("hi") - F.col("lo"))).cast("long")
        start = F.struct(
            F.col("all").alias("all"), part.alias("part"), F.array().cast("array<long>").alias("left")
        )

        def draw(a: Column, q: Column) -> Column:
            noise = F.xxhash64(F.lit(seed), F.col("lo"), F.col("hi"), F.size(a["left"]))
            uniform = (F.pmod(noise, F.lit(1 << 52)) + 0.5) / float(1 << 52)
            taken = hypergeometric(a["all"], q, a["part"], uniform)
            grown = F.concat(a["left"], F.array(taken))
            return F.struct(
                (a["all"] - q).alias("all"), (a["part"] - F.element_at(grown, -1)).alias("part"), grown.alias("left")
            )

        drawn = F.aggregate("quotas", start, draw, lambda a: a["left"])
        nodes = nodes.withColumn("left", F.when(F.col("hi") - F.col("lo") > 1, drawn))
        halves = F.array(
            F.struct("lo", F.col("mid").alias("hi"), F.col("left").alias("quotas")),
            F.struct(F.col("mid").alias("lo"), "hi", F.zip_with("quotas", "left", lambda q, x: q - x).alias("quotas")),
        )
        same = F.array(F.struct("lo", "hi", "quotas"))
        nodes = nodes.select(F.inline(F.when(F.col("left").isNull(), same).otherwise(halves)))
    return nodes.select(F.col("lo").alias("shard"), "quotas")


def _permuted_copies(sizes: DataFrame, seed: int) -> DataFrame:
    """(source, copies): the numbers of the blocks that the mix takes, in the order in which shards draw them.

    Whole passes come first. The rest is filled with permuted blocks that still
    fit, then with the smallest one left over if that comes closer to the target.
    """
    order = F.sort_array(
        F.collect_list(F.struct(F.xxhash64(F.lit(seed), "_block").alias("key"), F.col("_block").alias("block"),
                                F.col("_block_size").alias("size")))
    )
    start = F.struct(F.col("_rest").alias("left"), F.array().cast("array<int>").alias("blocks"))
    fill = F.aggregate(
        "_order", start,
        lambda a, x: F.when(
            (x["size"] > 0) & (x["size"] <= a["left"]),
            F.struct((a["left"] - x["size"]).alias("left"), F.concat(a["blocks"], F.array(x["block"])).alias("blocks")),
        ).otherwise(a),
    )
    spare = F.array_min(
        F.transform(
            F.filter("_order", lambda x: (x["size"] > 0) & ~F.array_contains(F.col("_fill")["blocks"], x["block"])),
            lambda x: F.struct(x["size"], x["block"]),
        )
    )
    closer = F.col("_spare")["size"] < 2 * F.col("_fill")["left"]
    blocks = F.transform("_order", lambda x: x["block"])
    return (
        sizes.groupBy("source", "source_size", "target").agg(order.alias("_order"))
        .withColumn("_passes", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).cast("int"))
        .withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))
        .withColumn("_fill", fill)
        .withColumn("_spare", spare)
        .withColumn(
            "copies",
            F.concat(
                F.flatten(F.array_repeat(blocks, F.col("_passes"))),
                F.col("_fill")["blocks"],
                F.when(closer, F.array(F.col("_spare")["block"])).otherwise(F.array().cast("array<int>")),
            ),
        )
        .select("source", "copies")
    )


def mix_sources(
    docs: DataFrame, weights: list[float], shards: int = SHARDS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """docs with size (words), source_size, target and shards: an output shard for each copy that the mix takes.

    A document outside the mix has an empty array. Repeated rows count and travel
    together; documents without words have size 0 and go with their block. Rows
    are never removed: explode shards to write the mix (see write_order).
    """
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "shards")]
    sized = docs.select(*names, word_count(F.col("text")).alias("size")).withColumn(
        "_block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(BLOCKS)).cast("int")
    )
    blocks = materialize(sized.groupBy("source", "_block").agg(F.sum("size").alias("_block_size")))
    sources = source_targets(
        blocks.groupBy("source").agg(F.sum("_block_size").alias("source_size")), weights, max_repeats
    )
    sizes = blocks.alias("b").join(sources.alias("s"), F.expr("b.source <=> s.source")).select(
        "b.source", "_block", "_block_size", "source_size", "target"
    )
    copies = materialize(_permuted_copies(sizes, seed))
    listed = copies.agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.col("source").isNull().alias("last"), "source", F.size("copies").cast("long").alias("q"))
            )
        ).alias("s")
    )
    tree = split_quotas(listed.select(F.transform("s", lambda x: x["q"]).alias("quotas")), shards, seed)
    order = Window.partitionBy("_at").orderBy("shard")
    ranges = (
        tree.select("shard", F.posexplode("quotas").alias("_at", "_n"))
        .withColumn("_end", F.sum("_n").over(order))
        .where("_n > 0")
    )
    numbered = copies.withColumn("_at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    drawn = F.slice("copies", (F.col("_end") - F.col("_n") + 1).cast("int"), F.col("_n").cast("int"))
    dealt = (
        ranges.join(numbered, "_at")
        .select("source", "shard", F.explode(drawn).alias("_block"))
        .groupBy("source", "_block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    shards = F.coalesce("shards", F.array().cast("array<int>")).alias("shards")
    plan = (
        sizes.alias("b").join(dealt.alias("d"), F.expr("b.source <=> d.source AND b._block = d._block"), "left")
        .select("b.source", "b._block", "source_size", "target", shards)
    )
    return (
        sized.alias("x").join(plan.alias("p"), F.expr("x.source <=> p.source AND x._block = p._block"))
        .select(*[f"x.{c}" if c in docs.columns else c for c in names], "x.size", "source_size", "target", "shards")
    )


def pieces_per_shard(docs: DataFrame, shards: int = SHARDS) -> int:
    """How many pieces keep each task of write_order at about PIECE_BYTES of text. A mix is never larger than its input."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return -(-size // (shards * PIECE_BYTES)) or 1


def write_order(mixed: DataFrame, shards: int = SHARDS, seed: int = SEED, pieces: int = 1) -> DataFrame:
    """A row per copy, gathered by shard and shuffled inside it; shard stays as a column.

    Large shards are dealt to several pieces at random, so each piece is mixed as its
    shard is. Every piece is a task and a file of its own.
    """
    rows = mixed.withColumn("shard", F.explode("shards")).drop("shards")
    piece = F.pmod(F.xxhash64(F.lit("piece"), F.lit(seed), "shard", "doc_id", "size"), F.lit(pieces))
    return (
        rows.repartitionById(shards * pieces, (F.col("shard") * pieces + piece).cast("int"))
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "shard", "doc_id", "size"))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the mix takes of every stored document, with weights 1, 2 and 3 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, [1.0, 2.0, 3.0])
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )
