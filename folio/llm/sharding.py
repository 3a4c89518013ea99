"""Dealing documents to shards of equal size that keep linked documents together.

Balanced label propagation: every document carries a shard as its label.
Documents that belong together move as one group. In each round a group counts
the labels that its neighbours have by now and takes the most frequent one. At
first labels spread freely; then shards accept whole groups, largest first, as
far as their quota reaches, and the others ask again. Documents without links
cut nothing wherever they go, so they fill the shards up in the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folio.session import shared_folder
from folio.sources.tables import read_table

# Rows that one task numbers at a time.
_RUN = 50_000


def numbered(rows: DataFrame, within: list[str], order: Column, ties: list[str], total: int, name: str) -> DataFrame:
    """Number rows from 0 without gaps, within the values of some columns.

    Rows are numbered in slices of ``order`` (a hash), and each slice starts
    where the smaller ones end, so that no task holds a whole group.
    """
    slices = max(1, total // _RUN)
    sliced = rows.withColumn("_slice", F.pmod(order, F.lit(slices)))
    sizes = sliced.groupBy(*within, "_slice").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    place = F.row_number().over(Window.partitionBy(*within, "_slice").orderBy(*ties)) - 1
    joined = sliced.withColumn("_place", place).join(starts, [*within, "_slice"])
    return joined.withColumn(name, (F.col("_start") + F.col("_place")).cast("long")).drop("_slice", "_place", "_start")


def _most_votes(shards: int) -> Column:
    """Labels with their votes, most votes first."""
    return F.slice(F.reverse(F.array_sort(F.collect_list(F.struct("_votes", "_label")))), 1, shards)


def balanced_shards(
    docs: DataFrame, link: str, shards: int, *, ties: list[str], links: DataFrame | None = None, spread: int = 3, rounds: int = 4
) -> DataFrame:
    """Assign a shard from 0 and a slot within it to every row.

    Rows with equal values of ``link`` form a group; null values form none.
    ``links`` (a, b) names values whose groups should be neighbours as well;
    repeated links count as often, and values without rows are ignored. Labels
    spread along them for ``spread`` rounds before shards are filled in ``rounds``
    rounds. Shards differ by at most one row, and slots count from 0 without
    gaps. A group larger than a shard is first split into parts that fit. ``ties``
    names columns that tell rows apart; rows equal in all of them are exchangeable.

    Adds shard (int) and slot (long), in place of columns of these names. The
    rows are staged in the session's checkpoint folder between rounds, so pass
    narrow ones. Without rows the result is empty.
    """
    shared_folder(docs.sparkSession)
    rows = docs.drop("shard", "slot").withColumn("_row", F.xxhash64(*ties, link)).checkpoint()
    total = rows.count()
    quota = max(1, total // shards)
    # Groups, and the labels that their members start with.
    sizes = rows.where(F.col(link).isNotNull()).groupBy(link).agg(F.count("*").alias("_n"))
    if links is None:
        sizes = sizes.where("_n > 1")
    else:
        pairs = links.where("a != b")
        near = pairs.select(F.col("a").alias(link), F.col("b").alias("_near")).unionAll(pairs.select("b", "a")).checkpoint()
        least = near.groupBy(link).agg(F.min("_near").alias("_least"))
        sizes = sizes.join(least, link, "left").where("_n > 1 or _least is not null").drop("_least")
    parts = F.ceil(F.col("_n") * 1.1 / quota)  # hashing deals members unevenly; a tenth is left for that
    members = rows.join(sizes, link).select(
        link, "_row", F.pmod(F.xxhash64("_row", F.lit(7)), parts).alias("_part"), F.pmod("_row", F.lit(shards)).cast("int").alias("_label")
    )
    labels = members.groupBy(link, "_part", "_label").agg(F.count("*").alias("_votes"))
    groups = labels.groupBy(link, "_part").agg(F.sum("_votes").alias("_size"), _most_votes(shards).alias("_own"))
    start = F.get("_own", 0)["_label"]
    if links is not None:  # neighbours begin with the same label where they can
        groups = groups.join(least, link, "left")
        start = F.when(F.col("_least").isNull(), start).otherwise(F.pmod(F.xxhash64(F.least(link, "_least")), F.lit(shards)).cast("int"))
    groups = groups.select(link, "_part", "_size", "_own", start.alias("_start"), F.lit(None).cast("int").alias("_shard")).checkpoint()

    def turn(k: int) -> Column:
        """Half of the groups move at a time, so that neighbours don't just swap."""
        return F.pmod(F.xxhash64(link, F.lit(k)), F.lit(2)) == 0

    def counted() -> DataFrame:
        """Groups with the labels that neighbours have now, or else their own members."""
        if links is None:
            return groups.withColumn("_wishes", F.col("_own"))
        now = groups.select(F.col(link).alias("_near"), F.coalesce("_shard", "_start").alias("_label"))
        votes = near.join(now, "_near").groupBy(link, "_label").agg(F.count("*").alias("_votes"))
        votes = votes.groupBy(link).agg(_most_votes(shards).alias("_votes"))
        return groups.join(votes, link, "left").withColumn("_wishes", F.coalesce("_votes", "_own")).drop("_votes")

    for k in range(spread if links is not None else 0):
        label = F.when(turn(k), F.get("_wishes", 0)["_label"]).otherwise(F.col("_start"))
        groups = counted().withColumn("_start", label).drop("_wishes").checkpoint()
    free = {k: quota for k in range(shards)}
    for k in range(rounds):
        room = F.array(*(F.lit(free[s]) for s in range(shards)))
        # The most frequent label whose shard has room, or else any shard that has.
        fitting = F.get(F.filter("_wishes", lambda w: F.get(room, w["_label"]) >= F.col("_size")), 0)
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.get(room, s) >= F.col("_size"))
        other = F.get(others, F.pmod(F.xxhash64(link, "_part", F.lit(k)), F.greatest(F.size(others), F.lit(1))).cast("int"))
        # A group that has a shard leaves it for more neighbours only.
        here = F.coalesce(F.get(F.filter("_wishes", lambda w: w["_label"] == F.col("_shard")), 0)["_votes"], F.lit(0))
        better = (fitting["_votes"] > here) & turn(k) & F.lit(links is not None)
        wish = F.when(F.col("_shard").isNull(), F.coalesce(fitting["_label"], other)).when(better, fitting["_label"])
        asking = counted().withColumn("_wish", wish).withColumn(
            "_queue", F.struct(-F.floor(F.log2("_size") * 8), F.pmod(F.xxhash64(link, "_part"), F.lit(64)))
        )
        queue = asking.where("_wish is not null").groupBy("_wish", "_queue").agg(F.sum("_size").alias("_asked"))
        ahead = Window.partitionBy("_wish").orderBy("_queue")
        accepted = queue.withColumn("_sum", F.sum("_asked").over(ahead)).where(F.col("_sum") <= F.get(room, F.col("_wish")))
        groups = (
            asking.join(accepted.select("_wish", "_queue", F.lit(True).alias("_in")), ["_wish", "_queue"], "left")
            .withColumn("_shard", F.when(F.col("_in"), F.col("_wish")).otherwise(F.col("_shard")))
            .select(link, "_part", "_size", "_own", "_start", "_shard")
            .checkpoint()
        )
        taken = groups.where("_shard is not null").groupBy("_shard").agg(F.sum("_size").alias("n")).collect()
        free = {s: quota for s in range(shards)} | {r["_shard"]: quota - r["n"] for r in taken}
    settled = groups.where("_shard is not null").select(link, "_part", "_shard")
    placed = (
        rows.join(sizes, link, "left")
        .withColumn("_part", F.pmod(F.xxhash64("_row", F.lit(7)), F.coalesce(parts, F.lit(1))))
        .join(settled, [link, "_part"], "left")
        .drop("_part")
        .checkpoint()
    )
    # The rest fills the shards up in order; what is left of a group lies next to each other.
    spare = total - quota * shards
    ends, end = [], 0
    for s in range(shards):
        end += free[s] + (s < spare)
        ends.append(end)
    part = F.pmod("_row", F.ceil(F.col("_n") / _RUN))  # a large group takes several slices
    order = F.when(F.col("_n").isNull(), F.col("_row")).otherwise(F.shiftright(F.xxhash64(link), 1) + part)
    rest = numbered(placed.where("_shard is null").drop("_shard"), [], order, [link, "_row", *ties], total, "_at")
    filled = rest.withColumn(
        "_shard", F.size(F.filter(F.array(*(F.lit(e) for e in ends)), lambda e: e <= F.col("_at"))).cast("int")
    ).drop("_at")
    dealt = placed.where("_shard is not null").unionByName(filled).drop("_n").withColumnRenamed("_shard", "shard")
    return numbered(dealt, ["shard"], F.col("_row"), ["_row", *ties], max(1, total // shards), "slot").drop("_row")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents to 40 shards of equal row counts.

    Equal texts go side by side, and so do texts that differ only in case and
    white space, as far as shards have room.
    """
    shared_folder(spark)
    text = F.coalesce("text", F.lit(""))
    alike = F.xxhash64(F.translate(F.lower("text"), " \t\n\v\f\r", ""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.hex(F.xxhash64("text", F.crc32(text.cast("binary"))))).alias("same_text"),
        F.when(F.col("text").isNotNull(), alike).alias("alike"),
    ).checkpoint()
    # Each text is linked with the first of those that are like it.
    texts = docs.where("same_text is not null").select("alike", "same_text").distinct()
    first = texts.groupBy("alike").agg(F.min("same_text").alias("a"), F.count("*").alias("n")).where("n > 1")
    links = texts.join(first, "alike").select("a", F.col("same_text").alias("b"))
    return balanced_shards(docs.drop("alike"), "same_text", 40, ties=["doc_id", "size", "text_crc32"], links=links).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
