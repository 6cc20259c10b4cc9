"""Balanced shards that keep equal texts together, by label propagation.

Documents with equal texts are linked. They start in shards dealt by a hash and
then move, round by round, towards the shard that holds most of their
neighbours, as far as that shard has room. Equal texts are interchangeable, so
a round works on counts per text and shard: a text that a third of the corpus
shares is 16 rows. At the end, every document gets a numbered place; documents
without links and those that found no room fill what is left, so the shards
differ by one document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import stored

_ROWS_IN_BUCKET = 200_000


def _uniform(*values: Column | str) -> Column:
    """A number from 0 to below 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(2.0**-53)


def _numbered(rows: DataFrame, by: str, total: int) -> DataFrame:
    """Add ``place``: a number from 0 without gaps among the rows equal in ``by``.

    Rows are numbered in buckets, and a small table holds where each bucket begins.
    """
    buckets = max(1, total // _ROWS_IN_BUCKET)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(buckets)))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(rows.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_begin", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"), "buckets")
    within = Window.partitionBy(by, "_bucket").orderBy("doc_id", "text_hash")
    return rows.withColumn("_row", F.row_number().over(within) - 1).join(begins, [by, "_bucket"]).withColumn(
        "place", (F.col("_begin") + F.col("_row")).cast("long")).drop("_bucket", "_begin", "_row")


def propagate(blocks: DataFrame, quotas: list[int], least: float = 0.002) -> DataFrame:
    """Move linked documents towards their neighbours: ``blocks`` has ``text_hash``, ``shard`` and the count ``n``.

    Each round, documents ask to move to the shard that holds most of their
    neighbours, of those with room. A shard takes the share of the requests that
    it has room for, those for texts with few documents first, as these fit in
    whole. Rounds end when one would move less than the share ``least`` of the
    linked documents.
    """
    own = Window.partitionBy("text_hash")
    size = F.struct("n", F.xxhash64("text_hash", "shard").alias("tie"), "shard")
    turn = 0
    while True:
        blocks = stored(blocks, "blocks")
        load = dict(blocks.groupBy("shard").agg(F.sum("n")).collect())
        total = sum(load.values())
        room = [max(0, quota - load.get(shard, 0)) for shard, quota in enumerate(quotas)]
        open_ = F.element_at(F.array(*map(F.lit, room)), F.col("shard") + 1) > 0
        best = F.max(F.when(open_, size)).over(own)
        asked = blocks.withColumn("target", F.when(best > size, best["shard"])).withColumn(
            "many", F.sum("n").over(own) > quotas[0] // 8)
        asks = {(r["target"], r["many"]): r["n"] for r in
                asked.where("target IS NOT NULL").groupBy("target", "many").agg(F.sum("n").alias("n")).collect()}
        few, many = ([asks.get((shard, kind), 0) for shard in range(len(quotas))] for kind in (False, True))
        if sum(min(a + b, r) for a, b, r in zip(few, many, room, strict=True)) <= least * total:
            return blocks
        shares = [F.array(*[F.lit(min(1.0, max(0, r) / max(n, 1))) for r, n in pairs]) for pairs in (
            list(zip(room, few, strict=True)), [(r - a, b) for r, a, b in zip(room, few, many, strict=True)])]
        wanted = F.col("n") * F.element_at(F.when(F.col("many"), shares[1]).otherwise(shares[0]), F.col("target") + 1)
        moved = F.when(F.col("target").isNull(), 0).otherwise(
            F.least("n", F.floor(wanted + _uniform("text_hash", "shard", F.lit(turn)))))
        parts = F.array(F.struct(F.col("shard"), (F.col("n") - F.col("moved")).alias("n")),
                        F.struct(F.col("target").alias("shard"), F.col("moved").alias("n")))
        blocks = asked.withColumn("moved", moved).select("text_hash", F.inline(parts)).where("n > 0").groupBy(
            "text_hash", "shard").agg(F.sum("n").alias("n"))
        turn += 1


def balanced_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Deal ``documents`` (``doc_id``, ``text``) into ``shards`` whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``text_hash``, ``shard`` and ``slot`` (from 0 without gaps in the shard).
    Null texts count as empty ones; texts without any byte are linked like other
    equal texts. Repeated rows and null ids get slots of their own; other columns
    are ignored.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = stored(documents.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_hash")), "rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    first = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    blocks = rows.groupBy("text_hash", first).agg(F.count(F.lit(1)).alias("n"))
    blocks = blocks.withColumn("all", F.sum("n").over(Window.partitionBy("text_hash"))).where("all > 1").drop("all")
    ends = F.sum("n").over(Window.partitionBy("text_hash").orderBy("shard"))
    homes = propagate(blocks, quotas).withColumn("end", ends).groupBy("text_hash").agg(
        F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("homes"), F.sum("n").alias("n"))
    # The copies of a text spread over its shards in proportion; nearly all texts have one.
    aim = F.expr("filter(homes, h -> h.end > _u * n)[0].shard")
    aimed = rows.join(homes, "text_hash", "left").withColumn("_u", _uniform("doc_id", F.lit(3))).withColumn(
        "aim", F.coalesce(aim, F.lit(-1))).drop("homes", "n", "_u")
    aimed = stored(aimed, "aims")
    quota = F.element_at(F.array(*map(F.lit, quotas)), F.col("aim") + 1)
    linked = stored(_numbered(aimed.where("aim >= 0"), "aim", total).withColumn("fits", F.col("place") < quota), "linked")
    taken = dict(linked.where("fits").groupBy("aim").count().collect())
    # The others are numbered together and fill the free slots, shard by shard.
    free = [q - taken.get(s, 0) for s, q in enumerate(quotas)]
    begin = [sum(free[:s]) for s in range(shards)]
    rest = aimed.where("aim < 0").unionByName(linked.where("NOT fits").drop("place", "fits"))
    rest = _numbered(rest.withColumn("aim", F.lit(0)), "aim", total)
    shard = F.lit(-1)
    for b in begin:
        shard = shard + (F.col("place") >= b).cast("int")
    slot = F.col("place") - F.element_at(F.array(*map(F.lit, begin)), F.col("shard") + 1) + F.element_at(
        F.array(*[F.lit(taken.get(s, 0)) for s in range(shards)]), F.col("shard") + 1)
    columns = ["doc_id", "size", "text_crc32", "text_hash"]
    return linked.where("fits").select(*columns, F.col("aim").alias("shard"), F.col("place").alias("slot")).unionByName(
        rest.withColumn("shard", shard).select(*columns, "shard", slot.cast("long").alias("slot")))
