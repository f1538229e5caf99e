"""What users download together, and which version they got."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnview.functions.ids import ID_BYTES, object_id_created_at

#: Downloaded objects of one user that are paired with each other in one task.
USER_BLOCK = 1_000


def _pair_counts(held: DataFrame) -> DataFrame:
    """``(a, b, users_both)`` for every two objects ``a < b`` that some user has both of.

    The objects of a user are dealt into blocks, and every two blocks meet on
    their own, so that the pairs of one very busy user spread over all tasks.
    """
    blocks = held.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / USER_BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("cuid"), F.col("blocks")).cast("int")
    dealt = held.join(blocks, "user").select("user", "cuid", "blocks", block.alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = dealt.select("user", F.col("cuid").alias("a"), F.col("own").alias("i"), other.alias("j"))
    b = dealt.select("user", F.col("cuid").alias("b"), other.alias("i"), F.col("own").alias("j"))
    met = a.join(b, ["user", "i", "j"]).where(F.col("a") < F.col("b"))
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("users_both"))


def related_objects(downloads: DataFrame, k: int = 10) -> DataFrame:
    """``(cuid, rank, related_cuid, users_both, similarity)``: the ``k`` objects whose users overlap most.

    Similarity is the share of users with both among users with either; ties go
    to the greater ``users_both``, then to the smaller cuid.  Users without a
    12-byte id and downloads without a cuid are left out, repeats count once.
    """
    held = downloads.where((F.length("downloadedBy") == ID_BYTES) & F.col("learningObject.cuid").isNotNull())
    held = held.select(F.col("downloadedBy").alias("user"), F.col("learningObject.cuid").alias("cuid")).distinct()
    users = held.groupBy("cuid").agg(F.count(F.lit(1)).alias("users"))
    counts = _pair_counts(held)
    counts = counts.join(users.select(F.col("cuid").alias("a"), F.col("users").alias("users_a")), "a")
    counts = counts.join(users.select(F.col("cuid").alias("b"), F.col("users").alias("users_b")), "b")
    similarity = F.col("users_both") / (F.col("users_a") + F.col("users_b") - F.col("users_both"))
    sides = F.explode(F.array(
        F.struct(F.col("a").alias("cuid"), F.col("b").alias("related_cuid")),
        F.struct(F.col("b").alias("cuid"), F.col("a").alias("related_cuid")),
    ))
    pairs = counts.select(sides.alias("pair"), "users_both", similarity.alias("similarity")).select("pair.*", "users_both", "similarity")
    order = Window.partitionBy("cuid").orderBy(F.desc("similarity"), F.desc("users_both"), "related_cuid")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("cuid", "rank", "related_cuid", "users_both", "similarity")


def _version_periods(objects: DataFrame) -> DataFrame:
    """``(cuid, since, until, version_id, version, latest_version)``: which stored version was newest when.

    The periods of a cuid follow each other without gaps; the first has no
    ``since`` and no version, the last no ``until``.
    """
    # Only the best row of each moment matters, which keeps the windows short.
    made = objects.where(F.col("cuid").isNotNull()).groupBy("cuid", object_id_created_at("_id").alias("since")).agg(
        F.max(F.struct("version", "_id")).alias("best")
    )
    start = made.select("cuid").distinct().withColumn("since", F.lit(None).cast("timestamp"))
    changes = made.unionByName(start, allowMissingColumns=True)
    order = Window.partitionBy("cuid").orderBy(F.asc_nulls_first("since"))
    so_far = changes.select(
        "cuid", "since", F.lead("since").over(order).alias("until"), F.max("best").over(order).alias("best"),
        F.max("best").over(Window.partitionBy("cuid")).alias("latest"),
    )
    return so_far.select(
        "cuid", "since", "until", F.lower(F.hex("best._id")).alias("version_id"), F.col("best.version").alias("version"),
        F.col("latest.version").alias("latest_version"),
    )


def version_at_download(downloads: DataFrame, objects: DataFrame) -> DataFrame:
    """``(_id, downloaded_by, cuid, timestamp, version_id, version, latest_version)`` of every download.

    ``version`` is the newest that was stored when the download happened, null
    if none was or if the time is unknown; ``latest_version`` is the newest of all.
    """
    periods = _version_periods(objects).withColumnRenamed("cuid", "_cuid")
    got = downloads.select(
        F.lower(F.hex("_id")).alias("_id"), F.lower(F.hex("downloadedBy")).alias("downloaded_by"),
        F.col("learningObject.cuid").alias("cuid"), "timestamp",
    )
    at, first = F.col("timestamp"), F.col("since").isNull()
    during = F.when(at.isNull(), first).otherwise((first | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until"))))
    return got.join(periods, (F.col("cuid") == F.col("_cuid")) & during, "left").select(
        *got.columns, "version_id", "version", "latest_version"
    )
