"""Exact duplicates found by a stateful stream.

Documents arrive as a stream. A stateful aggregation, kept on disk by RocksDB
and never expired, retains for each digest of a text the stable identifier and
the content locator (file and row) of the document that stays, and the number
of documents seen. Only digests and locators are shuffled, summed up per task
first, so a text that a third of all documents share costs one row per task.

A digest seen twice is a hit, not yet a proof: the texts of hits are grouped by
their full bytes. Texts that only share the digest become groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.tables import broadcast_if_small, saved
from runledger.session import fresh_dir
from runledger.streaming.files import run_to_end, stream_parquet, write_batch

_STATE = "spark.sql.streaming.stateStore."
_SETTINGS = {
    _STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch writes what it changed, and files take no more room than they fill.
    _STATE + "rocksdb.changelogCheckpointing.enabled": "true",
    _STATE + "rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def located(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``_place``: the stable identifier of each row, then its file and row number."""
    return docs.select(
        "*", F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("_place")
    )


def track_digests(stream: DataFrame, root: str) -> DataFrame:
    """Run ``stream`` (digest, _place) to its present end and return, for each
    digest, ``keeper`` (the greatest place) and ``group_size``.

    ``root`` holds the state and the output of each micro-batch. Called again
    with the same folder, it takes up only documents that arrived since.
    """
    spark = stream.sparkSession
    state = stream.groupBy("digest").agg(F.count("*").alias("group_size"), F.max("_place").alias("keeper"))
    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: write_batch(df, f"{root}/changes", batch_id))
            .option("checkpointLocation", f"{root}/state")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    changes = spark.read.schema(state.schema).parquet(f"{root}/changes")
    latest = changes.groupBy("digest").agg(F.max(F.struct("group_size", "keeper")).alias("last"))
    return latest.select("digest", "last.group_size", "last.keeper")


def mark_duplicates(docs: DataFrame, groups: DataFrame, digest=sha256) -> DataFrame:
    """All rows and columns of ``docs`` plus ``digest``, ``keep_id``,
    ``group_size``, ``kept`` and ``_place``, given the ``groups`` of their digests.

    Texts are equal when their bytes are; null counts as empty. Of equal texts
    the row with the greatest doc_id stays; of rows that also repeat the id, the
    last by file and row. Columns of ``docs`` that have the names of added ones
    are replaced.
    """
    groups = saved(groups)
    docs = docs.drop("digest", "keeper", "keep_id", "group_size", "kept", "content")
    rows = located(docs).withColumn("digest", digest(F.col("text")))
    repeated = groups.where(F.col("group_size") > 1).select("digest")
    hits = rows.join(broadcast_if_small(repeated, row_bytes=200), "digest", "left_semi")
    content = F.coalesce("text", F.lit("")).alias("content")
    contents = hits.groupBy("digest", content).agg(F.count("*").alias("group_size"), F.max("_place").alias("keeper"))
    clashing = contents.groupBy("digest").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("digest")
    clashing = saved(clashing)
    marked = rows.join(groups, "digest")
    if not clashing.isEmpty():
        own = contents.join(clashing, "digest", "left_semi")
        apart = rows.join(clashing, "digest", "left_semi").withColumn("content", content)
        marked = marked.join(clashing, "digest", "left_anti").unionByName(
            apart.join(own, ["digest", "content"]).select(*marked.columns)
        )
    return marked.select(
        *[F.col(c) for c in docs.columns],
        "digest",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        F.col("_place").eqNullSafe(F.col("keeper")).alias("kept"),
        "_place",
    )


def exact_duplicates(spark: SparkSession, path: str, columns: list[str] | None = None, digest=sha256) -> DataFrame:
    """Mark the duplicates among the documents of a Parquet folder or file.

    See ``mark_duplicates`` for the result; ``columns`` names those to return
    (all by default).
    """
    docs = spark.read.parquet(path)
    stream = located(stream_parquet(spark, path, docs.schema)).select(digest(F.col("text")).alias("digest"), "_place")
    groups = track_digests(stream, fresh_dir(spark, "exact-duplicates"))
    marked = mark_duplicates(docs, groups, digest)
    added = ["digest", "keep_id", "group_size", "kept"]
    return marked.select(*(columns or docs.columns), *added)


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all columns; see ``mark_duplicates``.

    ``docs`` must come straight from Parquet files, whose rows the state refers to.
    """
    spark, root = docs.sparkSession, fresh_dir(docs.sparkSession, "exact-duplicates")
    digests = located(docs).select(sha256(F.col("text")).alias("digest"), "_place")
    digests.write.parquet(f"{root}/digests")
    groups = track_digests(stream_parquet(spark, f"{root}/digests", digests.schema), root)
    marked = mark_duplicates(docs.select("doc_id", "text"), groups)
    dropped = saved(marked.where(~F.col("kept")).select("_place"))
    return located(docs).join(broadcast_if_small(dropped, row_bytes=400), "_place", "left_anti").select(*docs.columns)
