"""The corpus operators applied to whole tables of a data folder, with digests
of their results in place of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import bpe, exact, language, licenses, packing, quality, simhash, substrings, urls
from runledger.llm.tables import rows_at_once, saved
from runledger.sources.tables import read_table, table_path

#: Hosts and path starts of the site policy, with the verdict for what they cover.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site policy's verdict on the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, data_dir, "pages"), rules)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    marked = exact.exact_duplicates(spark, table_path(data_dir, "documents"), ["doc_id"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", simhash.as_text(F.col("fingerprint")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as digests."""
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), bpe.tokenizer_file())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), bpe.tokenizer_file(), 4096)
    with rows_at_once(spark, bpe.BATCH):
        checked = saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(checked, 4096)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language.held_out(5, 0)
    model = language.train(docs.where(~held_out), language.vocabulary_pieces())
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labelled ones."""
    held_out = language.held_out(3, 1)
    statistics = saved(quality.with_statistics(read_table(spark, data_dir, "documents")))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("y"))
    scored = quality.score(statistics, quality.train(statistics, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur earlier."""
    cut = substrings.remove_repeats(read_table(spark, data_dir, "documents"), 100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or grants.

    ``base_labels`` and the places counted are those of plain license names,
    ``labels`` also has more exact names and the licenses' own sentences.
    """
    names = len(licenses.NAMES)
    placed = licenses.license_places(read_table(spark, data_dir, "documents"), [*licenses.NAMES, *licenses.NOTICES])
    label = F.array(*[F.lit(t.label) for t in [*licenses.NAMES, *licenses.NOTICES]])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: label[p["template"]]))), ",")
    base = F.filter("found", lambda p: p["template"] < names)
    starts = F.transform(base, lambda p: p["start"])
    return placed.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
