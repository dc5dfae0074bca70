"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as a Parquet table,
and returns those that it keeps; the last returns the place of every document's
tokens. ``run`` applies all of them to the documents of a data folder. Columns
beside doc_id, text, lang, source and n_chars are not passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import bpe, exact, language, packing, simhash, substrings
from runledger.llm.tables import broadcast_if_small, rows_at_once, saved
from runledger.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a letter go; those without a language get the identified
    one, which stays null if no document has a language to learn from."""
    model = language.train(docs, language.vocabulary_pieces())
    identified = language.identify(docs.select(COLUMNS), model, carry=COLUMNS)
    kept = identified.where(~F.col("lang_pred").eqNullSafe(language.UNDETERMINED))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts the document with the greatest id stays."""
    return exact.without_duplicates(docs.select(COLUMNS))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates the document with the least id stays."""
    grouped = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    others = saved(grouped.where(F.col("doc_id") != F.col("component_id")).select("doc_id"))
    return docs.select(COLUMNS).join(broadcast_if_small(others, row_bytes=64), "doc_id", "left_anti").select(COLUMNS)


def fresh_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 100 bytes and more that occur earlier are cut out; a document
    of which nothing is left goes."""
    cut = substrings.remove_repeats(docs, 100, carry=["lang", "source"])
    kept = cut.where((F.col("text") != "") | (F.col("n_removed") == 0))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    pieces = packing.token_pieces(docs, bpe.tokenizer_file(), 4096)
    with rows_at_once(spark, bpe.BATCH):
        checked = saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.pack(checked, 4096)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
