"""From raw documents to token files: the stages of the corpus pipeline.

Each stage takes (spark, docs, tables_dir), works on all documents that the
stage before it kept, and is written as a table before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsim.llm import decontamination, mixing, ngram_join, quality, token_files
from reelsim.llm.tables import documents, fresh_folder, stored
from reelsim.llm.tokens import default_tokenizer

# Near duplicates share 80 percent of their five-word shingles.
SHINGLE_WORDS = 5
NEAR_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.good_documents(docs, quality.train(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = ngram_join.similar_documents(docs, SHINGLE_WORDS, NEAR_PERCENT)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix uses it.

    Rows that share an id are documents of their own."""
    def numbered(rows: DataFrame, order: str) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(order)))

    places = numbered(mixing.curriculum(docs).select("doc_id", "size", "positions"), "size").select(
        F.col("doc_id").alias("placed_id"), F.col("copy").alias("placed_copy"), F.explode("positions").alias("position"))
    rows = numbered(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), "text")
    same = F.col("doc_id").eqNullSafe(F.col("placed_id")) & (F.col("copy") == F.col("placed_copy"))
    return rows.join(places, same).orderBy("position", "doc_id", "copy").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix, and what they hold for each document.

    The files keep the order in which the mix was written."""
    placed = docs.select(
        "doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    folder = fresh_folder(spark, "token-files")
    files = token_files.write_token_files(placed, folder, default_tokenizer(), order=("file", "row"))
    return token_files.read_token_files(files)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
