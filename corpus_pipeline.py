"""Clean a corpus of documents and encode it for language-model training.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs, root)``
and returns a DataFrame; all but the last return the columns of ``documents``.
``run`` writes the result of each stage and reads it back for the next, so that a
lost executor costs at most the stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import byte_bpe, decontaminate, line_dedup, quality_rules, simhash
from reelflow.llm.jobs import work_folder
from reelflow.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that fail a rule of the current policy."""
    return quality_rules.ledger(docs).where(quality_rules.passes("v1")).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that at least five documents share out of all of them but one."""
    index = line_dedup.LineIndex(docs, work_folder(spark, "line_dedup"))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))  # away from the counts that dedup adds
    kept = index.dedup(docs.select("doc_id", "text", others.alias("others")))
    return _with_length(kept.select(*(F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near duplicates; of rows with equal ids and texts, one."""
    found = simhash.near_duplicates(docs, work_folder(spark, "simhash"))
    kept = found.where("id <=> component_id").select(F.col("id").alias("kept")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    found = decontaminate.contamination(docs, read_table(spark, root, "benchmark"), work_folder(spark, "decontamination"))
    hit = found.where("contaminated").select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hit, docs.doc_id.eqNullSafe(hit.hit), "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``(doc_id, n_tokens, tokens, text)``: every document as byte-level BPE ids, and the text that these decode to."""
    ranks = byte_bpe.read_ranks(spark, byte_bpe.default_ranks())
    folder = work_folder(spark, "byte_bpe")
    byte_bpe.encode(docs, ranks, f"{folder}/words").write.parquet(f"{folder}/tokens")  # so that no task encodes and decodes at once
    return byte_bpe.decode(spark.read.parquet(f"{folder}/tokens"), ranks).select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), "tokens", F.col("decoded").cast("string").alias("text"))


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it is there, for the texts as they are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_shared_lines),
    ("simhash", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    folder, docs = work_folder(spark, "corpus"), read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
