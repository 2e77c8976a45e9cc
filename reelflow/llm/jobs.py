"""The operators applied to the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` under a root folder.

Each job is a function of ``(spark, root)``. It runs over the whole table and
returns digests of the operator's outputs, which are small and easy to compare.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import (
    byte_bpe,
    collocations,
    decontaminate,
    html_extract,
    language_model,
    line_dedup,
    quality_classifier,
    quality_rules,
    repeats,
    secret_scan,
    simhash,
    suffix_trees,
)
from reelflow.session import shared_dir
from reelflow.tables import read_table


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate tables, on the storage that all executors share."""
    return f"{shared_dir(spark)}/reelflow/{name}-{uuid4().hex}"


def byte_bpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Number and digests of every document's byte-level BPE ids, and a digest of what they decode to."""
    ranks = byte_bpe.read_ranks(spark, byte_bpe.default_ranks())
    encoded = byte_bpe.encode(read_table(spark, root, "documents"), ranks, work_folder(spark, "byte_bpe"))
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    book = quality_rules.ledger(read_table(spark, root, "documents"))
    return book.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failed")


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words that stand inside a 10-word passage of a benchmark item, and the items found."""
    found = decontaminate.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"),
                                        work_folder(spark, "decontamination"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.expr("array_join(array_sort(transform(items, x -> string(x))), ',')"), 256).alias("items_sha256"),
        "contaminated")


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because at least five documents share them, and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    index = line_dedup.LineIndex(docs, work_folder(spark, "line_dedup"))
    return index.dedup(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def simhash_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), work_folder(spark, "simhash"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def repeated_words_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses because an earlier one has the same 50 in a row, and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    return suffix_trees.drop_repeated_words(docs, work_folder(spark, "repeated_words")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document loses because the same 400 in a row stand elsewhere, and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    return repeats.drop_repeated_bytes(docs, work_folder(spark, "repeated_bytes")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def html_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, by a classifier learned from a sample of them."""
    pages = read_table(spark, root, "pages")
    weights = html_extract.train(html_extract.sample_pages(pages))
    return html_extract.extract(pages, weights=weights).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, learned from labelled documents outside the held-out fifth."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    model = quality_classifier.train(*quality_classifier.labelled_sample(docs, labels.where(~held_out), "quality"))
    return quality_classifier.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-likelihood under a masked language model of the corpus, whole and by token."""
    docs = read_table(spark, root, "documents")
    return language_model.score(docs, language_model.train(docs)).withColumn(
        "mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one and digests of all runs and of the collapsed text, from ``periodic_runs``."""
    longest = "array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))"
    rows = found.withColumn("longest", F.expr(longest))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div (-longest.period)").alias("exponent_milli"),
        F.sha2(F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each pattern every document has, a digest of these and the places of all secrets."""
    docs = read_table(spark, root, "documents")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = lambda kind: F.expr(f"size(filter(secrets, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
    return secret_scan.scan(docs, secret_scan.identifiers(docs)).select(
        "doc_id", *(count(kind) for kind in ("assign", "access", "hex")),
        F.sha2(F.expr(listed.format("filter(secrets, s -> s.kind != 'novel')")), 256).alias("base_sha256"),
        F.expr(listed.format("secrets")).alias("spans"))


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most."""
    docs = read_table(spark, root, "documents")
    return collocations.collocations(collocations.count_frequent(docs, work_folder(spark, "collocations")))
