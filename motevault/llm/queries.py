"""Predefined queries that run each operator on a full input table with the default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motevault.llm import recipe
from motevault.llm.embedding_dedup import find_near_duplicate_vectors
from motevault.llm.html_extraction import extract_main_text
from motevault.llm.licence_scan import fit_licence_model, scan_licences
from motevault.llm.line_dedup import dedup_lines
from motevault.llm.mixing import plan_mix
from motevault.llm.quality_classifier import fit_quality_model, score_quality
from motevault.llm.quality_rules import BASE_RULES, apply_rules
from motevault.llm.recipe import read_table
from motevault.llm.simhash import find_near_duplicate_groups


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality filter result, main counts and failed rules."""
    base_rule_names = F.lit([rule.name for rule in BASE_RULES])
    return apply_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, group and group representative flag."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), recipe.MIN_COSINE
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mix_plan = plan_mix(read_table(spark, folder, "documents"), recipe.MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families detected in each document and the matching paragraph spans."""
    documents = read_table(spark, folder, "documents")
    return scan_licences(documents, fit_licence_model(documents)).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.family")), ",").alias(
            "families"
        ),
        _format_spans(F.col("notices"), "family").alias("spans"),
        F.array_min("notices.probability").alias("probability"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return recipe.build_packing_index(read_table(spark, folder, "documents"))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(
        documents, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of common lines dropped per document and a hash of the remaining text."""
    cleaned = dedup_lines(
        read_table(spark, folder, "documents"), recipe.COMMON_LINE_MIN_DOCUMENTS
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("document.doc_id", "n_lines", "n_dropped", digest)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model with a third of the labels held out, then score every document."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    documents = read_table(spark, folder, "documents")
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span[label], span.start, span.end)
    )
    return F.array_join(parts, ",")
