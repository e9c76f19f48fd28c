"""Remove boilerplate lines shared by many documents, such as menus, footers and legal notices.

Text is split on ``\\n``, and lines are normalized by trimming ASCII whitespace and lowercasing A-Z.
Aggregations and joins use only the 128-bit line hashes; the text is shuffled at most once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motevault.llm.line_index import LineIndex
from motevault.llm.text import (
    WHITE_SPACE,
    ascii_lower,
    document_key,
    document_text,
    let,
)
from motevault.scratch import materialize, release_tables, get_scratch_path


def dedup_lines(
    documents: DataFrame, min_documents: int = 10, batches: int = 3
) -> DataFrame:
    """Drop all occurrences of lines that appear in at least ``min_documents`` documents.

    The corpus is loaded into a new `LineIndex` in ``batches`` batches, which bounds the size of
    each shuffle without affecting the result. Lines are dropped only after all batches are counted.

    Returns one row per input row, so empty input gives empty output. The columns are ``document``
    (the input row as a struct, regardless of its column names), ``kept_text``, ``n_lines`` (before
    deduplication) and ``n_dropped``. Blank lines are always kept, and null or empty text counts as
    one blank line. A line is counted once per row that contains it, regardless of text length and
    including duplicate rows and rows with a null id.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, get_scratch_path(spark, "line-index"), min_documents)
    hashed_df = _hash_lines(documents)
    for batch_id in range(batches):
        index.add(
            batch_id,
            _count_documents_per_line(
                hashed_df.filter(F.pmod(F.hash("key"), batches) == batch_id)
            ),
        )
    return _drop_lines(documents, hashed_df, index.common())


def dedup_batch(documents: DataFrame, index: LineIndex, batch_id: int) -> DataFrame:
    """Deduplicate lines in the next batch of a corpus, as an incremental `dedup_lines`.

    Adds the batch to ``index``, then drops its lines that have reached the document threshold.
    Batch ids start at 0. Earlier batches are not updated, and rerunning the latest is idempotent.
    """
    hashed_df = _hash_lines(documents)
    index.add(batch_id, _count_documents_per_line(hashed_df))
    return _drop_lines(documents, hashed_df, index.common(through_batch=batch_id))


def to_cleaned_documents(deduplicated_df: DataFrame) -> DataFrame:
    """Convert `dedup_lines` or `dedup_batch` output to the original schema, with cleaned text.

    ``n_chars``, if present, is updated along with the text. Documents with no dropped lines are
    unchanged, and those with every line dropped are kept with empty text.
    """
    updated_document = F.col("document").withField("text", F.col("kept_text"))
    if length_type := dict(deduplicated_df.select("document.*").dtypes).get("n_chars"):
        updated_document = updated_document.withField(
            "n_chars", F.length("kept_text").cast(length_type)
        )
    document = F.when(F.col("n_dropped") > 0, updated_document).otherwise(
        F.col("document")
    )
    return deduplicated_df.select(document.alias("document")).select("document.*")


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each document's ``key`` and line ``hashes``, with a null hash for blank lines."""

    def hash_line(line: Column) -> Column:
        return F.when(line != "", F.unhex(F.md5(ascii_lower(line))))

    lines = F.split(document_text(), "\n")
    hashes = F.transform(
        lines, lambda line: let(F.btrim(line, F.lit(WHITE_SPACE)), hash_line)
    )
    return materialize(
        documents.select(document_key().alias("key"), hashes.alias("hashes"))
    )


def _count_documents_per_line(hashed_df: DataFrame) -> DataFrame:
    # Hex-encode the hashes, because array_distinct compares binary values pairwise.
    distinct_hashes = F.array_distinct(
        F.transform(F.array_compact("hashes"), lambda line_hash: F.hex(line_hash))
    )
    return (
        hashed_df.select(F.explode(distinct_hashes).alias("digits"))
        .groupBy(F.unhex("digits").alias("line_hash"))
        .agg(F.count("*").alias("n_documents"))
    )


def _drop_lines(
    documents: DataFrame, hashed_df: DataFrame, common_lines_df: DataFrame
) -> DataFrame:
    # Materialize without bucketing, so Spark can split join partitions skewed by a frequent line.
    common_lines_df = materialize(common_lines_df)
    retained_lines_df = materialize(
        hashed_df.select("key", F.posexplode("hashes").alias("line_no", "line_hash"))
        .join(common_lines_df.hint("merge"), "line_hash", "left_anti")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("kept"))
    )
    release_tables(hashed_df, common_lines_df)

    keyed_df = documents.select(
        F.struct("*").alias("document"), document_key().alias("key")
    )
    retained_indices = F.coalesce("kept", F.array())

    def build_result(lines: Column) -> Column:
        return F.struct(
            F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n").alias(
                "kept_text"
            ),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(retained_indices)).cast("long").alias("n_dropped"),
        )

    lines = F.split(F.coalesce("document.text", F.lit("")), "\n")
    joined_df = keyed_df.join(retained_lines_df, "key", "left")
    return joined_df.select("document", F.inline(F.array(let(lines, build_result))))
