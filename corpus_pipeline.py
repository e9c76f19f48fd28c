"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. The operators in `motevault.llm` define
how nulls, empty or very long texts and duplicate rows are handled. Every stage returns an empty
DataFrame for empty input and tolerates extra columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from motevault.llm import recipe
from motevault.llm.line_dedup import dedup_lines, to_cleaned_documents
from motevault.llm.mixing import mix_documents
from motevault.llm.quality_rules import filter_by_rules
from motevault.llm.simhash import drop_near_duplicates
from motevault.scratch import materialize_step, release_tables
from motevault.session import build_session, configure


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts are dropped."""
    configure(spark)
    return filter_by_rules(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, without dropping any rows."""
    configure(spark)
    return to_cleaned_documents(dedup_lines(docs, recipe.COMMON_LINE_MIN_DOCUMENTS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    configure(spark)
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeated documents keep their id."""
    configure(spark)
    return mix_documents(docs, recipe.MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including duplicates, its own position in a training sequence."""
    configure(spark)
    return recipe.build_packing_index(docs)


STAGES = [
    ("quality_rules", reject_junk),
    ("line_dedup", drop_common_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing index.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back.
    The stage's intermediate tables and checkpointed input are then deleted.
    """
    docs = source_docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_step(spark, stage, spark, docs, sf_dir)
        if stage_input is not source_docs:
            release_tables(stage_input)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--save", required=True, help="where to write the pieces' places"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.save)
