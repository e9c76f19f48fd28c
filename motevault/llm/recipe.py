"""Operator settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motevault.llm.mixing import MixConfig, cyclic_weights
from motevault.llm.packing import pack_pieces
from motevault.llm.tokens import Encoder, tokenize_and_split
from motevault.session import configure

COMMON_LINE_MIN_DOCUMENTS = 10
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.95
MIX = MixConfig(cyclic_weights((5, 2, 1)), budget=1.5, max_rate=2)

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Apply the library's session configuration and read ``<folder>/<name>.parquet``."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def build_packing_index(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoder = Encoder(
        documents.sparkSession, path, END_OF_DOCUMENT_ID, word_by_word=True
    )
    pieces = tokenize_and_split(documents, encoder, SEQUENCE_TOKENS)
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(
        checksums, SEQUENCE_TOKENS, order=("doc_id", "piece", "ids_crc32")
    )
