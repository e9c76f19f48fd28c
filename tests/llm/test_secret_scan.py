"""Tests for secret scanning. All keys, tokens and passwords in this module are fake."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from motevault.llm import queries
from motevault.llm.randomness import ENCODINGS, score_randomness
from tests.llm import corpus
from tests.llm.corpus import collect_sorted_by_id

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
NON_SECRET_TOKENS = (
    "Donaudampfschifffahrtsgesellschaft",
    "internationalisations",
    "AbstractSingletonProxyFactoryBean",
    "docs/reference/getting-started/index",
    "MAX_CONNECTION_RETRY_INTERVAL",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "-" * 40,
)


def make_random_token(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def compute_expected_findings(text: str) -> tuple:
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *span) for kind, matches in spans_by_kind.items() for span in matches
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_random_token_p_values_are_approximately_uniform(spark):
    rng = random.Random(4)
    for encoding in (ENCODINGS[0], ENCODINGS[5]):
        tokens = [
            make_random_token(rng, "".join(encoding.classes), 40) for _ in range(1000)
        ]
        scored_df = corpus.documents(spark, tokens).select(
            score_randomness(F.col("text")).alias("result")
        )
        result = scored_df.select("result.*").toPandas()
        assert set(result.encoding) == {encoding.name}
        assert 0.4 < result.p_value.median() < 0.6
        assert (result.p_value < 0.01).mean() < 0.025
