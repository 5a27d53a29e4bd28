"""Tests for secret scanning. All credentials are fake or randomly generated."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from bankstrata.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    apply_benjamini_hochberg,
)
from tests.build import make_df

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
KNOWN = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *"token SECRET Api_Key apikey paſſword = : ' \" AKIA Q7 short 😀 é . ,".split(),
    *(" ", "\n", "0123456789abcdef", "ABCDEF123456", "token=", 'passwd": "'),
]
NON_SECRET_SAMPLES = """
    Donaudampfschifffahrtsgesellschaft internationalizations 40128888888818814012888888
    AbstractSingletonProxyFactoryBean getElementsByTagNameAndAttribute
    MAX_RETRY_COUNT_BEFORE_FAILURE
    test_reads_utf8_files_without_bom com/questions/11227809/why-is-this-faster
    123e4567-e89b-12d3-a456-426614174000 abcdefghijklmnopqrstuvwxyz0123456789
    Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1 python3-setuptools-x86_64-linux-gnu NullPointerExceptionHandler2
    src/main/java/org/example/HttpServer2 annualreport2023finalversion ------------------------
""".split()


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, regex, group, min_length) in enumerate(KNOWN)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def generate_random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def test_random_token_statistics_are_standard_normal(spark):
    tokens = [
        (encoding, token)
        for encoding in ENCODINGS
        for token in generate_random_tokens(encoding, 200, 300)
    ]
    stats_df = make_df(spark, "drawn string, token string", tokens).select(
        "drawn", run_randomness_tests(F.col("token")).alias("tests")
    )
    rows = stats_df.collect()
    for encoding in ENCODINGS:
        z_scores = np.array(
            [r.tests[1:] for r in rows if r.drawn == encoding == r.tests.encoding]
        )
        assert len(z_scores) > 290
        assert z_scores.mean(axis=0) == pytest.approx([0] * 3, abs=0.2)
        assert z_scores.std(axis=0) == pytest.approx([1] * 3, abs=0.2)


def test_benjamini_hochberg_significance_depends_on_other_p_values(spark):
    p_value_families = [
        [0.04],
        [0.04, 0.9, 0.8],
        [0.04, 0.045, 0.001],
        [0.001, 0.9],
        [],
    ]
    hypotheses = F.transform("chances", lambda p: F.struct(p.alias("p")))
    result_df = make_df(spark, "chances array<double>", zip(p_value_families)).select(
        apply_benjamini_hochberg(hypotheses, 0.05).p
    )
    assert [row[0] for row in result_df.collect()] == [
        [0.04],
        [],
        [0.001, 0.04, 0.045],
        [0.001],
        [],
    ]
