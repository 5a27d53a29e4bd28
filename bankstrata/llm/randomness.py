"""Statistical randomness tests for tokens, implemented as column expressions.

A token's encoding is the smallest alphabet that contains all its symbols. Three statistics are
standard normal if the symbols are i.i.d. uniform over it, and large for human-written text:

- `uniformity`: chi-squared of the symbol counts, as text favours a few letters;
- `runs`: the deficit in character-class runs, as text rarely switches case;
- `serial`: the correlation of adjacent symbols, as text clusters in one part of the alphabet.

The tests have little power on short tokens, so passing them is weak evidence. The null hypothesis
is therefore that the token is non-random, with a combined statistic that grows with sqrt(length).
"""

import re
from math import sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankstrata.llm.arrays import let

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")

# Plain words and numbers have none of these class transitions and are assigned no encoding.
CLASS_TRANSITION_PATTERN = "[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]"

# The combined statistic of identifiers and paths is at least this value times sqrt(length).
NULL_EFFECT_SIZE = 0.75

# A token is non-random, whatever its length, if the Euclidean norm of its statistics exceeds this.
HARD_FAILURE_THRESHOLD = 5.0


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's `encoding` and three z-scores; null if it has no encoding."""

    def run_tests(encoding: Column) -> Column:
        statistics = F.struct(
            encoding["name"].alias("encoding"),
            _uniformity_z_score(token, encoding.alphabet).alias("uniformity"),
            _runs_z_score(token, encoding.same_two, encoding.same_three).alias("runs"),
            _serial_correlation_z_score(token, encoding.alphabet).alias("serial"),
        )
        return F.when(encoding.isNotNull(), statistics)

    return let(
        F.when(token.rlike(CLASS_TRANSITION_PATTERN), _detect_encoding(token)),
        run_tests,
    )


def randomness_p_value(token: Column) -> Column:
    """Return the p-value for the hypothesis that the token is non-random; null if no encoding."""

    def compute_p_value(stats: Column) -> Column:
        combined = (stats.uniformity + stats.runs + stats.serial) / sqrt(3)
        norm = F.hypot(F.hypot(stats.uniformity, stats.runs), stats.serial)
        z_score = combined - NULL_EFFECT_SIZE * F.sqrt(F.length(token))
        return F.when(norm > HARD_FAILURE_THRESHOLD, 1.0).otherwise(
            let(z_score, _normal_cdf)
        )

    return let(run_randomness_tests(token), compute_p_value)


def apply_benjamini_hochberg(tests: Column, fdr: float) -> Column:
    """Return the tests that are significant under the Benjamini-Hochberg procedure.

    `tests` is an array of structs whose first field is `p`. `fdr` bounds the false discovery rate.
    """

    def step_up(sorted_tests: Column) -> Column:
        passing_ranks = F.transform(
            sorted_tests,
            lambda test, i: F.when(
                test.p * F.size(sorted_tests) <= (i + 1) * fdr, i + 1
            ),
        )
        return F.slice(
            sorted_tests, 1, F.coalesce(F.array_max(passing_ranks), F.lit(0))
        )

    return let(F.sort_array(tests), step_up)


def _detect_encoding(token: Column) -> Column:
    """Return the first matching encoding, with probabilities that 2 or 3 symbols share a class."""
    candidates = []
    for name, alphabet in ENCODINGS.items():
        class_probs = [
            len(re.findall(pattern, alphabet)) / len(alphabet)
            for pattern in CHARACTER_CLASSES
        ]
        encoding = F.struct(
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(sum(prob**2 for prob in class_probs)).alias("same_two"),
            F.lit(sum(prob**3 for prob in class_probs)).alias("same_three"),
        )
        candidates.append(F.when(~token.rlike(f"[^{re.escape(alphabet)}]"), encoding))
    return F.coalesce(*candidates)


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    n = F.octet_length(token).cast("double")
    k = F.length(alphabet)
    sum_of_squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda acc, symbol: acc
        + F.pow(n - F.octet_length(F.replace(token, symbol)), 2),
    )
    chi_squared = sum_of_squares * k / n - n
    return (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)


def _runs_z_score(token: Column, pair_prob: Column, triple_prob: Column) -> Column:
    n = F.length(token)
    runs = F.regexp_count(
        token, F.lit("|".join(f"{pattern}+" for pattern in CHARACTER_CLASSES))
    )
    variance = (n - 1) * pair_prob * (1 - pair_prob) + (n - 2) * 2.0 * (
        triple_prob - pair_prob**2
    )
    return (1 + (n - 1) * (1 - pair_prob) - runs) / F.sqrt(variance)


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    n, k = F.length(token), F.octet_length(alphabet)

    def sum_lagged_products(symbols: Column) -> Column:
        def centred(pos: Column) -> Column:
            return (
                F.instr(alphabet, F.substring(symbols, pos, 1).cast("string"))
                - (k + 1) / 2
            )

        positions = F.sequence(F.lit(1), n - 1)
        return F.aggregate(
            positions, F.lit(0.0), lambda acc, i: acc + centred(i) * centred(i + 1)
        )

    return (
        let(token.cast("binary"), sum_lagged_products)
        / ((k * k - 1) / 12)
        / F.sqrt(n - 1)
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF to within 0.00015 (logistic form of Bowling et al. 2009)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3))
