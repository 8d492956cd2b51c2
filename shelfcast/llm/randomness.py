"""Statistical randomness tests for strings, implemented as column expressions.

A generated key is sampled uniformly from its encoding's alphabet. Three test statistics, each
approximately standard normal for such a key, measure how far a string deviates from that model:

- `uniformity`: Pearson's chi-squared of the symbol counts, with the Wilson-Hilferty transform;
- `runs`: the number of runs of digits, uppercase letters, lowercase letters and other symbols;
- `serial`: the lag-1 serial correlation of the symbol values.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let, total

# Encoding alphabets, smallest first. A symbol's value is its index in the alphabet.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the smallest `encoding` matching `token` and the three test statistics.

    All fields are null if no encoding matches. `token` must have at least two characters.
    """
    encodings = F.array(
        *(_encoding_struct(name, alphabet) for name, alphabet in ENCODINGS.items())
    )
    matching_encodings = F.filter(
        encodings, lambda enc: F.btrim(token, enc.alphabet) == ""
    )
    return let(
        F.get(matching_encodings, 0),
        lambda encoding: F.struct(
            encoding["name"].alias("encoding"),
            _uniformity_z_score(token, encoding.alphabet).alias("uniformity"),
            _runs_z_score(token, encoding.two_alike, encoding.three_alike).alias(
                "runs"
            ),
            _serial_correlation_z_score(token, encoding.alphabet).alias("serial"),
        ),
    )


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 (Bowling et al., 2009)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))


def _encoding_struct(name: str, alphabet: str) -> Column:
    """Build an encoding struct with the probabilities that 2 and 3 random symbols share a class."""
    class_sizes = [
        len(set(alphabet) & set(chars))
        for chars in (digits, ascii_uppercase, ascii_lowercase)
    ]
    class_probs = [
        size / len(alphabet)
        for size in (*class_sizes, len(alphabet) - sum(class_sizes))
    ]
    return F.struct(
        F.lit(name).alias("name"),
        F.lit(alphabet).alias("alphabet"),
        F.lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
        F.lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
    )


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    length = F.octet_length(token)
    n_symbols = F.octet_length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda s: F.pow(length - F.octet_length(F.replace(token, s)), 2),
    )
    chi_squared = total(squared_counts) * n_symbols / length - length
    variance = 2 / (9 * (n_symbols - 1))
    return (F.cbrt(chi_squared / (n_symbols - 1)) - 1 + variance) / F.sqrt(variance)


def _runs_z_score(token: Column, p_same_pair: Column, p_same_triple: Column) -> Column:
    n_pairs = F.octet_length(token) - 1
    n_transitions = F.regexp_count(token, F.lit(_RUN_PATTERN)) - 1
    covariance = p_same_triple - p_same_pair * p_same_pair
    variance = (
        n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * covariance
    )
    return (n_transitions - n_pairs * (1 - p_same_pair)) / F.sqrt(variance)


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    n_pairs = F.octet_length(token) - 1
    n_symbols = F.octet_length(alphabet)
    centred = F.transform(
        F.split(token, ""), lambda s: F.position(s, alphabet) - (n_symbols + 1) / 2
    )

    def multiply_adjacent(values: Column) -> Column:
        return F.zip_with(
            F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda a, b: a * b
        )

    return (
        total(let(centred, multiply_adjacent))
        / ((n_symbols * n_symbols - 1) / 12)
        / F.sqrt(n_pairs)
    )
