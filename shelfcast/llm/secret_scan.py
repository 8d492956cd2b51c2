"""Credential detection using regex patterns and randomness tests.

Three patterns match credential assignments, access key ids and long hex strings. All other long
runs of key characters are scored with the tests in `randomness`. A generated key stays close to
uniform at any length, whereas the deviation of names, paths and words grows with the square root
of their length. This gives each candidate a p-value: the probability that ordinary text of the
same length looks this random. A length-weighted Benjamini-Hochberg procedure over each document's
candidates then selects which to report.

The scan is a single projection of built-in functions, with no Python UDFs and no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let, running_totals, total
from shelfcast.llm.randomness import run_randomness_tests, normal_cdf
from shelfcast.llm.texts import sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"
_CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_NUMBER_OR_WORDS_PATTERN = "^([0-9+/_-]+|[A-Z]?[a-z+/_-]+|[A-Z+/_-]+)$"

# The Euclidean norm of the three z-scores exceeds this for 1 in 10,000 uniformly random strings.
_MAX_DISTANCE = 4.6
# For ordinary text, the norm is assumed to be at least this factor times sqrt(length).
_TEXT_DRIFT = 0.85


def find_secrets(docs: DataFrame, *, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return `doc_id` and the credential `spans` in `text` as (`kind`, `start`, `end`) structs.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by kind in `PATTERN_KINDS` order. Each pattern yields its leftmost non-overlapping matches,
    and assignment spans include the credential name. `RANDOM_KIND` spans are strings that passed
    the randomness tests and are not covered by a pattern match.

    Returns one row per input row, including duplicates, regardless of text length. Extra columns
    are ignored. Null or empty texts have no spans, null ids are preserved, and empty input produces
    empty output.
    """
    text = F.col("text")
    matches_df = docs.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        F.filter(
            _find_matches(text, _ASSIGNMENT_PATTERN),
            lambda m: F.length(_assigned_value(m)) >= _MIN_ASSIGNED_LENGTH,
        ).alias("assign"),
        _find_matches(text, _ACCESS_KEY_PATTERN).alias("access"),
        _find_matches(text, _HEX_PATTERN).alias("hex"),
        _find_matches(text, _CANDIDATE_PATTERN).alias("candidates"),
    )
    candidates = _exclude_known_matches(F.col("candidates"), F.concat(*PATTERN_KINDS))
    key_candidates = F.filter(
        candidates, lambda match: ~match.token.rlike(_NUMBER_OR_WORDS_PATTERN)
    )
    random_matches = let(
        F.transform(key_candidates, _with_p_value),
        lambda scored_candidates: _weighted_benjamini_hochberg(
            scored_candidates, false_discovery_rate
        ),
    )
    matches_by_kind = {
        **{kind: F.col(kind) for kind in PATTERN_KINDS},
        RANDOM_KIND: random_matches,
    }
    ranked_spans = [
        F.transform(matches, _ranked_span(kind, rank))
        for rank, (kind, matches) in enumerate(matches_by_kind.items())
    ]
    spans = F.transform(
        F.sort_array(F.concat(*ranked_spans)),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return matches_df.select("doc_id", spans.alias("spans"))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `end` offset and `token` of each match.

    End offsets are the cumulative lengths of the matches and the gaps before them.
    """

    def add_end_offsets(tokens: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(tokens))
        lengths = F.zip_with(
            gaps, tokens, lambda gap, token: F.length(gap) + F.length(token)
        )
        ends = F.when(F.size(tokens) > 0, running_totals(lengths)).otherwise(F.array())
        return F.zip_with(
            ends, tokens, lambda e, t: F.struct(e.alias("end"), t.alias("token"))
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _assigned_value(match: Column) -> Column:
    return F.regexp_extract(match.token, _ASSIGNMENT_PATTERN, 2)


def _match_start(match: Column) -> Column:
    return match.end - F.length(match.token)


def _exclude_known_matches(candidates: Column, known_matches: Column) -> Column:
    """Drop `candidates` contained in one of the immediately preceding `known_matches`."""

    def tag_match(is_candidate: bool) -> Callable[[Column], Column]:
        return lambda match: F.struct(
            _match_start(match).alias("start"),
            F.lit(is_candidate).alias("open"),
            match.alias("match"),
        )

    def select_uncovered(entries: Column) -> Column:
        def is_uncovered_candidate(entry: Column, index: Column) -> Column:
            preceding = (
                F.get(entries, index - lag) for lag in range(1, len(PATTERN_KINDS) + 1)
            )
            max_end = F.greatest(F.lit(0), *(other.match.end for other in preceding))
            return entry.open & (entry.match.end > max_end)

        return F.transform(
            F.filter(entries, is_uncovered_candidate), lambda entry: entry.match
        )

    tagged_matches = F.concat(
        F.transform(known_matches, tag_match(False)),
        F.transform(candidates, tag_match(True)),
    )
    return let(F.sort_array(tagged_matches), select_uncovered)


def _with_p_value(match: Column) -> Column:
    """Add the p-value `p`, which is 1 if the token matches no encoding or fails the tests."""

    def compute_distance(z_scores: Column) -> Column:
        return F.sqrt(z_scores.uniformity**2 + z_scores.runs**2 + z_scores.serial**2)

    def compute_p_value(distance: Column) -> Column:
        text_distance = _TEXT_DRIFT * F.sqrt(F.length(match.token))
        return F.when(
            distance <= _MAX_DISTANCE, normal_cdf(distance - text_distance)
        ).otherwise(1.0)

    return match.withField(
        "p",
        let(let(run_randomness_tests(match.token), compute_distance), compute_p_value),
    )


def _weighted_benjamini_hochberg(candidates: Column, fdr: float) -> Column:
    """Apply the step-up procedure with weights proportional to length (Genovese et al., 2006)."""

    def select_significant(mean_length: Column) -> Column:
        def weighted_p_value(match: Column) -> Column:
            return F.when(
                match.p < 1, match.p * mean_length / F.length(match.token)
            ).otherwise(1.0)

        sorted_p_values = F.sort_array(F.transform(candidates, weighted_p_value))
        passing = F.filter(
            sorted_p_values,
            lambda p, index: p * F.size(candidates) <= fdr * (index + 1),
        )
        return let(
            F.array_max(passing),
            lambda cutoff: F.filter(
                candidates, lambda m: weighted_p_value(m) <= cutoff
            ),
        )

    lengths = F.transform(candidates, lambda match: F.length(match.token))
    return let(F.try_divide(total(lengths), F.size(candidates)), select_significant)


def _ranked_span(kind: str, rank: int) -> Callable[[Column], Column]:
    return lambda match: F.struct(
        _match_start(match).alias("start"),
        F.lit(rank).alias("rank"),
        F.lit(kind).alias("kind"),
        match.end.alias("end"),
    )
