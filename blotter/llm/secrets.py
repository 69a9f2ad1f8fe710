"""Secret detection using known patterns and randomness tests, implemented with built-in Spark functions only.

A token's *encoding* is the smallest standard alphabet that contains all its characters. Its *deviation* from
randomness combines three statistics, each standardised by its exact moments for a uniformly random string in
that alphabet: chi-squared uniformity, the number of character class runs, and the serial correlation of symbols.

Names, paths and other non-random strings deviate more as they get longer, while any short string can look
random. A token's p-value is therefore the probability that a non-random string of its length deviates as little.
The Benjamini-Hochberg procedure (1995) is then applied to the whole corpus, stratified by encoding and length
bucket, so that many short false positives neither tighten the threshold for long keys nor pass because of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import partial, reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    exp,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    log,
    log2,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from blotter.sources.scratch import save

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

FALSE_DISCOVERY_RATE = 0.05

# The alphabets of RFC 4648 and their common variants, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
_ALPHANUMERIC_PART_PATTERN = "[A-Za-z0-9]{20,}"
_BASE64_PART_PATTERNS = ("[A-Za-z0-9+/]{20,}", "[A-Za-z0-9_-]{20,}")
_WORD_OR_NUMBER_PATTERN = "^(?:[A-Z]?[a-z/_-]+|[A-Z/_-]+|[0-9+/_-]+)$"

# A non-random string of n characters has a deviation of at least this factor times sqrt(n).
_TYPICAL_DEVIATION = 0.85

# P-values are rounded up to powers of this ratio, so the corpus-wide ranking reduces to a small histogram.
_LEVEL_RATIO = 2 ** (-1 / 8)
_MIN_P_VALUE = 1e-30


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start, then ``KINDS`` order.

    Offsets are in code points, end exclusive. An ``assign`` span runs from the name to the end of its value.
    A ``random`` span is a token flagged by the randomness tests and not covered by a span of another kind. Plain
    words and numbers are not tested. Null or empty text has no spans. Ids may be duplicated or null; every row is
    scanned in full and contributes to the corpus-wide cutoffs. Tokens with tied p-values get the same decision.

    A token is a run of 20 or more letters, digits and ``+/_-``. If it matches no encoding, its substrings of that
    length are tested: those between separators, and the maximal base64 and base64url runs. A key therefore stays
    intact even if it contains separators, but its span may include an adjacent word, and spans may overlap.
    """
    texts_df = documents.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    scanned_df = save(
        texts_df.select(
            "doc_id",
            _find_known_pattern_spans().alias("known"),
            _score_tokens().alias("tested"),
        )
    ).rows
    cutoffs = _compute_fdr_cutoffs(
        scanned_df.select(inline("tested")), false_discovery_rate
    )
    discoveries = F.filter(
        "tested", lambda token: token.level >= try_element_at(cutoffs, token.stratum)
    )
    spans = _evaluate_once(
        sort_array(concat("known", _to_spans(discoveries, "random"))),
        _drop_nested_random_spans,
    )
    output_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return scanned_df.select("doc_id", output_spans.alias("spans"))


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``encoding`` and its ``uniformity``, ``runs`` and ``serial`` z-scores.

    All fields are null if no encoding matches.
    """
    candidates = (
        when(translate(token, ENCODINGS[name], "") == "", _describe(name))
        for name in ENCODINGS
    )
    return _evaluate_once(
        coalesce(*candidates), lambda encoding: _compute_z_scores(token, encoding)
    )


def _compute_z_scores(token: Column, encoding: Column) -> Column:
    n = F.length(token).cast("double")
    k = F.length(encoding.alphabet).cast("double")
    counts = transform(
        split(encoding.alphabet, ""),
        lambda symbol: n - F.length(replace(token, symbol)),
    )
    chi_squared = k / n * _array_sum(transform(counts, lambda count: count * count)) - n

    transitions = regexp_count(token, lit("[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+")) - 1
    p_same_pair = encoding.stays
    p_same_triple = encoding.stays_twice
    variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair * p_same_pair
    )

    def sum_lagged_products(values: Column) -> Column:
        return _array_sum(
            transform(
                values, lambda value, i: value * coalesce(get(values, i + 1), lit(0.0))
            )
        )

    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, encoding.alphabet) - (k + 1) / 2,
    )
    return struct(
        encoding["name"].alias("encoding"),
        ((chi_squared - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)).alias("uniformity"),
        ((transitions - (n - 1) * (1 - p_same_pair)) / sqrt(variance)).alias("runs"),
        (
            _evaluate_once(centred, sum_lagged_products)
            / ((k * k - 1) / 12 * sqrt(n - 1))
        ).alias("serial"),
    )


def _describe(name: str) -> Column:
    """Build an encoding struct with the probabilities that two and three random symbols share a character class."""
    alphabet = ENCODINGS[name]
    classes = Counter(
        (symbol.isdigit(), symbol.isupper(), symbol.islower()) for symbol in alphabet
    )
    p_same_pair, p_same_triple = (
        sum((size / len(alphabet)) ** power for size in classes.values())
        for power in (2, 3)
    )
    fields = {
        "name": name,
        "alphabet": alphabet,
        "stays": p_same_pair,
        "stays_twice": p_same_triple,
    }
    return struct(*(lit(value).alias(field) for field, value in fields.items()))


def _score_tokens() -> Column:
    """Return each token's ``start``, ``end``, ``stratum`` and p-value ``level``; a higher level is more random."""

    def score_token(match: Column, scores: Column) -> Column:
        length = match.end - match.start
        deviation = sqrt(
            greatest(scores.uniformity, lit(0.0)) ** 2
            + scores.runs**2
            + scores.serial**2
        )
        p_value = (
            _normal_cdf(deviation - _TYPICAL_DEVIATION * sqrt(length)) + _MIN_P_VALUE
        )
        stratum = concat(scores.encoding, lit(":"), floor(2 * log2(length))).alias(
            "stratum"
        )
        level = floor(log(_LEVEL_RATIO, p_value)).alias("level")
        return struct(
            match.start.alias("start"), match.end.alias("end"), stratum, level
        )

    candidates = flatten(
        transform(_find_regex_matches(_TOKEN_PATTERN), _split_encodable_parts)
    )
    tokens = F.filter(
        candidates, lambda match: ~match.found.rlike(_WORD_OR_NUMBER_PATTERN)
    )
    return transform(
        tokens,
        lambda match: _evaluate_once(
            run_randomness_tests(match.found), lambda z: score_token(match, z)
        ),
    )


def _split_encodable_parts(run: Column) -> Column:
    """Split a run that mixes base64 and base64url separators into its distinct parts; otherwise keep it whole."""

    def to_absolute_offsets(part: Column) -> Column:
        return part.withField("start", run.start + part.start).withField(
            "end", run.start + part.end
        )

    base64_parts = concat(
        *(_find_regex_matches(pattern, run.found) for pattern in _BASE64_PART_PATTERNS)
    )
    parts = concat(
        _find_regex_matches(_ALPHANUMERIC_PART_PATTERN, run.found),
        F.filter(base64_parts, lambda part: part.found.rlike("[+/_-]")),
    )
    has_mixed_separators = run.found.rlike("[+/]") & run.found.rlike("[_-]")
    return when(has_mixed_separators, transform(parts, to_absolute_offsets)).otherwise(
        array(run)
    )


def _compute_fdr_cutoffs(tokens_df: DataFrame, fdr: float) -> Column:
    """Return a map from stratum to its lowest accepted level. There are at most 62 length buckets per encoding."""
    window = Window.partitionBy("stratum")
    rank = F.sum("count").over(window.orderBy(desc("level")))
    total = F.sum("count").over(window)
    histogram_df = tokens_df.groupBy("stratum", "level").count()
    ranked_df = histogram_df.withColumn(
        "passes", F.pow(lit(_LEVEL_RATIO), "level") <= fdr * rank / total
    )
    cutoffs = (
        ranked_df.filter("passes").groupBy("stratum").agg(F.min("level")).collect()
    )
    return create_map(*(lit(value) for row in cutoffs for value in row)).cast(
        "map<string, long>"
    )


def _find_known_pattern_spans() -> Column:
    def has_value(match: Column) -> Column:
        return (
            F.length(regexp_extract(match.found, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    matches = (
        F.filter(_find_regex_matches(_ASSIGNMENT_PATTERN), has_value),
        _find_regex_matches(_ACCESS_KEY_PATTERN),
        _find_regex_matches(_HEX_PATTERN),
    )
    return concat(*map(_to_spans, matches, BASE_KINDS))


def _to_spans(matches: Column, kind: str) -> Column:
    """Convert matches to span structs that sort by start, then kind, then descending length."""

    def to_span(match: Column) -> Column:
        sort_keys = lit(KINDS.index(kind)).alias("rank"), (
            match.start - match.end
        ).alias("shortness")
        return struct(
            match.start.alias("start"),
            *sort_keys,
            match.end.alias("end"),
            lit(kind).alias("kind"),
        )

    return transform(matches, to_span)


def _find_regex_matches(pattern: str, source: Column | str = "text") -> Column:
    """Return ``found``, ``start`` and ``end`` for each match in ``source``, deriving offsets from gap lengths."""

    def build_match(text: Column, end: Column) -> Column:
        return struct(
            text.alias("found"), (end - F.length(text)).alias("start"), end.alias("end")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = when(
            F.size(matches) > 0, F.slice(split(source, pattern), 1, F.size(matches))
        ).otherwise(matches)
        offset_deltas = zip_with(
            gaps,
            matches,
            lambda gap, text: (F.length(gap) + F.length(text)).cast("long"),
        )
        return zip_with(
            matches,
            _evaluate_once(offset_deltas, partial(_running, combine=add)),
            build_match,
        )

    return _evaluate_once(regexp_extract_all(source, lit(pattern), 0), add_offsets)


def _drop_nested_random_spans(spans: Column) -> Column:
    """Drop ``random`` spans that are contained in an earlier span. ``spans`` must be sorted."""

    def drop_nested(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span.kind != "random")
            | (i == 0)
            | (span.end > get(max_ends, i - 1)),
        )

    return _evaluate_once(_running(spans.end, greatest), drop_nested)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan with doubling strides, since appending to an array per value takes quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(
        sequence(lit(0), floor(log2(F.size(values) + 1))), values, scan_step
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF using Abramowitz and Stegun formula 26.2.17."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    coefficients = (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)
    tail = (
        0.3989422804
        * exp(-z * z / 2)
        * reduce(lambda acc, coefficient: (acc + coefficient) * t, coefficients, 0)
    )
    return when(z < 0, tail).otherwise(1 - tail)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda x: func(x))[0]
