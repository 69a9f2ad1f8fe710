"""Detect benchmark contamination in documents using only built-in Spark functions.

A *window* is a span of consecutive words with the same word count as a benchmark item. It matches an item of
that size if the weighted Jaccard similarity of their shingles meets the threshold. Candidate pairs come from
two searches, which together have no false negatives.

Most matching pairs have SimHash fingerprints (Charikar, 2002) within Hamming distance ``radius``. These are found
by multi-index hashing (Norouzi, Punjani and Fleet, 2012): when split into blocks, two fingerprints within the radius
differ by at most ``radius // blocks`` bits in some block. The index holds every such variant of each item's blocks.

No radius covers all similar pairs, since the words surrounding an excerpt can flip any bit. Pairs outside the
radius are found by prefix filtering: a match must contain one of its item's rarest shingles.

Fingerprinting every window size at every position would cost thousands of operations per word, so windows with
too little benchmark text to meet the threshold for any item are pruned first. Pruning does not affect the results.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from blotter.frames import broadcast_if_small
from blotter.llm.documents import with_row_key, row_key
from blotter.operators.skew import join_saved
from blotter.sources.scratch import save

FINGERPRINT_BITS = 64

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching windows against benchmark items.

    ``similarity`` is the minimum Jaccard similarity of their distinct shingles. Shingles are weighted by length
    to down-weight sequences of short, common words. Fewer ``blocks`` make the index larger and more selective.
    ``radius`` determines which of the two searches finds a match, not whether it is found.
    """

    similarity: float = 0.5
    radius: int = 15
    blocks: int = 8
    shingle_words: int = 3

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or self.blocks < 2
            or FINGERPRINT_BITS % self.blocks
        ):
            raise ValueError(
                "similarity must lie in (0, 1], and two or more blocks must divide 64 bits"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``matches`` (sorted by item id) for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match holds the ``item_id`` and the best
    window's ``similarity``, ``first_word`` (zero-based) and ``n_words``; ties go to the earliest window. Case and
    punctuation are ignored. A text shorter than an item is compared as a whole. Null and empty texts are never
    flagged, and items shorter than one shingle never match. Ids in either table may be duplicated or null.
    """
    matches_df = _find_matches(documents, benchmark, config)
    joined = documents.select(row_key()).join(
        broadcast_if_small(matches_df), "key", "left"
    )
    matches = coalesce("matches", array()).alias("matches")
    return joined.select(
        "key.doc_id", col("matches").isNotNull().alias("contaminated"), matches
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    matches_df = broadcast_if_small(_find_matches(documents, benchmark, config))
    return (
        with_row_key(documents)
        .join(matches_df, "key", "left_anti")
        .select("document.*")
    )


def simhash(votes: Column) -> Column:
    """Compute the SimHash of an array of (``hash``, ``weight``) structs, setting each bit by weighted majority."""

    def update_bit(fingerprint: Column, mask: Column) -> Column:
        def add_vote(acc: Column, vote: Column) -> Column:
            return when(vote.hash.bitwiseAND(mask) == 0, acc - vote.weight).otherwise(
                acc + vote.weight
            )

        return when(
            aggregate(votes, lit(0), add_vote) > 0, fingerprint.bitwiseOR(mask)
        ).otherwise(fingerprint)

    masks = expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    return aggregate(masks, lit(0).cast("long"), update_bit)


def build_hamming_index(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each (``size``, ``item_print``) by ``block`` and every ``value`` within the per-block Hamming radius."""
    positions = range(FINGERPRINT_BITS // config.blocks)
    max_flips = config.radius // config.blocks
    flips = (
        flipped
        for count in range(max_flips + 1)
        for flipped in combinations(positions, count)
    )
    masks = lit([sum(1 << pos for pos in flipped) for flipped in flips])
    blocks = (
        items.select("size", "item_print")
        .distinct()
        .select("*", _explode_fingerprint_blocks("item_print", config))
    )
    return blocks.withColumn(
        "value", explode(transform(masks, lambda mask: mask.bitwiseXOR(col("value"))))
    )


def find_hamming_candidates(
    windows: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the distinct (window, ``item_print``) pairs within the Hamming radius.

    ``windows`` must have ``size`` and ``fingerprint`` columns, and ``index`` must be materialized.
    """
    joined = join_saved(
        windows.select("*", _explode_fingerprint_blocks("fingerprint", config)),
        index,
        ["size", "block", "value"],
        "key",
    )
    return (
        joined.filter(f"bit_count(fingerprint ^ item_print) <= {config.radius}")
        .drop("block", "value")
        .distinct()
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return a materialized DataFrame of ``key`` and ``matches`` for rows with at least one match."""
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(save(df)).rows

        tokenized = benchmark.select("item_id", _words().alias("words")).withColumn(
            "size", size("words")
        )
        items = _with_simhash(
            tokenized.filter(col("size") >= config.shingle_words), "item_print"
        )
        items = materialize(
            items.select(
                "item_id",
                "size",
                "item_print",
                _distinct_shingles(config).alias("item_shingles"),
            )
        )
        candidate_windows = materialize(
            _find_candidate_windows(
                documents, materialize(_compute_shingle_credits(items, config)), config
            )
        )
        texts = documents.select(row_key(), "text").join(
            broadcast_if_small(candidate_windows), "key"
        )
        exploded = texts.withColumn("words", _words()).select(
            "key", "words", inline_outer("windows")
        )
        sliced = exploded.withColumn(
            "words", F.slice("words", col("start") + 1, col("size"))
        )
        windows = materialize(_with_simhash(sliced, "fingerprint"))
        hamming_pairs = find_hamming_candidates(
            windows.drop("words"),
            materialize(build_hamming_index(items, config)),
            config,
        )
        shingle_pairs = _find_shingle_candidates(
            windows, materialize(_build_rare_shingle_index(items, config)), config
        )
        pairs = hamming_pairs.unionByName(shingle_pairs).join(
            windows, ["key", "size", "start"]
        )
        candidates = join_saved(pairs, items, ["size", "item_print"], "key")
        return save(_select_best_matches(candidates, config)).rows


def _build_rare_shingle_index(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each (``size``, ``item_print``) by enough ``shingle`` hashes that every match contains at least one.

    The most frequent shingles are omitted as long as their combined weight is too low to produce a match.
    """
    required_weight = (
        config.similarity * _total_shingle_weight(col("item_shingles"))
    ).alias("needed")
    distinct_items = items.select("size", "item_print", "item_shingles").distinct()
    keyed_items = distinct_items.select(
        "*", sha2(to_json(struct("*")), 256).alias("item"), required_weight
    )
    shingles = keyed_items.select(
        "item", "size", "item_print", "needed", explode("item_shingles").alias("text")
    )
    with_counts = shingles.join(
        shingles.groupBy("size", "text").count(), ["size", "text"]
    )
    cumulative_weight = F.sum(length("text")).over(
        Window.partitionBy("item").orderBy(desc("count"), "text")
    )
    rare_shingles = with_counts.withColumn(
        "listed", cumulative_weight >= col("needed") * (1 - _FLOAT_TOLERANCE)
    ).filter("listed")
    return rare_shingles.select(
        "size", "item_print", _shingle_hash(split("text", " "), lit(0), config)
    ).distinct()


def _find_shingle_candidates(
    windows: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the distinct (window, ``item_print``) pairs outside the Hamming radius that share an indexed shingle.

    ``index`` must be materialized.
    """
    positions = sequence(lit(0), size("words") - config.shingle_words)
    hashes = array_distinct(
        transform(positions, lambda pos: _shingle_hash(col("words"), pos, config))
    )
    shingles = windows.withColumn("shingle", explode_outer(hashes)).drop("words")
    joined = join_saved(shingles, index, ["size", "shingle"], "key")
    return (
        joined.filter(f"bit_count(fingerprint ^ item_print) > {config.radius}")
        .drop("shingle")
        .distinct()
    )


def _select_best_matches(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    intersection_weight, union_weight = (
        _total_shingle_weight(set_op("shingles", "item_shingles"))
        for set_op in (array_intersect, array_union)
    )
    scored = candidates.withColumn("shingles", _distinct_shingles(config)).withColumn(
        "similarity", intersection_weight / union_weight
    )
    rank_key = struct("similarity", (-col("start")).alias("earliness"), "size")
    best_windows = scored.groupBy("key", "item_id").agg(F.max(rank_key).alias("best"))
    match = expr(
        "struct(item_id, best.similarity, -best.earliness AS first_word, best.size AS n_words)"
    )
    verified = best_windows.filter(col("best.similarity") >= config.similarity)
    return verified.groupBy("key").agg(sort_array(collect_list(match)).alias("matches"))


def _compute_shingle_credits(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute a ``credit`` per ``shingle`` and window ``size`` such that every matching window totals at least 1.

    A match must contain a known fraction of its item's weight. The lowest-weight shingles are very common, so they
    are assumed present, up to half of the required weight. Each other shingle's credit is its weight divided by
    the remaining required weight.
    """
    required_weight = (
        config.similarity * _total_shingle_weight(col("item_shingles"))
    ).alias("needed")
    distinct_items = items.select("size", "item_shingles").distinct()
    item_key = sha2(to_json(struct("*")), 256).alias("item")
    shingles = distinct_items.select(item_key, "size", required_weight, "item_shingles")
    shingles = shingles.select(
        "item", "size", "needed", explode("item_shingles").alias("text")
    )
    shingles = shingles.withColumn("weight", length("text"))
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy("weight", "text")
    )
    flagged = shingles.withColumn("granted", cumulative_weight <= col("needed") / 2)
    assumed_weight = F.sum(when(col("granted"), col("weight")).otherwise(0)).over(
        Window.partitionBy("item")
    )
    credits = flagged.withColumn(
        "credit", col("weight") / (col("needed") - assumed_weight)
    ).filter("NOT granted")
    shingle = _shingle_hash(split("text", " "), lit(0), config)
    return credits.groupBy(shingle, "size").agg(F.max("credit").alias("credit"))


def _find_candidate_windows(
    documents: DataFrame, credits: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return, per ``key``, the ``windows`` (``size`` and ``start``) that meet the credit threshold.

    Start positions are first bucketed into tiles of width ``size``. A shingle falls in the windows of at most two
    tiles, so an isolated hit costs at most two rows regardless of item length. Only tiles that meet the threshold
    are evaluated window by window.
    """
    last_pos = size("words") - config.shingle_words
    positions = explode_outer(when(last_pos >= 0, sequence(lit(0), last_pos))).alias(
        "place"
    )
    shingles = documents.select(row_key(), _words().alias("words")).select(
        "*", positions
    )
    shingle = _shingle_hash(col("words"), col("place"), config)
    hits = join_saved(
        shingles.select("key", "place", size("words").alias("n"), shingle),
        credits,
        ["shingle"],
        "key",
    )
    min_start = f"greatest(0, place + {config.shingle_words} - size)"
    max_start = "greatest(0, least(place, n - size))"
    hits = hits.selectExpr(
        "key",
        "size",
        f"struct(place, credit, {min_start} AS earliest, {max_start} AS latest) AS hit",
    )
    tiled_hits = hits.withColumn(
        "tile",
        expr("explode(sequence(int(hit.earliest div size), int(hit.latest div size)))"),
    )
    tiles = (
        tiled_hits.groupBy("key", "size", "tile")
        .agg(collect_set("hit").alias("hits"))
        .filter(_has_enough_credit(col("hits")))
    )

    def is_candidate_start(start: Column) -> Column:
        return _has_enough_credit(
            F.filter("hits", lambda hit: start.between(hit.earliest, hit.latest))
        )

    starts = F.filter(
        expr("sequence(tile * size, (tile + 1) * size - 1)"), is_candidate_start
    )
    windows = tiles.select("key", "size", explode(starts).alias("start"))
    return windows.groupBy("key").agg(
        collect_list(struct("size", "start")).alias("windows")
    )


def _has_enough_credit(hits: Column) -> Column:
    return (
        aggregate(hits, lit(0.0), lambda acc, hit: acc + hit.credit)
        >= 1 - _FLOAT_TOLERANCE
    )


def _words() -> Column:
    return regexp_extract_all(
        lower(coalesce(col("text").cast("string"), lit(""))), lit(_WORD_PATTERN), 0
    )


def _with_simhash(df: DataFrame, output_col: str) -> DataFrame:
    """Add the SimHash of ``words`` as ``output_col``, weighting each word by its length."""
    votes = transform(
        "words",
        lambda word: struct(xxhash64(word).alias("hash"), length(word).alias("weight")),
    )
    # Bind the votes to a lambda argument so they are evaluated once rather than once per bit.
    return df.withColumn(output_col, transform(array(votes), simhash)[0])


def _explode_fingerprint_blocks(fingerprint_col: str, config: MatchConfig) -> Column:
    width = FINGERPRINT_BITS // config.blocks
    values = (
        shiftright(fingerprint_col, shift).bitwiseAND(2**width - 1)
        for shift in range(0, FINGERPRINT_BITS, width)
    )
    return posexplode(array(*values)).alias("block", "value")


def _distinct_shingles(config: MatchConfig) -> Column:
    """Return the distinct shingles of the ``words`` column."""
    starts = sequence(
        lit(1), greatest(lit(1), size("words") - config.shingle_words + 1)
    )
    shingles = transform(
        starts,
        lambda start: array_join(F.slice("words", start, config.shingle_words), " "),
    )
    return array_distinct(shingles)


def _shingle_hash(words: Column, start: Column, config: MatchConfig) -> Column:
    return xxhash64(
        *(get(words, start + offset) for offset in range(config.shingle_words))
    ).alias("shingle")


def _total_shingle_weight(shingles: Column) -> Column:
    return length(array_join(shingles, ""))
