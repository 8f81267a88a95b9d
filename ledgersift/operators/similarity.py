"""Find all string pairs within an edit distance of two, without comparing all pairs.

Each string emits signatures such that any matching pair shares at least one, so there are no false negatives.
A few coarse signatures, each a third of the string, suffice for most strings. When a signature is hot,
such as a common surname in a very large block, its strings emit fine signatures instead, which only
near-identical strings share. If those are also hot, the search recurses on the strings' *cores*:
what remains after stripping their common prefix and suffix, which don't affect the edit distance.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage

MAX_EDITS = 2

# Above this many strings per coarse signature, fine signatures are cheaper than pairwise comparison.
HOT_SIGNATURE_THRESHOLD = 128

# Fine signatures delete characters. Their number grows quadratically with length, so longer
# strings mask two of several segments instead.
_MAX_SHORT_TEXT_LENGTH = 32
_FINE_SEGMENTS = 8

_TEXT_COLUMNS = ("block", "text", "scope", "core")

# The ways in which two edits can change the lengths of two segments without shortening the string.
_SEGMENT_LENGTH_DELTAS = (
    (0, 0),
    (1, -1),
    (-1, 1),
    (1, 0),
    (0, 1),
    (2, 0),
    (1, 1),
    (0, 2),
)


def find_similar_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    crowd: int = HOT_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Find string pairs with equal ``block_cols`` and an edit distance of 1 or 2.

    Returns the blocking columns, ``text_a`` < ``text_b`` and ``distance``. Input rows must be distinct.
    """
    df = df.selectExpr(
        f"struct({', '.join(block_cols)}) AS block", f"{text_col} AS text"
    )
    return _verified_pairs(
        _build_signatures(
            df.selectExpr("*", "xxhash64(block) AS scope", "text AS core"), crowd
        ),
        crowd,
    )


def _build_signatures(df: DataFrame, crowd: int) -> DataFrame:
    """Build signatures per ``scope``, refining those shared by more than ``crowd`` cores while possible."""
    coarse_df = _filter_shared_signatures(_segment_signatures(df, MAX_EDITS + 1))
    is_hot = f"holders > {crowd}"
    if coarse_df.where(is_hot).isEmpty():
        return coarse_df
    hot_df = coarse_df.where(is_hot).select(*_TEXT_COLUMNS).distinct()
    short_df = _deletion_signatures(
        hot_df.where(f"length(core) <= {_MAX_SHORT_TEXT_LENGTH + MAX_EDITS}")
    )
    long_df = _segment_signatures(
        hot_df.where(f"length(core) > {_MAX_SHORT_TEXT_LENGTH}"), _FINE_SEGMENTS
    )
    fine_df = _filter_shared_signatures(short_df.unionByName(long_df).distinct())
    affix_lengths = stage(_common_affix_lengths(fine_df.where(is_hot)))
    resolved_df = coarse_df.where(f"NOT {is_hot}").unionByName(
        lookup(fine_df, affix_lengths, ["signature"], "anti")
    )
    if affix_lengths.isEmpty():
        return resolved_df
    cores_df = lookup(fine_df, affix_lengths, ["signature"], "inner").selectExpr(
        "block",
        "text",
        "xxhash64(scope, head, left(core, head), right(core, tail)) AS scope",
        "substr(core, head + 1, length(core) - head - tail) AS core",
    )
    return resolved_df.unionByName(_build_signatures(stage(cores_df.distinct()), crowd))


def _common_affix_lengths(signatures: DataFrame) -> DataFrame:
    """Return the common prefix (``head``) and suffix (``tail``) lengths of each signature's cores.

    Only signatures whose affixes cover more than half of the shortest core are included.
    """

    def prefix_length_sql(expr: str) -> str:
        matches = f"zip_with(split(min({expr}), ''), split(max({expr}), ''), (one, other) -> one <=> other)"
        return f"int(least(array_position(array_append({matches}, false), false) - 1, min(length(core))))"

    aggs = {
        "head": prefix_length_sql("core"),
        "tail": prefix_length_sql("reverse(core)"),
        "shortest": "min(length(core))",
    }
    affix_lengths = summarise(signatures, ["signature"], **aggs).where(
        "2 * (head + tail) > shortest"
    )
    return affix_lengths.selectExpr(
        "signature", "head", "least(tail, shortest - head) AS tail"
    )


def _filter_shared_signatures(signatures: DataFrame) -> DataFrame:
    """Keep rows whose signature occurs more than once, adding its row count as ``holders``."""
    counts = stage(
        summarise(signatures, ["signature"], holders="count(*)").where("holders > 1")
    )
    return stage(lookup(signatures, counts, ["signature"], "inner"))


def _verified_pairs(signatures: DataFrame, tile_size: int) -> DataFrame:
    """Self-join on signature and keep the candidate pairs within the maximum edit distance.

    Each pair of a signature's tiles is a separate join key, limiting a key to about ``tile_size`` strings per side.
    """
    num_tiles = f"ceil(holders / {tile_size})"
    row_tile = f"pmod(hash(text), {num_tiles})"
    all_tiles = f"explode(sequence(0, {num_tiles} - 1))"
    left = signatures.selectExpr(
        "*", f"{row_tile} AS tile_a", f"{all_tiles} AS tile_b"
    ).alias("a")
    right = signatures.selectExpr(
        "*", f"{all_tiles} AS tile_a", f"{row_tile} AS tile_b"
    ).alias("b")
    # Force a sort-merge join: Spark estimates an exploded table at its source's size and would broadcast it.
    candidates = left.join(right.hint("merge"), ["signature", "tile_a", "tile_b"])
    distances = candidates.where(
        f"a.text < b.text AND levenshtein(a.core, b.core, {MAX_EDITS}) >= 0"
    ).selectExpr(
        "a.block AS block",
        "a.text AS text_a",
        "b.text AS text_b",
        f"IF(a.block = b.block, levenshtein(a.text, b.text, {MAX_EDITS}), -1) AS distance",
    )
    return (
        distances.where("distance >= 0")
        .select("block.*", "text_a", "text_b", "distance")
        .distinct()
    )


def _deletion_signatures(df: DataFrame) -> DataFrame:
    """Emit a signature for every deletion of up to two characters; a position past the end deletes nothing."""
    return (
        df.selectExpr("*", "explode(sequence(1, length(core) + 1)) AS first")
        .selectExpr("*", "overlay(core, '', first, 1) AS shortened")
        .selectExpr(
            "*", "explode(sequence(first, greatest(first, length(core)))) AS second"
        )
        .selectExpr(
            *_TEXT_COLUMNS,
            "xxhash64(scope, overlay(shortened, '', second, 1)) AS signature",
        )
    )


def _segment_signatures(df: DataFrame, num_segments: int) -> DataFrame:
    """Emit a signature for every way of masking two segments of the shorter string in a pair.

    Two edits affect at most two segments, so the others still match.
    """
    variants = {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(num_segments), 2)
        for first_delta, second_delta in _SEGMENT_LENGTH_DELTAS
    }
    variants_sql = ", ".join(f"struct{variant}" for variant in sorted(variants))

    def offset(segment: str) -> str:
        return f"int(bigint({segment}) * shorter DIV {num_segments})"

    prefix = f"left(core, {offset('first')})"
    middle = f"substr(core, {offset('first + 1')} + shift + 1, {offset('second')} - {offset('first + 1')})"
    suffix = f"right(core, shorter - {offset('second + 1')})"
    return (
        df.selectExpr(
            "*", f"inline(array({variants_sql})) AS (first, second, shift, growth)"
        )
        .selectExpr("*", "length(core) - growth AS shorter")
        .selectExpr(
            *_TEXT_COLUMNS,
            f"xxhash64(scope, shorter, first, second, {prefix}, {middle}, {suffix}) AS signature",
        )
    )
