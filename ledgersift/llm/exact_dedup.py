"""Exact deduplication by progressive refinement: compare length, then prefix hash, then full hash.

Uses only DataFrame functions, and finds duplicates without shuffling any text. Each step passes its
candidate groups to the next scan as a bitmap filter of bounded size, with one bit set per group.
A false positive only costs an unnecessary hash, and the text ends up in a singleton group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.corpus import ROW_KEY, repeat_rows, text_hash, select_texts
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage, staged

PREFIX_BYTES = 128
# Maximum size of the broadcast bitmap filter, in 64-bit words.
FILTER_WORDS = 1 << 20

_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    prefix_bytes: int = PREFIX_BYTES,
    sieve_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Texts are compared byte for byte, with null treated as empty. The largest id in each duplicate group
    is kept. Rows with the same id and text count as one document, and rows with a null id are dropped.
    Only ``carry`` columns are passed through, and result columns take precedence on a name collision.
    Empty input produces empty output.
    """
    passthrough = F.struct(
        *(name for name in carry if name.lower() not in _RESULT_COLUMNS), "doc_id"
    ).alias("carried")
    texts = select_texts(docs, passthrough).withColumns(
        {
            "length": F.length("text"),
            "prefix_hash": F.xxhash64(F.substring("text", 1, prefix_bytes)),
        }
    )
    with staged(texts.select("length", "prefix_hash")) as signatures:
        same_length = _flag_duplicate_candidates(
            signatures, signatures, ["length"], sieve_words
        ).where("survives")
        flagged = _flag_duplicate_candidates(
            texts, same_length, ["length", "prefix_hash"], sieve_words
        )
        full_hash = F.when(F.col("survives"), F.unhex(F.sha2("text", 256)))
        hashed = stage(
            flagged.select("doc_id", "carried", full_hash.alias("full_hash"))
        )

    unique = hashed.where("full_hash IS NULL").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    candidates = hashed.where("full_hash IS NOT NULL").dropDuplicates(
        ["doc_id", "full_hash"]
    )
    groups = summarise(
        candidates, ["full_hash"], keep_id="max(doc_id)", group_size="count(*)"
    )
    result = lookup(candidates, groups, ["full_hash"]).unionByName(unique)
    extra_columns = [
        F.col("carried")[name].alias(name)
        for name in result.schema["carried"].dataType.names[:-1]
    ]
    return result.withColumn("kept", F.col("doc_id") == F.col("keep_id")).select(
        *_RESULT_COLUMNS, *extra_columns
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, returning exactly one full row per document that :func:`find_exact_duplicates` keeps."""
    retained = find_exact_duplicates(
        docs.select("doc_id", "text", text_hash()), ["text_hash"]
    ).where("kept")
    return repeat_rows(docs, retained.select(*ROW_KEY, F.lit(1).alias("copies")))


def _flag_duplicate_candidates(
    rows: DataFrame, members: DataFrame, key: Sequence[str], num_words: int
) -> DataFrame:
    """Add a ``survives`` flag marking ``rows`` whose key is duplicated in ``members``. False positives are possible."""
    bit_index = f"pmod(xxhash64({', '.join(key)}), {64 * num_words}L)"
    word_index = f"{bit_index} DIV 64"
    mask = f"shiftleft(1L, CAST({bit_index} % 64 AS INT))"
    duplicate_keys = members.groupBy(*key).count().where("count > 1")
    bitmap = summarise(
        duplicate_keys, [f"{word_index} AS word"], bits=f"bit_or({mask})"
    )
    joined = rows.withColumn("word", F.expr(word_index)).join(
        F.broadcast(bitmap), "word", "left"
    )
    return joined.select(
        *rows.columns, F.expr(f"coalesce(bits & {mask} != 0, false)").alias("survives")
    )
