"""Detect benchmark contamination in a corpus with a prefix-filtered set join in Spark SQL.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A
document that shares o of a set's s shingles must contain one of the first s - o + 1. Containment
means o = s, so the prefix is just the rarest shingle, which serves as the join key. Its offsets in
the window and in the document determine a single candidate span. That span is checked against the
document bounds and then compared word for word.

The corpus is scanned twice, to count shingles and to probe, and its texts are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics
from shopspan.llm.columns import ascii_lower
from shopspan.llm.tables import select_id_and_text, exclude_documents
from shopspan.operators.lookup import Lookup, join_lookup

WINDOW_WORDS = 10
_SHINGLE_WORDS = 3
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The bitmap filter has at most 2 ** 20 rows of 64 bits, regardless of benchmark size.
_BITMAP_FILTER_BITS = 20


def _tokenize() -> Column:
    text = ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words")


def _shingle_hash(words_col: str, start: Column, width: Column) -> Column:
    parts = (
        F.when(width > i, F.get(words_col, start + i)) for i in range(_SHINGLE_WORDS)
    )
    return F.xxhash64(*parts).alias("shingle")


def _window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return item_id, window, width, offset and shingle for each shingle of each window."""
    items = benchmark.select("item_id", _tokenize()).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.select("*", F.explode(starts).alias("first")).select(
        "item_id", F.slice("words", F.col("first"), window_words).alias("window")
    )
    width = F.least(F.size("window"), F.lit(_SHINGLE_WORDS))
    offsets = F.explode(F.sequence(F.lit(0), F.size("window") - width))
    return windows.select("*", width.alias("width"), offsets.alias("offset")).select(
        "*", _shingle_hash("window", F.col("offset"), F.col("width"))
    )


def _prefilter_shingles(
    docs: DataFrame, targets: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return every document shingle with its position, with at least one row per document.

    ``passes`` is true for all shingles in ``targets`` and a few false positives. It comes from a
    bitmap filter of bounded size, so most of the corpus can be discarded before any shuffle.
    """
    slot = F.shiftrightunsigned("shingle", 64 - _BITMAP_FILTER_BITS)
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = targets.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
    width = F.explode(F.lit(list(widths))) if len(widths) > 1 else F.lit(widths[0])
    return (
        docs.select("doc_id", _tokenize())
        .select("*", F.explode(positions).alias("position"))
        .select("*", width.alias("width"))
        .select(
            "doc_id",
            "words",
            "position",
            _shingle_hash("words", F.col("position"), F.col("width")),
        )
        .join(F.broadcast(bitmap), slot == F.col("slot"), "left")
        .withColumn("passes", F.col("bits").bitwiseAND(bit) != 0)
    )


def _build_window_prefixes(
    docs: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each distinct window with its items and rarest shingle, if that is in the corpus."""
    counts = (
        _prefilter_shingles(docs, shingles, widths)
        .filter("passes")
        .groupBy("shingle")
        .count()
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset"
    )
    return (
        join_lookup(shingles, counts, ["shingle"])
        .groupBy("window")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.min(sort_key).alias("rarest"),
        )
        .filter("rarest.count > 0")
        .select("window", "items", "rarest.shingle", "rarest.offset")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the word positions covered by at least one of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        covered = acc["covered"] + max_end - F.greatest(acc["reached"], span["start"])
        return F.struct(covered.alias("covered"), max_end.alias("reached"))

    initial = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reached"))
    return F.aggregate(spans, initial, merge_span)["covered"].cast("long")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids and the ``spans`` of matched windows per document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of a benchmark item (item_id, text), or the whole
    item if shorter. Spans are zero-based (start, end) word offsets; n_hit counts the words covered.

    Texts are never truncated; null and empty texts in either table have no words. Rows that share a
    doc_id are merged, combining their matches and taking the maximum length. Rows with a null
    doc_id are dropped. item_ids is deduplicated; an item with a null id still matches but is not
    listed. An empty benchmark matches nothing. Other columns are ignored.
    """
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    shingles, metrics = materialize_with_metrics(
        _window_shingles(benchmark, window_words),
        narrowest=F.min("width"),
        widest=F.max("width"),
    )
    widths = range(metrics["narrowest"] or 1, (metrics["widest"] or 1) + 1)
    prefixes = Lookup(_build_window_prefixes(docs, shingles, widths))

    # Each probe row keeps only the words that a window around its position could cover.
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    probes = (
        _prefilter_shingles(docs, prefixes.table, widths)
        .filter("passes OR position = 0")
        .select(
            "doc_id",
            "position",
            "shingle",
            F.size("words").alias("n_words"),
            F.when(
                F.col("passes"), F.slice("words", context_start + 1, 2 * window_words)
            ).alias("near"),
        )
    )
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    is_match = F.when(
        in_bounds, F.slice("near", start - context_start + 1, length) == F.col("window")
    )
    span = F.when(
        start.isNotNull(), F.struct(start.alias("start"), (start + length).alias("end"))
    )
    return (
        prefixes.join(probes, ["shingle"], "left", where=is_match)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_set(span)).alias("spans"),
        )
        .withColumn("n_hit", _count_covered_words(F.col("spans")))
        .select("doc_id", "n_words", "n_hit", "item_ids", "spans")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that have a null id or contain a benchmark window, keeping all columns."""
    contamination = find_contamination(docs, benchmark, window_words)
    return exclude_documents(docs, contamination.filter(F.size("spans") > 0))
