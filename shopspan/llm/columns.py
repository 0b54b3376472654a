"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_SUM_BLOCK_SIZE = 256


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether doc_id, as a string, hashes to ``fold`` by CRC-32. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` in integer arithmetic to avoid rounding errors."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the cumulative sums of an integer array.

    Appending to an array copies it, so sums are computed within blocks and then across blocks.
    """

    def scan_from_zero(items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(F.lit(0)),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_PREFIX_SUM_BLOCK_SIZE)
        )
        return F.transform(
            starts,
            lambda start: scan_from_zero(F.slice(items, start, _PREFIX_SUM_BLOCK_SIZE)),
        )

    def add_offset(sums: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(sums, 2, _PREFIX_SUM_BLOCK_SIZE), lambda total: total + offset
        )

    def apply_block_offsets(blocks: Column) -> Column:
        offsets = scan_from_zero(
            F.transform(blocks, lambda sums: F.element_at(sums, -1))
        )
        return let(
            offsets,
            lambda base: F.transform(blocks, lambda sums, i: add_offset(sums, base[i])),
        )

    return F.flatten(let(let(numbers, scan_blocks), apply_block_offsets))
