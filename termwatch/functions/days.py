"""Term-day helpers, and date bitmaps stored as 64-bit words.

Bitmaps merge with `bit_or`, which Spark can partially aggregate before a shuffle, alongside ordinary sums. This
gives an exact distinct count of dates, and costs one word per learner per 64 days regardless of the session count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    date_add,
    date_from_unix_date,
    datediff,
    getbit,
    least,
    lit,
    lpad,
    reverse,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    substring,
    transform,
    trunc,
    unix_date,
    when,
)

from termwatch.functions.columns import ColumnOrName, as_column
from termwatch.functions.numeric import sum_columns
from termwatch.settings import Term

WORD_BITS = 64
_WORD_SHIFT = 6
_INT_MAX = 2**31 - 1


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def term_day(day: ColumnOrName, term: Term) -> Column:
    """Return a date's 1-based day number in the term; dates before the term give 0 or less."""
    return datediff(day, lit(term.start)) + 1


def in_term(day: ColumnOrName, term: Term) -> Column:
    return as_column(day).between(term.start, term.end)


def days_since(last_day: ColumnOrName, today: Column) -> Column:
    """Return the term days from `last_day` to `today`, capped at the maximum int to avoid overflow."""
    return least(today.cast("long") - as_column(last_day), lit(_INT_MAX)).cast("int")


def _shift_left(word: int, num_bits: Column) -> Column:
    """Shift `word` left. As in the JVM, only the lowest six bits of `num_bits` are used."""
    return call_function("shiftleft", lit(word).cast("long"), num_bits)


def date_block_index(day: ColumnOrName) -> Column:
    """Return the index of the 64-day calendar block that contains a date."""
    return shiftright(unix_date(day), _WORD_SHIFT)


def date_bitmask(day: ColumnOrName) -> Column:
    """Return a mask with only this date's bit set, relative to its block (see `date_block_index`)."""
    return _shift_left(1, unix_date(day))


def decode_block_dates(bitmap: ColumnOrName, block_index: ColumnOrName) -> Column:
    """Decode a calendar block's bitmap into an array of dates."""
    offsets = F.filter(
        lit(list(range(WORD_BITS))), lambda offset: getbit(bitmap, offset) == 1
    )
    return transform(
        offsets,
        lambda offset: date_from_unix_date(as_column(block_index) * WORD_BITS + offset),
    )


def count_block_days_between(
    bitmap: ColumnOrName,
    block_index: ColumnOrName,
    start_date: Column,
    end_date: Column,
) -> Column:
    """Count the dates in a block's bitmap within `start_date..end_date`, inclusive; null if either bound is null."""

    def count_days_from(day: Column) -> Column:
        offset = unix_date(day) - as_column(block_index) * WORD_BITS
        mask = (
            when(offset <= 0, -1)
            .when(offset >= WORD_BITS, 0)
            .otherwise(_shift_left(-1, offset))
        )
        return bit_count(as_column(bitmap).bitwiseAND(mask))

    return count_days_from(start_date) - count_days_from(date_add(end_date, 1))


def term_day_bitmap(day: ColumnOrName, term: Term) -> Column:
    """Aggregate in-term dates into a bitmap stored as an array of words; term day 1 is the lowest bit."""
    offset = when(in_term(day, term), term_day(day, term) - 1)
    words = [
        coalesce(
            bit_or(
                when(
                    shiftright(offset, _WORD_SHIFT) == word_index,
                    _shift_left(1, offset),
                )
            ),
            lit(0),
        )
        for word_index in range((term.days - 1) // WORD_BITS + 1)
    ]
    return array(*words)


def count_term_days_between(
    bitmap: ColumnOrName, start_day: int, end_day: int
) -> Column:
    """Count the days set in a `term_day_bitmap` within term days `start_day..end_day`, inclusive."""
    counts = []
    for word_index in range(
        (start_day - 1) // WORD_BITS, (end_day - 1) // WORD_BITS + 1
    ):
        bits_before = max(start_day - 1 - word_index * WORD_BITS, 0)
        bits_after = max((word_index + 1) * WORD_BITS - end_day, 0)
        trimmed = shiftrightunsigned(
            shiftleft(as_column(bitmap)[word_index], bits_after),
            bits_before + bits_after,
        )
        counts.append(bit_count(trimmed))
    return sum_columns(counts)


def format_attendance_bitmap(bitmap: ColumnOrName, term: Term) -> Column:
    """Format a `term_day_bitmap` with one character per day: '1101' means active on days 1, 2 and 4."""
    bit_strings = transform(
        bitmap, lambda word: reverse(lpad(F.bin(word), WORD_BITS, "0"))
    )
    return substring(array_join(bit_strings, ""), 1, term.days)
