"""Built-in column expressions for locating regex matches and replacing text spans.

Offsets are zero-based code point positions, and end offsets are exclusive. A text may have tens of
thousands of matches, so these expressions avoid scanning the whole text or array once per match.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    element_at,
    flatten,
    greatest,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARS = 40

_SCAN_BLOCK = 128
_TEXT_BLOCK = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_reduce(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the inclusive prefix scan of ``numbers``, seeded with 0. Blocks keep the accumulator arrays short."""

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        prefixes = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                prefixes,
                lambda block, init: F.slice(scan(block, init), 2, _SCAN_BLOCK),
            )
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK))

    return let(let(numbers, split_into_blocks), scan_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs with ``value``, ``start`` and ``end``.

    ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` characters of context, stopping at adjacent matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return transform(
            cumulative_reduce(segment_lengths, lambda acc, x: acc + x),
            lambda end, index: struct(
                values[index].alias("value"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def with_max_previous_end(spans: Column) -> Column:
    """Sort spans by ``start``, longest first, and add ``reach``, the maximum ``end`` of all preceding spans."""

    def add_max_end(sorted_entries: Column) -> Column:
        ends = array_prepend(
            transform(sorted_entries, lambda entry: entry["span"]["end"]), 0
        )
        max_ends = F.slice(cumulative_reduce(ends, greatest), 1, size(sorted_entries))
        return zip_with(
            sorted_entries,
            max_ends,
            lambda entry, max_end: entry["span"].withField("reach", max_end),
        )

    entries = transform(
        spans,
        lambda span, index: struct(
            span["start"], -span["end"], index, span.alias("span")
        ),
    )
    return let(sort_array(entries), add_max_end)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with its ``replacement``. ``spans`` must come from ``with_max_previous_end``.

    Spans fully covered by earlier ones are skipped. Every character of overlapping spans is removed.
    """

    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        length = greatest(end - start, lit(0))
        covering = F.slice(
            blocks,
            (start / _TEXT_BLOCK).cast("int") + 1,
            (length / _TEXT_BLOCK).cast("int") + 2,
        )
        return substring(array_join(covering, ""), start % _TEXT_BLOCK + 1, length)

    def rebuild_text(targets: Column, blocks: Column) -> Column:
        parts = transform(
            targets,
            lambda s: concat(
                slice_text(blocks, s["reach"], s["start"]), replacement(s)
            ),
        )
        return concat(
            array_join(parts, ""),
            slice_text(blocks, element_at(targets, -1)["end"], F.length(text)),
        )

    def apply_replacements(targets: Column) -> Column:
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_TEXT_BLOCK}}}+"), 0)
        return when(
            size(targets) > 0, let(blocks, lambda bound: rebuild_text(targets, bound))
        ).otherwise(text)

    return let(
        F.filter(spans, lambda span: span["end"] > span["reach"]), apply_replacements
    )
