"""Array column expressions with near-linear cost in the length of the longest array."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles on each pass. Appending to an accumulator would be quadratic.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda p: F.pow(2, p).cast("int")), items, scan_step
        )

    return let(values, scan)


def running_sum(values: Column) -> Column:
    return running(values, lambda acc, x: acc + x)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each zero-based, end-exclusive `(start, end)` code point span.

    `substring` would rescan the text from the start for every span. UTF-32 is fixed-width, so it
    allows random access.
    """

    def extract_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                utf32_bytes, 4 * span.start + 1, 4 * (span.end - span.start)
            )
            # The decoder strips a leading byte order mark, so prepend one to preserve the text's own.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32")

        return F.transform(spans, extract_span)

    return let(F.encode(text, "UTF-32"), extract_spans)
