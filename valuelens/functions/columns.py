"""Column expressions: blended cost, safe ratios, rounding, date checks, key text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuelens import settings

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blended_cost(input_cost: ColumnOrName = "input_cost_per_1m",
                 output_cost: ColumnOrName = "output_cost_per_1m") -> Column:
    """Blended cost per million tokens: the plain mean of input and output cost."""
    return (col(input_cost) + col(output_cost)) / F.lit(2.0)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(col(numerator), col(denominator))


def pct_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Percent change from previous to current; null when previous is null or 0."""
    return F.try_divide(col(current) - col(previous), col(previous)) * F.lit(100.0)


def round_half_away(c: ColumnOrName, places: int) -> Column:
    """Round to `places` decimals, halves away from zero, without negative zero.

    Built from floor so the same formula gives the same digits in any SQL
    engine; Spark's round on doubles can differ from others on exact halves.
    """
    scale = F.lit(10.0 ** places)
    x = col(c)
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale + F.lit(0.0)


def nan_to_null(c: ColumnOrName) -> Column:
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: ColumnOrName) -> Column:
    """The date named by an exact YYYY-MM-DD text, else null.

    '2024-13-01', '2023-02-30', '2024/05/13', '2025-1-7', ' 2024-06-01', ''
    and '2024-06-01T00:00:00' all give null; far-future dates parse. Year 0
    is not a calendar year and gives null.
    """
    t = col(text)
    # The pattern fixes the shape, and the length rules out a line break after it. The
    # cast then rejects a day or month that does not exist, faster than a parser by format.
    return F.when((F.length(t) == 10) & t.rlike(_ISO_DATE) & (F.substring(t, 1, 4) != F.lit("0000")),
                  t.try_cast("date"))


def is_iso_date(text: ColumnOrName) -> Column:
    """True when the text is a real calendar date written exactly YYYY-MM-DD."""
    return parse_iso_date(text).isNotNull()


def key_text(columns: Iterable[ColumnOrName]) -> Column:
    """Join key parts with '|' as stored; a null part is written as ''."""
    return F.concat_ws("|", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in columns])


def category_of(suite: ColumnOrName, mapping: Mapping[str, str] | None = None,
                other: str = settings.UNMAPPED_CATEGORY) -> Column:
    """Category of a suite from a literal mapping; unmapped names and null give `other`."""
    mapping = dict(settings.CATEGORY_OF_SUITE if mapping is None else mapping)
    expr = None
    for suite_name, category in mapping.items():
        cond = col(suite) == F.lit(suite_name)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(other)
    return expr.otherwise(F.lit(other))


def label_position(c: ColumnOrName, labels: Iterable[str]) -> Column:
    """1-based position of a label in a business order; unknown labels sort last."""
    labels = list(labels)
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), col(c))
    return F.when(pos > 0, pos).otherwise(F.lit(len(labels) + 1))


def exact_mean(c: ColumnOrName) -> Column:
    """Mean whose value does not depend on the order rows are summed in.

    The values are summed as decimals with 8 places, which is exact for any
    order, and the exact sum is divided by the count in double precision.
    Equal multisets of values therefore always give bit-identical means, so
    ties in later rankings are real ties.
    """
    x = col(c)
    total = F.sum(x.cast("decimal(30,8)")).cast("double")
    return total / F.count(x).cast("double")


# Order codes. A max over a struct (latest load time, then a tie-break) makes
# Spark sort every row, because hash aggregation keeps fixed-width buffers
# only. An order code packs the pair into one exact decimal(38,0) that sorts
# like the pair, so the same choice is a hash aggregate.
# Shifts microseconds of the years 1 to 9999 to positive values below 10^18.
_MICROS_SHIFT = Decimal(10) ** 17
# Shifts any bigint to a non-negative value below 2^64.
_TIE_SHIFT = Decimal(2) ** 63
# Room for the shifted tie-break: 2^64 < 10^20.
_TIE_SPAN = Decimal(10) ** 20


def micros_since_epoch(c: ColumnOrName) -> Column:
    """Microseconds from 1970-01-01 to a timestamp_ntz, as bigint.

    Computed as a day-time interval between two timestamp_ntz values, which
    involves no time zone; a timestamp difference would convert through the
    session zone and fold the wall times skipped by a clock change.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (col(c) - epoch).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def order_code(micros: ColumnOrName, tie: ColumnOrName) -> Column:
    """decimal(38,0) ordering exactly like the pair (micros, tie) of bigints."""
    m = (col(micros).cast("decimal(18,0)") + F.lit(_MICROS_SHIFT)).cast("decimal(18,0)")
    t = (col(tie).cast("decimal(20,0)") + F.lit(_TIE_SHIFT)).cast("decimal(20,0)")
    return (m * F.lit(_TIE_SPAN) + t).cast("decimal(38,0)")


def order_code_tie(code: ColumnOrName) -> Column:
    """The tie-break bigint packed into an order code."""
    return ((col(code) % F.lit(_TIE_SPAN)) - F.lit(_TIE_SHIFT)).cast("bigint")
