"""Column expressions shared by the models: code decoding, safe ratios, fingerprints,
text clean-up. All are built-in Spark expressions, so they stay inside whole-stage
code generation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: Column | str, mapping: Mapping, default: str | None = "UNKNOWN") -> Column:
    """Map codes to labels; any other value, null included, gives ``default``."""
    c = col_(c)
    out = None
    for code, label in mapping.items():
        out = (F.when(c == F.lit(code), F.lit(label)) if out is None
               else out.when(c == F.lit(code), F.lit(label)))
    return out.otherwise(F.lit(default))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (null counts as not holding)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row. An expression that only some rows
    need is otherwise computed again wherever it occurs, and nested uses multiply."""
    return F.transform(F.array(value), then).getItem(0)


def decimal_ratio(num: Column | str, den: Column | str, scale: int = 4, precision: int = 10,
                  input_scale: int = 6) -> Column:
    """``num / den`` rounded half away from zero at ``scale`` places from the exact
    quotient; null when ``den`` is 0 or null, or when the ratio does not fit
    ``decimal(precision, scale)``.

    Spark's decimal division rounds its quotient to a bounded scale before any
    further rounding, which can move a value such as 0.25174985 to 0.251750 and then
    to 0.2518. Here both sides are shifted to whole numbers (``input_scale`` decimal
    places are kept), the quotient's floor is checked against the exact remainder and
    rounded from it, so the result is always the correctly rounded one.
    """
    shift = F.lit(10 ** input_scale).cast(T.DecimalType(input_scale + 1, 0))
    whole = T.DecimalType(38, 0)
    n, d = col_(num), col_(den)
    a = (F.abs(n.cast(T.DecimalType(30, input_scale))) * shift).cast(whole)
    b = (F.abs(d.cast(T.DecimalType(30, input_scale))) * shift).cast(whole)
    result, twice = T.DecimalType(20, 0), 2 * 10 ** scale

    def exact(a: Column, b: Column) -> Column:
        top, bottom = (a * F.lit(twice) + b).cast(whole), (b * 2).cast(whole)
        # floor((2a·10^scale + b) / 2b) is the half-up rounding; the quotient Spark computes
        # is itself rounded, so its floor is one too high when it rounded up to a whole
        # number, which the exact product below detects.
        return bind(F.struct(top.alias("top"), bottom.alias("bottom")), lambda p: bind(
            F.floor(F.try_divide(p["top"], p["bottom"])).cast(result),
            lambda r0: F.when(r0 * p["bottom"] > p["top"], r0 - 1).otherwise(r0)))

    def in_longs(a: Column, b: Column) -> Column:
        a, b = a.cast("long"), b.cast("long")
        return F.call_function("div", a * F.lit(twice).cast("long") + b, b * F.lit(2).cast("long")).cast(result)

    # Most values are small enough for 64-bit integers, which are many times faster.
    small = lambda p: (p["a"] <= F.lit(10 ** (18 - scale))) & (p["b"] <= F.lit(4 * 10 ** 18)) & (p["b"] > 0)
    r = bind(F.struct(a.alias("a"), b.alias("b")),
             lambda p: F.when(small(p), in_longs(p["a"], p["b"])).otherwise(exact(p["a"], p["b"])))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    out = (r * sign * F.lit(Decimal(1).scaleb(-scale))).try_cast(T.DecimalType(precision, scale))
    return F.when(d.isNotNull() & (d != 0), out)


def safe_ratio(num: Column | str, den: Column | str, scale: int = 4, precision: int = 10) -> Column:
    """Correctly rounded ``num / den`` (see :func:`decimal_ratio`), 0 when the
    denominator is 0 or null."""
    out_type = T.DecimalType(precision, scale)
    d = col_(den)
    return F.when(d.isNull() | (d == 0), F.lit(0).cast(out_type)).otherwise(
        decimal_ratio(num, den, scale, precision))


def has_value(c: Column | str) -> Column:
    """True when the text is neither null nor empty."""
    return F.coalesce(F.length(col_(c)) > 0, F.lit(False))


def normalize_label(c: Column | str, null_label: str = "other") -> Column:
    """Lower-case, trim and collapse inner runs of spaces; null becomes ``null_label``."""
    cleaned = F.regexp_replace(F.lower(F.trim(col_(c))), " +", " ")
    return F.coalesce(cleaned, F.lit(null_label))


def clean_numeric_id(text: Column | str, fallback: Column | str) -> Column:
    """Numeric id from scanned text: CR, LF and tab removed, then read as a base-10
    64-bit integer (null unless the rest is an optionally signed run of digits);
    ``fallback`` when the text is null."""
    stripped = F.regexp_replace(col_(text), "[\\r\\n\\t]", "")
    parsed = F.when(stripped.rlike("^[+-]?[0-9]+$"), stripped.try_cast(T.LongType()))
    return F.when(col_(text).isNull(), col_(fallback).cast(T.LongType())).otherwise(parsed)


def row_fingerprint(cols: Sequence[str]) -> Column:
    """SHA-256 over the ordered values of ``cols``.

    Every value is written as a length-prefixed text field and a null as its own
    marker, so column boundaries, nulls and empty strings all change the hash and no
    value is ever cut short.
    """
    parts = []
    for name in cols:
        text = F.col(name).cast(T.StringType())
        parts.append(
            F.when(text.isNull(), F.lit("N;")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast(T.StringType()), F.lit(":"), text, F.lit(";"))
            )
        )
    return F.sha2(F.concat(*parts), 256)


def null_guarded_greatest(*cols: Column) -> Column:
    """``greatest`` that is null when any input is null (Spark's skips nulls)."""
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(~any_null, F.greatest(*cols))


def null_guarded_least(*cols: Column) -> Column:
    """``least`` that is null when any input is null (Spark's skips nulls)."""
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(~any_null, F.least(*cols))


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, truncated toward zero; null if either is null."""
    return F.timestamp_diff("MINUTE", col_(start), col_(end))


def exact_mean(col: str, scale: int, divisor: int = 1) -> Column:
    """Aggregate: mean of the integer column ``col`` divided by ``divisor``, rounded
    half away from zero at ``scale`` places from the exact quotient (integer
    arithmetic, so ties such as 35.425 never fall to floating-point error). Null when
    the group has no non-null value."""
    unit = 10 ** scale
    s, n = f"sum({col})", f"count({col})"
    return F.expr(f"CAST(signum({s}) * ((abs({s}) * {2 * unit} + {n} * {divisor}) div ({2 * divisor} * {n})) "
                  f"AS DOUBLE) / {unit}")


def exact_ratio(num: str, den: str, scale: int) -> Column:
    """``num / den`` of two integer columns rounded half away from zero at ``scale``
    places from the exact quotient; null when ``den`` is 0 or null."""
    unit = 10 ** scale
    return F.expr(f"CASE WHEN {den} <> 0 THEN CAST(signum({num}) * signum({den}) * ((abs({num}) * {2 * unit} "
                  f"+ abs({den})) div (2 * abs({den}))) AS DOUBLE) / {unit} END")
