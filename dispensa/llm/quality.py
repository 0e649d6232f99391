"""Quality rules: a threshold table compiled into one projection.

:func:`measures` turns each text into counts, :func:`judge` compares ratios of those
counts with a table of bounds. Both are column expressions: nothing is shuffled,
collected or sent to Python, so the operator runs at scan speed on any number of rows.

Null and empty texts have no words: every count is 0 and the base rule rejects them.
A ratio with a zero denominator is 0. Rows are judged one by one, so repeated rows get
the same verdict and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.llm.text import BLANKS, lines, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is it that for with as was on be at by this are from or an not "
    "le la les de des du et en un une que qui dans pour par sur est au avec ne pas "
    "der die das und den von zu mit ist nicht ein eine sich im auf dem als auch "
    "el los las se con su para lo como más al del y a"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes while ``over / under`` lies within ``[low, high]``."""

    name: str
    over: str
    under: str
    low: float = 0.0
    high: float = float("inf")


# Bounds on prose. Word length: shorter is chopped text, longer is unbroken codes.
# Symbols and shouted words: markup residue and headlines. Stop words: word lists.
# Lines: boilerplate repeated within the page.
RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.5, high=12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Rule("exclamations_per_word", "n_exclamations", "n_words", high=0.2),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_text_lines", high=0.5),
)


def _following(array: str) -> Column:
    """The array without its first element, to pair each element with the next."""
    return F.slice(array, 2, F.greatest(F.size(array), F.lit(1)))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``measures`` of counts per text.

    ``n_repeat_words`` counts the words inside any window of eight words that occurs
    twice or more in the same text. Windows are compared by a 64-bit hash, sorted once
    per text, so the cost stays near linear in the length of a text.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    source = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("source")
    parts = docs.select(
        source, words(F.col(text)).alias("words"),
        F.filter(lines(F.col(text)), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0).alias("lines"),
        F.length(t).alias("chars"),
        F.length(F.regexp_replace(t, f"[{SYMBOLS}]", "")).alias("plain_chars"),
        F.length(F.replace(t, F.lit("!"), F.lit(""))).alias("calm_chars"))
    n = F.size("words")
    hashed = parts.withColumn("windows", F.when(n > WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW)))))
    hashed = hashed.withColumn("repeats", F.coalesce(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.lit(False)))
    ordered = hashed.withColumn("ordered", F.when(F.col("repeats"), F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twins = F.zip_with("ordered", _following("ordered"),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    covered = ordered.withColumn("starts", F.when(F.col("repeats"), F.sort_array(
        F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))))
    # Each repeated window adds its words up to the start of the next one.
    steps = F.zip_with("starts", _following("starts"),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    stops = sorted({w for s in STOP_WORDS for w in (s, s.capitalize())})
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("chars") - F.col("plain_chars"),
        "n_exclamations": F.col("chars") - F.col("calm_chars"),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(stops))),
        "n_text_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.col("repeats"), F.aggregate(steps, F.lit(0), lambda a, x: a + x)).otherwise(0),
    }
    return covered.select("source.*", F.struct(
        *[c.cast("long").alias(k) for k, c in counts.items()]).alias("measures"))


def base_failed(m: Column) -> Column:
    """Too short to judge, or mostly made of passages that it repeats."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def passes(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression over the measures."""
    verdict = F.lit(True)
    for rule in rules:
        ratio = F.when(m[rule.under] > 0, m[rule.over] / m[rule.under]).otherwise(0.0)
        verdict = verdict & ratio.between(rule.low, rule.high)
    return verdict


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept`` (replacing such columns)."""
    measured = measures(docs.drop("measures", "base_failed", "kept"), text)
    m = F.col("measures")
    judged = measured.withColumn("base_failed", base_failed(m))
    return judged.withColumn("kept", ~F.col("base_failed") & passes(m, rules))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without those that the rules reject."""
    # An always-true test of the row number pins the filter above the measures. Otherwise
    # the optimizer pushes it to the scan and writes out every measure within each other.
    pinned = F.monotonically_increasing_id() >= 0
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    return judge(rows, "text", rules).withColumn("kept", F.col("kept") & pinned).where("kept").select("row.*")
