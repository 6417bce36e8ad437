"""Quality rules whose cut-offs adapt to each language and source.

Fixed limits fail where languages and sources differ. Here every text is measured, the
measures of each (lang, source) are summarised in mergeable KLL quantile sketches, and a text
is judged against fences drawn from its own group: the median plus a multiple of the distance
to the upper quantile (and likewise below, where short values matter too). Groups with too
few texts for stable quantiles use the merged sketches of their language, and those of all
texts if that is small as well. A few absolute rules apply before the adaptive ones.

Everything runs as built-in column functions; the sketches are combined map-side, so a source
that holds most of the texts costs no more than others.

Definitions: a word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. NULL texts have no words and fail the base rules. NULL languages
and sources form groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Fence:
    """A measure and how far beyond the median its values may lie.

    The fence above is median + reach * max(upper quantile - median, least), and
    correspondingly below if ``below`` is set. ``least`` keeps groups of near-equal texts from
    rejecting ordinary variation.
    """

    measure: str
    reach: float
    least: float
    below: bool = False


FENCES = (
    Fence("symbol_share", 4.0, 0.01),
    Fence("duplicate_line_share", 4.0, 0.025),
    Fence("repeat_share", 4.0, 0.025),
    Fence("word_length", 4.0, 1.0, below=True),
)
SPREAD = 0.75
# Texts a group needs for thresholds of its own.
LEAST_GROUP = 200
# Bound of the broadcast threshold table; with more groups it is joined by shuffle.
BROADCAST_GROUPS = 100_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in word windows that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - p, F.lit(window))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeats(ordered: Column) -> Column:
        same = lambda e, at: F.coalesce(F.get(ordered, at)["hash"] == e["hash"], F.lit(False))
        found = F.filter(ordered, lambda e, i: same(e, i - 1) | same(e, i + 1))
        return _let(F.sort_array(F.transform(found, lambda e: e["at"])), covered)

    def of_windows(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, 0).otherwise(_let(F.sort_array(placed), repeats))

    def of_words(hashes: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(hashes) - window)
        return _let(F.transform(at, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)])), of_windows)

    return F.when(F.size(words) <= window, 0).otherwise(_let(F.transform(words, lambda w: F.xxhash64(w)), of_words)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, f"{WHITE_SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = _let(lines, lambda kept: F.struct(F.size(kept).cast("long").alias("n"), (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("repeated")))
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    return docs.withColumns({
        "_words": counts,
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(WHITE_SPACE))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "_lines": line_counts,
    }).withColumns({
        "n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.repeated"),
        "n_lines": F.col("_lines.n"), "n_dup_lines": F.col("_lines.repeated"),
    }).drop("_words", "_lines")


def base_failed() -> Column:
    """Texts that no threshold can save: under 10 words, or over a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _rates() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def thresholds(measured: DataFrame, fences: tuple[Fence, ...] = FENCES, least_group: int = LEAST_GROUP) -> DataFrame:
    """Fences of each (lang, source): columns lang, source and ``<measure>_low/_high``.

    The sketches cover every text that passes the base rules.
    """
    rates = _rates()
    sketches = measured.where(~base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(rates[f.measure]).alias(f.measure) for f in fences]
    )
    merged = [F.kll_merge_agg_double(f.measure).alias(f.measure) for f in fences]
    by_lang = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = sketches.agg(F.sum("n").alias("n"), *merged)

    def limits(table: DataFrame, keys: list[str], name: str) -> DataFrame:
        columns = []
        for f in fences:
            at = lambda q: F.kll_sketch_get_quantile_double(f.measure, F.lit(q))
            above = at(0.5) + f.reach * F.greatest(at(SPREAD) - at(0.5), F.lit(f.least))
            under = at(0.5) - f.reach * F.greatest(at(0.5) - at(1 - SPREAD), F.lit(f.least))
            columns += [above.alias(f"{f.measure}_high"), (under if f.below else F.lit(float("-inf"))).alias(f"{f.measure}_low")]
        return table.select(*keys, "n", F.struct(*columns).alias(name))

    own = limits(sketches, ["lang", "source"], "own").alias("o")
    lang = limits(by_lang, ["lang"], "of_lang").alias("l")
    every = limits(overall, [], "of_all").select("of_all")
    chosen = F.when(F.col("o.n") >= least_group, F.col("own")).when(F.col("l.n") >= least_group, F.col("of_lang")).otherwise(F.col("of_all"))
    return (
        own.join(lang, F.col("o.lang").eqNullSafe(F.col("l.lang")))
        .join(F.broadcast(every))  # one row
        .select("o.lang", "o.source", chosen.alias("limits"))
        .select("lang", "source", "limits.*")
    )


def judge(measured: DataFrame, limits: DataFrame, fences: tuple[Fence, ...] = FENCES) -> DataFrame:
    """``measured`` with base_failed and kept, each text judged by the fences of its group."""
    renamed = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct(*[
        f"{f.measure}_{side}" for f in fences for side in ("low", "high")
    ]).alias("_limits"))
    joined = measured.join(
        renamed, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    rates = _rates()
    inside = F.lit(True)
    for f in fences:
        inside &= rates[f.measure].between(F.col(f"_limits.{f.measure}_low"), F.col(f"_limits.{f.measure}_high"))
    return (
        joined.withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
        .drop("_lang", "_source", "_limits")
    )


def _bounded(limits: DataFrame) -> DataFrame:
    """The threshold table computed once, and broadcast only if it is small."""
    fixed = stored(limits, "quality_thresholds")
    return F.broadcast(fixed) if fixed.count() <= BROADCAST_GROUPS else fixed


def judge_texts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs``, without its text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    and kept. The measures are taken once and kept for the second step.
    """
    measured = stored(measure(docs.select("doc_id", "text", "lang", "source")).drop("text"), "text_measures")
    return judge(measured, _bounded(thresholds(measured))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only.

    Texts are measured once: rows and measures are written to shared storage together.
    """
    row = docs.select(F.struct("*").alias("_row"), "text", "lang", "source")
    measured = stored(measure(row).drop("text"), "measured_texts")
    return judge(measured, _bounded(thresholds(measured))).where("kept").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of all documents."""
    return judge_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
