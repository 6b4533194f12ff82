"""Quality rules with a bound on how many good documents they reject.

Counts of words, symbols, repeated lines and repeated word sequences describe
each text. Fixed limits reject texts that are too short or repeat themselves.
Beyond them a text has an oddity score, and each stratum (language) gets its own
cutoff on it: labelled documents show how many good ones a cutoff would reject,
and only cutoffs whose exact binomial test proves a false rejection rate below
``max_rejection`` may be used. The tests of all strata and cutoffs share one
error level (Bonferroni), so all bounds hold together. A stratum with too few
labels to prove anything keeps every text that passes the fixed limits.

Everything is native SQL expressions, and texts are read once and not shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kurswerk.session import materialize
from kurswerk.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# a share at its reference value scores 1; the score of a text is its largest
REFERENCE = {"symbols": 0.1, "shouting": 0.35, "duplicate_lines": 0.9, "repeated_words": 0.6, "word_length": 18.0}
CUTOFFS = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.2, 1.4, 1.7, 2.0, 3.0)
MAX_REJECTION = 0.02
ERROR_LEVEL = 0.05

_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_statistics(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``text`` and its ``oddity``; a null text has no words.

    Where a text repeats a three-word window, the repeats are found by sorting the
    hashes of all its windows, each with its position in the low bits, so a long
    text costs n log n.
    """
    words = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE))
    kept = [F.col(c) for c in rows.columns if c != text]
    step = rows.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text"), words.alias("_trimmed"))
    step = step.select(
        *kept,
        F.when(F.col("_trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("_trimmed", r"[\x20\x09-\x0D]+"))
        .alias("_words"),
        F.length("_text").alias("_chars"),
        F.length(F.regexp_replace("_text", r"[#*$%&|<>]", "")).alias("_plain"),
        F.length(F.regexp_replace("_text", r"[\p{Lu}!]", "")).alias("_calm"),
        F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "").alias("_lines"),
    )
    step = step.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.col("_chars") - F.col("_plain")).cast("long").alias("n_symbols"),
        (F.col("_chars") - F.col("_calm")).alias("_loud"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("length(bin(size(_words)))").alias("_bits"),
        F.expr(
            "CASE WHEN size(_words) < 3 THEN cast(array() AS array<bigint>) ELSE "
            "transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"
        ).alias("_windows"),
    )
    ours = [F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "_loud", "_n_lines")]
    placed = "sort_array(transform(_windows, (x, i) -> shiftleft(x, _bits) | i))"
    step = step.select(
        *kept,
        *ours,
        "_bits",
        F.expr(
            f"CASE WHEN size(array_distinct(_windows)) < size(_windows) THEN {placed} ELSE cast(array() AS array<bigint>) END"
        ).alias("_windows"),
    )
    step = step.select(
        *kept,
        *ours,
        F.expr(
            "array_sort(transform(filter(_windows, (x, i) -> shiftright(x, _bits) <=> shiftright(get(_windows, i - 1), _bits) "
            "OR shiftright(x, _bits) <=> shiftright(get(_windows, i + 1), _bits)), x -> x & (shiftleft(1L, _bits) - 1)))"
        ).alias("_repeats"),
    )
    covered = "aggregate(transform(_repeats, (p, i) -> least(3L, coalesce(get(_repeats, i + 1) - p, 3L))), 0L, (a, x) -> a + x)"
    step = step.select(*kept, *ours, F.expr(covered).alias("n_repeat_words"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    scores = {
        "symbols": share("n_symbols", "word_chars"),
        "shouting": share("_loud", "word_chars"),
        "duplicate_lines": share("n_dup_lines", "_n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }
    return step.select(
        *kept, *_STATISTICS, F.greatest(*[s / REFERENCE[k] for k, s in scores.items()]).alias("oddity")
    )


def fails_limits() -> Column:
    """Too few words, or too many of them inside repeated three-word sequences."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1: Stirling's series, moved up by 8 to be exact in double precision."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5)) - 1 / (1680 * F.pow(y, 7))
    moved = sum((F.log(x + i) for i in range(1, 8)), F.log(x))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - moved


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, rate), exact in double precision.

    The terms are summed downwards from the largest; those more than twelve
    standard deviations away can't change the sum and are left out.
    """
    k, n = successes.cast("double"), trials.cast("double")
    top = F.exp(
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
    )
    terms = F.least(k, F.ceil(12 * F.sqrt(n * rate)) + 50).cast("int")
    odds = (1 - rate) / rate
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] * (k - i) / (n - k + i + 1) * odds
        return F.struct(term.alias("term"), (a["total"] + a["term"]).alias("total"))

    below = top * F.aggregate(F.sequence(F.lit(0), terms), zero, add, lambda a: a["total"])
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(F.least(F.lit(1.0), below))


def select_cutoffs(
    labelled: DataFrame, max_rejection: float = MAX_REJECTION, error_level: float = ERROR_LEVEL
) -> DataFrame:
    """One row per stratum with its ``cutoff`` (null: none is both proven and useful).

    ``labelled`` has ``stratum``, ``oddity`` and ``quality`` (1 good, 0 bad). Of the
    proven cutoffs the one that separates bad from good best is taken, the most
    lenient one if several do.
    """
    level = sum((F.col("oddity") > c).cast("int") for c in CUTOFFS)
    counts = (
        labelled.groupBy("stratum", level.alias("level"))
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
        .withColumn("strata", F.size(F.collect_set(F.coalesce("stratum", F.lit(""))).over(Window.partitionBy())))
    )
    cutoffs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("cutoff")) for i, c in enumerate(CUTOFFS)]))
    above = F.col("level") > F.col("c.i")
    cells = (
        counts.withColumn("c", cutoffs)
        .groupBy("stratum", "c.cutoff", "strata")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum("bad").alias("n_bad"),
            F.sum(F.when(above, F.col("good")).otherwise(0)).alias("good_lost"),
            F.sum(F.when(above, F.col("bad")).otherwise(0)).alias("bad_lost"),
        )
        .withColumn("p_value", binomial_tail(F.col("good_lost"), F.col("n_good"), max_rejection))
    )
    gain = F.coalesce(F.try_divide("bad_lost", "n_bad"), F.lit(0.0)) - F.coalesce(F.try_divide("good_lost", "n_good"), F.lit(0.0))
    usable = (F.col("p_value") <= error_level / (F.col("strata") * len(CUTOFFS))) & (gain > 0)
    return cells.groupBy("stratum").agg(
        F.max(F.when(usable, F.struct(gain.alias("gain"), F.col("cutoff"))))["cutoff"].alias("cutoff")
    )


def judge(rows: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows of ``doc_id``, ``stratum``, ``text`` and any further columns.

    The text is replaced by its counts. Null strata form a stratum. Of several
    labels for one document the best counts; labels without a document or a
    value are ignored. Repeated rows are judged alike. Older columns of the names
    of results are replaced.
    """
    rows = rows.drop(*_STATISTICS, "oddity", "base_failed", "kept", "cutoff")
    measured = materialize(with_statistics(rows).withColumn("base_failed", fails_limits()), "quality-rules")
    marks = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("quality"))
    held = measured.where("NOT base_failed").select("doc_id", "stratum", "oddity")
    held = held.join(marks, F.col("doc_id") == F.col("_id")).select("stratum", "oddity", "quality")
    cutoffs = select_cutoffs(held, **limits).withColumnRenamed("stratum", "_stratum")
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    odd = F.coalesce(F.col("oddity") > F.col("cutoff"), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~odd).drop("_stratum")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of ``documents``, with cutoffs per language."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.col("lang").alias("stratum"), "text")
    judged = judge(documents, read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *_STATISTICS, "base_failed", "kept", F.col("stratum").alias("lang"), "oddity", "cutoff")


def keep_sound_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns."""
    rows = documents.select(F.struct("*").alias("document"), "doc_id", F.col("lang").alias("stratum"), "text")
    return judge(rows, read_table(spark, data_dir, "labels")).where("kept").select("document.*")
