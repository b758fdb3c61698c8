"""Text-quality statistics and a robust outlier rule, in built-in functions alone.

Each language and source gets its own picture of a normal document: a minimum
covariance determinant estimate, which rests on the most concentrated three
quarters of its documents and so isn't drawn towards the junk it is to find.
Documents far from it by Mahalanobis distance are rejected. Where a source has
too few documents for that, all of its language are the measure, or all there are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import freeze

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

CORE = 0.75  # share of a group's documents that the estimate rests on
STEPS = 3  # concentration steps; the subset hardly changes after two
LEAST_DOCS = 300  # a group with fewer that pass the base rules is judged by all of its language, or by all documents
# Squared distance, in units of the group's median (1 at least), beyond which a document is rejected. Text statistics
# have much longer tails than a normal distribution, for which 10 would leave out one in 100,000.
FAR = 150.0
FEATURES = ["f0", "f1", "f2", "f3"]
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
# Where nearly all documents of a group are alike in a feature, deviations below these are still ordinary.
LEAST_SPREAD = [0.1, 0.15, 0.15, 0.15]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur more than once in ``words``.

    Windows are sorted by hash, each with its position in the low bits; a
    window is repeated if a neighbour has the same words.
    """

    def windows(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))
        return _let(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1, lambda mask: repeated_in(w, mask))

    def repeated_in(w: Column, mask: Column) -> Column:
        def packed(i: Column) -> Column:
            h = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            return h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))

        def repeated(s: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                equal = F.bitwise_not(mask).bitwiseAND(x.bitwiseXOR(y)) == 0
                i, j = x.bitwiseAND(mask).cast("int"), y.bitwiseAND(mask).cast("int")
                for k in range(3):
                    equal = equal & (F.get(w, i + k) == F.get(w, j + k))
                return F.coalesce(equal, F.lit(False))

            return F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1)))

        found = _let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), packed)), repeated)
        places = F.transform(found, lambda x: F.array(*(x.bitwiseAND(mask) + k for k in range(3))))
        return F.when(F.size(w) < 3, 0).otherwise(F.size(F.array_distinct(F.flatten(places))))

    return windows(words).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of ``text`` (null: no words).

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words in three-word windows found twice or more.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), _repeated_words(w).alias("n_repeat_words")
        ),
    )
    return docs.withColumn("__counts", counts).withColumns(
        {
            "n_words": F.col("__counts.n_words"),
            "word_chars": F.col("__counts.word_chars"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": F.col("__counts.n_repeat_words"),
        }
    ).drop("__counts")


def _features() -> dict[str, Column]:
    """Statistics as numbers that are roughly symmetric for ordinary texts and don't depend on length."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    values = [
        F.log(chars / words),
        F.log(0.01 + F.col("n_symbols") / chars),
        F.log(0.02 + F.col("n_dup_lines") / words),
        F.log(0.05 + F.col("n_repeat_words") / words),
    ]
    return dict(zip(FEATURES, values))


def _with_factor(estimate: DataFrame) -> DataFrame:
    """``estimate`` (means m0..., covariances c00, c01...) with the Cholesky factor l00, l10... of the covariances."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2) if i == j else rest / F.col(f"l{j}{j}")
            estimate = estimate.withColumn(f"l{i}{j}", entry)
    return estimate


def _distance() -> Column:
    """Squared Mahalanobis distance from the estimate that stands in the row."""
    scaled: list[Column] = []
    for i, feature in enumerate(FEATURES):
        x = F.col(feature) - F.col(f"m{i}")
        scaled.append((x - sum((F.col(f"l{i}{k}") * scaled[k] for k in range(i)), F.lit(0.0))) / F.col(f"l{i}{i}"))
    return sum((y * y for y in scaled), F.lit(0.0))


def _groups(stats: DataFrame) -> DataFrame:
    """``stats`` with ``__group``, by which a document is judged, and ``__part_of``, the groups whose estimates it takes part in.

    A group is a language and source, a language, or everything; a document is
    judged by the narrowest of its groups that has ``LEAST_DOCS`` sound
    documents. Wider groups hold all their documents, those of large sources too.
    """
    source, lang, everything = (F.to_json(F.struct(F.lit(level).alias("level"), *of)) for level, of in enumerate((["lang", "source"], ["lang"], [])))
    within = Window.partitionBy("lang")
    sizes = stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    sizes = freeze(sizes.select("*", F.sum("n").over(within).alias("n_lang"), F.min("n").over(within).alias("least")))
    any_small = not sizes.where(F.col("n_lang") < LEAST_DOCS).isEmpty()
    large, lang_large = F.col("n") >= LEAST_DOCS, F.col("n_lang") >= LEAST_DOCS
    part_of = F.array(F.when(large, source), F.when(lang_large & (F.col("least") < LEAST_DOCS), lang), F.when(F.lit(any_small), everything))
    groups = sizes.select(
        F.col("lang").alias("__lang"),
        F.col("source").alias("__source"),
        F.when(large, source).when(lang_large, lang).otherwise(everything).alias("__group"),
        F.array_compact(part_of).alias("__part_of"),
    )
    return stats.join(groups, F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))).drop("__lang", "__source")


def _first_estimates(sound: DataFrame) -> DataFrame:
    """Several starting points for each group, all centred on the medians: ``__group``, ``start``, means and covariances.

    The spread around the medians is measured by the median deviations alone,
    by values with damped tails, and by the directions in which documents lie.
    Far documents have little weight in each, in different ways.
    """
    size = range(len(FEATURES))
    middle = sound.groupBy("__group").agg(*(F.percentile_approx(f, 0.5, 1000).alias(f"m{i}") for i, f in enumerate(FEATURES)))
    deviations = (F.percentile_approx(F.abs(F.col(f) - F.col(f"m{i}")), 0.5, 1000) for i, f in enumerate(FEATURES))
    spread = sound.join(middle, "__group").groupBy("__group", *(f"m{i}" for i in size))
    spread = freeze(spread.agg(*(F.greatest(d, F.lit(0.05)).alias(f"d{i}") for i, d in enumerate(deviations))))

    scaled = [(F.col(f) - F.col(f"m{i}")) / F.col(f"d{i}") for i, f in enumerate(FEATURES)]
    length = F.sqrt(sum((z * z for z in scaled), F.lit(1e-12)))
    shapes = {"t": [F.tanh(z) for z in scaled], "s": [z / length for z in scaled]}
    moments = (F.avg(y[i] * y[j]).alias(f"{k}{i}{j}") for k, y in shapes.items() for i, j in PAIRS)
    known = ["__group", *(f"{c}{i}" for c in "md" for i in size)]
    shaped = freeze(sound.join(spread, "__group").groupBy(*known).agg(*moments))
    starts = []
    for k in ("d", *shapes):
        moment = {(i, j): F.lit(float(i == j)) if k == "d" else F.col(f"{k}{i}{j}") for i, j in PAIRS}
        covariances = (((moment[i, j]) * F.col(f"d{i}") * F.col(f"d{j}")).alias(f"c{i}{j}") for i, j in PAIRS)
        starts.append(shaped.select("__group", F.lit(k).alias("start"), *(f"m{i}" for i in size), *covariances))
    return reduce(DataFrame.union, starts)


def robust_estimates(sound: DataFrame) -> DataFrame:
    """The minimum covariance determinant estimate of each ``__group``: means, covariances and their factor.

    From every starting point, the estimate is moved to the ``CORE`` share of
    documents nearest to it, several times; the one with the smallest
    determinant is kept.
    """
    estimate, distance = freeze(_with_factor(_first_estimates(sound))), _distance()
    key = ["__group", "start"]
    for _ in range(STEPS):
        near = sound.join(estimate, "__group").select(*key, *FEATURES, distance.alias("distance"))
        cut = near.groupBy(*key).agg(F.percentile_approx("distance", CORE, 1000).alias("cut"))
        core = near.join(cut, key).where("distance <= cut").groupBy(*key)
        means = (F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES))
        estimate = freeze(_with_factor(core.agg(*means, *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in PAIRS))))
    determinant = reduce(lambda x, y: x * y, (F.col(f"l{i}{i}") for i in range(len(FEATURES))))
    others = [c for c in estimate.columns if c not in key]
    best = estimate.groupBy("__group").agg(F.min(F.struct(determinant.alias("determinant"), "start", *others)).alias("best"))
    return best.select("__group", *(f"best.{c}" for c in others))


def judge_quality(docs: DataFrame, base_failed: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` with its statistics, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    aren't returned. ``base_failed`` is a condition on the statistics that
    rejects a document by itself: by default fewer than 50 words, or more than
    half of the words in repeated three-word windows. Such documents take no
    part in the estimates and don't count for a group's size. A null text has no words and fails; null languages
    and sources are groups like others. An empty table gives an empty result.
    """
    if base_failed is None:
        base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source")).select("doc_id", "lang", "source", *counts)
    stats = freeze(stats.withColumn("base_failed", base_failed))
    stats = freeze(_groups(stats).withColumns(_features()))
    sound = stats.where(~F.col("base_failed")).select(F.explode("__part_of").alias("__group"), *FEATURES)

    estimate = robust_estimates(sound)
    distance = _distance()
    usual = sound.join(estimate, "__group").groupBy("__group").agg(F.greatest(F.percentile_approx(distance, 0.5, 1000), F.lit(1.0)).alias("usual"))
    judged = stats.join(estimate.join(usual, "__group"), "__group", "left").withColumn("distance", distance / F.col("usual"))
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.coalesce(F.col("distance") <= FAR, F.lit(True))).alias("kept"), "distance")
