"""Quality rules whose cutoffs limit how many good documents they may reject.

Every document is measured with built-in functions only. A stratum's rule
rejects what lies above the cutoff of any measure. Cutoffs are lowered step by
step, in an order that doesn't depend on the good documents, for as long as an
exact binomial test on these shows that at most the allowed share of them is
rejected. Only the strata share the error budget (Bonferroni).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestline.llm.tables import join_stored, stored

MEASURES = ("symbol_share", "repeat_share", "dup_line_share")
WINDOW = 8
GRID = 50


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _pairwise(hashes: Column, gap: int) -> Column:
    """Combine every hash with the one ``gap`` places later; the last ``gap`` have no partner."""
    return bound(hashes, lambda h: F.zip_with(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - gap, F.lit(0))), F.slice(h, F.lit(gap + 1), F.greatest(F.size(h) - gap, F.lit(0))),
        lambda a, b: F.xxhash64(a, b)))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once."""
    def places(s: Column) -> Column:
        same = F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
        marked = bound(same, lambda e: F.zip_with(e, F.concat(F.array(F.lit(False)), e), lambda a, b: F.coalesce(a, F.lit(False)) | b))
        found = F.zip_with(s, marked, lambda a, m: F.when(m, a["i"]))
        return F.sort_array(F.filter(found, lambda i: i.isNotNull()))

    def count(p: Column) -> Column:
        steps = F.zip_with(p, F.slice(p, F.lit(2), F.size(p)), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return bound(bound(ordered, places), count)


def measure_documents(docs: DataFrame, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measure whole texts: words, their characters, symbols, repeated lines and repeated word windows.

    Words are runs of anything but spaces, tabs and line breaks. ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in 8-word windows that occur at least twice. NULL and empty texts
    measure 0 throughout.
    """
    names = [c for c in (keep or docs.columns)]
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    words = docs.select(*[F.col(f"`{c}`") for c in names if c != "_words"], whole.alias("_whole"),
                        F.filter(F.split(whole, r"[ \t-\r]+"), lambda w: w != "").alias("_words"))
    hashed = _pairwise(_pairwise(_pairwise(F.transform("_words", lambda w: F.xxhash64(w)), 1), 2), 4)
    lines = F.filter(F.split("_whole", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    sized = words.select(
        *[F.col(f"`{c}`") for c in names],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_whole") - F.length(F.translate("_whole", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, hashed).alias("_windows"))
    repeats = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeated_words(F.col("_windows"))).otherwise(0)
    return sized.withColumn("n_repeat_words", repeats.cast("long")).drop("_windows")


def _shares(measured: DataFrame) -> DataFrame:
    """The measures that rules cut, each from 0 to 1."""
    return measured.withColumns({
        "symbol_share": F.coalesce(F.try_divide(F.col("n_symbols"), F.col("word_chars")), F.lit(0.0)),
        "repeat_share": F.coalesce(F.try_divide(F.col("n_repeat_words"), F.col("n_words")), F.lit(0.0)),
        "dup_line_share": F.least(F.coalesce(F.try_divide(F.col("n_dup_lines") * 10, F.col("n_words")), F.lit(0.0)), F.lit(1.0)),
    })


def log_factorial(n: Column) -> Column:
    """``ln(n!)`` by Stirling's series, shifted by eight so that it is exact to ten digits from 0 on."""
    z = n.cast("double") + 9
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * F.pow(z, 3)) + 1 / (1260 * F.pow(z, 5))
    return series - reduce(lambda a, b: a + b, [F.log(n.cast("double") + k) for k in range(1, 9)])


def binomial_tail(hits: Column, trials: Column, share: float) -> Column:
    """Chance of at most ``hits`` in ``trials`` at a true ``share`` (1 where hits aren't below the mean).

    Sums the exact terms from the largest down; beyond a thousand terms, what is
    left is replaced by an upper bound, so that the result never falls short.
    """
    first = (log_factorial(trials) - log_factorial(hits) - log_factorial(trials - hits)
             + hits * F.log(F.lit(share)) + (trials - hits) * F.log(F.lit(1 - share)))

    def add(state: Column, i: Column) -> Column:
        ratio = (hits - i) * (1 - share) / ((trials - hits + i + 1) * share)
        return F.struct((state["term"] * ratio).alias("term"), (state["total"] + state["term"] * ratio).alias("total"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    steps = F.aggregate(F.sequence(F.lit(0), F.least(hits, F.lit(1000)).cast("int")), start, add)
    top = hits * (1 - share) / ((trials - hits + 1) * share)
    chance = bound(steps, lambda s: F.exp(first) * (s["total"] + s["term"] * top / (1 - top)))
    return F.when(hits < trials * share * 0.999, chance).otherwise(1.0)


def fit_cutoffs(labelled: DataFrame, *, stratum: str, good: str, allowed: float = 0.01, error: float = 0.05) -> DataFrame:
    """One row per stratum that has a rule: the cutoff of each measure, NULL where the measure isn't cut.

    ``labelled`` holds measured documents with a column ``good`` (1 good, 0 bad,
    NULL unknown and left out). A stratum's cutoffs together reject at most the
    share ``allowed`` of its good documents, in every stratum at once, with
    probability ``1 - error``.

    The bad documents alone fix the order in which cutoffs are lowered: first the
    measure that is highest on them, from its loosest cutoff down. So the good
    documents can test one rule after the other without sharing the error among
    them. Of the proven rules, the one that best parts bad from good is taken.
    Strata with too few good documents to prove any rule take no share of the error.
    """
    marks = [F.ceil(F.col(m) * GRID).cast("int").alias(m) for m in MEASURES]
    bins = stored(_shares(labelled).where(F.col(good).isNotNull()).select(F.col(stratum).alias("stratum"), F.col(good).alias("good"), *marks)
                  .groupBy("stratum", *MEASURES).agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    marked = bins.where("bad > 0").select("stratum", "bad", F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("bin")) for m in MEASURES])).alias("v"))
    height = F.sum(F.col("bad") * F.col("bin")).over(Window.partitionBy("stratum", "measure"))
    steps = marked.where("v.bin > 0").groupBy("stratum", "v.measure", "v.bin").agg(F.sum("bad").alias("bad")).withColumn("height", height)
    order = F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("height"), "measure", (-F.col("bin")).alias("below"))))
    paths = steps.groupBy("stratum").agg(order.alias("path"))

    def rejects(step: Column) -> Column:
        return reduce(lambda a, b: a | b, [(step["measure"] == m) & (F.col(m) >= -step["below"]) for m in MEASURES])

    first = F.array_min(F.transform("path", lambda s, i: F.when(rejects(s), i)))
    whole = Window.partitionBy("stratum")
    so_far = whole.orderBy(F.col("step").asc_nulls_last())
    tests = bins.join(paths, "stratum").withColumn("step", first).groupBy("stratum", "step").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.first("path").alias("path"))
    tests = tests.select("stratum", "step", "path", F.sum("good").over(whole).alias("n_good"), F.sum("bad").over(whole).alias("n_bad"),
                         F.sum("good").over(so_far).alias("lost"), F.sum("bad").over(so_far).alias("caught")).where("step is not null")
    sizes = bins.groupBy("stratum").agg(F.sum("good").alias("n"), F.sum("bad").alias("bad")).where("bad > 0").agg(F.collect_list("n").alias("sizes"))
    provable = F.filter("sizes", lambda n: F.pow(F.lit(1 - allowed), n) * F.size(F.filter("sizes", lambda x: x >= n)) <= error)
    safe = tests.join(F.broadcast(sizes.select(provable.alias("sizes")))).where(  # a single row
        (F.col("n_good") >= F.array_min("sizes")) & (binomial_tail(F.col("lost"), F.col("n_good"), allowed) * F.size("sizes") <= error)
        & (F.col("caught") * F.col("n_good") > F.col("lost") * F.col("n_bad")))
    gain = F.struct(F.col("caught") * F.col("n_good") - F.col("lost") * F.col("n_bad"), -F.col("step"))
    taken = safe.groupBy("stratum").agg(F.max_by(F.slice("path", F.lit(1), F.col("step") + 1), gain).alias("path"))
    return taken.select("stratum", *[((-F.array_max(F.transform(F.filter("path", partial(_cuts, m)), lambda s: s["below"])) - 1) / GRID).alias(f"max_{m}") for m in MEASURES])


def _cuts(measure: str, step: Column) -> Column:
    return step["measure"] == measure


def apply_quality_rules(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", stratum: str = "lang",
                        good: str = "quality", allowed: float = 0.01) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns ``key``, the measures, ``base_failed`` (fewer than 20 words, or more
    than 30 % of them in repeated windows) and ``kept``: false if the document
    failed that or exceeds a fitted cutoff of its stratum. A NULL stratum is a
    stratum of its own; without labels only the fixed rules decide.
    """
    named = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit("")).alias("stratum"))
    measured = stored(measure_documents(named, keep=[key, "stratum"]).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    known = labels.groupBy(key).agg(F.min(good).cast("long").alias("good"))
    cutoffs = stored(fit_cutoffs(measured.where(~F.col("base_failed")).join(known, key), stratum="stratum", good="good", allowed=allowed))
    judged = join_stored(_shares(measured), cutoffs, "stratum")
    exceeded = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) > F.col(f"max_{m}"), F.lit(False)) for m in MEASURES])
    return judged.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~exceeded).alias("kept"), *MEASURES)
