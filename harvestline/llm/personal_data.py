"""Find and remove personal data: identifiers by pattern, and terms that give them away.

Four kinds of identifiers (e-mail addresses, IP addresses, payment cards, phone
numbers) are found by pattern and checked. Removing them is not enough where
the words around them still tell whose they were. The corpus shows which words
do: for a protected value e and a term t near it, the share of e's information
that t discloses is PMI(e; t) / IC(e) = 1 + log p(e | t) / -log p(e). Terms above
a threshold are generalised, and above a higher one removed, in the documents
that hold the value. Only built-in functions touch the data.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.llm.quality_rules import bound
from harvestline.llm.tables import join_stored, stored

#: Each kind's pattern. Runs are matched whole and from their start, or from the end of the match before, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain to be searched for a kind at all.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = tuple(PATTERNS)
CONTEXT = 60
#: Spans that are folded together; results of such blocks are gathered, so that long lists take linear time.
BLOCK = 128
_SPAN = "struct<start: bigint, rank: int, kind: string, end: bigint, match: string>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid last digit by Luhn's rule."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: (F.length(F.regexp_replace(p, "^0+", "")) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return bound(_digits(match), lambda d: F.when(F.length(d) <= 19, passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _valid_span(kind: str, span: Column) -> Column:
    return _valid(kind, span["match"])


def fold_in_blocks(items: Column, none: Column, kind: str, add: Callable[[Column, Column], Column]) -> Column:
    """Fold ``items`` with a state of a place ``at`` and an output ``out`` (SQL type ``kind``); return ``at`` and the outputs ``outs`` of all blocks.

    Every block starts with the output ``none`` and the place that the last one reached.
    """
    def blocks(whole: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            folded = F.aggregate(F.slice(whole, k * BLOCK + 1, F.lit(BLOCK)), F.struct(state["at"].alias("at"), none.alias("out")), add)
            return bound(folded, lambda f: F.struct(f["at"].alias("at"), F.concat(state["outs"], F.array(f["out"])).alias("outs")))

        last = F.greatest(F.floor((F.size(whole) - 1) / BLOCK).cast("int"), F.lit(0))
        return F.aggregate(F.sequence(F.lit(0), last), F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{kind}>").alias("outs")), step)

    return bound(items, blocks)


def matches(text: Column, pattern: str | Column, rank: int, kind: str) -> Column:
    """Every match of ``pattern``, as spans in code points (end exclusive)."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), x["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    found = F.flatten(fold_in_blocks(F.filter(both, lambda x: x["match"].isNotNull()), none, f"array<{_SPAN}>", add)["outs"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def identifier_spans(text: Column) -> Column:
    """Valid identifiers of all kinds, by start and then kind."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(matches(text, pattern, rank, kind), partial(_valid_span, kind))
        found.append(F.when(F.contains(text, F.lit(_HINTS[kind])), spans).otherwise(F.filter(spans, lambda s: F.lit(False))) if _HINTS[kind] else spans)
    return F.sort_array(F.concat(*found))


def disclosing_terms(mentions: DataFrame, docs: DataFrame, *, weight: float, threshold: float) -> DataFrame:
    """Terms near a protected value that give it away: ``entity``, ``term`` and the share ``disclosed``.

    ``mentions`` has ``entity``, ``doc`` and ``context`` (the text around it). How
    likely a term's documents hold the value is estimated from their counts,
    smoothed by ``weight`` further documents that hold it as often as any. So a
    value seen once is judged too, with more caution than one seen often. Equal
    contexts count once, so that copies of a document prove nothing.
    """
    near = mentions.select("entity", "doc", F.xxhash64("context").alias("seen"), F.explode(F.array_distinct(_terms(F.col("context")))).alias("term"))
    pairs = stored(near.groupBy("entity", "term").agg(F.countDistinct("seen").alias("contexts"), F.countDistinct("doc").alias("together")))
    terms = stored(pairs.select("term").distinct())
    if terms.isEmpty():
        return pairs.select("entity", "term", F.lit(1.0).alias("disclosed"))
    in_documents = docs.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    counts = join_stored(in_documents, terms, "term", "left_semi")
    values = mentions.groupBy("entity").agg(F.countDistinct("doc").alias("n_entity"))
    usual = F.col("n_entity") / F.lit(float(max(docs.count(), 1)))
    originals = F.col("contexts") * F.greatest(F.col("n_term") / F.col("together"), F.lit(1.0))  # the term's documents, without copies
    chance = F.least((F.col("contexts") + weight * usual) / (originals + weight), F.lit(1.0))
    information = F.greatest(-F.log(usual), F.lit(1e-9))
    return (pairs.join(counts, "term").join(values, "entity").withColumn("disclosed", 1 + F.log(chance) / information)
            .where(F.col("disclosed") >= threshold).select("entity", "term", "disclosed"))


def _terms(text: Column) -> Column:
    """Words of two letters or more; a single letter names nobody."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}+"), F.lit(0))


def find_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text", weight: float = 2.0, threshold: float = 0.8,
                       remove_from: float = 0.95) -> DataFrame:
    """Add ``identifiers`` and ``disclosures``, arrays of spans with ``start``, ``end`` (code points, end exclusive) and ``kind``.

    ``disclosures`` are the terms that reveal one of the document's identifiers
    (kind ``term``, to be generalised, or ``remove``, to be cut out). Judged are words
    of two letters or more within 60 characters of the identifier; ``weight`` is how
    many documents their counts are smoothed by. ``key`` names
    a document; rows that share one share their disclosures. NULL and empty texts
    have no spans. Columns with the two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("identifiers", "disclosures")]
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    found = docs.select(*[F.col(f"`{c}`") for c in kept], identifier_spans(whole).alias("identifiers"))
    span = F.col("s")
    holders = found.select(F.col(f"`{key}`").alias("doc"), whole.alias("text"), F.explode("identifiers").alias("s"))
    before = F.greatest(span["start"] - CONTEXT, F.lit(0))
    context = F.concat(F.regexp_replace(F.substring("text", before.cast("int") + 1, (span["start"] - before).cast("int")), r"^\S*\s", ""), F.lit(" "),
                       F.regexp_replace(F.substring("text", (span["end"] + 1).cast("int"), F.lit(CONTEXT)), r"\s\S*$", ""))
    mentions = stored(holders.select("doc", F.concat_ws(":", span["kind"], F.lower(span["match"])).alias("entity"), context.alias("context")))
    corpus = docs.select(whole.alias("text"))
    pairs = disclosing_terms(mentions, corpus, weight=weight, threshold=threshold)
    by_document = stored(mentions.select("doc", "entity").distinct().join(pairs, "entity").groupBy("doc").agg(
        F.concat_ws("|", F.collect_set(F.when(F.col("disclosed") < remove_from, F.col("term")))).alias("_general"),
        F.concat_ws("|", F.collect_set(F.when(F.col("disclosed") >= remove_from, F.col("term")))).alias("_remove")))
    joined = join_stored(found.withColumn("doc", F.col(f"`{key}`")) if "doc" not in kept else found.withColumn("_doc", F.col(f"`{key}`")),
                         by_document if "doc" not in kept else by_document.withColumnRenamed("doc", "_doc"), "doc" if "doc" not in kept else "_doc")

    def terms(column: str, rank: int, kind: str) -> Column:
        words = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(column), F.lit(r")(?!\p{L})"))
        return F.when(F.length(column) > 0, matches(whole, words, rank, kind))

    empty = F.array().cast(f"array<{_SPAN}>")
    spans = F.concat(F.coalesce(terms("_general", len(KINDS), "term"), empty), F.coalesce(terms("_remove", len(KINDS) + 1, "remove"), empty))
    return joined.select(*[F.col(f"`{c}`") for c in kept], "identifiers", F.sort_array(spans).alias("disclosures"))


def redact(found: DataFrame, *, text: str = "text") -> DataFrame:
    """Replace every span in the text by its kind in brackets (``remove``: by nothing); drop the span columns.

    Overlapping spans are replaced as one, by the first one's kind.
    """
    whole = F.col(f"`{text}`")

    def write(state: Column, s: Column) -> Column:
        gap = F.substring(whole, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        label = F.when(s["kind"] == "remove", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["out"], gap, label).alias("out"))) \
            .otherwise(F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["out"].alias("out")))

    spans = F.sort_array(F.concat("identifiers", "disclosures"))
    clean = bound(fold_in_blocks(spans, F.lit(""), "string", write),
                  lambda s: F.concat(F.array_join(s["outs"], ""), F.substring(whole, (s["at"] + 1).cast("int"), F.length(whole))))
    changed = F.when(F.size("identifiers") + F.size("disclosures") > 0, clean).otherwise(whole)
    return found.withColumn(text, changed).drop("identifiers", "disclosures")
