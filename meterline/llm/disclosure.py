"""Remove personal data from texts, and the terms that give away whom it belongs to.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by pattern. Replacing them
is not enough if a word in their texts occurs with one owner only. So the corpus tells how much each
term in an identifier's texts reveals of it: the pointwise mutual information of the two, as a share of
the identifier's whole information. Terms over one threshold are generalised to a placeholder,
terms over a higher one are removed, in every text that mentions the identifier.

Everything is DataFrame expressions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import broadcast_if_small, stored

KINDS = ("email", "ip", "card", "phone")
# The patterns start where a run of their characters starts or where the last match ended, and do
# not give back what they took, so long runs without a match cost no more than their length.
_RUN = r"(?:(?<![{0}])|\G)[{0}]++"
PATTERNS = {
    "email": _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _RUN.format("0-9") + r"(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What must occur in a text for a kind to be looked for at all.
_SIGNS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]"}
_SPACE = r"[\x20\x09-\x0D]+"
_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """True if the digits' weighted sum is a multiple of ten; every second digit from the right counts double."""
    digits = F.lpad(_digits(found), 20, "0")
    sums = F.lit(0)
    for k in range(1, 21):
        digit = F.substring(digits, k, 1)
        sums = sums + (F.translate(digit, "0123456789", "0246813579") if k % 2 else digit).cast("int")
    return sums % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return ~found.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|2[6-9][0-9]|25[6-9]|[3-9][0-9]{2})(?:\.|$)")
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & _luhn(found)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def spans_of(text: Column, kind: str, pattern: Column, valid: bool = True) -> Column:
    """Spans (start, kind number, end) of a pattern's matches in code points, end exclusive.

    Spark returns matches without their places. The text between matches is what ``split`` gives,
    so lengths add up to the places.
    """
    number = (*KINDS, "term").index(kind)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        spans = F.when(_valid(kind, pair["match"]), F.array_append(acc["spans"], span)).otherwise(acc["spans"]) if valid else F.array_append(acc["spans"], span)
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.arrays_zip(between.alias("gap"), found.alias("match"))
    inner = F.aggregate(F.slice(pairs, F.lit(1), F.size(found)), start, step)["spans"]
    return F.when(F.size(found) > 0, inner).otherwise(F.array().cast(_SPANS))


def with_identifiers(texts: DataFrame) -> DataFrame:
    """``texts`` with ``base``: the sorted spans of all identifiers in column ``text``."""
    text, none = F.col("text"), F.array().cast(_SPANS)
    parts = [F.when(text.rlike(_SIGNS[k]), spans_of(text, k, F.lit(PATTERNS[k]))).otherwise(none) for k in KINDS]
    return texts.withColumn("base", F.array_sort(F.concat(*parts)))


def revealing_terms(found: DataFrame, texts: DataFrame, folder: str, min_contexts: int, reach: int, generalise_at: float) -> DataFrame:
    """``entity``, ``term`` and ``share``: how much of an identifier's information a term in its texts holds.

    Frequencies are numbers of different whole texts. A pair counts if the identifier has
    ``min_contexts`` different surroundings in texts with the term, one a text, or that many with
    the term in them. So copies of one passage prove nothing.
    """
    around = F.concat_ws(" ", F.substring(F.col("text"), F.greatest(F.col("span.start") - reach + 1, F.lit(1)), F.least(F.col("span.start"), F.lit(reach))),
                         F.substring(F.col("text"), F.col("span.end") + 1, F.lit(reach)))
    mentions = stored(found.where("size(base) > 0").select("text_key", "text", F.explode("base").alias("span")).select(
        "text_key", F.lower(F.regexp_replace(F.expr("substring(text, span.start + 1, span.end - span.start)"), r"[\x20().-]", "")).alias("entity"),
        around.alias("around")), f"{folder}/mentions")
    known = mentions.groupBy("entity").agg(F.count_distinct(F.xxhash64("around")).alias("contexts"), F.count_distinct("text_key").alias("n_entity")).where(
        F.col("contexts") >= min_contexts).drop("contexts")
    near = mentions.join(known, "entity").select("entity", F.xxhash64("around").alias("context"), F.explode(F.array_distinct(F.split("around", _SPACE))).alias("term"))
    near = near.groupBy("entity", "term").agg(F.count_distinct("context").alias("near")).where(F.col("near") >= min_contexts)

    owners = stored(mentions.join(known, "entity").groupBy("text_key", "entity", "n_entity").agg(F.min(F.xxhash64("around")).alias("context")), f"{folder}/owners")
    owned = texts.join(broadcast_if_small(owners.select("text_key").distinct()), "text_key", "left_semi").dropDuplicates(["text_key"])
    terms = owned.join(owners, "text_key").select("entity", "n_entity", "context", F.explode(F.array_distinct(F.split("text", _SPACE))).alias("term")).where("length(term) > 2")
    pairs = terms.groupBy("entity", "n_entity", "term").agg(F.count_distinct("context").alias("contexts"), F.count("*").alias("n_both"))
    pairs = stored(pairs.join(near, ["entity", "term"], "left").where(F.greatest("contexts", "near") >= min_contexts), f"{folder}/pairs")

    wanted = stored(pairs.select("term").distinct(), f"{folder}/terms")
    copies = stored(texts.groupBy("text_key").agg(F.count("*").alias("copies")), f"{folder}/copies")
    # Each of a text's copies counts as its part of one text.
    weighted = texts.join(broadcast_if_small(copies.where("copies > 1")), "text_key", "left").select("text", (1 / F.coalesce("copies", F.lit(1))).alias("part"))
    words = weighted.select("part", F.explode(F.array_distinct(F.split("text", _SPACE))).alias("term"))
    frequencies = words.join(broadcast_if_small(wanted), "term", "left_semi").groupBy("term").agg(F.round(F.sum("part")).alias("n_term"))
    total = F.lit(float(copies.count()))
    information = F.ln(F.greatest(total / F.col("n_entity"), F.lit(1.0 + 1e-9)))
    share = F.ln(F.col("n_both") * total / (F.col("n_entity") * F.col("n_term"))) / information
    return pairs.join(frequencies, "term").select("entity", "term", share.alias("share")).where(F.col("share") >= generalise_at)


def _term_spans(pattern: Column, kind: int) -> Column:
    found = spans_of(F.col("text"), "term", F.coalesce(pattern, F.lit("(?!)")), valid=False)
    return F.when(pattern.isNotNull(), F.transform(found, lambda s: s.withField("kind", F.lit(kind)))).otherwise(
        F.array().cast(_SPANS))


def _replaced(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind's placeholder; overlapping spans go together."""
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in (*KINDS, "term")], F.lit(""))

    def step(acc: Column, span: Column) -> Column:
        tag = F.element_at(labels, span["kind"] + 1)
        gap = F.substring(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        out = F.when(span["start"] >= acc["at"], F.concat(acc["out"], gap, tag)).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, folder: str, min_contexts: int = 3, reach: int = 80, generalise_at: float = 0.8,
             remove_at: float = 0.95) -> DataFrame:
    """``docs`` with two more columns, ``clean_text`` and ``pii_spans``; other columns stay as they are.

    ``pii_spans`` lists start, kind and end (code points, end exclusive) in order of start; kinds
    count from 0: email, ip, card, phone, generalised term, removed term. A null text has no spans
    and stays null. ``folder`` is a new URI that all executors share.
    """
    columns = [F.col(c) for c in docs.columns]
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit("second"), F.col("text")).alias("b"))
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_key", key)
    found = with_identifiers(texts)
    terms = stored(revealing_terms(found, texts, folder, min_contexts, reach, generalise_at), f"{folder}/revealing")
    mentions = docs.sparkSession.read.parquet(f"{folder}/mentions")
    quoted = F.concat(F.lit(r"\Q"), F.regexp_replace("term", r"\\E", r"\\E\\\\E\\Q"), F.lit(r"\E"))

    def alternatives(which: Column) -> Column:
        words = F.array_join(F.array_sort(F.collect_set(F.when(which, quoted))), "|")
        return F.when(words != "", F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), words, F.lit(r")(?![^\x20\x09-\x0D])")))

    by_text = stored(mentions.join(terms, "entity").groupBy("text_key").agg(
        alternatives(F.col("share") < remove_at).alias("generalised"), alternatives(F.col("share") >= remove_at).alias("removed")), f"{folder}/terms-by-text")

    filled = with_identifiers(docs.select(F.struct(*columns).alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    if by_text.isEmpty():
        spans = filled.withColumn("spans", F.col("base"))
    else:
        joined = filled.withColumn("text_key", F.when(F.size("base") > 0, key)).join(broadcast_if_small(by_text, 100_000), "text_key", "left")
        more = [_term_spans(F.col(c), k) for k, c in ((4, "generalised"), (5, "removed"))]
        spans = joined.withColumn("spans", F.array_sort(F.concat("base", *more)))
    return spans.select("doc.*", F.when(F.col("doc.text").isNotNull(), _replaced(F.col("text"), F.col("spans"))).alias("clean_text"),
                        F.col("spans").alias("pii_spans"))
