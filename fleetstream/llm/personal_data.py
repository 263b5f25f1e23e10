"""Personal data: direct identifiers, and terms that give them away.

Email addresses, IP addresses, card and phone numbers are found by their form.
Other terms can reveal the same people: where a term occurs almost only
together with one protected value, reading the term is as good as reading the
value. How much a term tells is estimated from co-occurrence over all texts:
the share of a term's texts that hold the value, and the information in bits
that the term gives about it. Terms beyond both thresholds are found in every
text and generalised like the identifiers themselves.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.stages import stored

#: The forms below look for the longest run from each place. Possessive groups
#: (++) and the looks behind keep the time linear without changing a match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: the kinds in the order in which spans of one start are listed
KINDS = ("email", "ip", "card", "phone", "term")
PATTERNS = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
#: a cheap test that rules out most texts before the pattern is tried
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{12}", "phone": r"\+[0-9]"}

#: fewest distinct texts that hold both the term and the value
MIN_TOGETHER = 5
#: share of a term's texts that hold the value
MIN_SHARE = 0.8
#: information that the term gives about the value
MIN_BITS = 6.0
TERM = r"\p{L}{5,}"


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _holds(kind: str, s: Column) -> Column:
    """Whether a match of the pattern is a value of its kind."""
    if kind == "ip":
        return F.forall(F.split(s, r"\."), lambda p: F.coalesce(
            F.when(F.length(F.regexp_replace(p, "^0+(?=.)", "")) <= 3,
                   F.regexp_replace(p, "^0+(?=.)", "").cast("int") <= 255), F.lit(False)))
    if kind == "card":
        return F.length(_digits(s)).between(14, 19) & F.call_function("luhn_check", _digits(s))
    if kind == "phone":
        return F.length(_digits(s)).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """Array of ``start, order, end, kind, value`` of all matches.

    What lies between the matches tells where they start. Starts are summed up within parts of the matches, then
    over the parts: Spark copies an array to add to it, so long arrays must not grow one by one."""
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.array().cast("array<struct<start: int, order: int, end: int, kind: string, value: string>>")
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("before"), hits.alias("hit")), lambda x: x["hit"].isNotNull())

    def in_part(part: Column) -> Column:
        def add(acc: Column, x: Column) -> Column:
            start = acc["at"] + F.length(x["before"])
            end = start + F.length(x["hit"])
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(F.struct(
                start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.lit(kind).alias("kind"),
                x["hit"].alias("value")))).alias("spans"))
        return F.aggregate(part, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)

    def in_parts(all_pairs: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_pairs))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(all_pairs), size), lambda i: in_part(F.slice(all_pairs, i, size)))

    def moved(parts: Column) -> Column:
        offsets = F.aggregate(parts, F.array(F.lit(0)), lambda acc, p: F.concat(acc, F.array(F.element_at(acc, -1) + p["at"])))
        return F.flatten(F.zip_with(parts, F.slice(offsets, 1, F.size(parts)), lambda p, by: F.transform(
            p["spans"], lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))))

    # each lambda names an array, so that it is worked out once
    parts = F.flatten(F.transform(F.array(pairs), in_parts))
    found = F.flatten(F.transform(F.array(parts), moved))
    return F.when(F.size(hits) > 0, F.filter(found, lambda s: _holds(kind, s["value"]))).otherwise(none)


def identifiers(text: Column) -> Column:
    """All direct identifiers of a text, ordered by start and then kind."""
    return F.array_sort(F.concat(*[
        F.when(text.rlike(NEEDS[k]), _matches(text, F.lit(p), k)).otherwise(
            F.array().cast("array<struct<start: int, order: int, end: int, kind: string, value: string>>"))
        for k, p in PATTERNS.items()]))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def revealing_terms(texts: DataFrame) -> DataFrame:
    """``term, value, share, bits`` for the terms of distinct ``texts`` (columns
    ``text`` and ``spans``) that reveal a protected value."""
    values = texts.select("text", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
    known = stored(values.groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
                   .where(F.col("n_value") >= MIN_TOGETHER), "protected_values")
    together = (values.join(known, "value").select("value", "n_value", F.explode(_terms(F.col("text"))).alias("term"))
                .groupBy("value", "n_value", "term").agg(F.count(F.lit(1)).alias("n_both"))
                .where(F.col("n_both") >= MIN_TOGETHER))
    together = stored(together, "term_co_occurrence")
    counts = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_term"))
    total = texts.count()
    share = F.col("n_both") / F.col("n_term")
    return (together.join(counts, "term")
            .select("term", "value", share.alias("share"), F.log2(share * total / F.col("n_value")).alias("bits"))
            .where((F.col("share") >= MIN_SHARE) & (F.col("bits") >= MIN_BITS)))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: an array of ``start, order, end, kind, value`` for each whole
    text, in code points with the end exclusive, ordered by start and then kind.

    Null counts as empty and has no spans; equal texts have equal spans, and count
    once in the co-occurrence. A column named ``spans`` is replaced, all others are
    kept."""
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_text_key", F.unhex(F.md5(whole.cast("binary"))))
    distinct = docs.select("_text_key", whole.alias("text")).dropDuplicates(["_text_key"])
    texts = stored(distinct.withColumn("spans", identifiers(F.col("text"))), "distinct_texts")
    terms = stored(revealing_terms(texts).select("term").distinct(), "revealing_terms")
    held = (texts.select("_text_key", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term")
            .groupBy("_text_key").agg(F.collect_set("term").alias("terms")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    more = (texts.select("_text_key", "text").join(held, "_text_key")
            .select("_text_key", _matches(F.col("text"), pattern, "term").alias("_terms")))
    # written before it is joined, so that Spark can split a text that many rows repeat
    spans = stored(texts.select("_text_key", F.col("spans").alias("_spans")).join(more, "_text_key", "left").select(
        "_text_key", F.when(F.col("_terms").isNull(), F.col("_spans"))
        .otherwise(F.array_sort(F.concat("_spans", "_terms"))).alias("spans")), "text_spans")
    return docs.drop("spans").join(spans, "_text_key").drop("_text_key")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, such as ``<email>``. Of
    overlapping spans the first is replaced."""
    whole = F.coalesce(text, F.lit(""))
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(s["start"] < acc["at"], acc).otherwise(F.struct(
            s["end"].alias("at"), F.concat(acc["out"], F.substring(whole, acc["at"] + 1, s["start"] - acc["at"]),
                                           F.lit("<"), s["kind"], F.lit(">")).alias("out"))),
        lambda acc: F.struct(acc["at"], acc["out"]))
    return F.concat(done["out"], F.substring(whole, done["at"] + 1, F.length(whole)))
