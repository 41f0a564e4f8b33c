"""Personal data in texts: strict patterns, and boosted trees over more generous candidates.

Strict patterns with checks find plain e-mail and IP addresses, card and phone numbers. Generous
patterns propose further spans, which may overlap: addresses spelled with "(at)" and "(dot)", and
numbers that stand next to other digits. Gradient-boosted trees judge each by its format and by
what stands around it. They learn from the candidates for which there is evidence: a strict match, a word
such as "tel" or "card" before a number, or an address with "at" in brackets and a plausible ending. A
threshold per kind is set on all candidates of other texts so that most of what it accepts has evidence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and looking back keep the search linear in the length of a text.
_LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
STRICT = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENEROUS = {
    "email": _LOCAL + r" ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])\+?(?:[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?"
    r"[0-9]{4}(?![0-9A-Za-z])",
}
#: Characters kept on each side of a candidate as its context.
CONTEXT = 24
#: Candidates that the trees learn from, at most.
SAMPLE_ROWS = 20_000
#: Share of accepted candidates for which there must be evidence.
PRECISION = 0.9
TREES, DEPTH = 10, 3

_TEXT = ["doc_id", "text_hash"]
_NAMES = ",".join(KINDS)


def _found(docs: DataFrame, kind: str, pattern: str, strict: bool) -> DataFrame:
    """Matches of a pattern from left to right, each with the length of the text before it."""
    gaps, matches = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    cut = F.transform(
        matches,
        lambda value, i: F.struct(
            value.alias("value"),
            F.length(F.col("gaps")[i]).alias("gap"),
            F.right(F.col("gaps")[i], F.lit(CONTEXT)).alias("before"),
            F.left(F.col("gaps")[i + 1], F.lit(CONTEXT)).alias("after"),
        ),
    )
    return (
        docs.withColumn("gaps", gaps)
        .where("size(gaps) > 1")
        .select(*_TEXT, F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.posexplode(cut).alias("i", "m"))
        .select(*_TEXT, "kind", "strict", "i", "m.*")
    )


def _passes(value: Column) -> Column:
    """Whether a strict match passes the check of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return (
        F.when(F.col("kind") == "ip", value.rlike(f"^{part}(?:\\.{part}){{3}}$"))
        .when(F.col("kind") == "card", F.when(size.between(13, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(F.col("kind") == "phone", size.between(9, 15))
        .otherwise(True)
    )


def candidate_spans(docs: DataFrame) -> DataFrame:
    """All matches with their place (``start``, ``end`` in characters) that pass or need judging."""
    found = [_found(docs, k, p, True) for k, p in STRICT.items()]
    found += [_found(docs, k, p, False) for k, p in GENEROUS.items()]
    rows = reduce(DataFrame.unionByName, found).repartition(*_TEXT).dropDuplicates([*_TEXT, "kind", "strict", "i"])
    order = Window.partitionBy(*_TEXT, "kind", "strict").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(order)
    same = Window.partitionBy(*_TEXT, "kind", "start", "end")
    return (
        rows.withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
        .where(~F.col("strict") | _passes(F.col("value")))
        .withColumn("confirmed", F.max("strict").over(same))
        .drop("i", "gap")
    )


def _evident() -> Column:
    """Whether a strict match, the words before a candidate or its format show that it is what it looks like."""
    value, before = F.col("value"), F.col("before")
    spelled = value.rlike(r"[(\[]at[)\]]") & value.rlike(r"(?:\.|[(\[]dot[)\]]) ?[A-Za-z]{2,}$")
    called = before.rlike(r"(?i)\b(?:tele)?(?:tel|phone|call|fax|mobile)\b\W*\w*\W*$")
    paid = before.rlike(r"(?i)\b(?:card|visa|mastercard)\b\W*\w*\W*$")
    known = F.when(F.col("kind") == "email", spelled).when(F.col("kind") == "phone", called & _passes(value))
    return F.col("confirmed") | known.when(F.col("kind") == "card", paid & _passes(value)).otherwise(False)


def _features() -> dict[str, Column]:
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    digits = F.regexp_replace(value, "[^0-9]", "")

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    flags = {f"is_{k}": F.col("kind") == k for k in GENEROUS}
    flags |= {
        "plus": value.startswith("+"),
        "checksum": F.coalesce(F.when(F.length(digits) > 0, F.call_function("luhn_check", digits)), F.lit(False)),
        "digit_before": before.rlike(r"[0-9][ .-]?$"),
        "digit_after": after.rlike(r"^[ .-]?[0-9]"),
        "letter_before": before.rlike(r"\p{L}$"),
        "letter_after": after.rlike(r"^\p{L}"),
        "named": before.rlike(r"(?i)(?:tel|phone|call|fax|mail|card|visa|contact)\W*\w*\W*$"),
    }
    numbers = {
        "length": F.length(value),
        "digits": F.length(digits),
        "spaces": count(" "),
        "dashes": count("-"),
        "dots": count(r"\."),
        "brackets": count(r"[(\[]"),
        "groups": count("[0-9]+"),
        "at_signs": count("@"),
    }
    return {k: v.cast("double") for k, v in (flags | numbers).items()}


def _thresholds(scored: DataFrame) -> dict[str, float]:
    """Per kind, the lowest score from which on at least PRECISION of the candidates have evidence."""
    step = F.floor(F.col("chance") * 50).alias("step")
    bins = scored.groupBy("kind", step).agg(F.sum(F.col("label")).alias("good"), F.count(F.lit(1)).alias("all"))
    found: dict[str, float] = {}
    sums: dict[str, tuple[float, int]] = {}
    for row in sorted(bins.collect(), key=lambda r: -r["step"]):
        good, total = sums.get(row["kind"], (0.0, 0))
        good, total = sums[row["kind"]] = (good + row["good"], total + row["all"])
        if good >= PRECISION * total:
            found[row["kind"]] = row["step"] / 50
    return found


def _judged(spans: DataFrame) -> DataFrame:
    """Candidates that the trees accept, with their ``chance``; none if there is nothing to learn from."""
    features = _features()
    rows = spans.where("not strict").select(
        "*", _evident().cast("double").alias("label"), *[v.alias(f"f_{k}") for k, v in features.items()]
    )
    assembled = VectorAssembler(inputCols=[f"f_{k}" for k in features], outputCol="features").transform(rows)
    half = F.pmod(F.xxhash64("text_hash"), F.lit(2))
    # The smallest hashes make a sample that doesn't depend on how the rows are spread.
    sample = assembled.orderBy(F.xxhash64("text_hash", "start", "end"), "kind")
    train = sample.where(half == 0).limit(SAMPLE_ROWS)
    labels = train.agg(F.min("label"), F.max("label")).first()
    if labels[0] == labels[1]:
        return spans.where("false").withColumn("chance", F.lit(0.0))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(train.select("label", "features"))

    def scored(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("chance", vector_to_array("probability")[1])

    limits = _thresholds(scored(assembled.where(half == 1)))
    limit = F.lit(None).cast("double")
    for kind, least in limits.items():
        limit = F.when(F.col("kind") == kind, least).otherwise(limit)
    return scored(assembled).where(F.col("chance") >= limit).select(*spans.columns, "chance")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data: ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``value``, ``strict``.

    ``docs`` has ``doc_id``, ``text_hash`` and ``text``. Every strict match that passes its check is returned; an accepted candidate is
    added if it overlaps no strict match, the likeliest of several that overlap.
    """
    spans = stored(candidate_spans(docs))
    columns = [*_TEXT, "kind", "start", "end", "value", "strict"]
    strict = spans.where("strict").select(*columns, F.lit(1.0).alias("chance"))
    added = _judged(spans).where("not confirmed").select(*columns, "chance")
    order = Window.partitionBy(*_TEXT).orderBy("start", "end", "kind")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    island = Window.partitionBy(*_TEXT, "island")
    best = F.max(F.struct("strict", "chance", -F.col("start"), "end", "kind")).over(island)
    return (
        strict.unionByName(added)
        .withColumn("opens", F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1)))
        .withColumn("island", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("best", best == F.struct("strict", "chance", -F.col("start"), "end", "kind"))
        .where("strict or best")
        .select(*columns)
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a row per row with
    ``doc_id``, the numbers of strict matches ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    ``base_sha256`` (SHA-256 of the list of strict matches) and ``spans``, the list of all spans. A list
    has ``kind:start:end`` per span, comma-joined, in the order of KINDS and then of place, with
    places in characters and the end exclusive. A null text counts as empty. Rows with the same id and
    text have the same result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    entry = F.struct(F.find_in_set("kind", F.lit(_NAMES)).cast("long").alias("ordinal"), "start", "end", "kind", "strict")
    by_text = (
        personal_spans(texts).groupBy(*_TEXT).agg(F.array_sort(F.collect_list(entry)).alias("found"))
        .select(F.col("doc_id").alias("span_doc_id"), F.col("text_hash").alias("span_text_hash"), "found")
    )
    same = F.col("doc_id").eqNullSafe(F.col("span_doc_id")) & (F.col("text_hash") == F.col("span_text_hash"))
    found = F.coalesce("found", F.expr("cast(array() as array<struct<ordinal:bigint,start:bigint,end:bigint,kind:string,strict:boolean>>)"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["strict"] & (s["kind"] == kind))).cast("long")

    base = F.filter("found", lambda s: s["strict"])
    return (
        texts.select(*_TEXT)
        .join(by_text, same, "left")
        .select("doc_id", found.alias("found"))
        .select(
            "doc_id",
            *[number(kind).alias(f"n_{kind}") for kind in KINDS],
            F.sha2(listed(base), 256).alias("base_sha256"),
            listed(F.col("found")).alias("spans"),
        )
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
