"""Personal data in texts: fixed rules, and boosted trees over further candidates.

Rules find emails, IP addresses, card and phone numbers in their usual form. Generators with high
recall propose further, overlapping spans: numbers in other groupings, addresses written with
"(at)". Gradient-boosted trees learn formats and contexts from the rules' findings, rewritten in forms
that the rules miss. A threshold is set for high precision on held-out ones of these, and spans above
it are added where no better one overlaps.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import numbered, read_documents, unnumbered, working_table

KINDS = ("email", "ip", "card", "phone")

# A match cannot start inside a run of characters that has already failed, so runs are tried once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

NUMBER_LIKE = r"[+(]?[0-9](?:[\x20()./:-]{0,2}[0-9]){6,}+"
ADDRESS_LIKE = r"(?<![^\s])[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9.-]{1,64}(?:\x20?[(\[]dot[)\]]\x20?[A-Za-z]{2,10})?"
HINTS = r"(?i)\b(?:tel|phone|mobile|fax|call|mail|contact|card|visa|account|ip|host)\b[^\n]{0,12}$"
CONTEXT = 24

TREES = 12
DEPTH = 3
PRECISION = 0.99
# Probabilities are told apart in so many steps, so few rows tell how precise each threshold is.
STEPS = 10_000

FEATURES = (
    "n_chars", "n_digits", "n_letters", "n_groups", "longest_group", "n_dots", "luhn", "octets", "hinted", "glued_before", "glued_after",
)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as (start, end, value), in code points.

    Spark returns matches without places; they follow from the lengths of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        return F.struct(
            end.alias("at"),
            F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"),
        )

    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the last of a string of digits is its Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).try_cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1))), F.lit(0), add) % 10 == 0


def is_address(value: Column) -> Column:
    return F.forall(F.split(value, "[.]"), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def rule_spans(text: Column) -> Column:
    """Spans of the four kinds in their usual form, ordered by kind, then start."""
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def of(kind: int, pattern: str, needs: str, valid) -> Column:
        found = F.when(text.rlike(needs), F.filter(matches(text, pattern), lambda s: valid(s["value"]))).otherwise(none)
        return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(
        of(0, EMAIL, "@", lambda v: F.lit(True)),
        of(1, IP, r"[0-9]\.[0-9]", is_address),
        of(2, CARD, "[0-9]{2}|[0-9][ -][0-9]", lambda v: F.length(digits(v)).between(13, 19) & passes_luhn(digits(v))),
        of(3, PHONE, r"\+[0-9]", lambda v: F.length(digits(v)).between(9, 15)),
    )


def overlaps(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def find_candidates(docs: DataFrame) -> DataFrame:
    """Rule spans of each text of ``docs`` (_row, doc_id, text) and further candidates with their context.

    Texts without a digit or an at sign have neither and are not searched.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("_row").alias("row"), "doc_id", text.alias("text"))
    suspect = F.col("text").rlike(r"[0-9@]|[(\[]at[)\]]")
    candidates = F.concat(matches(F.col("text"), NUMBER_LIKE), matches(F.col("text"), ADDRESS_LIKE))
    around = F.transform(
        candidates,
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["value"].alias("value"),
            F.substring("text", F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
            F.substring("text", s["end"] + 1, F.lit(1)).alias("after"),
        ),
    )
    return rows.select(
        "row", "doc_id", F.when(suspect, rule_spans(F.col("text"))).alias("rules"), F.when(suspect, around).alias("candidates")
    )


def rewritten(value: Column) -> Column:
    """A rule's finding in a form that no rule knows: 'a@b.com' as 'a (at) b (dot) com', numbers without '+' or with dots."""
    spelled = F.regexp_replace(F.regexp_replace(value, "@", " (at) "), r"\.([A-Za-z]+)$", " (dot) $1")
    plain = F.regexp_replace(value, r"^[+]", "")
    return F.when(value.contains("@"), spelled).when(plain != value, plain).otherwise(F.regexp_replace(value, r"[\x20-]", "."))


def learnable(found: DataFrame) -> DataFrame:
    """Candidates to learn from: rewritten findings of the rules (label 1), and candidates unlike personal data (label 0).

    A candidate that the rules miss may be personal all the same. Where the words before it hint at
    that, it is no example of either.
    """
    candidate = F.col("candidate")
    every = found.select("row", "rules", F.explode("candidates").alias("candidate"))
    every = every.withColumn("label", F.exists("rules", lambda r: overlaps(r, candidate)).cast("double"))
    value = F.when(F.col("label") == 1, rewritten(candidate["value"])).otherwise(candidate["value"])
    known = every.filter((F.col("label") == 1) | ~candidate["before"].rlike(HINTS))
    return with_features(known.withColumn("candidate", candidate.withField("value", value)))


def describe(found: DataFrame) -> DataFrame:
    """One row per candidate that no rule span overlaps, with its features."""
    every = found.select("row", "rules", F.explode("candidates").alias("candidate"))
    missed = every.filter(~F.exists("rules", lambda r: overlaps(r, F.col("candidate"))))
    return with_features(missed.withColumn("label", F.lit(0.0)))


def with_features(candidates: DataFrame) -> DataFrame:
    value, before = F.col("candidate.value"), F.col("candidate.before")
    number, groups = digits(value), F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    facts = {
        "n_chars": F.length(value),
        "n_digits": F.length(number),
        "n_letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "n_groups": F.size(groups),
        "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "n_dots": F.length(F.regexp_replace(value, "[^.]", "")),
        "luhn": passes_luhn(number),
        "octets": is_address(value),
        "hinted": before.rlike(HINTS),
        "glued_before": before.rlike(r"[^\s(\[]$"),
        "glued_after": F.col("candidate.after").rlike("[A-Za-z0-9_]"),
    }
    return candidates.select("row", "candidate", "label", *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in facts.items()))


def assemble(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def train(described: DataFrame) -> tuple[GBTClassificationModel, int] | None:
    """Boosted trees and their threshold in ``STEPS``, from all candidates but those held out for the threshold.

    Candidates with equal features count as one of their number's weight. Nothing can be learned, and
    nothing is returned, where all candidates are alike.
    """
    held_out = (F.pmod(F.xxhash64("candidate.value"), F.lit(4)) == 0).alias("held_out")
    alike = described.groupBy(held_out, "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    alike = working_table(alike, "candidates-alike")
    learned = alike.filter("not held_out")
    if learned.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, checkpointInterval=-1, weightCol="weight").fit(assemble(learned))
    right = F.sum(F.col("weight") * F.col("label"))
    scored = with_probability(model, alike.filter("held_out")).groupBy("probability").agg(right, F.sum("weight")).collect()
    best, found, seen = STEPS + 1, 0.0, 0.0
    for threshold, positive, number in sorted(scored, reverse=True):
        found, seen = found + positive, seen + number
        if found / seen >= PRECISION:
            best = threshold
    return model, best


def with_probability(model: GBTClassificationModel, described: DataFrame) -> DataFrame:
    """``described`` with the ``probability`` of being personal, in whole ``STEPS``."""
    scored = model.transform(assemble(described))
    return scored.withColumn("probability", F.floor(vector_to_array("probability")[1] * STEPS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text).

    Returns doc_id, rules (spans found by the rules) and added (further ones), both arrays of
    (kind, start, end), kind an index of ``KINDS``, places in code points, end exclusive. Null
    texts count as empty; other columns are ignored.
    """
    return _row_spans(docs.withColumn("_row", F.monotonically_increasing_id())).drop("row")


def _row_spans(docs: DataFrame) -> DataFrame:
    """:func:`find_personal_data` of rows numbered by ``_row``, with that number as ``row``."""
    found = working_table(find_candidates(docs), "candidates")
    suspect = found.filter(F.size("candidates") > 0)
    trained = train(learnable(suspect))
    rows = found.select("row", "doc_id", F.coalesce("rules", F.expr("cast(array() as array<struct<kind: int, start: int, end: int>>)")).alias("rules"))
    none = F.expr("cast(array() as array<struct<kind: int, start: int, end: int>>)")
    if trained is None:
        return rows.select("row", "doc_id", "rules", none.alias("added"))
    model, threshold = trained
    kind = (
        F.when(F.col("n_letters") > 0, 0)
        .when((F.col("n_groups") == 4) & (F.col("octets") == 1), 1)
        .when(F.col("n_digits").between(13, 19) & (F.col("luhn") == 1), 2)
        .otherwise(3)
    )
    chosen = (
        with_probability(model, describe(suspect))
        .filter(F.col("probability") >= threshold)
        .select("row", F.struct("probability", (-F.col("candidate.start")).alias("order"), kind.alias("kind"), "candidate.start", "candidate.end").alias("span"))
        .groupBy("row")
        .agg(F.collect_list("span").alias("spans"))
    )
    best = F.filter("spans", lambda s: ~F.exists("spans", lambda o: overlaps(s, o) & (o > s)))
    added = F.transform(best, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(chosen, "row", "left").select("row", "doc_id", "rules", F.coalesce(added, none).alias("added"))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    All columns stay. Rows are told apart by a number of their own, so they may share doc_id or have none.
    """
    rows = numbered(docs, "personal-rows")
    found = _row_spans(rows).select(
        F.col("row").alias("_row"), F.sort_array(F.transform(F.concat("rules", "added"), lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("_spans")
    )
    found = found.filter(F.size("_spans") > 0)
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(inside, state["text"]).otherwise(F.concat(state["text"], kept, names[span["kind"]])).alias("text"),
        )

    spans = F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(spans, start, add, lambda s: F.concat(s["text"], F.substring("text", s["at"] + 1, F.length("text"))))
    joined = rows.join(found, "_row", "left")
    redacted = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean))
    return unnumbered(redacted.drop("_spans"), docs.columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the rule spans, and all spans."""
    found = find_personal_data(read_documents(spark, folder))

    def count(kind: int) -> Column:
        return F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id",
        *map(count, range(len(KINDS))),
        F.sha2(as_text(F.col("rules")), 256).alias("base_sha256"),
        as_text(F.sort_array(F.concat("rules", "added"))).alias("spans"),
    )
