"""Finds personal data: spans with a strict form, and secrets that weak labelers agree on.

Emails, addresses, card and phone numbers are found by their form. For secrets such as
passwords and access tokens, three labelers vote on every long mixed string: one looks at its
shape, one at the word before it and one at how it is assigned. Expectation-maximisation
estimates how reliable the labelers are, and a classifier of the spans' features learns from the
resulting probabilities. Texts are only read with DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchgraph.llm.tables import ROW, numbered, stored

#: Kinds with a strict form, in the order of the result. A pattern starts where a run of its
#: first characters does, or right after the last match, so that long runs are read once.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must have somewhere to be searched for a kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]", "secret": r"[A-Za-z0-9]{12}"}
#: Strings that may be secrets: twelve or more letters and digits, with both.
CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+"
#: Words that announce a secret.
ANNOUNCING = ["password", "passwd", "pwd", "token", "secret", "apikey", "api_key", "key", "auth", "bearer", "credential"]
CONTEXT = 24
#: Buckets of each feature of the span classifier, which bounds its table.
BUCKETS = 256


def luhn(digits: Column) -> Column:
    """Whether the check digit is right; every second digit from the right counts double."""
    reverse = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    weighed = F.transform(reverse, lambda d, n: F.when(n % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid() -> Column:
    """Whether a match holds what its kind asks for."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(F.col("kind") == "ip", F.forall(F.split("match", r"\."), lambda p: p.cast("double") <= 255))
        .when(F.col("kind") == "card", F.when(n.between(13, 19), luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", n.between(9, 15))
        .otherwise(True)
    )


def matches(docs: DataFrame) -> DataFrame:
    """Every match of every kind, with its place and the text right before it."""
    searched = []
    for kind, pattern in [*FORMS.items(), ("secret", CANDIDATE)]:
        gaps = F.transform(F.split("text", pattern, -1), lambda g: F.struct(F.length(g).alias("length"), F.right(g, F.lit(CONTEXT)).alias("before")))
        found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))
        searched.append(F.when(F.col("text").rlike(HINTS[kind]), F.struct(F.lit(kind).alias("kind"), found.alias("found"))))
    order = Window.partitionBy(ROW, "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        docs.select(ROW, F.explode(F.array(*searched)).alias("s")).where("s is not null")
        .select(ROW, "s.kind", F.posexplode("s.found").alias("n", "found"))
        .select(ROW, "kind", "n", "found.gap", "found.match").where("match is not null")
        .withColumn("end", F.sum(F.col("gap.length") + F.length("match")).over(order))
        .select(ROW, "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", F.col("gap.before").alias("before"))
        .where(valid())
    )


def reliabilities(patterns: dict[tuple[bool, ...], int], rounds: int = 100) -> dict[tuple[bool, ...], float]:
    """Probability that a span is a secret, for each combination of votes.

    Expectation-maximisation over a two-class model in which labelers err independently. It
    starts from the majority vote.
    """
    if not patterns:
        return {}
    labelers, total = len(next(iter(patterns))), sum(patterns.values())
    belief = {p: 0.9 if 2 * sum(p) > labelers else 0.1 for p in patterns}
    for _ in range(rounds):
        true = sum(n * belief[p] for p, n in patterns.items())
        rates = [[(sum(n * w(belief[p]) for p, n in patterns.items() if p[k]) + 0.5) / (size + 1) for k in range(labelers)]
                 for w, size in ((lambda b: b, true), (lambda b: 1 - b, total - true))]
        prior = (true + 0.5) / (total + 1)
        for p in patterns:
            yes, no = (share * math.prod(r if vote else 1 - r for r, vote in zip(rate, p, strict=True)) for share, rate in ((prior, rates[0]), (1 - prior, rates[1])))
            belief[p] = yes / (yes + no)
    return belief


def secrets(candidates: DataFrame) -> DataFrame:
    """The candidates that the span classifier takes for secrets."""
    word = F.lower(F.regexp_extract("before", r"([A-Za-z_]+)[^A-Za-z_]*$", 1))
    votes = [
        F.col("match").rlike("^[0-9a-f]{16,}$") | (F.length("match") >= 20),
        word.isin(ANNOUNCING),
        F.col("before").rlike(r"""[=:]\s*["']?$"""),
    ]
    seen = candidates.withColumn("votes", F.array(*(F.coalesce(v, F.lit(False)) for v in votes)))
    features = [
        F.hash(word), F.hash(F.right("before", F.lit(2))), F.hash(F.length("match")),
        F.hash(F.regexp_replace(F.regexp_replace(F.substring("match", 1, 6), "[0-9]", "0"), "[a-z]", "a")),
    ]
    seen = seen.withColumn("features", F.array(*(F.pmod(f, F.lit(BUCKETS)) + n * BUCKETS for n, f in enumerate(features))))
    patterns = {tuple(r["votes"]): r["count"] for r in seen.groupBy("votes").count().collect()}
    belief = reliabilities(patterns)
    if not belief:
        return candidates
    spark = candidates.sparkSession
    known = F.broadcast(spark.createDataFrame([(list(p), b) for p, b in belief.items()], "votes array<boolean>, belief double"))
    true = sum(n * belief[p] for p, n in patterns.items())
    false = sum(patterns.values()) - true
    counts = seen.join(known, "votes").select("belief", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("belief").alias("yes"), F.sum(1 - F.col("belief")).alias("no"))
    odds = {r["feature"]: math.log((r["yes"] + 1) / (true + BUCKETS)) - math.log((r["no"] + 1) / (false + BUCKETS)) for r in counts.collect()}
    weights = F.array(*(F.lit(odds.get(n, 0.0)) for n in range(len(features) * BUCKETS)))
    score = F.aggregate("features", F.lit(math.log((true + 1) / (false + 1))), lambda total, f: total + F.get(weights, f))
    return seen.where(score > 0).select(candidates.columns)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every span of personal data: the document's row, kind, start, end and the matched text.

    Starts and ends count characters. ``docs`` must have a row number (see ``numbered``).
    """
    found = stored(matches(docs))
    return found.where("kind != 'secret'").unionByName(secrets(found.where("kind = 'secret'"))).select(ROW, "kind", "start", "end", "match")


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of each text's personal data.

    Returned are all columns of ``docs`` but its text, and n_email, n_ip, n_card, n_phone,
    n_secret, base_sha256 (a digest of the places of the first four kinds) and spans (all places
    as kind:start:end, in the order of kinds, then starts). Columns with these names are replaced.
    Null and empty texts have no spans; repeated rows get equal results. ``docs`` must come from storage.
    """
    kinds = [*FORMS, "secret"]
    docs = numbered(docs.drop(*(f"n_{k}" for k in kinds), "base_sha256", "spans"))
    place = F.struct(F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).alias("kind"), "start", F.concat_ws(":", "kind", "start", "end").alias("span"))
    spans = find_personal_data(docs.select(ROW, "text")).groupBy(ROW).agg(
        F.array_sort(F.collect_list(place)).alias("places"), *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds))
    own = F.coalesce("places", F.array().cast("array<struct<kind:bigint,start:bigint,span:string>>"))
    base = F.filter(own, lambda s: s["kind"] <= len(FORMS))

    def joined(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda s: s["span"]), ",")

    return (
        docs.drop("text").join(spans, ROW, "left")
        .withColumns({f"n_{k}": F.coalesce(f"n_{k}", F.lit(0)).cast("long") for k in kinds} | {"base_sha256": F.sha2(joined(base), 256), "spans": joined(own)})
        .drop(ROW, "places")
    )
