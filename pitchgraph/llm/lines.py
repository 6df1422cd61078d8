"""Drops lines that follow a template which recurs across documents.

Lines are sorted into a tree of fixed depth: first by their number of tokens, then by their
leading tokens. Tokens with a digit are variable fields. What follows the leading tokens is cut
into stretches. Lines of a leaf follow one template if they agree in all stretches but a quarter;
a leaf has as many templates as its lines have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchgraph.llm.tables import ROW, numbered, stored

LEADING = 3
STRETCHES = 8
#: Unrelated documents that must hold a template before its lines are dropped.
DOCUMENTS = 20
#: Lines of a document by which its copies are told; of longer ones, those with the smallest hashes.
SAMPLED = 64

SPACE = r"[\x20\t-\r]"
#: A whole token with a digit; it starts at a token's first character, so long tokens are read once.
VARIABLE = r"(?<![^\x20\t-\r])[^\x20\t-\r0-9]*+[0-9][^\x20\t-\r]*+"


def line_array(text: Column) -> Column:
    return F.split(text, "\n", -1)


def stretch_hashes(line: Column, tokens: Column) -> Column:
    """Hashes of STRETCHES runs of the tokens after the leading ones, as equal in number as can be."""
    rest = F.greatest(tokens - LEADING, F.lit(0))
    ends = [F.length(F.call_function("substring_index", line, F.lit(" "), (LEADING + F.floor(rest * k / STRETCHES)).cast("int"))) for k in range(STRETCHES)]
    bounds = [*ends, F.length(line)]
    return F.array(*(F.hash(F.substr(line, a + 1, b - a)) for a, b in zip(bounds, bounds[1:], strict=False)))


def sampled_lines(docs: DataFrame) -> DataFrame:
    """Each document with the smallest hashes of its lines."""
    hashes = F.array_distinct(F.transform(line_array(F.col("text")), lambda x: F.xxhash64(x)))
    return docs.select(ROW, "text", F.slice(F.array_sort(F.array_remove(hashes, F.xxhash64(F.lit("")))), 1, SAMPLED).alias("sample"))


def placed_lines(docs: DataFrame) -> DataFrame:
    """Each line that has a token, with its leaf in the tree and its place in the document's sample (0 if it is not there).

    ``fields`` is the number of stretches in which the line may differ from others of its template.
    """
    # Both arrays are bound to one lambda variable, so that they are made once per document.
    whole = F.array(F.struct(line_array(F.col("text")).alias("lines"), F.col("sample")))

    def with_place(document: Column) -> Column:
        return F.transform(document["lines"], lambda line, n: F.struct(
            n.alias("position"), line.alias("line"), F.array_position(document["sample"], F.xxhash64(line)).cast("int").alias("sampled")))

    masked = F.regexp_replace(F.regexp_replace("line", VARIABLE, "<*>"), f"{SPACE}+", " ")
    general = F.trim(F.when(F.col("line").rlike(r"[0-9\t-\r]|\x20\x20"), masked).otherwise(F.col("line")))
    tokens = F.length("general") - F.length(F.replace("general", F.lit(" "), F.lit(""))) + 1
    filled = F.least(F.greatest(F.col("tokens") - LEADING, F.lit(0)), F.lit(STRETCHES))
    return (
        sampled_lines(docs).select(ROW, F.inline(F.flatten(F.transform(whole, with_place)))).where(F.col("line").rlike(r"[^\x20\t-\r]"))
        .select(ROW, "position", "sampled", general.alias("general"))
        .select(ROW, "position", "sampled", "general", tokens.alias("tokens"))
        .select(ROW, "position", "sampled", stretch_hashes(F.col("general"), F.col("tokens")).alias("stretches"),
                F.floor(filled / 4).cast("int").alias("fields"), F.xxhash64("tokens", F.substring_index("general", " ", LEADING)).alias("leaf"))
    )


def document_samples(docs: DataFrame) -> DataFrame:
    """Each document's sampled lines, with the number of documents that have each in their sample."""
    sampled = sampled_lines(docs).select(ROW, F.posexplode("sample").alias("n", "hash"))
    uses = sampled.groupBy("hash").agg(F.count("*").alias("uses")).where("uses > 1")
    return sampled.join(uses, "hash", "left").groupBy(ROW).agg(
        F.collect_list(F.struct(F.coalesce("uses", F.lit(1)).alias("uses"), "hash", (F.col("n") + 1).alias("sampled"))).alias("sample"))


def kin(sample: Column, own: Column) -> Column:
    """A number that copies and edited copies of a document share.

    Two documents of one length that have 80% of all their lines in common share eight ninths of
    each one's. So if fewer of a document's lines other than ``own`` stand elsewhere as well, it is
    nobody's copy and counts once, by its rarest line. Else it goes by the two shared lines with the
    smallest hashes, which few edits change.
    """
    others = F.filter(sample, lambda x: ~F.array_contains(own, x["sampled"]))
    shared = F.filter(others, lambda x: x["uses"] > 1)
    first = F.slice(F.array_sort(F.transform(shared, lambda x: x["hash"])), 1, 2)
    copied = (F.size(others) > 0) & (9 * F.size(shared) >= 8 * F.size(others))
    return F.when(copied, F.xxhash64(first)).otherwise(F.array_min(sample)["hash"])


def templates() -> Column:
    """Every template that a line can follow: its leaf and stretches without those that may differ."""

    def without(*fields: int) -> Column:
        return F.xxhash64("leaf", F.lit(str(fields)), *(F.col("stretches")[k] for k in range(STRETCHES) if k not in fields))

    one = F.array(*(without(k) for k in range(STRETCHES)))
    two = F.array(*(without(j, k) for k in range(STRETCHES) for j in range(k)))
    return F.when(F.col("fields") == 0, F.array(without())).when(F.col("fields") == 1, one).otherwise(two)


def recurring_lines(lines: DataFrame, samples: DataFrame, documents: int) -> DataFrame:
    """The rows and positions of lines with a template that is found in that many unrelated documents."""
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("lines")).where(F.col("lines") >= documents).select("leaf")
    wording = F.xxhash64("leaf", "stretches").alias("wording")
    dense = lines.join(leaves, "leaf", "left_semi").select(ROW, "position", "sampled", "leaf", "fields", "stretches", wording)
    held = dense.groupBy(ROW, "wording").agg(
        F.first("leaf").alias("leaf"), F.first("fields").alias("fields"), F.first("stretches").alias("stretches"), F.collect_set("sampled").alias("own"))
    kins = stored(held.join(samples, ROW).select("wording", "leaf", "fields", "stretches", kin(F.col("sample"), F.col("own")).alias("kin")).distinct())
    # A wording that is common by itself makes all its templates common; its documents need not be counted again for each.
    common = stored(kins.groupBy("wording").agg(
        F.count("*").alias("kins"), F.first("leaf").alias("leaf"), F.first("fields").alias("fields"), F.first("stretches").alias("stretches"))
        .where(F.col("kins") >= documents).drop("kins"))
    rare = kins.join(common, "wording", "left_anti").where("fields > 0").select("wording", "kin", F.explode(templates()).alias("template"))
    followed = rare.select("template", "kin").unionByName(common.where("fields > 0").select(F.explode(templates()).alias("template"), F.lit(None).cast("long").alias("kin")))
    recurring = followed.distinct().groupBy("template").agg(F.count("kin").alias("kins"), F.count("*").alias("all")).where(
        (F.col("kins") >= documents) | (F.col("all") > F.col("kins"))).select("template")
    wordings = common.select("wording").unionByName(rare.join(recurring, "template", "left_semi").select("wording").distinct())
    return dense.join(wordings, "wording", "left_semi").select(ROW, "position")


def drop_recurring_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """All columns of ``docs``, with lines of recurring templates taken out of ``text``.

    Adds ``n_lines`` and ``n_removed``, replacing columns of these names. Blank lines stay; a
    document of recurring lines alone keeps nothing else. A null text stays null and has no lines;
    an empty one stays empty. Repeated rows are cleaned alike and count as one document. ``docs``
    must come from storage.
    """
    docs = numbered(docs.drop("n_lines", "n_removed"))
    texts = docs.select(ROW, "text").where("text is not null")
    lines = stored(placed_lines(texts))
    found = recurring_lines(lines, document_samples(texts), documents)
    removed = found.groupBy(ROW).agg(F.collect_set("position").alias("removed_positions"))
    kept = F.filter(line_array(F.col("text")), lambda _, position: ~F.array_contains("removed_positions", position))
    return (
        docs.join(removed, ROW, "left")
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(line_array(F.col("text")))).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("removed_positions"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("n_removed") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")))
        .drop(ROW, "removed_positions")
    )
