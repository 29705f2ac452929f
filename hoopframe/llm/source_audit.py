"""Which sources of a language use words unlike the others, and which words they are.

Every (language, source) group gives each term a share of a billion, smoothed by one
occurrence, and a source departs from another by the squared difference of their shares
over the other's share.  All of it is whole numbers, so results are exact.

A term's departure depends only on how often the term occurs in the places compared.
Terms are therefore grouped into cells of equal counts: the formula is evaluated once a
cell, sums weigh a cell by its number of terms, and only the terms of cells that reach the
report are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.session import new_run_dir

BILLION = 1_000_000_000
TERM_SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): occurrences, and documents that hold the term."""
    text = F.coalesce("text", F.lit(""))
    # lower() would change letters beyond A to Z; in an ASCII text there are none.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    # Sorted, a term's first occurrence in the document is the one unlike its neighbour.
    # The generated row keeps Spark from sorting anew for each element.
    words = docs.select("lang", "source", F.inline(F.array(F.struct(
        F.sort_array(F.split(lowered, TERM_SEPARATORS)).alias("words")))))
    marked = F.transform("words", lambda word, i: F.struct(
        word.alias("term"), (~word.eqNullSafe(F.get("words", i - 1))).cast("int").alias("first")))
    return (words.select("lang", "source", F.inline(marked)).where(F.col("term") != "")
            .groupBy("lang", "source", "term")
            .agg(F.count("*").alias("count"), F.sum("first").alias("docs")))


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, total, sources): terms in at least ``least_docs`` documents of the
    language, with their count there and in each source that has them."""
    return (count_terms(docs).groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"),
                 F.sort_array(F.collect_list(F.struct("source", "count"))).alias("sources"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def share(count: Column, size: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's ``size`` occurrences, in billionths."""
    scaled = F.lit(BILLION).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.call_function("div", scaled, (size + terms).cast("decimal(20,0)")) + 1


def departure(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _groups(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, size, n_terms, lang_size) of every group that has a document."""
    languages = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_size"))
    sizes = (terms.select("lang", F.inline("sources")).groupBy("lang", "source")
             .agg(F.sum("count").alias("size")))
    return (docs.select("lang", "source").distinct()
            .join(languages, "lang", "left").join(sizes, ["lang", "source"], "left")
            .na.fill(0, ["n_terms", "lang_size", "size"]))


def compare_sources(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): each source's departure from each other source
    of its language, summed over all kept terms.

    Most terms are missing from most sources.  Terms that both sources have are counted by
    their two counts; those of only one or none follow from the sources' own counts.
    """
    zero = F.lit(0).cast("bigint")

    def cell(own: Column | str, other: Column | str, n: Column) -> Column:
        return F.struct(F.col(own).alias("a") if isinstance(own, str) else own.alias("a"),
                        F.col(other).alias("b") if isinstance(other, str) else other.alias("b"),
                        n.alias("n"))

    pair = ["lang", "source", "item"]
    n = F.col("n")
    sides = groups.select("lang", "source", "size", "n_terms")
    pairs = sides.join(sides.select("lang", F.col("source").alias("item"), F.col("size").alias("item_size")),
                       "lang").where(F.col("source") != F.col("item"))
    alike = terms.groupBy("lang", "sources").agg(F.count("*").alias("n"))
    both = (alike.select("lang", "n", "sources", F.inline("sources").alias("source", "a"))
            .select("lang", "n", "source", "a", F.inline("sources").alias("item", "b"))
            .where(F.col("source") != F.col("item"))
            .groupBy(*pair, "a", "b").agg(F.sum("n").alias("n"))
            .select(*pair, F.inline(F.array(cell("a", "b", n), cell("a", zero, -n),
                                            cell(zero, "b", -n), cell(zero, zero, n)))))
    single = (alike.select("lang", "n", F.inline("sources")).groupBy("lang", "source", "count")
              .agg(F.sum("n").alias("n")))
    own = pairs.select(*pair).join(single, ["lang", "source"]).select(
        *pair, F.inline(F.array(cell("count", zero, n), cell(zero, zero, -n))))
    other = pairs.select(*pair).join(single.withColumnRenamed("source", "item"), ["lang", "item"]).select(
        *pair, F.inline(F.array(cell(zero, "count", n), cell(zero, zero, -n))))
    neither = pairs.select(*pair, zero.alias("a"), zero.alias("b"), F.col("n_terms").alias("n"))
    cells = (both.unionByName(own).unionByName(other).unionByName(neither)
             .groupBy(*pair, "a", "b").agg(F.sum("n").alias("n")).where("n > 0"))
    value = departure(share(F.col("a"), F.col("size"), F.col("n_terms")),
                      share(F.col("b"), F.col("item_size"), F.col("n_terms")))
    sums = (cells.join(pairs, pair)
            .groupBy(*pair).agg(F.sum(value.cast("decimal(28,0)") * n).cast("bigint").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.select(*pair).join(sums, pair, "left").na.fill(0, ["value"])
            .withColumn("rank", F.row_number().over(order)))


def telling_terms(groups: DataFrame, terms: DataFrame, folder: str, ranks: int) -> DataFrame:
    """(lang, source, item, value, rank): the terms that a source uses more than its language
    does, by departure, as far as rank ``ranks``.

    Cells of equal value are merged and ranked by the number of terms before them, which
    tells where the report ends without looking at a term.  ``folder`` takes the chosen
    cells, so that Spark knows their size when it joins them with the terms.
    """
    group = ["lang", "source"]
    held = terms.select("lang", "term", "total", F.inline("sources"))
    p = share(F.col("count"), F.col("size"), F.col("n_terms"))
    q = share(F.col("total"), F.col("lang_size"), F.col("n_terms"))
    cells = (held.groupBy(*group, "count", "total").agg(F.count("*").alias("n")).join(groups, group)
             .select(*group, "count", "total", "n", p.alias("p"), q.alias("q")).where("p > q")
             .withColumn("value", departure(F.col("p"), F.col("q"))))
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    reached = (cells.groupBy(*group, "value").agg(F.sum("n").alias("n"))
               .withColumn("place", F.row_number().over(falling)).where(F.col("place") <= ranks)
               .withColumn("before", F.sum("n").over(falling) - F.col("n"))
               .where(F.col("before") < ranks))
    cells.join(reached.select(*group, "value", "before"), [*group, "value"]).select(
        *group, "count", "total", "value", "before").write.parquet(folder)
    chosen = terms.sparkSession.read.parquet(folder)
    by_name = Window.partitionBy(*group, "value").orderBy("term")
    return (held.join(chosen, [*group, "count", "total"])
            .withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= ranks)
            .withColumn("rank", (F.col("before") + F.col("place")).cast("int"))
            .where(F.col("rank") <= ranks)
            .select(*group, F.col("term").alias("item"), "value", "rank"))


def audit_sources(docs: DataFrame, least_docs: int = 3, term_ranks: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) of every (lang, source) group of ``docs``.

    Part ``pair`` ranks the language's other sources by how far this one departs from them,
    part ``term`` the words it uses more than the language does.  Terms are runs of letters,
    with any character beyond ASCII counted as one, in at least ``least_docs`` documents.
    Null texts, languages and sources count as empty strings; a group without terms is
    compared like any other, and where a language has no terms all values are 0.  Repeated
    rows count each time.  Other columns are not read; an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    folder = new_run_dir(docs.sparkSession, "source-audit")
    kept_terms(docs, least_docs).write.parquet(f"{folder}/terms")
    terms = docs.sparkSession.read.parquet(f"{folder}/terms")
    _groups(docs, terms).write.parquet(f"{folder}/groups")
    groups = docs.sparkSession.read.parquet(f"{folder}/groups")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (compare_sources(groups, terms).withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(telling_terms(groups, terms, f"{folder}/cells", term_ranks)
                         .withColumn("part", F.lit("term")).select(*columns)))
