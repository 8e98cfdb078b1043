"""Shows how document filters interact: what each would remove, in every order they can be applied in.

Every filter has a table of the ids that fail it. Left-anti joins with these tables
give the documents that survive a set of filters, and left-semi joins those that
fail one. What a filter removes after others is the difference between two sets'
survivors, whatever the order inside the sets, so 2^n sets answer all n! orders.
The joins carry ids, parts and labels only, and texts are read once.

Null texts count as empty, null parts as the empty string. Rows with the same id
are one document to the filters, but each row is counted. A document with several
labels has the greatest of each. Rows without an id pass every filter.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"


def few_words(words: Column, text: Column) -> Column:
    return F.size(words) < 200


def repeated_words(words: Column, text: Column) -> Column:
    return 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)


def many_capitals(words: Column, text: Column) -> Column:
    return 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text)


def odd_signs(words: Column, text: Column) -> Column:
    return F.regexp_like(text, F.lit(r"[#$%&*|]"))


# Each tells from a text and its words whether the text fails.
TEXT_FILTERS = {"A": few_words, "B": repeated_words, "C": many_capitals, "D": odd_signs}


def later_copies(documents: DataFrame) -> DataFrame:
    """Ids of documents whose ``digest`` some smaller id has too."""
    first = documents.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")).filter("rows > 1")
    return documents.join(first, "digest").filter(F.col("doc_id") > F.col("first_id")).select("doc_id")


def failing_ids(documents: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The documents without their texts (``doc_id``, ``part``), and for each filter a table of the ids that
    fail it: the four of ``TEXT_FILTERS``, and E for texts that are copies."""
    texts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", SPACE), "")
    judged = texts.withColumn("words", words).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        *[fails(F.col("words"), F.col("text")).alias(name) for name, fails in TEXT_FILTERS.items()],
    )
    judged = stored(judged, "judged")
    failing = {name: judged.filter(name).select("doc_id") for name in TEXT_FILTERS} | {"E": later_copies(judged)}
    return judged.select("doc_id", "part"), {name: stored(ids, f"failing-{name}") for name, ids in failing.items()}


def count_by_part(documents: DataFrame, of: str) -> DataFrame:
    return documents.groupBy("part", F.lit(of).alias("of")).agg(F.count("*").alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def audit_filters(documents: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """One row per part of ``documents`` (``doc_id``, ``part``), order of the filters and step.

    ``kept`` documents are left after the step's filter and ``removed`` ones go there. ``redundant`` ones fail it
    but went earlier, ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` count removed
    documents by ``labels`` (``doc_id``, ``quality``, ``toxic``). ``shapley`` is what the filter removes summed
    over all orders."""
    known = labels.groupBy("doc_id").agg(*[
        F.coalesce(F.max(F.col(column) == 1), F.lit(False)).cast("long").alias(name) for column, name in (("quality", "good"), ("toxic", "toxic"))
    ])
    documents = stored(documents.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "labelled")

    names = sorted(failing)
    sets = [chosen for size in range(len(names) + 1) for chosen in combinations(names, size)]
    counts = [
        count_by_part(reduce(lambda left, name: left.join(failing[name], "doc_id", "left_anti"), chosen, documents), "".join(chosen))
        for chosen in sets
    ]
    counts += [count_by_part(documents.join(failing[name], "doc_id", "left_semi"), f"fail {name}") for name in names]
    # One entry for each set and filter, so the map of a part is small.
    counted = F.map_from_entries(F.collect_list(F.struct("of", F.struct("rows", "good", "toxic"))))
    parts = reduce(DataFrame.unionByName, counts).groupBy("part").agg(counted.alias("counts"))

    def count(of: Column, what: str) -> Column:
        return F.coalesce(F.try_element_at("counts", of)[what], F.lit(0))

    def joined(chosen: Column) -> Column:
        return F.array_join(F.array_sort(chosen), "")

    orders = F.explode(F.array(*[F.array(*map(F.lit, order)) for order in permutations(names)]))
    steps = parts.withColumn("order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    steps = steps.withColumn("filter", F.element_at("order", F.col("step")))
    before, after = (joined(F.slice("order", F.lit(1), F.col("step") - n)) for n in (1, 0))
    others = joined(F.array_remove("order", F.col("filter")))
    removed = count(before, "rows") - count(after, "rows")
    return steps.select(
        "part", F.array_join("order", "").alias("filter_order"), "step", "filter",
        count(after, "rows").alias("kept"), removed.alias("removed"),
        (count(F.concat(F.lit("fail "), "filter"), "rows") - removed).alias("redundant"),
        (count(others, "rows") - count(F.lit("".join(names)), "rows")).alias("unique_fails"),
        *[(count(before, name) - count(after, name)).alias(f"{name}_lost") for name in ("good", "toxic")],
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
