"""Matching an outside list of people to the catalogue, though names are misspelt and years are off.

Two people are compared by how many letters their names are apart and by how
their birth years agree.  How much each agreement tells is learned from the two
lists themselves, without known pairs.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import normalized
from marquee.session import stored

MOST_LETTERS_APART = 2
LEARNING_ROUNDS = 200


def spellings(names: DataFrame) -> DataFrame:
    """(name, key) for each name as it is and with any one letter left out."""
    at = F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at")
    rest = F.concat(F.substr("name", F.lit(1), F.col("at") - 1), F.substr("name", F.col("at") + 1))
    return (names.select("name", at).select("name", rest.alias("rest")).where("rest != ''")
            .select("name", F.xxhash64("rest").alias("key")).distinct())


def similar_names(listed: DataFrame, known: DataFrame) -> DataFrame:
    """(listed_name, name, apart) for all names at most one letter apart, and some that are two apart.

    Both tables have distinct texts in the column name.  Names one letter apart
    share a spelling, so they meet by an equi-join, and few others do.
    """
    left = spellings(listed).withColumnRenamed("name", "listed_name")
    pairs = left.join(spellings(known), "key").select("listed_name", "name").distinct()
    return (pairs.withColumn("apart", F.levenshtein("listed_name", "name", MOST_LETTERS_APART))
            .where(F.col("apart") >= 0))


def year_agreement(a: Column, b: Column) -> Column:
    gap = F.abs(a - b)
    return F.when(gap.isNull(), "unknown").when(gap == 0, "same").when(gap == 1, "next").otherwise("other")


def chance_agreement(listed: DataFrame, known: DataFrame) -> dict[str, float]:
    """How often the birth years of two people drawn from the two lists agree in each way."""
    left = listed.groupBy("birth_year").agg(F.sum("people").alias("n"))
    right = known.groupBy("birth_year").agg(F.sum("people").alias("m"))
    gaps = left.withColumn("gap", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
    near = (gaps.withColumn("birth_year", F.col("birth_year") + F.col("gap")).join(right, "birth_year")
            .agg(F.sum(F.when(F.col("gap") == 0, F.col("n").cast("double") * F.col("m"))).alias("same"),
                 F.sum(F.when(F.col("gap") != 0, F.col("n").cast("double") * F.col("m"))).alias("next")).first())
    of_all, with_year = 1.0, 1.0
    for side, count in ((left, "n"), (right, "m")):
        total = side.agg(F.sum(count), F.sum(F.when(F.col("birth_year").isNotNull(), F.col(count)))).first()
        of_all, with_year = of_all * (total[0] or 0), with_year * (total[1] or 0)
    same, following = near["same"] or 0.0, near["next"] or 0.0
    counts = {"unknown": of_all - with_year, "same": same, "next": following, "other": with_year - same - following}
    return {way: count / max(of_all, 1.0) for way, count in counts.items()}


def learn_odds(pairs: dict[tuple[int, str], float], by_chance: dict[str, float]) -> dict[tuple[int, str], float]:
    """The odds that a pair is one person, for each (letters apart, agreement of years).

    ``pairs`` counts the compared pairs of each kind.  Expectation maximisation
    starts from close names with fitting years and then estimates in turn which
    pairs belong together and how often such pairs agree in each way.  Years of
    different people agree as often as ``by_chance`` says.
    """
    belongs = {kind: 0.9 if kind[0] <= 1 and kind[1] != "other" else 0.1 for kind in pairs}
    odds: dict[tuple[int, str], float] = {}
    for _ in range(LEARNING_ROUNDS):
        # A little of every kind, so that nothing is held impossible.
        one, two, years = defaultdict(lambda: 0.1), defaultdict(lambda: 0.1), defaultdict(lambda: 0.1)
        for (apart, way), count in pairs.items():
            share = belongs[apart, way]
            one[apart] += count * share
            years[way] += count * share
            two[apart] += count * (1 - share)
        matched, others, dated = sum(one.values()), sum(two.values()), sum(years.values())
        for apart, way in pairs:
            same_person = one[apart] * years[way] / dated
            odds[apart, way] = same_person / (two[apart] * max(by_chance[way], 1 / (matched + others)))
            belongs[apart, way] = odds[apart, way] / (1 + odds[apart, way])
    return odds


def link_people(listed: DataFrame, people: DataFrame, least: float = 0.5) -> DataFrame:
    """The person of the catalogue that each record of an outside list most likely is.

    ``listed`` has the columns record_id, name and birth_year; ``people`` has
    nconst, primary_name and birth_year.  Returns record_id, nconst and
    match_probability for every record, the last two NULL where no person
    reaches the probability ``least``.  People who share name and year are
    compared as one and share the probability, so common names don't multiply.
    """
    records = listed.select("record_id", "birth_year", normalized("name").alias("name"))
    records = stored(records, "linkage")
    named = records.where("name != ''").groupBy("name", "birth_year").agg(F.count("*").alias("people"))
    known = stored(people.select("nconst", "birth_year", normalized("primary_name").alias("name")).where("name != ''")
                   .groupBy("name", "birth_year").agg(F.min("nconst").alias("nconst"), F.count_distinct("nconst").alias("people")), "linkage")
    names = similar_names(named.select("name").distinct(), known.select("name").distinct())
    mine = named.select(F.col("name").alias("listed_name"), F.col("birth_year").alias("listed_year"), F.col("people").alias("records"))
    compared = stored(mine.join(names, "listed_name").join(known, "name")
                      .withColumn("years", year_agreement(F.col("listed_year"), F.col("birth_year"))), "linkage")

    # At most three distances times four ways to agree.
    kinds = compared.groupBy("apart", "years").agg(F.sum(F.col("records").cast("double") * F.col("people")).alias("n")).collect()
    odds = learn_odds({(r["apart"], r["years"]): r["n"] for r in kinds}, chance_agreement(named, known))
    learned = people.sparkSession.createDataFrame([(*kind, value) for kind, value in odds.items()], "apart int, years string, odds double")
    best = (compared.join(F.broadcast(learned), ["apart", "years"]).groupBy("listed_name", "listed_year")
            .agg(F.sum(F.col("odds") * F.col("people")).alias("all_odds"), F.max("odds").alias("odds"),
                 F.min_by("nconst", F.struct(-F.col("odds"), "nconst")).alias("nconst"))
            .withColumn("match_probability", F.col("odds") / (1 + F.col("all_odds"))).where(F.col("match_probability") >= least))
    same = (F.col("name") == F.col("listed_name")) & F.col("birth_year").eqNullSafe(F.col("listed_year"))
    return records.join(best, same, "left").select("record_id", "nconst", "match_probability")
