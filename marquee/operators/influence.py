"""Scores of people on the credit graph, solved on blocks of people and titles.

People and titles are dealt into blocks.  A round sends each block of titles
one array for each block of people, with a number for each person credited in
both, and gets the sums over their titles back in the same order.  Which
people these are is worked out once, so no ids travel with the numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.blocks import ITSELF, PLACE_BITS, arrays, block_count, numbered, rows
from marquee.session import ensure_checkpoint_dir, stored, stored_by

PAIRS = "title_block int, people_block int, people binary, titles binary"
SENT = "title_block int, people_block int, numbers binary"
STATE = "people_block int, title_block int, numbers binary, step binary, worst double, least double, total double, people long"


def _lay_out(credits: pa.Table) -> pa.Table:
    """Credits of a block of titles as places of people by their block, and as (person, title) numbers."""
    block = credits["title_block"][0].as_py()
    title = credits["tconst"].combine_chunks().dictionary_encode().indices.to_numpy()
    number = credits["number"].to_numpy()
    with_others = np.bincount(title)[title] > 1
    title, number = title[with_others], number[with_others]
    people, person = np.unique(number, return_inverse=True)
    company = np.bincount(person, np.bincount(title)[title] - 1)
    credited = np.bincount(person)
    blocks, starts = np.unique(people >> PLACE_BITS, return_index=True)
    place = people & ((1 << PLACE_BITS) - 1)
    found = [(block, ITSELF, person.astype(np.int32).tobytes(), title.astype(np.int32).tobytes())] if len(people) else []
    for b, part in zip(blocks.tolist(), np.split(np.arange(len(people)), starts[1:]), strict=True) if len(people) else ():
        found.append((block, b, place[part].astype(np.int32).tobytes(), np.stack([company[part], credited[part]]).astype(float).tobytes()))
    return rows(PAIRS, found)


def _totals(pairs: pa.Table) -> pa.Table:
    """(company, credits) of each person of a block: their co-workers summed over titles, and their titles."""
    block = pairs["people_block"][0].as_py()
    places, counts = arrays(pairs, "title_block", "people", np.int32), arrays(pairs, "title_block", "titles", float)
    total = np.zeros((2, 1 + max(int(p.max()) for p in places.values())))
    for b, place in places.items():
        total[:, place] += counts[b].reshape(2, -1)
    return rows(STATE, [(block, ITSELF, total.tobytes(), None, None, None, total[0].sum(), int((total[0] > 0).sum()))])


def _send(state: pa.Table, pairs: pa.Table) -> pa.Table:
    """What a block of people tells each block of titles: the last step of the people credited there."""
    block = state["people_block"][0].as_py()
    step = np.frombuffer(state["step"][0].as_py(), np.float32)
    places = arrays(pairs, "title_block", "people", np.int32)
    return rows(SENT, [(b, block, step[place].tobytes()) for b, place in places.items()])


def _sum_over_titles(credits: pa.Table, sent: pa.Table) -> pa.Table:
    """Sum the numbers sent over each title, and these sums over each person's titles."""
    block = credits["title_block"][0].as_py()
    person, title = (np.frombuffer(credits[c][0].as_py(), np.int32) for c in ("people", "titles"))
    told = arrays(sent, "people_block", "numbers", np.float32)
    numbers = np.concatenate(list(told.values()))
    sums = np.bincount(person, np.bincount(title, numbers[person])[title]).astype(np.float32)
    ends = np.cumsum([len(part) for part in told.values()])
    return rows(SENT, [(block, b, part.tobytes()) for b, part in zip(told, np.split(sums, ends[:-1]), strict=True)])


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-5,
                      partitions: int | None = None) -> DataFrame:
    """PageRank on the people graph weighted by shared titles, without building pairs.

    With w(u, v) the number of titles crediting both u and v, a person's
    out-weight is W(u) = sum over u's titles of (people on the title - 1).
    People with W = 0 spread their score evenly over everyone; they all have
    the same score, ``base``, which is also what everyone else gets for nothing.

    For the others, x = score / W solves a symmetric system: (W + damping *
    titles) * x - damping * (x summed over the people of all their titles) = base.
    Scaled by its diagonal, its eigenvalues lie between (1 - damping) / (1 + damping)
    and 1, so Chebyshev steps nearly halve the error in each round, where passing
    scores on takes off 15 percent.

    No entry of the system's inverse is negative.  So if nobody's remainder is above
    ``tolerance`` * (base + (1 - damping) * W * least x), no score is wrong by more than
    about twice ``tolerance`` of its value; scaling the sum to 1 may double that.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = stored(edges.select("tconst", "nconst"), "influence")
    parts = partitions or block_count(edges)
    names = numbered(edges.select("nconst"), parts)
    n = names.count()
    credits = (edges.join(names, "nconst")
               .select(F.pmod(F.xxhash64("tconst"), F.lit(parts)).cast("int").alias("title_block"), "tconst", "number"))
    pairs = stored(credits.groupBy("title_block").applyInArrow(_lay_out, PAIRS), "influence")
    by_title = stored_by(pairs.where(F.col("people_block") == ITSELF), "title_block", "influence", parts)
    pairs = pairs.where(F.col("people_block") != ITSELF)
    totals = pairs.groupBy("people_block").applyInArrow(_totals, STATE).checkpoint()
    linked, weight = totals.agg(F.sum("people"), F.sum("total")).first()
    alone = n - (linked or 0)
    base = (1 - damping) / (n - damping * alone) if n else 0.0
    if not linked:
        return names.select("nconst", F.lit(base).alias("pagerank"))
    by_people = stored_by(pairs.select("people_block", "title_block", "people").unionByName(
        totals.select("people_block", "title_block", F.col("numbers").alias("people"))), "people_block", "influence", parts)

    lowest = (1 - damping) / (1 + damping)
    middle, reach = (1 + lowest) / 2, (1 - lowest) / 2

    def step(keep: float, add: float, least: float):
        def advance(pairs: pa.Table, told: pa.Table) -> pa.Table:
            block = pairs["people_block"][0].as_py()
            own = dict(zip(pairs["title_block"].to_pylist(), pairs["people"].to_pylist(), strict=True))
            company, credited = np.frombuffer(own.pop(ITSELF)).reshape(2, -1)
            known, diagonal = company > 0, np.where(company > 0, company + damping * credited, 1)
            sums, sent = np.zeros(len(company)), arrays(told, "title_block", "numbers", np.uint8)
            steps = dict(zip(told["title_block"].to_pylist(), told["step"].to_pylist(), strict=True))
            if ITSELF in sent:
                x, rest = sent.pop(ITSELF).view(float).reshape(2, -1)
                last = np.frombuffer(steps[ITSELF], np.float32).astype(float)
                for b, numbers in sent.items():
                    sums[np.frombuffer(own[b], np.int32)] += numbers.view(np.float32)
                x, rest = x + last, rest - diagonal * last + damping * sums
            else:
                x, last = np.where(known, 1 / weight, 0), 0
                rest = np.where(known, base - (1 - damping) * company / weight, 0)
            worst = np.abs(rest) / (base + (1 - damping) * least * company)
            following = (keep * last + add * rest / diagonal).astype(np.float32)
            return rows(STATE, [(block, ITSELF, np.stack([x, rest]).tobytes(), following.tobytes(), worst.max(), x[known].min(), (x * company).sum(), int(known.sum()))])
        return advance

    told = totals.select("people_block", "title_block", "numbers", "step").where("false")
    ratio, least = reach / middle, 0.0
    advance = step(0.0, 1 / middle, least)
    people = by_people.groupBy("people_block")
    places = by_people.where(F.col("title_block") != ITSELF).groupBy("people_block")
    while True:
        state = people.cogroup(told.groupBy("people_block")).applyInArrow(advance, STATE).checkpoint()
        worst, least, total = state.agg(F.max("worst"), F.min("least"), F.sum("total")).first()
        if worst < tolerance:
            break
        steps = state.select("people_block", "step").groupBy("people_block")
        sent = steps.cogroup(places).applyInArrow(_send, SENT)
        sums = by_title.groupBy("title_block").cogroup(sent.groupBy("title_block")).applyInArrow(_sum_over_titles, SENT)
        told = sums.withColumn("step", F.lit(None).cast("binary")).unionByName(
            state.select("title_block", "people_block", "numbers", "step"))
        following = 1 / (2 * middle / reach - ratio)
        advance = step(following * ratio, 2 * following / reach, max(least, 0.0))
        ratio = following

    scale = (1 - alone * base) / total

    def scores(pairs: pa.Table, state: pa.Table) -> pa.Table:
        company = np.frombuffer(arrays(pairs, "title_block", "people", np.uint8)[ITSELF]).reshape(2, -1)[0]
        x = np.frombuffer(state["numbers"][0].as_py()).reshape(2, -1)[0]
        known = np.flatnonzero(company)
        number = (state["people_block"][0].as_py() << PLACE_BITS) + known
        return pa.table({"number": number, "score": (x * company)[known] * scale})

    found = people.cogroup(state.groupBy("people_block")).applyInArrow(scores, "number long, score double")
    return names.join(found, "number", "left").select("nconst", F.coalesce("score", F.lit(base)).alias("pagerank"))
