"""Personal data in texts: fixed patterns, and contexts learned from what they find.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.
They are seeds: the words before them are candidate contexts.  Contexts and the
values they introduce form a graph that Spark scores in rounds, a context by
its values and a value by its contexts.  Contexts that nearly always introduce
personal data are trusted, and looser patterns then find identifiers after
them that the strict ones miss, such as ``jo(at)example.com``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import bound_batches
from marquee.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The second branch steps over a run of digits at which no address starts.
IP = re.compile(r"([0-9]++\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looser forms, believed only after a trusted context.
LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}){0,5}"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![0-9A-Fa-f:])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9(.-])\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,4}){2,4}(?![0-9])"),
}
WORD = re.compile(r"[^\s]+")
# Characters before a value in which its context is looked for.
CONTEXT = 80

SPAN = "struct<kind: string, start: int, end: int>"
FOUND = f"struct<spans: array<{SPAN}>, seen: array<struct<kind: string, start: int, end: int, seed: boolean, value: string, contexts: array<struct<context: string, others: double>>>>>"


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses.  Each @ is looked at once, so long words without one cost nothing."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            last = domain.end()
        else:
            last = at + 1
        at = text.find("@", last)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start.  A match that fails its check is dropped, not tried again."""
    spans = [("email", *span) for span in email_spans(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[1].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def contexts(text: str, starts: list[int]) -> list[list[dict]]:
    """For each value's start in a lower-case text: the last word and the last two words before it.

    ``others`` counts the places of the text where the same words introduce
    something else, shared among the values that they do introduce.
    """
    own = []
    for start in starts:
        words = [m.start() for m in WORD.finditer(text, max(0, start - CONTEXT), start)][-2:]
        own.append([text[word:start] for word in reversed(words)])
    uses = Counter(chain.from_iterable(own))
    others = {context: max(0, text.count(context) - n) / n for context, n in uses.items()}
    return [[{"context": " ".join(c.split()), "others": others[c]} for c in found] for found in own]


def scan(text: str | None) -> dict:
    """Strict spans of a text, and all strict and loose values with their contexts."""
    spans = strict_spans(text or "")
    seen = [(*span, True) for span in spans]
    if text:
        taken = sorted((start, end) for _, start, end in spans)
        for kind, pattern in LOOSE.items():
            if kind == "email" and "@" not in text and "at" not in text:
                continue
            i = 0
            for m in pattern.finditer(text):
                start, end = m.span()
                while i < len(taken) and taken[i][1] <= start:
                    i += 1
                if i == len(taken) or taken[i][0] >= end:
                    seen.append((kind, start, end, False))
    lower = text.lower() if seen else ""
    if seen and len(lower) != len(text):  # a few letters become two; the places of all must stay
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return {"spans": [{"kind": k, "start": a, "end": b} for k, a, b in spans],
            "seen": [{"kind": k, "start": a, "end": b, "seed": seed, "value": lower[a:b], "contexts": own}
                     for (k, a, b, seed), own in zip(seen, contexts(lower, [x[1] for x in seen]), strict=True)]}


def scanned(text: Column) -> Column:
    """``scan`` of each text, as a struct column."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    context = pa.struct([("context", pa.string()), ("others", pa.float64())])
    seen = pa.struct([*span, ("seed", pa.bool_()), ("value", pa.string()), ("contexts", pa.list_(context))])
    both = pa.struct([("spans", pa.list_(span)), ("seen", pa.list_(seen))])

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array((scan(x.as_py()) for x in texts), both)

    return found(text)


def trusted_contexts(seen: DataFrame, rounds: int, least_seeds: int, trust: float) -> DataFrame:
    """(kind, context) of the contexts that nearly always introduce personal data.

    ``seen`` has kind, context, value, whether the value is a seed, and how
    often the context introduced something else (``others``).  A seed scores 1.
    Any other value scores what its best context scores, starting from 0.  A
    context scores the mean of its distinct values, where each other use and
    one more unknown value count as 0; so common words score next to nothing.
    """
    links = seen.groupBy("kind", "context", "value").agg(F.max("seed").alias("seed"), F.sum("others").alias("others"))
    # Only contexts with enough seeds can be trusted or lend a value a score.
    scored = links.groupBy("kind", "context").agg(
        F.sum(F.col("seed").cast("double")).alias("known"), (F.count("*") + F.sum("others")).alias("values"))
    scored = scored.where(F.col("known") >= least_seeds).withColumn("score", F.col("known") / (F.col("values") + 1))
    others = links.where(~F.col("seed")).select("kind", "context", "value")
    for _ in range(rounds):
        gained = (others.join(scored.select("kind", "context", "score"), ["kind", "context"])
                  .groupBy("kind", "value").agg(F.max("score").alias("score")))
        lent = others.join(gained, ["kind", "value"]).groupBy("kind", "context").agg(F.sum("score").alias("lent"))
        scored = (scored.join(lent, ["kind", "context"], "left")
                  .withColumn("score", (F.col("known") + F.coalesce("lent", F.lit(0.0))) / (F.col("values") + 1))
                  .drop("lent"))
    return scored.where(F.col("score") >= trust).select("kind", "context")


def find_private_data(documents: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = 3,
                      least_seeds: int = 8, trust: float = 0.8) -> DataFrame:
    """Personal data of every row as (key, spans, learned).

    Both are arrays of (kind, start, end) in code points, end exclusive:
    ``spans`` what the strict patterns find, by kind and start, and ``learned``
    what trusted contexts add, never overlapping a strict span.  A context is trusted with at least
    ``least_seeds`` distinct strict values and a score of ``trust``.

    Null and empty texts have no spans, and an empty table gives an empty
    result.  Repeated rows and rows with a null key keep their own results.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    bound_batches(documents.sparkSession)
    # Texts are read once; only spans and contexts go on.
    found = (documents.select(F.col(key).alias("key"), scanned(F.col(text)).alias("found"))
             .select(F.monotonically_increasing_id().alias("row"), "key", "found.spans", "found.seen").checkpoint())
    seen = (found.select("row", F.explode("seen").alias("one")).select("row", "one.*")
            .withColumn("used", F.explode("contexts")).select("*", "used.*"))
    trusted = trusted_contexts(seen.select("kind", "context", F.xxhash64("value").alias("value"), "seed", "others"),
                               rounds, least_seeds, trust)
    span = F.struct("kind", "start", "end")
    learned = (seen.where(~F.col("seed")).join(trusted, ["kind", "context"], "left_semi")
               .groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("learned")))
    nothing = F.array().cast(f"array<{SPAN}>")
    return (found.select("row", "key", "spans").join(learned, "row", "left")
            .select(F.col("key").alias(key), "spans", F.coalesce("learned", nothing).alias("learned")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    @F.arrow_udf("string")
    def redacted(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for own, places in zip(texts, found, strict=True):
            own, parts, last = own.as_py(), [], 0
            for place in sorted(places.as_py() or [], key=lambda p: (p["start"], -p["end"])) if own else ():
                if place["start"] >= last:
                    parts += own[last:place["start"]], f"[{place['kind'].upper()}]"
                last = max(last, place["end"])
            out.append(own if own is None else "".join(parts) + own[last:])
        return pa.array(out, pa.string())

    return redacted(text, spans)
