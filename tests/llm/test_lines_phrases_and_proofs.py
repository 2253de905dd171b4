"""Shared lines, collocations and the manifest against brute-force versions."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import collocations, line_copies, manifest

BLANK = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def hashed(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def pages(spark):
    """(doc_id, text) with lines that few, many and a third of all documents hold, and odd rows."""
    common, rare = "The same line stands at the top of very many pages", "A line that is long enough but stands on four pages only"
    rows = [(i, "\n".join(([common.upper() if i % 2 else f"\t{common} "] if i % 3 else []) + ([rare] if i < 4 else [])
                          + [f"own line {i} {'x' * 40}"] * (i % 3) + (["é" * 39, common[:39]]) + ([common] if i % 5 == 0 else [])))
            for i in range(300)]
    return rows + [(300, None), (301, ""), (302, "\n\n"), (None, common), (5, common), (5, common), (303, f"{common}\r\n{common}")]


def test_shared_lines_stay_in_the_last_document_only(spark, pages):
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(BLANK))
    for i, text in pages:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(-1 if i is None else i)
    expected = []
    for i, text in pages:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    table = spark.createDataFrame([(*row, 1, "mine") for row in pages], "doc_id long, text string, line int, keep string")
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is not None, *r))
    for partitions in (1, 7):
        got = line_copies.remove_shared_lines(table.repartition(partitions)).drop("keep").collect()
        assert order(map(tuple, got)) == order(expected)
    assert line_copies.remove_shared_lines(table.limit(0)).count() == 0


def test_a_line_that_fills_several_partitions_is_counted_as_one():
    import pyarrow as pa

    def part(number, rows):
        hashes, docs = zip(*rows, strict=True)
        return [pa.RecordBatch.from_pydict({"part": [number] * len(own), "hash": [h for h, _ in own], "doc": [d for _, d in own]})
                for own in (rows[:2], rows[2:]) if own] if hashes and docs else []

    # Hash 5 has documents 1 to 5 over three partitions, and 1 keeps it.
    parts = [[(4, 9), (5, 1), (5, 1)], [(5, 2), (5, 2), (5, 3)], [(5, 4), (5, 5), (6, 1), (6, 2)]]
    borders = {0: [line_copies.Border(5, 0, 4)], 1: [line_copies.Border(5, 1, 2)], 2: [line_copies.Border(5, 3, 0)]}
    lost = [[(h, d) for batch in line_copies.lost_lines(iter(part(n, rows)), borders, 5)
             for h, d in zip(batch["hash"].to_pylist(), batch["doc"].to_pylist(), strict=True)] for n, rows in enumerate(parts)]
    assert lost == [[], [(5, 2), (5, 2), (5, 3)], [(5, 4), (5, 5)]]


def strongest(rows, longest, least, covered, top):
    """Collocations by counting every phrase: (lang, rank, phrase, a, l, r, n, score)."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    for lang, counts in found.items():
        several = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in several.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= covered * several[p[i:i + n]]}
        scored = []
        for p, a in several.items():
            score, cut = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        yield from ((lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                    for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top]))


def test_collocations_equal_a_count_of_all_phrases(documents, texts, monkeypatch):
    langs = dict(documents.select("doc_id", "lang").collect())
    rows = [(langs[i], t) for i, t in texts]
    for chunk, longest, least, covered, top in ((4_000_000, 3, 10, 50, 2000), (900, 3, 10, 50, 40), (900, 4, 3, 80, 2000)):
        monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk)
        got = collocations.collocations(documents, longest=longest, least=least, covered=covered, top=top)
        assert sorted(map(tuple, got.collect())) == sorted(strongest(rows, longest, least, covered, top))
    assert collocations.collocations(documents.limit(0)).count() == 0


def test_hashes_are_found_among_wanted_ones():
    some = lambda *values: np.array(values, np.uint64)
    top = 2**64 - 1
    assert collocations.among(some(0, 3, 4, 4, 9, top), some(3, 4, 8)).tolist() == [False, True, True, True, False, False]
    assert collocations.among(some(0, top), some(0, top)).tolist() == [True, True]
    assert collocations.among(some(0, 5), some()).tolist() == [False, False]
    assert collocations.among(some(), some(5)).tolist() == []


def test_only_phrases_that_may_be_frequent_are_counted():
    some = lambda *values: np.array(values, np.uint64)
    # Of hashes sent up to twice: 1 comes four times, 2 three times, 3 twice from one chunk, which may hold it more often.
    sent = [some(1, 2, 9), some(1, 2, 3, 3), some(1, 2), some(1), some()]
    asked = collocations.worth_counting(sent, some(1, 2, 3, 7), 2, 4)
    assert [own.tolist() for own in asked] == [[1], [1, 3], [1], [1], []]
    assert [own.tolist() for own in collocations.worth_counting(sent, some(), 2, 4)] == [[]] * 5
    assert [own.tolist() for own in collocations.worth_counting(sent, some(1, 9), 1, 1)] == [[1, 9], [1], [1], [1], []]


def grown(nodes):
    """Root of a tree, and for each node the siblings before and after it on every level."""
    steps, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), manifest.FAN)
        for start in runs:
            run = nodes[start:start + manifest.FAN]
            for place, leaf in ((p, x) for p in range(len(run)) for x in held[start + p]):
                steps[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
        held = [sum(held[start:start + manifest.FAN], []) for start in runs]
        nodes = [hashed("".join(nodes[start:start + manifest.FAN])) for start in runs]
    return nodes[0], steps


def test_manifest_equals_trees_built_level_by_level(documents, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 1)  # several rounds even for small trees
    fields = ["doc_id", "text", "source"]
    spell = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for r in documents.unionByName(documents.where("doc_id = 5")).collect():
        trees[r["lang"]].append((r["doc_id"], hashed("".join(spell(r[f]) for f in fields))))
    names = sorted(trees, key=lambda n: (n is not None, n))
    built = [grown([leaf for _, leaf in sorted(trees[n])]) for n in names]
    root, above = grown([subroot for subroot, _ in built])
    expected = [(i, leaf, subroot, root, [*own, *top]) for name, (subroot, steps), top in zip(names, built, above, strict=True)
                for (i, leaf), own in zip(sorted(trees[name]), steps, strict=True)]
    proved = manifest.manifest(documents.unionByName(documents.where("doc_id = 5")), fields, altered=F.sha2("text", 256))
    got = proved.withColumn("again", manifest.root_of(F.col("leaf"), F.col("path"))).withColumn(
        "wrong", manifest.root_of(F.col("altered"), F.col("path"))).collect()
    cut = lambda s: (s["siblings"][:64 * s["place"]], s["siblings"][64 * s["place"]:])
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], [*map(cut, r["path"])]) for r in got) == sorted(expected)
    assert all(r["again"] == root != r["wrong"] for r in got)
    assert manifest.manifest(documents.limit(0), fields).count() == 0


def test_places_in_the_log_are_those_of_the_nodes():
    for leaves, levels in product((1, 2, 7, 8, 9, 63, 64, 65, 130, 512, 513), (0, 1)):
        height = manifest.levels(leaves) + levels * (leaves > 1)
        names = [f"{i:064d}" for i in range(leaves)]
        log, level = manifest.build_log(names, height), names
        for n in range(height + 1):
            assert [log[manifest.log_place(n, m, leaves, height)] for m in range(len(level))] == level
            level = [hashed("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
