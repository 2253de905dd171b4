"""Text operators against brute-force versions and the tokenizer libraries."""

import base64
import cProfile
import os
import pstats
import re
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import byte_bpe, languages, mixture, near_copies, private_data, repeats, token_count
from marquee.llm.pieces import SPLIT_PATTERN


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_sequences_are_removed(documents, texts):
    width, own = 20, {i: words(t) for i, t in texts}
    starts = Counter(tuple(w[k:k + width]) for w in own.values() for k in range(len(w) - width + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(documents, width=width).collect()}
    assert len(got) == len(texts)
    for i, w in own.items():
        gone = [any(starts[tuple(w[s:s + width])] > 1 for s in range(max(0, k - width + 1), k + 1) if s + width <= len(w))
                for k in range(len(w))]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), sum(gone))
        assert got[i]["kept"] == " ".join(x for x, g in zip(w, gone, strict=True) if not g)
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark, documents, texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library, more = Tokenizer.from_file(path), [(200, "a<|endoftext|><|endoftext|> b"), (201, "   \n\n  x..,, don't.")]
    rows = documents.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    got = rows.select("doc_id", token_count.token_count(F.col("text"), token_count.load_vocabulary(spark, path)).alias("n"))
    assert dict(map(tuple, got.collect())) == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in [*texts, *more]}


def test_encoding_equals_the_library_and_decodes(spark, documents, texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = token_count.load_vocabulary(spark, path)
    coded = documents.select("doc_id", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
    got = coded.select("*", byte_bpe.decode(F.col("ids"), vocabulary).alias("back")).collect()
    assert {r["doc_id"]: r["ids"] for r in got} == {i: library.encode_ordinary(t or "") for i, t in texts}
    assert {r["doc_id"]: bytes(r["back"]).decode() for r in got} == {i: t or "" for i, t in texts}


def test_white_space_of_all_kinds_is_split_as_in_the_libraries(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = byte_bpe.Encoder(file.read())
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), "rb") as file:
        counter = token_count.PieceCounter(file.read())
    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    coding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    texts = ["foo\n\u00a0\nbar", *map("".join, product(["a", ".", " ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\x85", "\x1c"], repeat=4))]
    assert [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts)] == coding.encode_ordinary_batch(texts)
    assert [counter.count(t) for t in texts] == [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]


def test_encoding_many_different_words_takes_few_steps_in_python(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = byte_bpe.Encoder(file.read())
    coding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    text = " ".join(map("".join, product(["than", "er", "ou", "ß", "wh", "iti", "q"], repeat=5)))  # made-up words
    profile = cProfile.Profile()
    encoded, = profile.runcall(encoder.encode, [text])
    assert np.frombuffer(encoded, np.int32).tolist() == coding.encode_ordinary(text)
    assert pstats.Stats(profile).total_calls < 7 ** 5


def test_texts_encoded_together_stay_apart(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encoder = byte_bpe.Encoder(file.read())
    coding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    texts = ["don'", "t", "we'l", "l", "", "it's'll 'd\n're''ve", "a ", " ", " b", "ü" * 200, "ü1", "2"]
    ids = coding.encode_ordinary_batch(texts)
    assert encoder.encode(texts) == [np.array(x, np.int32).tobytes() for x in ids]
    rows = spark.createDataFrame([*zip(ids, texts, strict=True), (None, "")], "ids array<int>, text string").coalesce(1)
    back = byte_bpe.decode(F.col("ids"), token_count.load_vocabulary(spark, path))
    assert [bytes(r["back"]).decode() for r in rows.select(back.alias("back")).collect()] == [*texts, ""]


def test_near_copies_equal_a_comparison_of_all_pairs(documents, texts):
    for shingle, percent in ((3, 85), (5, 80)):
        sets = {}
        for i, text in texts:
            w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets[i] = {tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set()
        root = {i: i for i in sets}
        for _ in sets:  # enough rounds for any chain
            for a in sets:
                for b in sets:
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        root[a] = root[b] = min(root[a], root[b])
            if all(root[root[i]] == root[i] for i in root):
                break
        got = near_copies.near_copies(documents, shingle=shingle, percent=percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
            i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_copies.near_copies(documents.limit(0)).count() == 0


def test_near_copies_of_missing_and_repeated_keys(spark):
    # Made up for the test: keys that several texts share, some without words.
    a, b = (" ".join(f"{name}{i}" for i in range(50)) for name in "ab")
    rows = [(1, ""), (1, a), (1, None), (2, a + " more"), (2, ""), (None, a), (None, b), (3, b), (3, a), (None, None), (3, b), (4, "")]
    for _ in range(3):
        rows = rows[4:] + rows[:4]
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        got = Counter(map(tuple, near_copies.near_copies(table).collect()))
        none = {(i, 0, i, True): n for i, n in ((1, 2), (2, 1), (None, 1), (4, 1))}
        assert got == Counter(none | {(1, 46, 1, True): 1, (2, 47, 1, False): 1, (None, 46, 1, False): 1, (3, 46, 1, False): 1,
                                      (None, 46, 3, False): 1, (3, 46, 3, True): 2})


def test_large_nodes_and_clusters_lose_no_link(documents, monkeypatch):
    whole = {tuple(r) for r in near_copies.near_copies(documents).collect()}
    monkeypatch.setattr(near_copies, "NODE_ROWS", 3)
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", 900)
    assert {tuple(r) for r in near_copies.near_copies(documents).collect()} == whole


def test_sets_looked_up_in_parts_lose_no_link(documents, monkeypatch):
    whole = {tuple(r) for r in near_copies.near_copies(documents).collect()}
    monkeypatch.setattr(near_copies, "LOOKED_UP", 700)
    assert {tuple(r) for r in near_copies.near_copies(documents).collect()} == whole


def test_shingles_of_many_texts_take_little_memory():
    # Made-up texts of 8 MB in all, as many as a task may get at once.
    draw = np.random.default_rng(2)
    texts = pa.array([" ".join(map(str, draw.integers(10**6, 10**7, 500))) for _ in range(2000)])
    tracemalloc.start()
    try:
        hashes, ends = near_copies.shingle_sets(texts, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.diff(ends).tolist() == [496] * 2000 and len(hashes) == ends[-1]
    assert peak < 6 * texts.nbytes


def test_pairs_at_the_threshold_are_found_in_large_nodes(spark, monkeypatch):
    # Every node with a pair counts as large, so all pairs go through the longest paths.
    monkeypatch.setattr(near_copies, "NODE_ROWS", 1)
    rows = [(2 * pair + side, " ".join([*(f"p{pair}x{i}" for i in range(89)), *(f"p{pair}s{side}x{i}" for i in range(11))]))
            for pair in range(1000) for side in (0, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copies.near_copies(table, shingle=1, percent=80).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i, _ in rows}


def test_rare_languages_are_learned(spark):
    # Made-up languages of one word each.
    rows = [(i, f"kato mira {i}", "aa") for i in range(2000)] + [(2000, "schung berein", "bb"), (None, "eauoi quent", "cc")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(languages.learn_languages(table, sample_rows=20)) == {"aa", "bb", "cc"}


def test_languages_of_held_out_texts(spark):
    # Made-up languages: words of their own syllables.
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["eau", "oi", "que", "ent"]}
    rows = [(i, " ".join(s[(i * k) % 4] + s[(i + k * k) % 4] + s[k % 4] for k in range(2, 30)), name)
            for i in range(60) for name, s in syllables.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = languages.learn_languages(table.where("doc_id % 5 != 0"))
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 %", None), (4, "ka" * 500_000, "aa")], table.schema)
    got = table.where("doc_id % 5 = 0").unionByName(odd).select("lang", languages.language(F.col("text"), learned).alias("x")).collect()
    assert all(r["x"]["lang"] == (r["lang"] or "und") and 0 <= r["x"]["score"] <= 1 for r in got)
    nothing = languages.learn_languages(table.limit(0))
    assert nothing == {} and table.select(languages.language(F.col("text"), nothing)["lang"]).distinct().collect() == [("und",)]


def test_mixture_meets_its_targets(documents, texts):
    got = mixture.mix_sources(documents, bin_rows=10).collect()
    assert sorted(got) == sorted(mixture.mix_sources(documents, bin_rows=10).collect())
    assert len(got) == len(texts) and {r["doc_id"]: r["size"] for r in got} == {i: len(words(t)) for i, t in texts}
    total = sum(r["size"] for r in got)
    by_source = {}
    for r in got:
        by_source.setdefault(r["source"], []).append(r)
        assert 0 <= r["copies"] <= 2
    targets = {s: rows[0]["target"] for s, rows in by_source.items()}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, rows in by_source.items():
        assert rows[0]["source_size"] == sum(r["size"] for r in rows)
        assert abs(sum(r["size"] * r["copies"] for r in rows) - targets[source]) <= max(r["size"] for r in rows)
    assert mixture.mix_sources(documents.limit(0)).count() == 0


def test_mixture_prefers_documents_by_their_odds(spark):
    # 400 texts of 4 words and 400 of 16; the square root of the size gives the long ones twice the odds.
    rows = [(i, "word " * (4 if i % 2 else 16), "s") for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = Counter()
    for seed in range(20):
        for r in mixture.mix_sources(table, share=0.5, seed=seed).collect():
            assert r["copies"] in (0, 1)
            drawn[r["size"]] += r["copies"]
    odds = {size: n / (20 * 400 - n) for size, n in drawn.items()}
    assert abs(odds[16] / odds[4] - 2) < 0.2
    # A source that is taken twice whole has nothing left for texts without words.
    empty = spark.createDataFrame([(i, "" if i % 2 else "a b", "s") for i in range(50)], table.schema)
    assert {r["copies"] for r in mixture.mix_sources(empty, share=2.0).collect()} <= {2}


def test_private_data_is_found_and_learned(spark):
    # All addresses and numbers are made up for the test.
    rows = [(i, f"some words, e-mail: user{i}@example.com and more") for i in range(20)]
    rows += [(100, "text e-mail: jo(at)example.com end"), (101, "see the jo(at)example.com end"), (102, None), (103, ""),
             (104, "call +1 (555) 010-2345 or 4539 1488 0343 6467, from 10.0.0.1 not 10.0.0.999"), (105, "9" * 100_000),
             (106, "a" * 100_000 + "@"), (107, "a@b@c.d%e@f.g 1.2.3.4.5.6.7.8")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = private_data.find_private_data(table)
    got = {r["doc_id"]: ([tuple(s) for s in r["spans"]], [tuple(s) for s in r["learned"]]) for r in found.collect()}
    assert got[0] == ([("email", 20, 37)], []) and got[100] == ([], [("email", 13, 30)])
    assert all(got[i] == ([], []) for i in (101, 102, 103, 105, 106))
    assert got[104][0] == [("ip", 52, 60), ("card", 26, 45), ("phone", 5, 22)]
    assert got[107][0] == [("email", 2, 7), ("email", 7, 13), ("ip", 14, 21), ("ip", 22, 29)]
    clean = table.join(found, "doc_id").select("doc_id", private_data.redact(F.col("text"), F.concat("spans", "learned")))
    assert dict(map(tuple, clean.collect()))[104] == "call [PHONE] or [CARD], from [IP] not 10.0.0.999"
    assert private_data.find_private_data(table.limit(0)).count() == 0
