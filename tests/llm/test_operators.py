"""Each training-text operator against a plain version of itself, an exact round trip or held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from umbral.llm import language_id, order_minhash, quality, simhash
from umbral.llm.bpe import SPLIT, BytePairEncoder, bpe_decode, bpe_encode, bpe_encode_and_decode
from umbral.llm.chunks import ChunkEncoder, _newest, newest
from umbral.llm.common import fold_of, stored
from umbral.llm.components import connected_components
from umbral.llm.exact_dedup import deduplicate
from umbral.llm.line_dedup import drop_shared_lines, may_be_among
from umbral.llm.mixing import key_bin, mix, mixed, source_targets
from umbral.llm.neighbours import span_of, with_next
from umbral.llm.simhash import near_duplicates, one_of_each_group
from umbral.llm.token_files import read_token_files, write_token_files
from umbral.llm.warc import read_warc, write_warc

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
LIBRARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, key int, print string, lines string"


def words(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(n))


LONG = "\n".join(words(k, 12) for k in range(300))
PASSAGE = words(900, 60)
TEXTS = [
    (1, words(1, 80)),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, words(1, 80)),
    (6, words(1, 80) + " x"),
    (7, LONG),
    (8, "Ünïcödé 日本語  double  spaces\n\nend "),
    (9, f"{words(9, 20)}\n{PASSAGE}\n{words(10, 20)}"),
    (10, f"{words(11, 20)}\n{PASSAGE}\n{words(12, 20)}"),
    (11, "a" * 3000),
    (None, words(13, 9)),
    (3, ""),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "xx" if i else None, f"s{i % 3}" if i else None, 0, "i", 1, "p", "l") for i, t in TEXTS]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_a_second_vocabulary_replaces_the_first():
    made = []
    make = lambda name: lambda: made.append(name) or name
    assert [newest(name, make(name)) for name in "aabba"] == list("aabba")
    assert made == ["a", "b", "a"] and len(_newest) == 1


def test_encoding_and_decoding_in_one_evaluation(spark, docs):
    for row in docs.select("text", bpe_encode_and_decode(spark, RANKS, F.col("text")).alias("both"), bpe_encode(spark, RANKS, F.col("text")).alias("ids")).collect():
        assert row["both"]["decoded"] == (row["text"] or "").encode() and row["both"]["ids"] == row["ids"]


def test_bpe_equals_the_library_on_any_text():
    with open(RANKS, "rb") as f:
        ranks = f.read()
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}, special_tokens={})
    rnd = random.Random(7)
    texts = [t or "" for _, t in TEXTS] + ["don't 's", "ab" * 900, "".join(rnd.choice("abcdehst") for _ in range(3000))]
    texts += ["".join(rnd.choice(" \n\tab's1.é,|*") for _ in range(rnd.randint(0, 60))) for _ in range(1000)]
    texts += ["".join(rnd.choice("  \n\n\t\u3000\x1fab.") for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    own = BytePairEncoder(ranks)
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(pa.array(texts))] == [plain.encode_ordinary(t) for t in texts]


def test_texts_are_encoded_a_few_megabytes_at_a_time():
    with open(RANKS, "rb") as f:
        own = BytePairEncoder(f.read())
    text = "one two, three. " * 20_000
    parts = list(own.encode_lists(pa.array([text] * 40)))
    assert len(parts) > 4 and sum(map(len, parts)) == 40
    assert {x for part in parts for x in own.decode(part).to_pylist()} == {text.encode()}


def test_word_cache_stays_within_its_limit():
    asked = []

    def encode_new(texts):
        asked.extend(texts.to_pylist())
        return pa.array([t.encode("utf-32-le") for t in texts.to_pylist()], pa.binary())

    encoder = ChunkEncoder(encode_new, limit=50)
    for i in range(30):
        text = " ".join(["often,", *(f"w{i}x{k}" for k in range(20)), "l" * 100])
        assert [ids.decode("utf-32-le") for part in encoder.encode(pa.array([text, None])) for ids in part.to_pylist()] == [text, ""]
        assert len(encoder.known) == len(encoder.ids) <= 50
    assert asked.count("often") == 1 and asked.count(" " + "l" * 100) == 30


def test_bpe_decodes_to_the_same_bytes(spark, docs, empty):
    both = lambda df: df.withColumn("ids", bpe_encode(spark, RANKS, F.col("text"))).withColumn("back", bpe_decode(spark, RANKS, F.col("ids")))
    rows = both(docs).collect()
    assert len(rows) == len(TEXTS)
    assert all(bytes(r["back"]) == (r["text"] or "").encode() for r in rows)
    assert both(empty).count() == 0


def test_token_files_hold_every_document_in_order(docs, empty):
    library = Tokenizer.from_file(LIBRARY)
    want = sorted((i is not None, i or 0, library.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in TEXTS)
    rows = sorted(read_token_files(write_token_files(docs, LIBRARY)).collect(), key=lambda r: r["start"])
    assert [(r["id"] is not None, r["id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == want
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(w[2]) for w in want[:-1]]).tolist()
    assert read_token_files(write_token_files(empty, LIBRARY)).count() == 0


def test_golay_keys_find_every_pair_within_four_bits(spark):
    rnd = random.Random(1)
    prints = set()
    for _ in range(60):
        own = rnd.getrandbits(64)
        prints |= {own} | {own ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 5))) for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {(a, b) for a in signed for b in signed if a < b and (a ^ b & (1 << 64) - 1 if a >= 0 and b >= 0 else (a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert {tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "print bigint")).collect()} == want


def test_tables_of_fuzzy_keys_are_not_broadcast(spark):
    # A key table has some twenty rows or more a fingerprint, so it outgrows the driver while the fingerprints still look small.
    pairs = simhash.near_pairs(stored(spark.createDataFrame([(1,), (3,)], "print bigint"), "prints"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [(1, 3)]


def test_near_duplicates_link_over_others_and_leave_one(docs, empty):
    found = {(r[0], r[2]) for r in near_duplicates(docs).collect()}
    assert {(1, 1), (5, 1), (2, 2), (3, 2), (4, 2)} <= found
    assert (7, 7) in found
    left = [r["doc_id"] for r in one_of_each_group(docs).collect()]
    assert len(left) == len(set(left))
    assert {1, 2, 7, None} <= set(left)
    assert not {3, 4, 5} & set(left)
    assert near_duplicates(empty).count() == 0


def test_different_texts_without_or_under_one_id_all_stay(spark):
    rows = [(None, words(k, 40)) for k in range(60, 65)] + [(7, words(k, 40)) for k in range(65, 68)]
    again = [(None, words(60, 40)), (7, words(65, 40)), (8, words(66, 40)), (None, words(67, 40))]
    left = one_of_each_group(spark.createDataFrame(rows + again, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, rows))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5, 5), (2, 1)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    roots = {}
    for r in rows:
        roots.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(len, roots.values())) == [50, 61]


def test_exact_duplicates_keep_the_largest_id(spark, docs, empty, scratch):
    docs.write.parquet(f"{scratch}/docs")
    rows = deduplicate(spark, f"{scratch}/docs").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        group = [i for i, t in TEXTS if hashlib.sha256((t or "").encode()).hexdigest() == r["digest"]]
        assert r["group_size"] == len(group)
        assert r["keep_id"] == max((i for i in group if i is not None), default=None)
    assert sum(r["kept"] for r in rows) == len({t or "" for _, t in TEXTS})
    empty.write.parquet(f"{scratch}/none")
    assert deduplicate(spark, f"{scratch}/none").count() == 0


def test_exact_duplicates_go_on_from_the_state(spark, scratch):
    one = lambda i: spark.createDataFrame([(i, "same text")], "doc_id bigint, text string")
    one(1).write.parquet(f"{scratch}/docs")
    assert deduplicate(spark, f"{scratch}/docs", folder=f"{scratch}/state").first()["group_size"] == 1
    one(2).write.mode("append").parquet(f"{scratch}/docs")
    assert {tuple(r)[:4] for r in deduplicate(spark, f"{scratch}/docs", folder=f"{scratch}/state").collect()} == {(1, 2, 2, False), (2, 2, 2, True)}


def test_exact_duplicates_after_files_were_replaced_or_removed(spark, scratch):
    def found(mode, *rows):
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1).write.mode(mode).parquet(f"{scratch}/docs")
        return {tuple(r)[:4] for r in deduplicate(spark, f"{scratch}/docs", folder=f"{scratch}/state").collect()}

    rows = [(1, "same text"), (2, "same text"), (3, "another")]
    want = {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)}
    assert found("append", *rows) == want
    assert found("overwrite", *rows) == want
    assert found("overwrite", rows[0], rows[2]) == {(1, 1, 1, True), (3, 3, 1, True)}
    assert found("append", (4, "another")) == {(1, 1, 1, True), (3, 4, 2, False), (4, 4, 2, True)}


def test_shared_passage_leaves_the_later_document_only(docs, empty):
    rows = {r["doc_id"]: r for r in drop_shared_lines(docs).collect()}
    assert PASSAGE in rows[9]["text"]
    assert rows[10]["text"] == f"{words(11, 20)}\n{words(12, 20)}"
    assert rows[10]["deleted_lines"] == [1]
    assert rows[5]["text"] == ""
    assert rows[1]["text"] == words(1, 80)
    assert rows[7]["text"] == LONG
    assert rows[2]["text"] is None
    assert drop_shared_lines(empty).count() == 0


def test_lines_in_another_order_and_short_ones_stay(spark):
    a, b, c = (words(k, 20) for k in (21, 22, 23))
    rows = [(1, f"{a}\n{b}\n{c}\nshort line"), (2, f"{c}\n{a}\n{b}"), (3, f"new\nshort line\n{words(5, 9)}")]
    texts = {r[0]: r[1] for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", "text").collect()}
    assert texts == {1: rows[0][1], 2: c, 3: rows[2][1]}


def test_passage_goes_though_other_documents_have_its_lines_earlier(spark):
    short = [words(k, 8) for k in range(30, 36)]
    a, b, c = (words(k, 20) for k in (21, 22, 23))
    rows = [(k, f"{line}\n{words(40 + k, 20)}") for k, line in enumerate(short[::2])]
    rows += [(10, "\n".join(short)), (11, "\n".join([words(50, 20), *short, words(51, 20)])), (12, "\n".join(short))]
    rows += [(20, f"{a}\n{b}\n{c}"), (21, f"{c}\n{a}\n{b}"), (22, f"{c}\n{a}\n{b}")]
    texts = {r[0]: r[1] for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", "text").collect()}
    assert texts == dict(rows) | {11: f"{words(50, 20)}\n{words(51, 20)}", 12: "", 21: c, 22: ""}


def cut_texts(spark, rows):
    return {r["doc_id"]: r["text"] for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}


def test_passage_goes_if_only_a_later_holder_has_it_in_that_order(spark):
    a, b, c = (words(k, 20) for k in (21, 22, 23))
    new = words(52, 20)
    rows = [(1, f"{a}\n{b}\n{c}"), (2, f"{c}\n{a}\n{b}"), (3, f"{c}\n{a}\n{b}\n{new}")]
    assert cut_texts(spark, rows) == {1: rows[0][1], 2: c, 3: new}


def test_copies_in_a_script_without_spaces_go(spark):
    rnd = random.Random(5)
    text = "".join(chr(rnd.randint(0x4E00, 0x9FFF)) for _ in range(3000))
    assert cut_texts(spark, [(1, text), (2, text), (3, text[:30]), (4, text[:30])]) == {1: text, 2: "", 3: text[:30], 4: text[:30]}


def test_different_texts_under_one_id_lose_only_their_own_lines(spark):
    passage, other = words(60, 30), words(61, 30)
    rows = [(1, passage), (2, f"{passage}\n{words(62, 9)}"), (2, f"{other}\n{words(63, 9)}"), (2, other)]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id = 2")
    assert {r["text"] for r in found.collect()} == {words(62, 9), rows[2][1], other}


def test_only_lines_of_passages_that_an_earlier_document_has_are_deleted(spark):
    """Every deleted line lies in a stretch of 15 words or more that stands in an earlier document too."""
    rnd = random.Random(6)
    pool = [words(k, rnd.randint(1, 12)) for k in range(70, 82)]
    rows = [(k, "\n".join(rnd.choice([*pool, "", words(1000 + k, 6)]) for _ in range(rnd.randint(0, 14)))) for k in range(80)]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    filled = {k: [(n, line) for n, line in enumerate(text.split("\n")) if line] for k, text in rows}
    assert sum(len(r["deleted_lines"]) for r in found) > 50
    for r in found:
        lines = filled[r["doc_id"]]
        earlier = ["\n".join(["", *(line for _, line in filled[k]), ""]) for k in range(r["doc_id"])]
        allowed = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                stretch = [line for _, line in lines[i:j]]
                if sum(len(line.split()) for line in stretch) >= 15 and any("\n".join(["", *stretch, ""]) in e for e in earlier):
                    allowed.update(n for n, _ in lines[i:j])
        assert set(r["deleted_lines"]) <= allowed
        assert r["text"] == "\n".join(line for n, line in enumerate(dict(rows)[r["doc_id"]].split("\n")) if n not in r["deleted_lines"])


def test_filter_lets_no_key_pass_unseen(spark):
    rows = spark.range(5000).selectExpr("id", "xxhash64(id) AS h")
    for bitmaps, most in ((2048, 1700), (1, 2200)):
        flagged = may_be_among(rows, rows.where("id % 3 = 0").selectExpr("h AS key"), F.col("h"), "may", bitmaps).where("may")
        assert flagged.where("id % 3 = 0").count() == 1667
        assert flagged.count() <= most


def test_order_fingerprint_follows_order_and_copies(spark):
    text = words(1, 200)
    half = text.split()
    variants = {"same": text, "one word": text + " more", "swapped": " ".join(half[100:] + half[:100]), "sorted": " ".join(sorted(half)), "other": words(2, 200), "empty": ""}
    df = spark.createDataFrame([(k, text, v) for k, v in variants.items()], "k string, a string, b string")
    signed = df.select("k", order_minhash.order_minhash(F.col("a")).alias("a"), order_minhash.order_minhash(F.col("b")).alias("b"))
    near = {r[0]: r[1] for r in signed.select("k", order_minhash.likeness(F.col("a"), F.col("b"))).collect()}
    assert near["same"] == 1
    assert near["one word"] > 0.8
    assert 0.2 < near["swapped"] < near["one word"]  # the same pieces, half of the pairs in another order
    assert near["sorted"] < 0.1
    assert near["other"] == near["empty"] == 0


def test_order_fingerprint_of_short_texts_follows_order(spark):
    texts = [words(k, 20).split() for k in range(100, 160)]
    df = spark.createDataFrame([(" ".join(t), " ".join(t[10:] + t[:10])) for t in texts], "a string, b string")
    signed = df.select(order_minhash.order_minhash(F.col("a")).alias("a"), order_minhash.order_minhash(F.col("b")).alias("b"))
    near = signed.select(F.avg(order_minhash.likeness(F.col("a"), F.col("b")))).first()[0]
    assert 0.2 < near < 0.45


def test_next_row_goes_round(spark):
    ids = [0, 1, 255, 256, 300, 5000, 5001]
    df = spark.createDataFrame([(i,) for i in ids], "n bigint")
    found = {r["n"]: r["next"]["n"] for r in with_next(df, "n", ["n"], {}).collect()}
    assert found == dict(zip(ids, [ids[-1], *ids[:-1]], strict=True))


def test_spans_of_sparse_keys_are_few_and_even(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("n"))
    spans = keys.groupBy(span_of(keys, "n").alias("span")).agg(F.count("*").alias("rows"), F.min("n").alias("low"), F.max("n").alias("high")).orderBy("span").collect()
    assert 500 < len(spans) <= 1024
    assert max(s["rows"] for s in spans) < 100
    assert all(a["high"] < b["low"] for a, b in zip(spans, spans[1:]))
    ids = sorted(r["n"] for r in keys.limit(500).collect())
    found = {r["n"]: r["next"]["n"] for r in with_next(spark.createDataFrame([(i,) for i in ids], "n bigint"), "n", ["n"], {}).collect()}
    assert found == dict(zip(ids, [ids[-1], *ids[:-1]], strict=True))


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sizes = {None: 1000, "a": 10, "b": 10, "c": 10, "d": 500, "e": 0}
    found = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()}
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(["a", "b", "c", "d", "e", None])}
    want, open_ = {}, set(sizes)
    while open_:
        unit = (sum(sizes.values()) - sum(want.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] if over else unit * weight[s] for s in over or open_}
        open_ -= over or open_
    assert found == pytest.approx(want)


def test_no_bin_of_keys_is_large_at_any_quality(spark):
    for weight in (0.1, 0.5, 1.0):
        keys = spark.range(20_000).select((-F.log((F.col("id") + 0.5) / 20_000) / weight).alias("key"))
        bins = keys.groupBy(key_bin(F.col("key")).alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("bin").collect()
        assert max(b["n"] for b in bins) < 20_000 / 1000
        assert all(a["high"] < b["low"] for a, b in zip(bins, bins[1:]))


def test_mix_reaches_targets_and_repeats_itself(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.col("id").cast("int") % 40).alias("text"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"))
    first, again = (sorted(map(tuple, mix(many).select("doc_id", "source_size", "target", "copies", "taken").collect())) for _ in range(2))
    assert first == again
    assert max(r[3] for r in first) <= 3
    for size, target in {r[1:3] for r in first}:  # the sources differ in size
        assert sum(r[4] for r in first if r[1] == size) == pytest.approx(target, abs=20)
    assert mix(docs).count() == len(TEXTS)
    assert set(mixed(docs).columns) == set(docs.columns)
    assert mix(empty).count() == 0


def test_mix_selects_like_a_plain_sort_by_key(spark):
    rows = [(i % 70 or None, words(i % 90, i % 13), f"s{i % 3}" if i % 5 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weight = F.when(F.length("text") % 2 == 0, 0.2).otherwise(0.0)
    chance = (F.pmod(F.xxhash64(F.lit(1), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / 2.0**52
    keyed = docs.select("source", "doc_id", (-F.log(chance) / F.greatest(weight, F.lit(0.01))).alias("key"), F.size(F.filter(F.split("text", " "), lambda w: w != "")).alias("size")).collect()
    got = mix(docs, quality=weight).collect()
    targets = {r["source_size"]: r["target"] for r in got}
    want = []
    for source in {r["source"] for r in keyed}:
        own = sorted((r["key"], r["size"], r["doc_id"]) for r in keyed if r["source"] == source)
        total, before = sum(size for _, size, _ in own), 0
        epochs = int(targets[total] / total + 1e-12)
        for _, size, i in own:
            want.append((str(i), size, epochs + (before + size / 2 < targets[total] - epochs * total)))
            before += size
    sized = lambda found: sorted(x for x in found if x[1])  # rows without words may go either way
    assert sized((str(r["doc_id"]), r["size"], r["copies"]) for r in got) == sized(want)


def test_sources_of_equal_rows_meet_their_targets(spark):
    notice = words(1, 7)
    rows = [(None, notice, "a", k) for k in range(900)] + [(5, notice, "b", k) for k in range(500)] + [(k, words(k, 7), "c", k) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, doc int")
    plan = {r["source_size"]: r["target"] for r in mix(docs).select("source_size", "target").distinct().collect()}
    taken = {r["source"]: r["count"] for r in mixed(docs).groupBy("source").count().collect()}
    for source, n in (("a", 900), ("b", 500), ("c", 300)):
        assert taken[source] * 7 == pytest.approx(plan[n * 7], abs=7)


def test_warc_round_trip(spark):
    html = "<p>" + words(3, 50) + "</p>"
    rows = [(5, "http://a/ b", html), (2, None, html), (7, "u", html), (3, "u", None), (4, "u", ""), (6, "ü\r\nX: y", "short"), (8, "u", "short"), (None, "u", "Ü" * 200), (9, "u", words(4, 30_000))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["id"]: r for r in read_warc(write_warc(pages)).collect()}
    assert len(got) == len(rows)
    for i, _, text in rows:
        payload = (text or "").encode()
        r = got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisits = i in (5, 7)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if revisits else ("response", None))
        assert bytes(r["payload"]) == (b"" if revisits else payload)
    assert read_warc(write_warc(pages.limit(0))).count() == 0


def test_language_of_held_out_documents(spark, data_dir, docs):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = fold_of("doc_id", 5) == 0
    model = language_id.train_on(rows.where(~held_out))
    found = rows.where(held_out).select("lang", language_id.identify("text", model).alias("x")).select("lang", "x.*").collect()
    assert sum(r["lang"] == r["nearest"] for r in found) > 0.97 * len(found)
    odd = {r[0]: r[1] for r in docs.select("doc_id", language_id.identify("text", model).alias("x")).collect()}
    assert odd[2]["nearest"] == odd[3]["nearest"] == odd[4]["nearest"] == "und"
    assert odd[11]["language"] == "und" != odd[11]["nearest"]  # one letter over and over lies far from any language


def test_rare_languages_and_those_of_long_texts_are_learned(spark):
    rows = [(words(k, 30), f"l{k % 120:03}") for k in range(240)] + [(words(500, 3000), "long"), (None, "none")]
    model = language_id.train_on(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) == {lang for text, lang in rows if text}
    few = language_id.train_on(spark.createDataFrame(rows, "text string, lang string"), most_texts=121)
    assert set(few.languages) == set(model.languages)


def test_quality_of_held_out_documents(spark, data_dir, docs):
    folder = f"{data_dir}/sf0.1"
    rows, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold_of("doc_id", 4) == 2
    model = quality.train_on(rows.where(~held_out), labels.where(~held_out))
    found = rows.where(held_out).join(labels, "doc_id").select("quality", quality.quality_score("text", model).alias("score")).collect()
    assert sum((r["score"] >= 0.7) == (r["quality"] == 1) for r in found) > 0.97 * len(found)
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score("text", model)).collect())


def test_marginals_equal_a_sum_over_all_labellings():
    odds, same = np.array([[0.3, -1.2, 0.8, 0.1]]), 0.7
    forward, backward = quality.messages(odds, same)
    weight = np.zeros((4, 2))
    for k in range(16):
        labels = [k >> t & 1 for t in range(4)]
        p = np.exp(sum(o for o, y in zip(odds[0], labels, strict=True) if y) + same * sum(a == b for a, b in zip(labels, labels[1:], strict=False)))
        for t, y in enumerate(labels):
            weight[t, y] += p
    assert quality.sigmoid(forward + backward)[0] == pytest.approx(weight[:, 1] / weight.sum(1))
