"""Small corpora made up for these tests, checked against direct computation."""

import base64
import hashlib
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from freightline.llm import (
    bpe, chat, components, decontamination, fingerprints, language_id, licenses, near_duplicates, packing, quality, token_files, warc,
)
from freightline.llm.components import component_ids
from freightline.llm.storage import new_folder
from freightline.session import ROWS_PER_BATCH, prepare

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "so") for b in ("ra", "ten", "vi", "pol", "dus", "ga")]
SCHEMA = "doc_id long, text string, source string, seed long"


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 3000)
    return [None, "", " ", "one", "a  b   c \n d", "it's\nfine, é 漢字 🙂", prose(2), prose(2), prose(2) + " extra end", prose(3), long,
            long + " tail", "<|endoftext|> x", "x " * 50,
            "a word <|endoftext|>and  more", "not <|endoftext| one"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(3 * k, text, "s", k) for k, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def whole_ids(text):
    return Tokenizer.from_file(bpe.tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, texts, empty):
    manifest = token_files.write_token_files(docs, new_folder(spark, "test"))
    start = 0
    for row, text in zip(token_files.read_token_files(manifest).orderBy("doc_id").collect(), texts, strict=True):
        ids = np.array(whole_ids(text) + [0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    opened = token_files.TokenFile.open(manifest.first().path)
    assert opened.document(0)[-1] == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, new_folder(spark, "test"))).count() == 0


@pytest.mark.parametrize("values", [[5], [-7, -7, 0, 3], [0] * 700, list(range(0, 90_000, 37)), [0, 2**40], []])
def test_elias_fano(values):
    coded = token_files.EliasFano.from_bytes(token_files.EliasFano.of(np.array(values, np.int64)).to_bytes())
    assert coded.values().tolist() == values
    assert [coded.select(k) for k in range(len(values))] == values


def test_packing(docs, texts, empty):
    rows = packing.pack_documents(docs, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    for doc, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array(whole_ids(texts[doc // 3]) + [2], "<u4")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 64).all()
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    assert packing.pack_documents(empty).count() == 0


def test_two_pieces_replace_the_smallest():
    assert list(packing.recipes({6: 1, 3: 1, 2: 2}, 10)) == [([6, 2, 2], 1), ([3], 1)]


def test_warc_round_trip(spark):
    rows = [(1, "http://a", "same"), (5, None, "same"), (9, "http://b", "same"), (2, "http://c", None), (4, "x y", ""), (7, "u", "é\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_bundles(warc.mark_revisits(pages), new_folder(spark, "test"), frame_bytes=200)
    found = {r.page_id: r for r in warc.read_bundles(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 9), 5: ("revisit", 9), 9: ("response", None), 2: ("revisit", 4), 4: ("response", None), 7: ("response", None)}
    for key, _, payload in rows:
        data = (payload or "").encode()
        assert found[key].payload_bytes == len(data)
        assert found[key].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    first = index.orderBy("path", "frame").first()
    assert warc.seek_table(first.path)[0][:2] == (first.frame_start, first.frame_bytes)


def test_near_duplicates(docs, empty):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(rows) == docs.count()
    assert rows[21].component_id == rows[24].component_id == 18 and not rows[21].kept
    assert rows[33].component_id == 30
    assert all(rows[k].n_shingles == 0 and rows[k].kept and rows[k].component_id == k for k in (0, 3, 6))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_in_a_large_family_equal_brute_force(spark):
    # Copies of one text with more and more replaced words: many share buckets, and only some are similar enough.
    base, texts = prose(70, 120).split(), []
    for k in range(150):
        draw, words = random.Random(k), list(base)
        for place in draw.sample(range(120), draw.randrange(1, 9)):
            words[place] = f"new{k}x{place}"
        texts.append(" ".join(words))
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    group = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows).orderBy("doc_id").collect()
    assert 1 < len(set(group)) < 150
    assert [r.component_id for r in found] == group


def test_super_min_hash_estimates_similarity():
    draw = np.random.default_rng(3)
    pool = draw.integers(0, 2**63, 1500).astype(np.uint64)
    a, b = near_duplicates.super_min_hash([pool[:1000], pool[500:]], 1024)
    assert abs((a == b).mean() - 1 / 3) < 0.06


def test_components_of_a_long_path(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(7)
    assert {r.component for r in component_ids(links).collect()} == {0}


def test_components_of_a_graph_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "NODES_AT_ONCE", 20)
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(7)
    assert {(r.node, r.component) for r in component_ids(links).collect()} == {(k, 0) for k in range(1, 201)}


def test_components_of_a_small_graph_need_no_star_steps(spark, monkeypatch):
    def refuse(links):
        raise AssertionError("a small graph was joined up by star steps")

    monkeypatch.setattr(components, "_stars", refuse)
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(7)
    assert {(r.node, r.component) for r in component_ids(links).collect()} == {(k, 0) for k in range(1, 201)}


def test_decontamination_tolerates_replaced_words(spark, docs, empty):
    item = prose(50, 30)
    changed = item.split()
    changed[7], changed[19] = "other", "words"
    rows = [(1, f"{prose(60)} {item} {prose(61)}"), (2, f"{prose(62)} {' '.join(changed)}."), (3, prose(63)), (4, None), (5, item[:40])]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(8, item.upper()), (9, None), (10, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 8), (2, 8)}
    assert decontamination.benchmark_overlaps(docs, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_decontamination_finds_items_beside_seeds_of_others(spark):
    # The long item shares the window that starts one word before the short one, but is not quoted itself.
    short = "one two three four five six seven eight"
    long = "zero one two three four five six seven " + prose(64, 16)
    rows = [(k, f"{prose(65 + k, 21 + k)} zero {short} {prose(75 + k, 20)}") for k in range(4)]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
        spark.createDataFrame([(1, short), (2, long)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, 1) for k in range(4)]


def test_decontamination_finds_equal_quotes_from_any_part(spark):
    item = prose(90, 38).split()
    quotes = [item[:25], item[6:31], item[13:], item[:15], item[23:]]
    rows = [(k, f"{prose(91 + k, 40)} {' '.join(quote)} {prose(97 + k, 40)}") for k, quote in enumerate(quotes)]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2]


def test_pipeline_decides_by_row_when_ids_are_null_or_repeated(spark, scratch):
    item, copy = prose(110, 30), prose(111)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, copy), (None, copy), (5, copy), (5, prose(112)), (7, prose(113)), (7, prose(113)), (None, item), (8, item), (8, prose(114))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert Counter(map(tuple, one.collect())) == Counter([(5, copy), rows[3], rows[4], (8, item), rows[8]])
    clean = corpus_pipeline.without_benchmark_items(spark, docs, scratch)
    assert Counter(map(tuple, clean.collect())) == Counter(rows[:6] + rows[8:])


def test_language_id(spark, empty):
    # Made-up languages: each has syllables of its own.
    rows = [(k, " ".join(random.Random(k).choice(("ka", "ti", "mo") if k % 2 else ("sch", "ver", "ung")) * 2 for _ in range(30)),
             "x" if k % 2 else "y") for k in range(40)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "katimo moka"), (2, "verung schung"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify(asked, model).orderBy("doc_id").collect()] == ["x", "y", "und", "und", "und"]
    none = language_id.fit(empty.withColumn("lang", F.lit("x")))
    assert {r.lang_pred for r in language_id.identify(asked, none).collect()} == {"und"}


def test_quality(spark, docs):
    rows = [(k, prose(k, 40) if k % 2 else " | ".join(prose(k, 40).split()), k % 2) for k in range(120)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(labelled, labelled.select("doc_id", "quality"))
    asked = spark.createDataFrame([(1, prose(900, 40)), (2, " | ".join(prose(901, 40).split())), (3, None)], "doc_id long, text string")
    good, bad, null = [r.score for r in quality.score(asked, model).orderBy("doc_id").collect()]
    assert good > 0.5 > bad and 0 <= null <= 1
    assert quality.keep_good(docs, model).columns == docs.columns


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs, ["doc_id"]).collect()}
    assert len(rows) == len(texts) and rows[18] == rows[21] and rows[0] == rows[3]
    assert rows[18] != rows[27]


def test_fingerprints_estimate_similarity(spark):
    pairs = []
    for k in range(200):
        words = [f"{word}{k}" for word in prose(k, 60).split()]
        pairs.append((words, words[:50] + [f"{word}{k}" for word in prose(k + 1000, 10).split()]))
    rows = [(k, side, " ".join(words)) for k, pair in enumerate(pairs) for side, words in enumerate(pair)]
    prints = fingerprints.fingerprints(spark.createDataFrame(rows, "pair long, side long, text string"), ["pair", "side"])
    sides = prints.groupBy("pair").pivot("side", [0, 1]).agg(F.first("fingerprint"))
    found = [r.likeness for r in sides.orderBy("pair").select(fingerprints.likeness("0", "1").alias("likeness")).collect()]
    true = [(Counter(a) & Counter(b)).total() / (Counter(a) | Counter(b)).total() for a, b in pairs]
    errors = np.array(found) - true
    assert abs(errors.mean()) < 0.02 and np.sqrt((errors**2).mean()) < 0.07


def test_fingerprints_weigh_words(spark):
    # Made-up texts of few words that occur often: their likeness depends on weights alone.
    rows = [(k, side, " ".join(f"{word}{k}" for word, n in zip("abc", counts) for _ in range(n)))
            for k in range(150) for side, counts in enumerate([(8, 1, 3), (4, 2, 3)])]
    prints = fingerprints.fingerprints(spark.createDataFrame(rows, "pair long, side long, text string"), ["pair", "side"])
    sides = prints.groupBy("pair").pivot("side", [0, 1]).agg(F.first("fingerprint"))
    assert abs(sides.agg(F.avg(fingerprints.likeness("0", "1"))).first()[0] - 8 / 13) < 0.02


def test_fingerprinted_edits(spark, tmp_path):
    # Made-up documents, two with the same id and two without one.
    texts = [(5, "one two three four"), (2, None), (5, "öne two"), (None, "x y z w"), (None, "last words of all"), (9, "nine nine nine nine")]
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprints.fingerprinted_edits(spark, str(tmp_path)).collect()
    ordered = sorted(texts, key=lambda row: -1 if row[0] is None else row[0])
    expected = []
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, cut = text or "", len(text or "") // 4
        edited = text[:len(text) - cut] + (following or "")[:cut]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:3]) for r in found)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_cached_words_take_little_of_a_workers_memory():
    own = bpe.Encoder(bpe.tokenizer_file())
    for at in range(0, 500_000, 50_000):  # made-up words, all different
        list(own.encode([" ".join(WORDS[k % 36] + WORDS[k // 36 % 36] + WORDS[k // 1296 % 36] + WORDS[k // 46656] for k in range(at, at + 50_000))]))
    assert sys.getsizeof(own) + sum(sys.getsizeof(piece) + sys.getsizeof(ids) for piece, ids in own.items()) < 64e6


def test_chat_perspectives(spark):
    # A made-up conversation of three speakers.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for size in (64, 1):
        found = {}
        for r in chat.perspectives(turns, size).orderBy("part").collect():
            text, learned = found.get(r.speaker, ("", ""))
            assert r.start == len(text)
            found[r.speaker] = text + r.text, learned + "".join(r.text[m.start:m.end] for m in r["mask"])
        assert {k: v[1] for k, v in found.items()} == {"ann": "Hi<|end|>\n", "bob": "Hello<|end|>\n", "unknown": "<|end|>\n"}
        assert "<|start|>user name=ann\nHi<|end|>\n<|start|>assistant\nHello" in found["bob"][0]


def test_licences(spark):
    notices = ["Licensed under CC BY-NC 4.0. MIT\nlicense; the mit License", "the GNU general public", None, "Apache License apache license"]
    rows = licenses.scan(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert sorted((n.label, n.word) for n in rows[0].notices) == [("cc-by", 2), ("cc-by-nc", 2), ("mit", 7), ("mit", 10)]
    assert [len(r.notices) for r in rows[1:]] == [0, 0, 2]
    assert rows[0].n_words == len(re.findall(r"[A-Za-z0-9]+", notices[0]))


def test_licences_equal_brute_force(spark):
    # Made-up files: notices with replaced words, cut-off ones, repeated ones and bare phrases between other words.
    known, rows = licenses.BASE + licenses.MORE + licenses.WHOLE, []
    for k in range(120):
        draw, words = random.Random(k), prose(k, 5).split()
        for notice in draw.choices(known, k=draw.randrange(4)):
            quote = notice.words()[draw.choice((0, 0, 3)):]
            for _ in range(draw.choice((0, 0, 1, 4))):
                quote[draw.randrange(len(quote))] = "changed"
            words += quote + draw.choice(([], notice.phrase.split(), ["license", "software"]))
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    files = Counter(word for _, text in rows for word in set(text.split()))
    found = {r.doc_id: Counter((n.label, n.whole, n.word, round(n.share, 9)) for n in r.notices) for r in licenses.scan(docs).collect()}
    for k, text in rows:
        words, expected = text.split(), Counter()
        for notice in known:
            full, phrase, at = notice.words(), notice.phrase.split(), notice.phrase_at()
            for start in range(-at, len(words)):
                same = [0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(full)]
                agreeing = sum(same[i] for _, i in notice.entries(files))
                if all(same[at:at + len(phrase)]) and agreeing >= licenses.AGREEING:
                    expected[notice.label, notice.whole, start + at, round(sum(same) / len(full), 9)] += 1
        assert found[k] == expected
    assert sum(n for places in found.values() for (_, whole, *_), n in places.items() if whole) > 20


def test_licences_of_an_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprint_draws_are_sparks_hashes_and_group_no_rows(spark):
    rows = spark.createDataFrame([(k, prose(k, 30 + k)) for k in range(40)], "doc_id long, text string")
    prints = fingerprints.fingerprints(rows, ["doc_id"], samples=8)
    assert "Exchange" not in prints._jdf.queryExecution().executedPlan().toString()
    # A word that occurs once bids with its hash; of texts without repeated words, the highest bid names the sample.
    single = spark.createDataFrame([(k, " ".join(dict.fromkeys(prose(k, 20).split()))) for k in range(40)], "doc_id long, text string")
    words = single.select("doc_id", F.explode(F.split("text", " ")).alias("word")).select("doc_id", F.xxhash64("word").alias("term"))
    bid = F.shiftrightunsigned(F.xxhash64("term", F.lit(5)), 1).bitwiseAND(F.lit(-1 << 24)).bitwiseOR(F.col("term").bitwiseAND(F.lit(0xFFFFFF)))
    wanted = {r.doc_id: f"{r.bid & 0xFFFFFF:06x}" for r in words.groupBy("doc_id").agg(F.max(bid).alias("bid")).collect()}
    found = {r.doc_id: r.fingerprint[30:36] for r in fingerprints.fingerprints(single, ["doc_id"], samples=8).collect()}
    assert found == wanted


def test_filters_send_python_texts_alone_and_few_at_a_time(spark):
    rows = spark.createDataFrame([(k, prose(k, 20), "en" if k % 2 else "de", k % 2) for k in range(60)],
                                 "doc_id long, text string, lang string, quality int")
    for kept in (quality.keep_good(rows, quality.fit(rows, rows)), language_id.keep_identified(rows, language_id.fit(rows))):
        assert "MapInArrow" not in kept._jdf.queryExecution().executedPlan().toString()
        assert kept.columns == rows.columns
        assert set(kept.collect()) <= set(rows.collect())
    sizes = prepare(spark).range(0, 3000, 1, 1).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in batches), "n long")
    assert sizes.agg(F.max("n"), F.sum("n")).first() == (ROWS_PER_BATCH, 3000)


def test_quality_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["one two", "two three two", None, "two two"]
    doc, bucket = quality.features(pa.array(texts))
    for k, text in enumerate(texts):
        assert bucket[doc == k].tolist() == quality.features(pa.array([text], pa.string()))[1].tolist()
