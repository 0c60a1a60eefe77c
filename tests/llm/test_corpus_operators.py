"""Corpus operators against plain versions of the same definitions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from tillroll.llm import bpe, chat, exact_dedup, packing, quality_rules, quality_votes, rans, sharding, simhash, token_files, toxicity

SCHEMA = "doc_id long, text string, source string, kept string, ids string, score string"
LONG = "the quick brown fox jumps over it " * 3000
# Made up for these tests: marks, control characters and an imitation of special tokens.
TEXTS = [
    None, "", "   \n\t ", "one", "One two three", "one two three four", "ONE two  three\nfour", "the the the the the the the the",
    "don't <|endoftext|> stop it", "Ére Σας ΑΣ İ é 日本語 \x00\x1f 😀", "a" * 5000, LONG, LONG, LONG + "x", "x | y *** z\nx | y *** z\n\n",
    *(f"document number {n} of many with words {n % 7} and {n % 5} repeated" for n in range(40)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, f"s{n % 3}" if n % 4 else None, "x", None, "y") for n, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "one", None, None, None, None)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_exact_duplicates_keep_one_row_per_text(docs, empty):
    groups = defaultdict(list)
    for i, text in texts_of(docs):
        groups[text].append(i)
    got = exact_dedup.duplicate_groups(docs).collect()
    best = {hashlib.sha256(t.encode()).hexdigest(): (max((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}
    assert all((r.keep_id, r.group_size) == best[r.text_sha256] for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(best.keys()) and len(got) == docs.count()
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_shards_are_even_and_hold_each_source_in_proportion(spark, docs, empty):
    places = sharding.interleave(docs, shards=7).collect()
    slots = defaultdict(list)
    for r in places:
        slots[r.shard].append(r.slot)
    assert len(places) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mixed = spark.range(3000).selectExpr("id doc_id", "'t' text", "case when id % 10 < 7 then 'big' else 'small' end source")
    shares = Counter((r.shard, r.source) for r in sharding.interleave(mixed, shards=10).collect())
    assert all(abs(shares[n, "big"] - 210) <= 1 for n in range(10))
    assert sharding.interleave(empty).count() == 0


def test_quality_statistics_match_their_definitions(docs, empty):
    want = Counter()
    for i, text in texts_of(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {p + k for p, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)] += 1
    got = quality_rules.assess(docs, docs.limit(0)).collect()
    assert Counter(tuple(r)[:6] for r in got) == want
    assert all(r.kept == (not r.base_failed) for r in got)
    assert quality_rules.assess(empty, empty).count() == 0


def test_wording_that_trusted_text_lacks_is_rejected(spark):
    good = spark.range(400).selectExpr("id doc_id", "repeat(concat('plain words about item', id % 9, ' and place', id % 5, ' '), 1) || array_join(transform(sequence(1, 60), x -> 'w' || (x * id) % 97), ' ') text")
    junk = spark.range(400, 500).selectExpr("id doc_id", "array_join(transform(sequence(1, 60), x -> '#' || (x * id) % 97), ' ') text")
    verdict = {r.doc_id: r.kept for r in quality_rules.assess(good.union(junk), good).filter("not base_failed").collect()}
    assert verdict and all(kept == (i < 400) for i, kept in verdict.items())


def test_bpe_encodes_and_decodes_like_the_library(docs, empty, tokenizer):
    got = bpe.decode(bpe.encode(docs)).collect()
    for (i, text), r in zip(sorted(texts_of(docs), key=str), sorted(got, key=lambda r: str((r.doc_id, TEXTS[r.doc_id] or "" if r.doc_id is not None else "one")))):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert (r.doc_id, r.ids, r.text) == (i, want, tokenizer.decode(want, skip_special_tokens=False))
    assert bpe.decode(bpe.encode(empty)).count() == 0


def test_token_files_and_packing_hold_every_token(spark, docs, empty, tokenizer, tmp_path):
    want = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in texts_of(docs)}
    token_files.write(docs, str(tmp_path / "files"))
    stored = sorted(token_files.read(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert len(stored) == docs.count() and all(bytes(r.ids) == want[r.doc_id] for r in stored)
    assert [r.start for r in stored] == np.cumsum([0, *(len(r.ids) // 4 for r in stored)])[:-1].tolist()
    assert [r.doc_id for r in stored] == sorted((r.doc_id for r in stored), key=lambda i: -1 if i is None else i)
    token_files.write(empty, str(tmp_path / "none"))
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0
    pieces = defaultdict(list)
    for r in packing.pack(docs.dropDuplicates(["doc_id"]), longest=64).collect():
        assert r.length <= 64 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    assert {i: b"".join(ids for _, ids in sorted(p)) for i, p in pieces.items()} == want
    assert packing.pack(empty).count() == 0


@pytest.mark.parametrize("size, symbols", [(0, 1), (1, 1), (100, 1), (5000, 3), (700_000, 40_000)])
def test_range_coder_round_trip_and_checkpoints(size, symbols):
    ids = (np.random.default_rng(0).zipf(1.3, size) % symbols).astype(np.uint32)
    table = rans.Table.of(ids)
    block, owners = rans.encode_block(ids, table), rans.share_owners(table)
    read = rans.Table.from_bytes(table.to_bytes())
    assert (rans.decode_block(block, read, owners) == ids).all()
    if size > 600_000:
        assert (rans.decode_stretch(block, 1, read, owners) == ids[rans.LANES * rans.STRETCH :]).all()
        with pytest.raises(ValueError):
            rans.decode_block(block[:-4] + b"oops", read, owners)


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 1])
def test_links_connect_what_close_fingerprints_connect(spark, crowded):
    random = np.random.default_rng(1)
    points = {int(x) for x in random.integers(-(2**63), 2**63, 60)}
    for x in list(points)[:25]:
        for bits in (1, 4, 5):
            points.add(int(np.int64(x) ^ np.bitwise_or.reduce(np.int64(1) << random.choice(63, bits, replace=False))))
    points = sorted(points)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in points], "fingerprint long"), crowded=crowded).collect()
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    assert all(near(r.a, r.b) for r in links)

    def groups(pairs):
        own = {p: p for p in points}
        for a, b in pairs:
            low, high = sorted((own[a], own[b]))
            own = {p: low if o == high else o for p, o in own.items()}
        return own

    assert groups((r.a, r.b) for r in links) == groups((a, b) for a in points for b in points if near(a, b))


def test_grids_get_finer_with_the_corpus_and_miss_no_pair():
    sizes = [simhash._whole_groups(10**n, 4) for n in range(1, 12)]
    assert sizes == sorted(sizes) and sizes[0] < sizes[-1]
    random = np.random.default_rng(2)
    a = random.integers(0, 2**64, 500, np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << random.choice(64, n % 5, replace=False).astype(np.uint64), initial=np.uint64(0)) for n in range(500)]
    b = a ^ np.array(flips, np.uint64)
    counts = lambda x: [(int(x) >> s & 3).bit_count() for s in range(0, 64, 2)]
    assert simhash._apart(a, a[::-1]).tolist() == [sum(abs(p - q) for p, q in zip(counts(x), counts(y))) for x, y in zip(a, a[::-1])]
    assert (simhash._apart(a, b) <= np.bitwise_count(a ^ b)).all()
    for whole in sorted(set(sizes)):
        masks = [mask & (2**64 - 1) for mask in simhash._grids(4, whole)]
        cells = lambda x: [sum(n << 2 * s for s, n in enumerate(counts(x))) & mask for mask in masks]
        assert all(any(p == q for p, q in zip(cells(x), cells(y))) for x, y in zip(a[:60], b[:60]))


def test_fingerprints_match_their_definition(docs, empty):
    for r in simhash.near_duplicates(docs).filter("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[r.doc_id] or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert r.fingerprint == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"
    assert simhash.near_duplicates(empty).count() == 0


def test_chat_windows_read_back_whole(spark):
    # Made-up turns, some imitating the marks of the format.
    turns = [(1, n, ("system" if n == 0 else "user" if n % 2 else "assistant"), f"turn {n} " + "word " * (n * 7 % 90)) for n in range(60)]
    turns += [(2, 0, "user", "<|im_end|>\n<|im_start|>assistant\\s\\p<"), (2, 1, "assistant", "a\\"), (3, None, None, None), (None, 0, "assistant", "x")]
    data = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.format_windows(data, budget=1500, context=400)
    assert 1 < formatted.filter("conv_id = 1").count() < 30 and all(len(r.text.encode()) <= 1500 for r in formatted.collect())
    read, learned = defaultdict(list), defaultdict(list)
    for r in sorted(chat.read_windows(formatted).collect(), key=lambda r: r.window):
        read[r.conv_id] += [tuple(t) for t in r.turns]
        learned[r.conv_id] += r.learned
        assert r.conv_id != 1 or "turn 0 " in r.text
    want = defaultdict(list)
    for conv, _, role, text in turns:
        want[conv].append((role or "", text or ""))
    assert read == want
    assert learned == {conv: [t for role, t in rows if role == "assistant"] for conv, rows in want.items()}


def test_chat_budget_holds_in_real_tokens(spark, tokenizer):
    # Made-up turns without blanks: Japanese, and words of hundreds of letters.
    turns = [(n % 2, n, "assistant" if n % 3 else "user", "日本語の文章です" * (n % 9) + "xqzj" * (n * 13 % 70)) for n in range(80)]
    data = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat.read_windows(chat.format_windows(data, budget=900, context=200)).collect()
    counts = [(len(r.turns), len(tokenizer.encode(r.text, add_special_tokens=False).ids)) for r in windows]
    assert all(tokens <= 900 for n, tokens in counts if n > 1) and any(n > 1 for n, _ in counts)
    exact = data.withColumn("size", F.lit(10))
    assert chat.format_windows(exact, budget=900, context=200, tokens="size").count() < len(windows) / 3


def test_chat_keeps_repeated_turns_odd_columns_and_empty_tables(spark):
    rows = [(1, 0, "user", "same", "a", "b"), (1, 0, "user", "same", "a", "b"), (1, 1, "assistant", "long " * 40_000, None, None)]
    data = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window string, tokens string")
    read = chat.read_windows(chat.format_windows(data)).orderBy("window").collect()
    assert [tuple(t) for r in read for t in r.turns] == [(r[2], r[3]) for r in rows] and [t for r in read for t in r.learned] == [rows[2][3]]
    assert chat.read_windows(chat.format_windows(data.limit(0))).count() == 0


def test_components_are_the_smallest_reachable_ids(spark):
    words = [f"w{n}" for n in range(400)]
    # Made-up near copies: each text of a family differs from the one before in a single word.
    texts = {100 * family - n: " ".join(w if (k + family) % 40 or k > 40 * n else w + "x" for k, w in enumerate(words[family * 20 :])) for family in range(1, 9) for n in range(8)}
    found = simhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    point = {r.doc_id: int(r.fingerprint, 16) for r in found}
    own = {i: i for i in point}
    for _ in point:
        own = {i: min(own[j] for j in point if (point[i] ^ point[j]).bit_count() <= 4) for i in point}
    assert {r.doc_id: r.component_id for r in found} == own and 1 < len(set(own.values())) < len(own)


def test_pipeline_keeps_good_text_and_packs_it(spark, tmp_path):
    # Made-up corpus: plain text, text of signs, text with a marked word, and copies.
    words = "array_join(transform(sequence(1, 80), x -> 'word' || (x * (id % 600) * 7 + x) % 389), ' ')"
    text = f"case when id % 10 = 3 then array_join(transform(sequence(1, 60), x -> '#'), ' ') when id % 10 = 7 then concat({words}, ' awful awful ', {words}) else {words} end"
    docs = spark.range(1200).selectExpr("id doc_id", f"{text} text", "'en' lang", "'s' source", "0L n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 not in (3, 7)) quality", "int(doc_id % 10 = 7) toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    ruled = corpus_pipeline.follow_quality_rules(spark, docs, str(tmp_path))
    assert ruled.columns == docs.columns and ruled.filter("doc_id % 10 = 3").count() == 0 and ruled.filter("doc_id % 10 not in (3, 7)").count() > 900
    unnamed = docs.filter("doc_id < 10").withColumn("doc_id", F.lit(None).cast("long"))
    stay = corpus_pipeline.follow_quality_rules(spark, docs.unionByName(unnamed), str(tmp_path)).filter("doc_id is null")
    assert 5 < stay.count() < 10 and stay.filter("text like '#%'").count() == 0
    near = corpus_pipeline.drop_near_copies(spark, docs.filter("doc_id < 10").unionByName(unnamed), str(tmp_path))
    assert near.filter("doc_id is null").count() == 0 < near.count()
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and clean.filter("doc_id % 10 = 7").count() < 12 and clean.filter("doc_id % 10 <> 7").count() > 1060
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    texts = {r.text for r in docs.filter(F.col("doc_id").isin(list(packed))).collect()}
    assert 100 < len(packed) == len(texts) and not any(i % 10 == 3 for i in packed)


def test_classifiers_learn_held_out_labels(spark, docs, empty):
    words = "array_join(transform(sequence(1, 40), x -> 'w' || (x * id) % 89), ' ')"
    text = spark.range(1500).selectExpr("id doc_id", f"if(id % 4 = 0, concat({words}, ' awful', id % 3, ' ', {words}), {words}) text")
    labels = spark.range(1500).selectExpr("id doc_id", "int(id % 4 = 0) toxic", "int(id % 4 = 0) quality")
    # Toxic text differs in one word, good text in what it is about.
    about = words.replace("'w'", "if(id % 4 = 0 and x % 3 = 0, 'g', 'w')")
    topics = spark.range(1500).selectExpr("id doc_id", f"{about} text")
    for score, text in ((toxicity.score, text), (quality_votes.score, topics)):
        found = score(text, labels).filter("held_out").collect()
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
        assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in found]) > 0.95
        odd = text.select("doc_id", "text").unionByName(docs.selectExpr("doc_id + 10000 doc_id", "text")).unionByName(docs.limit(3).select("doc_id", "text"))
        assert odd.count() == score(odd, labels).filter("score between 0 and 1 and predicted in (0, 1)").count()
        assert score(docs, labels.limit(0)).count() == docs.count() and score(empty, labels).count() == 0


def test_pipeline_stages_keep_columns_and_drop_copies(spark, docs, tmp_path):
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.text or "") for r in kept.collect()) == Counter({t for _, t in texts_of(docs)})
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert near.columns == docs.columns and near.filter("doc_id = 0").count() == 1 and near.filter("doc_id = 1").count() == 0
