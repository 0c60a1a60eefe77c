"""Mixing, middles to fill and the filter audit against plain versions of their definitions, on small odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import fill_in_middle, filter_audit, mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, n string, copies string, fails string, form string"
# Made up for these tests: marks inside texts, control characters and texts that break rules.
TEXTS = [
    None, "", "  \n\t ", "one", "one two <S> three", " lead and trail  ", "日本語 é 😀 mixed\x00text", "a" * 70_000, "word \n" * 30_000,
    "LOUD " * 120, "a & b", "shared text " * 60, "shared text " * 60, "shared text " * 60,
    *(" ".join(f"w{n * k}" for k in range(n)) for n in range(60, 130)),
]


@pytest.fixture(scope="module")
def rows():
    return [(n, t, f"s{n % 4}" if n % 9 else None, ("en", "fr", None)[n % 3], "x", None, "y", "z") for n, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def filled(sizes: dict, weights: dict, epochs: int) -> dict:
    """Targets found by clamping one source at a time."""
    held: dict = {}
    while True:
        left = sum(sizes.values()) - sum(held.values())
        free = {s: weights[s] for s in sizes if s not in held}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] > epochs * sizes[s]]
        if not over:
            return held | share
        held[over[0]] = epochs * sizes[over[0]]


def test_mixture_meets_its_targets(spark, docs, rows, empty):
    sizes, weights = Counter(), {None: 1, "s0": 9, "s1": 2, "s2": 5, "s3": 1}
    for _, text, source, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    got = mixing.mix(docs, table).collect()
    want = filled(sizes, weights, 3)
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.size == len(WORD.findall(TEXTS[r.doc_id] or "")) and r.source_size == sizes[r.source]
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
    assert len(got) == len(rows)
    assert {r.source: round(r.target, 6) for r in got} == {s: round(t, 6) for s, t in want.items()}
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(r.size for r in got if r.source == source) / 2
    assert sorted(got, key=str) == sorted(mixing.mix(docs.repartition(2), table).collect(), key=str)
    drawn = Counter(r.doc_id for r in mixing.draw(docs, mixing.mix(docs, table)).select("doc_id").collect())
    assert drawn == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert mixing.mix(empty, table).count() == 0


def test_sources_without_weight_stay_out_and_caps_bind(spark):
    docs = spark.createDataFrame([(n, "a b c", "big" if n % 10 else "small") for n in range(1000)], "doc_id long, text string, source string")
    taken = Counter()
    for r in mixing.mix(docs, spark.createDataFrame([("small", 1)], "source string, weight int")).collect():
        taken[r.source, r.copies] += 1
    assert taken == {("small", 3): 100, ("big", 0): 900}


@settings(deadline=None, max_examples=60)
@given(st.sets(st.integers(0, 200_000), max_size=60), st.integers(0, 3), st.integers(1, 9000))
def test_offset_sets_select_like_a_sorted_list(scattered, kind, width):
    filled = [range(0), range(70_000, 70_000 + 9 * width), range(0, 20 * width, 7), range(65_000, 65_000 + 3 * width, 3)][kind]
    offsets = np.array(sorted(scattered | set(filled)), np.int64)
    found = fill_in_middle.OffsetSet(offsets)
    assert len(found) == len(offsets)
    chosen = range(0, len(offsets), max(1, len(offsets) // 50))
    assert [found.select(n) for n in chosen] == offsets[list(chosen)].tolist()


def test_containers_take_the_smallest_form():
    offsets = np.concatenate([np.arange(0, 900, 9), np.arange(1 << 16, 2 << 16), (2 << 16) + np.arange(0, 60_000, 3)])
    assert [kind for kind, _ in fill_in_middle.OffsetSet(offsets).containers] == ["array", "runs", "bitmap"]


@pytest.mark.parametrize("unit", ["word", "character"])
def test_middles_are_cut_and_restored(docs, empty, unit):
    made = fill_in_middle.transform(docs, unit=unit)
    got = made.withColumn("restored", fill_in_middle.restore(made["text"], made["form"])).collect()
    forms = Counter()
    for r in got:
        text = TEXTS[r.doc_id] or ""
        units = UNIT.findall(text) if unit == "word" else list(text)
        digest = sha256(f"42:{r.doc_id}".encode()).hexdigest()
        a, b, change, order = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        plain = not text or "<S>" in text or change % 100 >= 50
        form = "plain" if plain else "spm" if order % 100 < 80 else "psm"
        want = {"plain": text, "spm": f"<S>{s}<P>{p}<M>{m}", "psm": f"<P>{p}<S>{s}<M>{m}"}[form]
        chars = (None, None) if plain else (len(p), len(m))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text, r.restored) == (len(units), form, *chars, want, text)
        forms[form] += 1
    assert len(got) == len(TEXTS) and len(forms) == 3
    assert fill_in_middle.transform(empty).count() == 0


def test_every_filter_order_is_counted(spark, docs, rows, empty):
    labels = spark.createDataFrame([(n, n % 2, int(n % 5 == 0)) for n in range(0, 80, 2)] + [(5000, 1, 1)], "doc_id long, quality int, toxic int")
    marks = {n: (n % 2 == 1, n % 5 == 0) for n in range(0, 80, 2)}
    seen, fails = set(), defaultdict(list)
    for n, text, _, lang, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        failed = [
            ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)), ("C", 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)),
            ("D", bool(re.search(r"[#$%&*|]", text))), ("E", text in seen),
        ]
        seen.add(text)
        fails[lang or ""].append(({f for f, x in failed if x}, *marks.get(n, (False, False))))
    want = {}
    for part, found in fails.items():
        total = Counter()
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                before = set(order[: step - 1])
                removed = [x for x in found if f in x[0] and not x[0] & before]
                total[f] += len(removed)
                want[part, "".join(order), step] = [
                    sum(not x[0] & (before | {f}) for x in found), len(removed), sum(f in x[0] and bool(x[0] & before) for x in found),
                    sum(x[0] == {f} for x in found), sum(x[1] for x in removed), sum(x[2] for x in removed),
                ]
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                want[part, "".join(order), step].append(total[f])
    got = filter_audit.audit_orders(filter_audit.failure_cells(docs, labels)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want and len(got) == len(want)
    assert filter_audit.audit_orders(filter_audit.failure_cells(empty, labels)).count() == 0


def test_repeated_rows_count_one_as_the_first(spark):
    docs = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (None, "same", None), (None, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = {(r.part, r.fails): r.n for r in filter_audit.failure_cells(docs, labels).collect()}
    assert cells == {("en", 1): 2, ("en", 17): 1, ("", 17): 1}
