"""Collocations, fill-in-middle and line labelling against plain Python on texts made up here."""

from __future__ import annotations

import collections
import random
import re

import pytest

from cohort_engine.llm import boilerplate, collocations, fill_in_middle

WORDS = "stone river cloud market window garden letter silver engine forest".split()
LONG = "x" * 40_000


def mixed_texts() -> list[tuple[int | None, str | None, str | None]]:
    """Ids, languages and texts: common phrases, odd white space, very long words, nulls and repeated rows."""
    pick = random.Random(3)
    rows = []
    for n in range(160):
        words = [pick.choice(WORDS) for _ in range(pick.randrange(1, 60))]
        words.insert(pick.randrange(len(words)), pick.choice(["New York City", "new  york\tcity", "Ünï çödé", "New York", "de", "en", ""]))
        text = "".join(w + pick.choice([" ", " ", " ", "  ", ", ", ".\n", "\r\n", "\x0b"]) for w in words)
        rows.append((n, pick.choice(["en", "en", "de", None]), text))
    return [*rows, (1, "en", rows[1][2]), (None, "en", "no id " * 9), (500, "en", None), (501, None, ""), (502, "en", " \t\n.,"), (503, "en", LONG + " " + LONG), (504, "en", "tick tock " * 9_000)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*row, 0, "a", 1) for row in mixed_texts()], "doc_id long, lang string, text string, f int, phrase string, n int").repartition(5)


def plain_collocations(least: int, longest: int, covered: int, top: int) -> set[tuple]:
    counts, sizes = collections.Counter(), collections.Counter()
    lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    for _, lang, text in mixed_texts():
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]", piece) if w]
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i : i + m])) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    usual = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    around = collections.Counter()
    for (lang, words), n in usual.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    around[lang, words[i:j]] = max(around[lang, words[i:j]], n)
    found = collections.defaultdict(list)
    for (lang, words), a in usual.items():
        if 100 * around[lang, words] < covered * a:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank + 1, phrase.decode(), -a, l, r, sizes[lang], -score)
        for lang, rows in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top])
    }


@pytest.mark.parametrize("least, longest, top", [(5, 4, 2000), (2, 3, 20)])
def test_collocations_equal_a_plain_count(documents, monkeypatch, least, longest, top):
    # Small blocks and groups, so that phrases reach across their edges.
    monkeypatch.setattr(collocations, "BLOCK", 3_000)
    monkeypatch.setattr(collocations, "GROUP_LEAVES", 150)
    found = collocations.collocations(documents, least=least, longest=longest, top=top)
    got = [tuple(r) for r in found.collect()]
    assert len(got) > 30 and len(got) == len(set(got)) and set(got) == plain_collocations(least, longest, 80, top)


def test_no_documents_give_no_collocations(documents):
    assert collocations.collocations(documents.where("false")).collect() == []


def starts_of(text: str, unit: str) -> list[int]:
    return list(range(len(text))) if unit == "character" else [m.start() for m in re.finditer(r"[^\x20\x09-\x0d]+", text)]


@pytest.mark.parametrize("unit", ["character", "word"])
def test_middles_move_and_move_back(documents, monkeypatch, unit):
    monkeypatch.setattr(fill_in_middle, "HASH_BITS", 4)  # many short chunks
    moved = fill_in_middle.fill_in_middle(documents, unit)
    rows = moved.withColumn("restored", fill_in_middle.restored_text("output", "form")).collect()
    texts = collections.defaultdict(set)
    for doc_id, _, text in mixed_texts():
        texts[doc_id].add(text or "")
    assert len(rows) == len(mixed_texts()) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert r.restored in texts[r.doc_id]
        starts = starts_of(r.restored, unit)
        assert r.n == len(starts)
        if r.form == "plain":
            assert r.output == r.restored and r.prefix_units is None and r.middle_units is None
            continue
        place = lambda k: 0 if k == 0 else [*starts, len(r.restored)][k]
        a, b = place(r.prefix_units), place(r.prefix_units + r.middle_units)
        prefix, middle, suffix = "<P>" + r.restored[:a], "<M>" + r.restored[a:b], "<S>" + r.restored[b:]
        assert r.output == (prefix + suffix if r.form == "psm" else suffix + prefix) + middle


def test_texts_with_marks_stay_plain(spark):
    texts = [(n, f"some {mark} in the text") for n, mark in enumerate(["<P>", "<S>", "<M>", "<p>", "P>"] * 8)]
    moved = fill_in_middle.fill_in_middle(spark.createDataFrame(texts, "doc_id int, text string"), plain=0).collect()
    assert {r.form for r in moved if "<p>" not in r.output and r.doc_id % 5 != 4} == {"plain"}
    assert "plain" not in {r.form for r in moved if r.doc_id % 5 in (3, 4)}
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def plain_rules(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = collections.Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words)


def test_rule_counts_equal_a_plain_count(spark, documents):
    extra = [(900, "same line | here\nsame line | here\n\n \nsame line | here \n# x"), (901, "\n"), (902, "\n\na b c a b c"), (903, "a\na")]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    none = boilerplate.LineField(boilerplate.np.zeros(len(boilerplate.FEATURES)), 0.0)
    judged = boilerplate.judge_documents(rows, none)
    got = collections.Counter(tuple(r)[:7] for r in judged.collect())
    assert got == collections.Counter((doc_id, *plain_rules(text)) for doc_id, text in [*[(i, t) for i, _, t in mixed_texts()], *extra])
    assert judged.where("kept = base_failed").count() == 0 and boilerplate.judge_documents(rows.where("false"), none).count() == 0


def page(seed: int, bad: bool) -> str:
    """A made-up page of sentences; a bad one has menus in most of its lines."""
    pick = random.Random(seed)
    sentence = lambda: " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(12)).capitalize() + "."
    menu = lambda: " | ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(12))
    lines = [sentence() for _ in range(10)]
    return "\n".join(lines[:2] + [menu() for _ in range(9)] + lines[2:4] if bad else lines)


def test_lines_learned_from_whole_documents_tell_menus_from_sentences(spark):
    rows = [(n, page(n, n % 3 == 0), int(n % 3 != 0)) for n in range(150)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    field = boilerplate.learn_lines(labelled.drop("label"), labelled.where("doc_id < 100").drop("text"))
    judged = boilerplate.judge_documents(labelled.where("doc_id >= 100"), field).collect()
    assert len(judged) == 50
    for r in judged:
        assert r.kept == (r.doc_id % 3 != 0) and r.boilerplate == ([] if r.kept else list(range(2, 11)))
    # Without bad documents nothing is known to be boilerplate.
    assert not boilerplate.learn_lines(labelled.drop("label"), labelled.where("label = 1")).weights.any()


def test_decoding_finds_the_likeliest_marks():
    np = boilerplate.np
    random_ = np.random.default_rng(5)
    row = np.repeat(np.arange(40), random_.integers(1, 8, 40))
    looks = random_.normal(size=(len(row), 1)) * 2
    marks = boilerplate.LineField(np.ones(1), 1.5).decode(looks, row)
    for text in range(40):
        own, found = looks[row == text, 0], marks[row == text]
        worth = lambda m: sum(own * m) + 1.5 * sum(m[1:] & m[:-1])
        every = [np.array([k >> i & 1 for i in range(len(own))], bool) for k in range(1 << len(own))]
        assert worth(found) == pytest.approx(max(map(worth, every)))
