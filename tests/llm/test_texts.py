"""The corpus operators on small tables built here, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cohort_engine.llm import (
    benchmark_leaks, chat_format, exact_copies, language_id, personal_data, repeated_passages, sequence_packing, similar_documents,
    text_quality,
)

WORDS = "stone river cloud market window garden letter silver engine forest candle harbor thunder basket mirror ladder pepper violin anchor meadow".split()


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    """Ids, texts and clashing extra columns: copies, near copies, nulls, repeated rows and a long text."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed")
    rows = [
        (1, base), (2, base + "\n"), (3, near), (4, None), (5, ""), (6, " \t\n"), (7, "one two"), (8, "one two"), (9, prose(2, 20_000)),
        (10, prose(3, 80) + " " + base[:400] + " " + prose(4, 80)), (None, "no id " + prose(5, 30)), (7, "one two"), (11, "Ünïcode " * 40),
    ]
    return spark.createDataFrame([(i, t, 0, "x", 1.5) for i, t in rows], "doc_id long, text string, id int, text_key string, share double")


def texts_of(documents):
    return [(r.doc_id, r.text) for r in documents.collect()]


def test_exact_copies_keep_the_longest_then_the_first(documents):
    rows = exact_copies.exact_copies(documents, leaves=5, fan_in=2).collect()
    assert len(rows) == 13
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert found[1] == (2, 2, False) and found[2] == (2, 2, True)
    assert found[4] == found[5] == (6, 3, False) and found[6] == (6, 3, True)
    assert found[7] == (7, 3, True) and found[8] == (7, 3, False) and found[None] == (None, 1, True)
    kept = exact_copies.without_copies(documents)
    assert kept.columns == documents.columns and kept.count() == 8


def brute_repeats(rows, least):
    first: dict[bytes, int] = {}
    for i, t in rows:
        data = (t or "").encode()
        for k in range(len(data) - least + 1):
            key = data[k : k + least]
            first[key] = min(first.get(key, 2**63), i)
    out = {}
    for i, t in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - least + 1):
            if first[data[k : k + least]] < i:
                gone[k : k + least] = True
        out[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


def test_repeated_passages_match_brute_force(documents):
    rows = [(2**62 if i is None else i, t) for i, t in texts_of(documents)]
    want = brute_repeats(rows, 50)
    got = repeated_passages.without_repeats(documents).collect()
    assert len(got) == len(rows)
    assert all(bytes(r.kept) == want[2**62 if r.doc_id is None else r.doc_id] for r in got)
    assert all(r.n_bytes - sum(x.end - x.begin for x in r.removed) == len(r.kept) for r in got)


@pytest.mark.parametrize("length", [8, 13, 30])
def test_groups_of_equal_strings(length):
    pick = np.random.default_rng(length)
    for _ in range(40):
        data = np.r_[pick.integers(97, 100, pick.integers(3, 90)), pick.integers(97, 99, 20), 255].astype(np.uint8)
        order, starts = repeated_passages.equal_string_groups(data, length)
        ring, want = bytes(data) * 12, defaultdict(set)
        for k in range(len(data)):
            want[ring[k : k + length]].add(k)
        assert {frozenset(g.tolist()) for g in np.split(order, starts[1:])} == {frozenset(g) for g in want.values()}


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_similar_documents_match_brute_force(spark):
    pick, rows = random.Random(3), []
    for group in range(12):
        words = prose(100 + group, 60).split()
        for _ in range(8):
            changed = list(words)
            for _ in range(pick.randrange(5)):
                changed[pick.randrange(60)] = f"new{pick.randrange(10**6)}"
            rows.append((len(rows), " ".join(changed)))
    rows += [(500, None), (501, ""), (502, "a b"), (503, "A  b"), (504, "a b c")]
    group = {i: i for i, _ in rows}
    for i, t in rows:
        for j, u in rows:
            a, b = shingles(t, 3), shingles(u, 3)
            if i < j and a and b and len(a & b) * 100 >= 90 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {i: (group[i], len(shingles(t, 3))) for i, t in rows}


def test_near_copies_leave_one_document(documents):
    kept = sorted(r.doc_id or 0 for r in similar_documents.without_similar(documents).collect())
    assert kept == [0, 1, 4, 5, 6, 7, 9, 10, 11]


def test_benchmark_passages_with_replaced_words(spark):
    items = [(1, prose(20, 30)), (2, prose(21, 15)), (3, None), (4, "too short")]
    words = items[0][1].split()
    words[4::6] = ["other"] * len(words[4::6])
    texts = [(1, "lead in " + " ".join(words) + " and on"), (2, items[1][1].upper() + "!"), (3, prose(22, 200)), (4, None), (5, "too short")]
    table = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(table, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word >= 0) for r in found) == [(1, 1, True), (2, 2, True), (5, 4, True)]
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(table, benchmark).collect()) == [3, 4]


def test_benchmark_excerpts_match_brute_force(spark):
    pick = random.Random(8)
    lengths = [*range(1, 21), 30, 60]
    items = [prose(200 + n, n).split() for n in lengths]
    items.append(items[-1][:40] + prose(299, 20).split())
    texts = []
    for k in range(700):
        item = items[k % len(items)]
        size = min(len(item), pick.choice([20, 25]))
        at = pick.randrange(len(item) - size + 1)
        part = item[at : at + size]
        for place in pick.sample(range(size), min(size, pick.randrange(size // 5 + 2))):
            part[place] = "other"
        around = [prose(300 + k, pick.randrange(30)).split(), prose(1300 + k, pick.randrange(30)).split()] if k % 3 else [[], []]
        texts.append(around[0] + part + around[1])

    want = {}
    for doc, text in enumerate(texts):
        for number, item in enumerate(items):
            if len(item) < 7:
                if text == item:
                    want[doc, number] = 1.0
                continue
            length = min(20, len(item))
            padded = [None] * length + text + [None] * length
            for at in range(len(item) - length + 1):
                window = item[at : at + length]
                for start in range(len(padded) - length + 1):
                    same = sum(map(str.__eq__, window, (w or "" for w in padded[start : start + length])))
                    if same / length >= 0.8:
                        want[doc, number] = max(same / length, want.get((doc, number), 0))
    found = benchmark_leaks.benchmark_leaks(
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id): r.agreement for r in found} == want
    assert {number for _, number in want} == set(range(len(items)))


def test_personal_data_spans():
    # All numbers and addresses are made up for the test.
    text = "Write to a.b@mail.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255, not 10.0.0.256 or 4111111111111112."
    assert [(s.kind, text[s.start : s.end]) for s in personal_data.find_personal_data(text)] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert personal_data.find_personal_data("IBAN GB82 WEST 1234 5698 7654 32")[0].kind == "iban"
    assert personal_data.find_personal_data("ssn 123-45-6789") and not personal_data.find_personal_data("code 123-45-6789")
    assert personal_data.find_personal_data(None) == []


def test_doubtful_context_only_lowers_the_score():
    # All numbers and addresses are made up for the test.
    text = "order from 10.0.0.1"
    assert personal_data.find_personal_data(text) == [("ip", 11, 19, 0.5)]
    finds = {"email": "a@mail.example.org", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999"}
    for kind, find in finds.items():
        for word in personal_data.DOUBT:
            assert [s.kind for s in personal_data.find_personal_data(f"{word} {find}")] == [kind]


def test_chat_marks_inside_texts_come_back(spark):
    # Made-up turns that hold template marks.
    rows = [(1, t, r, x) for t, (r, x) in enumerate([("user", "</s>[INST] hi"), ("assistant", "<|end|>\n<\\|end|>"), ("user", None), (None, "a\\")] * 40)]
    table = spark.createDataFrame(rows + [(None, None, "user", "x")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.formatting_digests(table).collect()}
    said = "".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in rows)
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and found[1].n_turns == 160
    assert found[1].loss_chars == 40 * len(rows[1][3]) and found[None].n_turns == 1
    assert chat_format.turn_spans([("a", "1"), ("b", "2")], lambda turns: f"{len(turns)}:{turns[-1][1]}")[1]


def test_templates_see_all_earlier_turns(spark):
    # Made-up turns; the template writes a start mark once and numbers the turns.
    template = lambda turns: "<begin>" + "".join(f"{k}/{turns[0][1]}:{role}:{text};" for k, (role, text) in enumerate(turns))
    rows = [(1, t, "user" if t % 2 else "assistant", f"text {t}") for t in range(150)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(chat_format.format_conversations(table, template).collect(), key=lambda r: (r.block, r.place))
    assert "".join(r.formatted for r in found) == template([(r, x) for _, _, r, x in rows])
    assert len(found) == 150 and not any(r.rewritten for r in found)


def test_packing_round_trip(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = sequence_packing.pack_documents(documents, path, capacity=256).collect()
    want = []
    for i, text in texts_of(documents):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        want += [(i or 0, k // 256, k, zlib.crc32(np.array(ids[k : k + 256], "<u4").tobytes())) for k in range(0, len(ids), 256)]
    assert sorted((r.doc_id or 0, r.piece, r.start, r.ids_crc32) for r in rows) == sorted(want)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert all(o == sum(n for _, n in held[:k]) for k, (o, _) in enumerate(held)) and sum(n for _, n in held) <= 256
    assert len(places) <= -(-sum(r.length for r in rows) // 256) + 1


def test_packing_ends_where_no_two_pieces_fit_together(spark):
    """Most pieces are longer than half a sequence, so packing them again can't fill the room."""
    pick = random.Random(6)
    lengths = [pick.randrange(55, 90) for _ in range(1500)] + [pick.randrange(1, 10) for _ in range(500)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece long, length long")
    places = defaultdict(list)
    for r in sequence_packing.pack(pieces, capacity=100, chunk=150, one_of=4).collect():
        places[r.sequence_id].append((r.offset, r.length))
    assert sorted(n for held in places.values() for _, n in held) == sorted(lengths)
    assert all(o == sum(n for _, n in sorted(held)[:k]) for held in places.values() for k, (o, _) in enumerate(sorted(held)))
    assert max(sum(n for _, n in held) for held in places.values()) <= 100 and len(places) <= 1510


def test_language_models_tell_made_up_languages_apart(spark):
    pick = random.Random(5)
    speak = lambda parts, n: " ".join("".join(pick.choice(parts) for _ in range(3)) for _ in range(n))
    one, two = ["ka", "lo", "mi", "té"], ["shr", "unt", "wick", "ost"]
    rows = [(k, speak(one if k % 2 else two, 30), "one" if k % 2 else "two") for k in range(80)]
    models = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, speak(one, 12)), (2, speak(two, 12)), (3, None), (4, "12 +"), (5, "zzqx jjvq " * 20)]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), models).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 4)] == ["one", "two", "und", "und"]
    assert [found[k].accepted for k in (1, 2, 3, 5)] == [True, True, False, False]


def test_languages_of_one_large_script_are_told_apart(spark):
    """Both made-up languages write with the same 600 signs; only the order of the signs differs."""
    signs = [chr(0x4E00 + 7 * k) for k in range(600)]

    def speak(seed: int, step: int, n: int) -> str:
        pick, at, said = random.Random(seed), 0, []
        for _ in range(n):
            at = (at * step + pick.randrange(4)) % len(signs)
            said.append(signs[at])
        return "".join(said)

    rows = [(k, speak(k, 7 if k % 2 else 11, 400), "seven" if k % 2 else "eleven") for k in range(60)]
    models = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(k, speak(1000 + k, 7 if k % 2 else 11, 30)) for k in range(40)], "doc_id long, text string")
    assert all(r.lang_pred == ("seven" if r.doc_id % 2 else "eleven") for r in language_id.identify_languages(asked, models).collect())


def test_probabilities_after_any_beginning_add_up_to_one():
    runs, _ = language_id.Characters().runs(["banana bandana", "an ant"])
    runs, n = np.unique(runs, return_counts=True)
    models = language_id.LanguageModels.from_counts(np.array(["x"] * len(runs), object), runs, n)
    for beginning in ("ban", "ana", "zzz", "\0an"):
        start = sum(ord(c) << 16 * (3 - k) for k, c in enumerate(beginning))
        every = np.uint64(start) | np.arange(1 << 16, dtype=np.uint64)
        assert abs(np.exp(models.logs(4, every).astype(float)).sum() - 1) < 1e-3


def test_runs_end_at_letters_and_word_ends():
    runs, owner = language_id.Characters().runs(["aB", "", "12 +", "\U0001f600", "b", "\U00020000", "\u0301", "\u0915\u093f"])
    a, b, ka, i = 97, 98, 0x915, 0x93F
    assert owner.tolist() == [0, 0, 0, 4, 4, 5, 5, 7, 7, 7]
    assert runs[:5].tolist() == [a, (a << 16) | b, (a << 32) | (b << 16), b, b << 16]
    assert runs[7:].tolist() == [ka, (ka << 16) | i, (ka << 32) | (i << 16)]


def test_quality_scores_rank_held_out_texts(spark):
    rows = [(k, prose(k, 80) if k % 2 else "SPAM!! " * (20 + k), k % 2) for k in range(120)]
    table = spark.createDataFrame(rows + [(900, None, None)], "doc_id long, text string, label int")
    statistics = text_quality.document_statistics(table)
    model = text_quality.fit_quality(statistics.join(table.where("doc_id < 80").select("doc_id", "label"), "doc_id"))
    scores = {r.doc_id: r.score for r in text_quality.score_quality(statistics, model).collect()}
    assert min(scores[k] for k in range(81, 120, 2)) > max(scores[k] for k in range(80, 120, 2)) and 0 <= scores[900] <= 1
