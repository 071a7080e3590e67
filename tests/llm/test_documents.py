"""Text operators on small made-up rows, compared with brute force, direct tokenisation or held-out labels."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from scalehouse.llm import decontaminate, language_id, minhash_dedup, packing, pii, substring_dedup, tagger, toxicity

SCHEMA = "doc_id long, text string, lang string, score string, component string"


def _words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=4)) for _ in range(n)]


def _frame(spark, texts):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(k, t, "xx", "s", "c") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, nulls, empty and very long ones."""
    rng = random.Random(3)
    base, passage = _words(rng, 120), _words(rng, 60)
    texts: list[str | None] = [None, "", "   \n", "one", "One", "two words", " ".join(base), " ".join(base).upper(), "  ".join(base)]
    for _ in range(25):
        copy = list(base)
        for place in rng.sample(range(120), rng.choice([1, 2, 5, 9])):
            copy[place] = "changed" + str(rng.randrange(99))
        texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 30) + passage + _words(rng, 30)) for _ in range(6)]
    return [*texts, " ".join(_words(rng, 30_000)), "same " * 200, "same " * 200]


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicates_match_brute_force(spark, odd_texts, n):
    sets = []
    for text in odd_texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = {r.doc_id: r for r in minhash_dedup.near_duplicates(_frame(spark, odd_texts), n).collect()}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in rows.items()} == {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}


@pytest.mark.parametrize("shard", [500, 1])
def test_repeated_passages_match_brute_force(spark, odd_texts, shard, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD", shard)
    first: dict[tuple, int] = {}
    expected = {}
    for doc, text in enumerate(odd_texts):
        words = (text or "").split()
        keep = [True] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), doc) < doc:
                keep[k:k + 50] = [False] * 50
        expected[doc] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    rows = substring_dedup.remove_repeats(_frame(spark, odd_texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected


def test_plain_words_are_tokenised_without_the_slow_tokenizer():
    known = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = ["Straße,", "it's", "WE'RE", "a1b22", "!?Élan...", "</w>x", "ÿØß", "anonymous"]
    expected = [e.ids for e in known.tokenizer.encode_batch(words, add_special_tokens=False)]
    known.tokenizer = None
    ids, sizes = known.lookup(pa.array(words))
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_packing_matches_direct_tokenisation_and_fills_sequences(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts, "a <|endoftext|> b<|endoftext|>", "It's é\u00a0e\u0301 ÀB"]
    direct = Tokenizer.from_file(path)
    expected = {}
    for doc, text in enumerate(texts):
        ids = direct.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = np.array(ids[start:start + 512], "<u4")
            expected[doc, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    rows = packing.pack(_frame(spark, texts), path, capacity=512).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= sum(r.length for r in rows) / 512 * 1.1 + 1


def test_bin_completion_finds_exact_fillings():
    counts = np.zeros(101, np.int64)
    counts[[60, 45, 40, 30, 25]] = 1
    assert sorted(packing.complete(55, counts)) == [25, 30]
    counts[:] = 0
    counts[1] = 5_000
    pick = np.random.default_rng(1)
    for _ in range(50):
        few = np.where(pick.random(61) < 0.15, pick.integers(1, 4, 61), 0)
        few[0] = 0
        sums = {0}
        for n in np.repeat(np.arange(61), few).tolist():
            sums |= {s + n for s in sums}
        filling = packing.fullest(60, few)
        assert sum(filling) == max(s for s in sums if s <= 60) and all(np.bincount(filling, minlength=61) <= few)
    assert len(packing.plan(counts)) and packing.complete(99, counts) == [1] * 99


def test_leaks_with_changed_values_are_found(spark):
    question = "A train leaves the old station at 9 and travels 120 km to meet Anna before she walks home with her two brothers"
    texts = [
        None, "", "Nothing to see here.", f"Intro words. {question}. And more.",
        "He said: " + question.replace("120", "250").replace("Anna", "Peter"),
        "A train leaves the old station", "the of and to in is that it was for on are as with his they",
    ]
    rows = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in decontaminate.find_leaks(_frame(spark, texts), rows).collect()}
    assert found == {(3, 7): False, (4, 7): True}


def test_one_value_replaced_by_two_is_no_leak(spark):
    item = "Start with 5 red marbles in the large wooden box then add 5 blue marbles from the small paper bag"
    texts = [item.replace("5", "6"), item.replace("5", "6", 1)]
    rows = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.find_leaks(_frame(spark, texts), rows).collect()] == [0]


def test_one_number_in_two_roles_does_not_hide_a_leak(spark):
    rest = "and carries them slowly over the narrow bridge to the village where her old friends wait for lunch beside the river"
    items = [f"Every morning the farmer picks 3 apples and 3 pears {rest}", "On Monday old Anna buys 3 apples and 3 pears and gives them all to her friend"]
    texts = [
        items[0].replace("3 apples", "5 apples").replace("3 pears", "4 pears"), items[0].replace("3 pears", "4 pears"),
        items[1].replace("3 apples", "5 apples").replace("3 pears", "4 pears").replace("Anna", "Maria"),
    ]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in decontaminate.find_leaks(_frame(spark, texts), rows).collect()}
    assert found == {(0, 0): True, (1, 0): True, (2, 1): True}


def test_short_and_number_heavy_items_are_found(spark):
    items = ["Which planet has the most moons?", "Define entropy.", "Add 3 4 5 6 and 7 8 9 10 then take 11 12 13 14 away", "How many days do 3 weeks have?"]
    texts = [f"Then he asked: {items[0]} Nobody knew.", f"Task one. {items[1]}", f"Now {items[2]} again", "Say how many days do 5 weeks have?", "Which planet has moons? Define it.", items[2].replace("5 6", "6 5")[:30]]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in decontaminate.find_leaks(_frame(spark, texts), rows).collect()}
    assert found == {(0, 0): False, (1, 1): False, (2, 2): False, (3, 3): True}


def test_language_is_learnt_from_labelled_text(spark):
    rng = random.Random(5)
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    rows = [(k, " ".join(_words(rng, 60, letters)), lang) for lang, letters in alphabets.items() for k in range(20)]
    model = language_id.train(spark.createDataFrame([*rows, (1, None, "aa"), (2, "text", None)], "doc_id long, text string, lang string"))
    texts = [None, "", "12 !?", " ".join(_words(rng, 5_000, "defgh")), " ".join(_words(rng, 8, "abcde")), "中文"]
    found = {r.doc_id: r for r in language_id.identify(_frame(spark, texts), model).collect()}
    assert [found[k].lang_pred for k in range(5)] == ["und", "und", "und", "bb", "aa"]
    assert found[5].lang_pred in alphabets and all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_on_held_out_texts():
    rng = random.Random(9)
    bad = ["grumblefoo", "snarkbar", "vilebaz"]  # made-up insults
    texts, labels = [], []
    for k in range(300):
        words = _words(rng, 80)
        if k % 4 == 0:
            for place in rng.sample(range(80), 3):
                words[place] = rng.choice(bad)
        texts.append(" ".join(words))
        labels.append(int(k % 4 == 0))
    model = toxicity.fit([toxicity.grams(t) for t in texts[:200]], np.array(labels[:200]))
    assert ((toxicity.probability(texts[200:], model) >= 0.5) == np.array(labels[200:])).mean() > 0.95
    assert (toxicity.probability([None, "", "a"], model) < 0.5).all()


def test_tagger_gradient_matches_differences():
    weights = {k: v.astype(np.float64) for k, v in tagger.create(6, 3, 4).items()}
    rng = np.random.default_rng(0)
    codes, tags = rng.integers(0, 6, (3, 7)), rng.integers(0, 3, (3, 7))
    _, slope = tagger.gradients(weights, codes, tags)
    for name, values in weights.items():
        place = tuple(rng.integers(0, s) for s in values.shape)
        up, down = ({k: v.copy() for k, v in weights.items()} for _ in range(2))
        up[name][place] += 1e-3
        down[name][place] -= 1e-3
        change = (tagger.gradients(up, codes, tags)[0] - tagger.gradients(down, codes, tags)[0]) / 2e-3
        assert abs(change - slope[name][place]) < 1e-3


def test_personal_data_patterns_and_other_spellings(spark):
    # addresses and numbers are made up for the test
    texts = [
        None, "", "mail a.b@x-y.example.org, or c@d", "at 10.0.0.255 not 10.0.0.256", "4539 1488 0343 6467 and 4539 1488 0343 6468",
        "+1 (555) 010-9999", "x" * 50_000 + " jo@ex.example 1.2.3.4", "write to jo.ha (at) mail.example.com today", "a@b@c.example.org",
    ]
    rows = {r.doc_id: r for r in pii.find_personal_data(_frame(spark, texts)).collect()}
    base = {k: [(s.kind, texts[k][s.start:s.end]) for s in r.base] for k, r in rows.items()}
    assert base == {
        0: [], 1: [], 2: [("email", "a.b@x-y.example.org")], 3: [("ip", "10.0.0.255")], 4: [("card", "4539 1488 0343 6467")], 5: [("phone", "+1 (555) 010-9999")],
        6: [("email", "jo@ex.example"), ("ip", "1.2.3.4")], 7: [], 8: [("email", "b@c.example.org")],
    }
    assert [(s.kind, texts[7][s.start:s.end]) for s in rows[7].spans] == [("email", "jo.ha (at) mail.example.com")]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(_frame(spark, texts)).collect()}
    assert masked[0] is None and masked[5] == "<phone>" and masked[2] == "mail <email>, or c@d"


def test_addresses_with_other_at_signs_reach_the_tagger():
    # addresses are made up for the test
    for address in ("jane [AT] example.org", "jane (At) example.org", "jo.ha [ at ] mail.example.com"):
        text = f"write to {address} today"
        _, spans = pii.all_spans([text], pii.trained_tagger())[0]
        assert [text[a:b] for a, _, b in spans] == [address]


def test_empty_tables(spark):
    empty = _frame(spark, ["x"]).where("false")
    assert minhash_dedup.near_duplicates(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert pii.find_personal_data(empty).count() == 0
    assert language_id.identify(empty, language_id.train(empty)).count() == 0
    assert packing.pack(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert toxicity.score(empty, toxicity.train(empty, empty.selectExpr("doc_id", "1 as toxic"))).count() == 0
    assert decontaminate.find_leaks(empty, empty.selectExpr("doc_id as item_id", "text")).count() == 0
