"""Document operators against brute-force versions on small made-up rows."""

import math
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from seclens.llm import language_id, language_model, lines, mixing, packing, quality, simhash, substrings

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    placed = packing.pack(docs, TOKENIZER, capacity=256, with_ids=True).collect()
    whole, used = {i: b"" for i in texts}, {}
    for r in sorted(placed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(whole[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and (r["piece"] == 0 or r["length"] == 256)
        whole[r["doc_id"]] += bytes(r["ids"])
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert whole[doc_id] == np.array(ids, "<u4").tobytes()
    for parts in used.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256


def test_plan_equals_best_fit_piece_by_piece():
    counts = {100: 7, 61: 5, 40: 9, 33: 4, 7: 50, 1: 3}
    bins = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [b for b in range(len(bins)) if bins[b] >= length]
            if fits:
                bins[min(fits, key=lambda b: bins[b])] -= length
            else:
                bins.append(100 - length)
    plan = packing.plan_best_fit(counts, 100)
    planned = {first + k // each for _, lo, hi, first, each, _ in plan for k in range(hi - lo)}
    assert len(planned) == len(bins)
    assert sum(hi - lo for _, lo, hi, *_ in plan) == sum(counts.values())


def test_mix_meets_targets(docs, texts):
    found = mixing.mix(docs).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    source = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        assert r["size"] == len(WORDS.findall(texts[r["doc_id"]] or "")) and r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        size[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 and target[s] <= 2 * size[s] for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert rows(mixing.mix(docs)) == rows(mixing.mix(docs.repartition(2)))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_simhash_groups(docs, texts):
    found = rows(simhash.near_duplicates(docs, tile_rows=8))
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc_id]["fingerprint"] == f"{prints[doc_id]:016x}"
    group = {i: i for i in prints}
    while True:
        after = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if after == group:
            break
        group = after
    assert {i: r["component_id"] for i, r in found.items()} == group


def test_gray_index_finds_all_pairs():
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 1 << 63, 40, dtype=np.uint64)[draw.integers(0, 40, 600)]
    codes = np.unique(codes ^ (np.uint64(1) << draw.integers(0, 64, 600, dtype=np.uint64)))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    asked, found = simhash.GrayIndex(codes, np.zeros(len(codes), int)).near(codes, np.zeros(len(codes), int), 4)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    assert set(zip(asked.tolist(), found.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_repeated_lines(spark):
    from random import Random

    draw = Random(5)
    base = ["the quick brown fox jumps over", "zzzz yyyy 1234 5678 9012 3456", "ééé ñandú über straße größe äöü"]

    def changed(line):
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            at, kind = draw.randrange(len(line)), draw.choice(["", "x", "é1"])
            line = line[:at] + kind + line[at + draw.randint(0, 1):]
        return line

    made = [(i, None if i % 9 == 8 else "\n".join([changed(draw.choice(base)) for _ in range(i % 6)] + ["short", "", f"shor{i % 7}", " "]), "own")
            for i in range(80)]
    df = spark.createDataFrame(made, "doc_id bigint, text string, removed_lines string").repartition(4)
    found, seen = rows(lines.drop_repeated_lines(df)), []
    for doc_id, text, _ in made:
        kept = []
        for line in (text or "").split("\n"):
            bare = line.strip(" ")
            if bare:
                again = bare in seen or len(bare.encode()) >= lines.MIN_BYTES and any(
                    within_one_edit(bare, s) for s in seen if len(s.encode()) >= lines.MIN_BYTES)
                seen.append(bare)
                if again:
                    continue
            kept.append(line)
        assert found[doc_id]["text"] == (None if text is None else "\n".join(kept))


@pytest.mark.parametrize("key_stretches", [substrings.KEY_STRETCHES, 2])
def test_repeated_strings(docs, texts, key_stretches):
    width, first = substrings.WIDTH, {}
    raw = {i: (t or "").encode() for i, t in sorted(texts.items())}
    for doc_id, text in raw.items():
        for at in range(len(text) - width + 1):
            first.setdefault(text[at:at + width], doc_id)
    found = rows(substrings.remove_repeats(docs, filter_bits=1 << 18, key_stretches=key_stretches))
    for doc_id, text in raw.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - width + 1):
            if first[text[at:at + width]] < doc_id:
                gone[at:at + width] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sha256(found[doc_id]["kept"]).digest() == sha256(kept).digest()
        assert sum(s["end"] - s["begin"] for s in found[doc_id]["removed"]) == gone.sum()


def test_quality_measures(docs, texts):
    found = rows(quality.judge(docs))
    for doc_id, text in texts.items():
        words, r = WORDS.findall(text or ""), found[doc_id]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        full = [x for x in (text or "").split("\n") if WORDS.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["n_dup_lines"] == len(full) - len(set(full))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r["base_failed"] and r["kept"])


def test_quality_rejects_what_is_no_running_text(spark, docs):
    """The shouted and the listed text are made up for the test."""
    good = docs.filter("length(text) between 400 and 5000 and doc_id < 180").withColumn("lang", F.lit("en"))
    shouted = good.limit(5).withColumns({"doc_id": F.col("doc_id") + 10_000, "text": F.upper("text"), "lang": F.lit(None)})
    found = rows(quality.judge(good.unionByName(shouted)))
    assert all(r["kept"] == (i < 10_000) for i, r in found.items() if not r["base_failed"])


def test_language_of_unseen_texts(spark):
    """Sentences made up for the test from each language's commonest words."""
    from random import Random

    draw, common = Random(2), {"en": "the of and that with have this from they which", "de": "der die und nicht mit auf eine auch werden sich",
                               "es": "que los una para con por las del como pero"}
    made = [(i, " ".join(draw.choices(common[lang].split(), k=12)), lang) for i, lang in enumerate(list(common) * 40)]
    df = spark.createDataFrame(made + [(900, None, "en"), (901, "12 !", None), (902, "", "de")], "doc_id bigint, text string, lang string")
    found = rows(language_id.identify(df, language_id.train(df.filter("doc_id < 90"))))
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in made)
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {language_id.UNDETERMINED}
    nothing = language_id.identify(df, language_id.train(df.limit(0)))
    assert nothing.filter("lang_pred <> 'und'").count() == 0


def test_language_model_scores(docs, texts):
    found, counts = rows(language_model.score(docs, F.col("doc_id") % 4 != 2)), Counter()
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    for doc_id, words in tokens.items():
        if doc_id % 4 != 2:
            counts.update(words)
    total = counts.total() + len(counts) + 1
    for doc_id, words in tokens.items():
        r = found[doc_id]
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / total) for w in words), rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), counts.total())


def test_copies_do_not_fill_the_language_sample(spark):
    """Texts made up for the test."""
    texts = [(f"the of and {chr(97 + i % 26)}{chr(97 + i // 26)}", "en") for i in range(200)]
    once, often = (spark.createDataFrame(texts + [("zebra quiz", "en")] * n, "text string, lang string") for n in (1, 300))
    for sample in (20, 1000):
        assert np.array_equal(language_id.train(once, sample).weights, language_id.train(often, sample).weights)


def test_texts_in_unlearned_languages_are_dropped(spark):
    """Texts made up for the test; the last three are in no language that the others are in."""
    from random import Random

    draw, common = Random(4), {"en": "the of and that with have this from they which", "de": "der die und nicht mit auf eine auch werden sich"}
    made = [(i, " ".join(draw.choices(common[lang].split(), k=40)), lang) for i, lang in enumerate(list(common) * 40)]
    strange = ["Сегодня хорошая погода и мы идём гулять в парк", "今日は天気がいいので公園へ散歩に行きます",
               "Dzisiaj jest ładna pogoda i idziemy na spacer do parku z przyjaciółmi"]
    df = spark.createDataFrame(made + [(100 + i, text, None) for i, text in enumerate(strange)], "doc_id bigint, text string, lang string")
    assert set(rows(corpus_pipeline.keep_known_languages(spark, df, ""))) == set(range(80))


def test_documents_without_an_id_stay(spark):
    """Texts made up for the test; the fifth and sixth are copies."""
    from random import Random

    draw = Random(6)
    texts = [" ".join(draw.choices("the of and that with have this from they which".split(), k=60)) for _ in range(5)]
    made = [(i if i < 2 else None, text, "en", "s") for i, text in enumerate([*texts, texts[4], texts[0]])]
    df = spark.createDataFrame(made, "doc_id bigint, text string, lang string, source string")
    known = corpus_pipeline.keep_known_languages(spark, df, "")
    assert sorted(r["text"] for r in known.collect()) == sorted(text for _, text, *_ in made)
    single = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    assert sorted(r["text"] for r in single) == sorted(texts) and {r["doc_id"] for r in single} == {0, 1, None}
    mixed = mixing.mixed_documents(df.limit(5), share=2, max_repeats=2).collect()
    assert Counter(r["text"] for r in mixed) == {text: 2 for text in texts}


def backoff_chance(counts, total, context, word):
    """Chance of a word after a context, by backing off one word at a time."""
    if not context:
        return (counts[(word,)] + 1) / total
    lower, prior = backoff_chance(counts, total, context[1:], word), language_model.PRIOR
    return (counts[(*context, word)] + prior * lower) / (counts[context] + prior)


@pytest.fixture(scope="module")
def small_talk(spark):
    """Texts made up for the test, with many repeated pairs and triples, and what their first 60 count."""
    from random import Random

    draw = Random(11)
    made = [(i, " ".join(draw.choices("abcdefgh", [30, 20, 9, 5, 3, 2, 1, 1], k=draw.randint(0, 12)))) for i in range(80)]
    counts = Counter()
    for _, text in made[:60]:
        words = (*text.split(), "")
        counts.update(words[i:i + n] for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    singles = [n for g, n in counts.items() if len(g) == 1]
    return made, counts, sum(singles) + len(singles) + 1


@pytest.mark.parametrize("order", [1, 2, 3, 4])
@pytest.mark.parametrize("block_bytes, slice_grams", [(3_000_000, 1_000_000), (40, 7)])
def test_language_model_backs_off_across_blocks(spark, small_talk, monkeypatch, order, block_bytes, slice_grams):
    monkeypatch.setattr(language_model, "SLICE_GRAMS", slice_grams)
    made, counts, total = small_talk
    df = spark.createDataFrame(made, "doc_id bigint, text string").repartition(3)
    found = rows(language_model.score(df, F.col("doc_id") < 60, order=order, block_bytes=block_bytes))
    assert len(found) == len(made)
    for doc_id, text in made:
        words = (*text.split(), "")
        wanted = sum(math.log10(backoff_chance(counts, total, words[max(i - order + 1, 0):i], w)) for i, w in enumerate(words))
        assert math.isclose(found[doc_id]["score"], wanted, rel_tol=1e-9)


def test_backoff_shares_add_up(small_talk):
    """Of the chances that the scores are compared with; one unit of the total is left for unseen words."""
    _, counts, total = small_talk
    words = [g[0] for g in counts if len(g) == 1]
    for context in (("a",), ("h",), ("a", "b"), ("b", "a"), ("g", "h")):
        shares = [backoff_chance(counts, total, context, w) for w in (*words, "unseen")]
        assert math.isclose(sum(shares), 1, rel_tol=1e-9)


def test_empty_table(docs):
    none = docs.limit(0)
    for made in (packing.pack(none, TOKENIZER), mixing.mix(none), simhash.near_duplicates(none), lines.drop_repeated_lines(none),
                 substrings.remove_repeats(none, filter_bits=1 << 18), quality.judge(none),
                 language_model.score(none, F.lit(True)), language_id.identify(none, language_id.train(none))):
        assert made.count() == 0
