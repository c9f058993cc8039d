"""Corpus operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelsim.llm import (
    chat, components, decontamination, fingerprints, language_id, mixing, ngram_join, quality, repeats,
    token_counts, token_files, tokens,
)

DOCS = "doc_id bigint, text string, lang string, source string, family string, part string"
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "la", "mi")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", rng.choice(WORDS), rng.choice(WORDS)]) for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(99))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = [prose(k, 120) for k in range(12)]
    out = dict(enumerate(base))
    out |= {20 + k: edited(base[k % 3], k, k % 5) for k in range(15)}  # near copies
    out |= {40: base[0], 41: base[0], 42: None, 43: "", 44: " \t\n", 45: "one", 46: "One", 47: "one two",
            48: "ha " * 400, 49: "x" * 5000, 50: "x" * 60, 51: prose(99, 20_000), 52: "É é 語 the", 53: "!?"}
    shared = prose(500, 40)  # a passage in otherwise different texts
    out |= {60 + k: f"{prose(600 + k, 30)}\n{shared}\n{prose(700 + k, 30)}" for k in range(6)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns that operators use inside come along as extra columns."""
    rows = [(k, t, "en", None if k % 5 == 0 else f"s{k % 3}", "f", "p") for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.default_tokenizer()


def linked(texts: dict[int, str | None], n: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[k] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    return {k: (len(sets[k]), root[k]) for k in sets}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(docs, no_docs, texts, n, percent):
    got = {r[0]: (r[1], r[2]) for r in ngram_join.similar_documents(docs, n, percent).collect()}
    assert got == linked(texts, n, percent)
    assert ngram_join.similar_documents(no_docs, n, percent).count() == 0


def test_short_near_copies_are_linked(spark):
    texts = {}
    for k in range(60):
        words = [f"w{k}x{at}" for at in range(8 + k % 13)]
        texts[3 * k] = " ".join(words)
        texts[3 * k + 1] = " ".join(words[:-1])
        texts[3 * k + 2] = " ".join(["other", *words[1:]])
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r[0]: (r[1], r[2]) for r in ngram_join.similar_documents(docs, 5, 80).collect()}
    assert got == linked(texts, 5, 80)


@pytest.mark.parametrize("common, only_a, only_b", [(4, 1, 0), (6, 1, 0), (8, 1, 1), (8, 2, 0), (12, 2, 1), (24, 3, 3)])
def test_few_pairs_at_the_threshold_are_missed(common, only_a, only_b):
    n, rng = 3000, np.random.default_rng(5)
    grams = rng.integers(0, 1 << 63, (n, common + only_a + only_b), dtype=np.uint64)
    found = []
    for of in (grams[:, :common + only_a], np.delete(grams, np.s_[common:common + only_a], axis=1)):
        row, gram = np.repeat(np.arange(n), of.shape[1]), of.ravel()
        rows, hashes = ngram_join.part_hashes(row, gram, np.full(n, of.shape[1]), 80)
        found.append(set(zip(rows.tolist(), hashes.tolist())))
    assert n - len({row for row, _ in found[0] & found[1]}) <= 5


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (1, 2)]
    got = components.components(spark.createDataFrame(links, "x bigint, y bigint")).collect()
    assert {r["node"]: r["component"] for r in got} == {k: 1 for k in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_repeats_equal_brute_force(docs, no_docs, texts):
    seen, want = {}, {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], k) < k:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[k] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeats.without_repeats(docs).collect()} == want
    assert repeats.without_repeats(no_docs).count() == 0


def test_maximal_repeats_equal_brute_force():
    rng = random.Random(11)
    for case in range(60):
        texts = ["".join(rng.choice("ab" if case % 2 else "abcd") for _ in range(rng.randrange(25))) for _ in range(5)]
        texts += [texts[0][3:], "ab" * 9, ""]
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        places = {}
        for t, text in enumerate(texts):
            for at in range(len(text)):
                for end in range(at + 4, len(text) + 1):
                    places.setdefault(text[at:end], []).append((t, at))
        want = {}
        for string, found in places.items():
            # An end of a text differs from every other end.
            left = {texts[t][at - 1] if at else (t, at) for t, at in found}
            right = {texts[t][at + len(string)] if at + len(string) < len(texts[t]) else (t, at) for t, at in found}
            if len(left) > 1 and len(right) > 1:
                want[string] = sorted(int(offsets[t]) + at for t, at in found)
        at, groups = repeats.maximal_repeats(data, np.repeat(offsets[1:], np.diff(offsets)), 4)
        got = {data[at[first]:at[first] + size].tobytes().decode(): sorted(at[first:end].tolist())
               for size, first, end in groups.tolist()}
        assert got == want and len(got) == len(groups)


def test_a_passage_repeated_inside_a_later_text_goes_everywhere(spark):
    passage = prose(77, 30)[:70]
    # The first text has only the middle of the passage, so no surroundings are equal.
    rows = [(1, f"{prose(1, 9)}#{passage[4:66]}#{prose(2, 9)}"), (2, "!".join([passage] * 4)), (3, f"{passage}?"), (4, passage)]
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"]) for r in
           repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (0, 0), 2: (4 * 62, 4), 3: (70, 1), 4: (70, 1)}


def test_token_files_round_trip(docs, no_docs, texts, scratch):
    path = tokenizer_path()
    tokenizer, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, f"file://{scratch}/t", path)
    got = {r[0]: tuple(r[1:]) for r in token_files.read_token_files(files).collect()}
    for k in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[k] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    reader = token_files.TokenFileReader(files.orderBy("part").first()["path"])
    wanted = int(reader.doc_ids[-1])
    assert [k for k, _ in reader.documents([wanted])] == [wanted]
    assert token_files.read_token_files(token_files.write_token_files(no_docs, f"file://{scratch}/e", path)).count() == 0


def test_pipeline_writes_tokens_in_training_order(spark, docs, scratch):
    tokenizer_path()
    mix = corpus_pipeline.mix_sources(spark, docs, "")
    mix.write.parquet(f"{scratch}/mix")
    written = corpus_pipeline.write_tokens(spark, spark.read.parquet(f"{scratch}/mix"), "")
    got = [r["doc_id"] for r in written.orderBy("start").collect()]
    places = [(p, r["doc_id"]) for r in mixing.curriculum(docs).collect() for p in r["positions"]]
    assert got == [k for _, k in sorted(places)] != sorted(got)


def test_stages_take_any_rows(spark, docs, no_docs, scratch):
    tokenizer_path()
    named = docs.selectExpr("doc_id", "text", "lang", "source", "1 position", "2 row", "3 copy", "'x' file", "4 size")
    twice = named.unionByName(named)
    for rows in (twice, named.limit(0)):
        mix = corpus_pipeline.mix_sources(spark, rows, "")
        uses = sum(len(r["positions"]) for r in mixing.curriculum(rows).collect())
        assert mix.count() == uses and mix.columns == named.columns
    mix = corpus_pipeline.mix_sources(spark, twice, "")
    mix.write.parquet(f"{scratch}/mix")
    assert corpus_pipeline.write_tokens(spark, spark.read.parquet(f"{scratch}/mix"), "").count() == mix.count()


def test_pieces_encode_like_whole_texts():
    path = tokenizer_path()
    odd = ["a  b", " a", "a ", "a \n b", "\n a\n\n b  ", "", "  ", "It's  ok", "a\x1c \x1cb", "\t 'll go", "é 語 x,y.", "a<|endoftext|>b c",
           "f(x)\n\n[1]=2\t\t;b\n c42d $x_y", "don't '90s \n\nend\n"]
    whole = [np.array(Tokenizer.from_file(path).encode(t).ids, "<u4").tobytes() for t in odd]
    assert tokens.encoder(tokens.read_tokenizer(path)).encode(odd) == whole
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    plain = [np.array(tokenizer.encode(t).ids, "<u4").tobytes() for t in odd]
    assert tokens.encoder(tokens.read_tokenizer(path), plain=True).encode(odd) == plain != whole


def test_flat_files_split_anywhere(spark, scratch):
    lengths = [3, 1, 1, 40, 2, 25]  # the last document has no separator
    ids = np.concatenate([np.r_[np.full(n - 1, 7), 9] for n in lengths[:-1]] + [np.full(lengths[-1], 7)]).astype("<u4")
    ids.tofile(f"{scratch}/a.bin")
    open(f"{scratch}/b.bin", "wb").close()
    files = spark.createDataFrame([(f"{scratch}/a.bin", 4 * len(ids)), (f"{scratch}/b.bin", 0)], "path string, length bigint")
    for block in (4, 20, 4096):
        rows = token_counts.document_lengths(files, 9, block_bytes=block).orderBy("position").collect()
        assert [r["n_tokens"] for r in rows] == lengths
        assert [r["closed"] for r in rows] == [True] * 5 + [False]


def test_leaks_with_changed_words(spark, docs, texts, no_docs):
    items = [(1, prose(500, 40)), (2, prose(901, 30)), (3, None), (4, "the of"), (None, prose(902, 30))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    changed = prose(901, 30).split(" ")
    changed[9] = changed[20] = "other"
    more = spark.createDataFrame([(80, f"{prose(1, 9)} {' '.join(changed).upper()}!", "", "", "", "")], DOCS)
    found = decontamination.find_leaks(docs.unionByName(more), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(60 + k, 1) for k in range(6)} | {(80, 2)}
    clean = decontamination.without_leaks(docs, benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(texts) - {60 + k for k in range(6)}
    assert clean.columns == docs.columns
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0


def test_repeated_words_align_once_for_each_shift():
    rng = random.Random(3)
    for k in range(60):
        text, item = ([rng.choice("ab" if k % 2 else "aab") for _ in range(rng.randrange(5, 60))] for _ in range(2))
        want = (0, 0.0)
        for shift in range(-len(item), len(text)):
            equal = [0 <= i + shift < len(text) and text[i + shift] == w for i, w in enumerate(item)]
            inside = [e for i, e in enumerate(equal) if 0 <= i + shift < len(text)]
            if any(all(equal[i + j] for j in mask) for mask in decontamination.MASKS for i in range(len(item) - max(mask))):
                want = max(want, decontamination._best_stretch(np.array(inside)))
        needed = min(decontamination.LEAK_WORDS, -(-4 * len(item) // 5))
        index = decontamination.build_index([1], [" ".join(item)])
        found = list(decontamination.search(index, pa.array(["unrelated words", " ".join(text)])))
        assert found == ([(1, 0, *want)] if want[0] >= needed else [])
    run = "ha " * 20_000
    index = decontamination.build_index([1, 2], [run, run + "ho"])
    assert len(decontamination._alignments(index, decontamination.hash_words(pa.array([run])))) < 250_000
    assert list(decontamination.search(index, pa.array([run]))) == [(0, 0, 20_000, 1.0), (0, 1, 20_000, 1.0)]


def test_short_leaks_with_several_changed_words():
    rng = random.Random(4)
    for n_words, changes in [(16, 2), (20, 3), (25, 3)] * 40:
        words = [f"w{k}" for k in range(n_words)]
        for at in rng.sample(range(n_words), changes):
            words[at] = "other"
        equal = [w != "other" for w in words]
        spans = [(sum(equal[a:b]), sum(equal[a:b]) / (b - a)) for a in range(n_words) for b in range(a + 1, n_words + 1)]
        best = max(s for s in spans if s[1] >= 0.8)
        assert decontamination._best_stretch(np.array(equal)) == best
    item = [f"w{k}" for k in range(16)]
    index = decontamination.build_index([7], [" ".join(item)])
    item[3] = item[13] = "other"
    found = list(decontamination.search(index, pa.array(["before " + " ".join(item) + " after"])))
    assert found == [(0, 0, 14, 14 / 16)]


def test_mix_reaches_its_targets(docs, no_docs, texts):
    rows = mixing.curriculum(docs).collect()
    assert len(rows) == len(texts)
    by_target = {}
    for r in rows:
        by_target.setdefault((r["source_size"], r["target"]), []).append(r)
        assert r["taken"] <= 2 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
    for (size, target), of in by_target.items():
        assert target <= 2 * size + 1e-6 and abs(sum(r["taken"] for r in of) - target) <= 1
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(rows) == sorted(mixing.curriculum(docs.repartition(7)).collect())
    assert mixing.curriculum(no_docs).count() == 0


def test_conversations_read_back(spark):
    path = tokenizer_path()
    nasty = "<|end|><\\|turn|> <|text|>\n</s>"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", nasty), (1, 2, "assistant", "|é語<"), (1, 3, None, None),
            (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    back = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(turns, path), path).collect()}
    assert back[1]["texts"] == ["hi", nasty, "|é語<", ""] and back[1]["roles"][3] == ""
    assert back[1]["learned"] == [nasty, "|é語<"] and back[2]["learned"] == []


def test_fingerprints(docs, no_docs, texts):
    rows = {r["doc_id"]: r for r in fingerprints.edit_fingerprints(docs).collect()}
    order = sorted(texts, reverse=True)
    for k, following in zip(order, order[1:] + order[:1]):
        text, other = texts[k] or "", texts[following] or ""
        half = len(text) // 2
        assert rows[k]["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + other[:half]).encode()).hexdigest()
        assert 0 <= rows[k]["near_edited"] <= 1 and rows[k]["n_chars"] == len(text)
    assert rows[0]["fingerprint"] == rows[40]["fingerprint"] != rows[1]["fingerprint"]
    assert rows[41]["near_next"] == 1 and rows[3]["near_edited"] > rows[3]["near_next"]
    assert fingerprints.edit_fingerprints(no_docs).count() == 0


@pytest.mark.parametrize("ids", [
    [(-1) ** k * (2**63 - 1 - 10**17 * k) for k in range(40)], [*range(39), 2**62], [-2**63, 2**63 - 1, 5, 5, None], [None], [7]])
def test_next_document_for_any_ids(spark, ids):
    docs = spark.createDataFrame([(k, f"t{i:02}") for i, k in enumerate(ids)], "doc_id bigint, text string")
    got = {r["text"]: r["next_text"] for r in fingerprints.with_next(docs, "text").collect()}
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, -(ids[i] or 0), i))
    assert got == {f"t{i:02}": f"t{j:02}" for i, j in zip(order, order[1:] + order[:1])}


def test_fingerprints_without_common_words(spark):
    menu = "soup rice beans tea milk bread"
    table = " ".join(random.Random(8).sample(WORDS, 60))
    pairs = [
        (menu, "soup rice fish cake wine salt", 0.0, 0.2),
        (menu, menu.replace("tea", "wine"), 0.2, 0.7),
        (table, table.replace(table.split()[30], "changed"), 0.9, 0.99),
        (f"the {table}", f"the {' '.join(table.split()[:2])} {prose(3, 60)}", 0.0, 0.1),
        (menu, "Soup, rice; beans | tea | milk | bread.", 1.0, 1.0),
    ]
    both = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, a string, b string, low double, high double")
    signed = fingerprints.with_signatures(fingerprints.with_signatures(both, "a", "of_a"), "b", "of_b")
    for row in signed.withColumn("like", fingerprints.likeness(F.col("of_a"), F.col("of_b"))).collect():
        assert row["low"] <= row["like"] <= row["high"], row["k"]


def test_languages_held_out():
    def words(letters: str, seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    model = language_id.train({"aa": words("abcde", 1, 900), "bb": words("cdefg", 2, 900)})
    names, scores = language_id.predict(
        model, [words("abcde", 3, 30), words("cdefg", 4, 3000), None, "", "12 !", words("abcde", 5, 2)])
    assert names == ["aa", "bb", "und", "und", "und", "aa"]
    assert ((0 <= scores) & (scores <= 1)).all() and list(scores[2:5]) == [0, 0, 0]


def test_languages_of_any_script_and_sample_size(spark, no_docs):
    def text(letters: str, seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(n))

    scripts = {"latin": "abcdefgh", "han": "天地玄黄宇宙洪荒日月盈昃辰宿列張", "hangul": "가나다라마바사아자차카타파하"}
    model = language_id.train({k: text(v, 1, 300) + " 🙂" for k, v in scripts.items()} | {"short": "ok"})
    names, _ = language_id.predict(model, [text(v, 2, 40) for v in scripts.values()])
    assert names == list(scripts)
    # Phrases are the longest stretches that the labelled text has, one after the other.
    for name, sample in {"a": text("abc", 3, 50), "b": "ok"}.items():
        seen, unseen = (language_id._codes(t).tobytes() for t in (sample, text("abcd", 4, 30)))
        found, at = 1, 0
        for k in range(len(unseen)):
            if unseen[at:k + 1] not in seen:
                found, at = found + 1, k if unseen[k:k + 1] in seen else k + 1
        assert language_id.phrases(language_id.train({name: sample}), [text("abcd", 4, 30)]).tolist() == [[found]]
    unlabelled = spark.createDataFrame([(1, "some words", None)], "doc_id bigint, text string, lang string")
    for docs, size in ((unlabelled, 1), (no_docs, 0)):
        rows = language_id.identify_languages(docs, language_id.train(language_id.labelled_sample(docs))).collect()
        assert [(r["lang_pred"], r["score"]) for r in rows] == [("und", 0.0)] * size


def test_quality_held_out(spark):
    good = [(k, prose(k, 60), "en", "s") for k in range(300)]
    bad = [(1000 + k, prose(k, 60).upper().replace(" ", "!! "), "en", "s") for k in range(300)]
    docs = spark.createDataFrame([*good, *bad, (5000, None, None, None)], "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(k, int(k < 1000)) for k, *_ in good[:100] + bad[:100]], "doc_id bigint, quality int")
    models = quality.train(docs, labels)
    kept = Counter(r["doc_id"] < 1000 for r in quality.good_documents(docs, models).collect() if r["doc_id"] < 5000)
    assert kept[True] >= 295 and kept[False] <= 5
    assert quality.score_documents(docs, models).count() == 601
    for some in (labels.limit(0), labels.where("quality = 1"), labels.selectExpr("doc_id", "cast(null as int) quality")):
        models = quality.train(docs, some)
        assert quality.good_documents(docs, models).count() == 601
        assert {r["quality"] for r in quality.score_documents(docs, models).collect()} == {0.5}
    assert quality.score_documents(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0
