"""The corpus operators against plain restatements, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm import near_dedup, pieces, pii, quality_classifier, quality_rules, toxicity
from adpulse.llm.decontamination import BenchmarkIndex, drop_leaked, find_leaks
from adpulse.llm.language_model import score_texts
from adpulse.llm.suffix_dedup import remove_repeated_bytes, suffix_order
from adpulse.llm.window_dedup import remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tokens string, quality string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts() -> dict[int, str | None]:
    """Random words with shared passages, copies, near copies, and texts that are empty, null, odd or long."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = say(60)
    texts: list[str | None] = [say(rng.randint(1, 120)) for _ in range(60)]
    texts += [f"{say(20)} {passage}\n{say(20)}" for _ in range(12)]
    texts += [texts[5]] * 3 + [f"{say(1)} {texts[61]} end"] * 2 + [passage.upper(), f"Last {passage}"]
    texts += [None, "", " \n\t ", "one", "one two", "ab " * 3000, "x" * 5000, "é😀\x00 tab\tend", say(20_000)]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns that share names with the operators' own, and a repeated row."""
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, None, "t", "q") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def repeated(items: dict[int, list | bytes], width: int) -> dict[int, np.ndarray]:
    """Which items of each sequence lie in a window that also starts in a sequence with a smaller id."""
    first: dict = {}
    out = {}
    for i, x in sorted(items.items()):
        gone = np.zeros(len(x), bool)
        for j in range(len(x) - width + 1):
            window = x[j : j + width] if isinstance(x, bytes) else tuple(x[j : j + width])
            if first.setdefault(window, i) < i:
                gone[j : j + width] = True
        out[i] = gone
    return out


def test_word_windows(docs, texts, empty):
    got = by_id(remove_repeated_windows(docs))
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, gone in repeated(words, 13).items():
        kept = " ".join(w for w, g in zip(words[i], gone) if not g)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(gone), gone.sum(), kept)
        assert got[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert remove_repeated_windows(docs).count() == len(texts) + 1
    assert remove_repeated_windows(empty).count() == 0


def test_byte_strings(docs, texts, empty):
    got = by_id(remove_repeated_bytes(docs))
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i, gone in repeated(data, 50).items():
        runs = (gone & ~np.append(False, gone[:-1])[: len(gone)]).sum()
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept_bytes"])) == (len(gone), gone.sum(), runs, kept)
    assert remove_repeated_bytes(empty).count() == 0


def test_two_stage_sorting_orders_suffixes():
    rng = np.random.default_rng(1)
    codes = np.concatenate([np.append(rng.integers(1, 3, rng.integers(50, 90)), 0) for _ in range(100)]).astype(np.int32)
    order, data = suffix_order(codes, 50), bytes(codes.tolist())
    starts = [data[i : i + 50].split(b"\0")[0] for i in order]
    assert starts == sorted(starts)
    assert {i for i in range(len(data) - 50) if 0 not in data[i : i + 50]} <= set(order.tolist())


def near_groups(texts: dict[int, str | None], percent: int = 85) -> dict[int, tuple[int, int, bool]]:
    """Each text's number of shingles, smallest linked id and whether it is that one, from all pairs."""
    sets = {}
    for i, t in texts.items():
        words = WORD.findall(lower(t or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates(docs, texts, empty):
    groups = near_groups(texts)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in by_id(near_dedup.near_duplicates(docs)).items()} == groups
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r[0] for r in kept.select("doc_id").collect()) == [i for i, x in near_groups(texts, 80).items() if x[2]]
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_around_the_threshold(spark):
    """One text with some words changed, so that many pairs lie just above or below the threshold, in small blocks."""
    rng = random.Random(9)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = {}
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(150), rng.choice([1, 2, 2, 3, 3])):
            words[at] = f"new{i}"
        texts[i] = " ".join(words)
    groups = near_groups(texts)
    assert 1 < sum(kept for _, _, kept in groups.values()) < 150
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), block=16))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == groups


def test_one_document_stays_of_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    texts = {0: " ".join(words), 1: " ".join([*words[:30], "new", *words[31:70], "new", *words[71:]]), 2: " ".join([*words[:20], "x", *words[21:50], "x", *words[51:80], "x", *words[81:]])}
    assert [kept for _, _, kept in near_groups(texts).values()] == [True] * 3
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert [r["doc_id"] for r in near_dedup.keep_one_of_each(frame).orderBy("doc_id").collect()] == [i for i, x in near_groups(texts, 80).items() if x[2]] == [0, 2]


def test_language_model(docs, texts, empty):
    got = by_id(score_texts(docs.dropDuplicates(["doc_id"])))
    tokens = {i: [*WORD.findall(lower(t or "")), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, x in tokens.items() if not held_out[i] for w in x)
    total = sum(counts.values())
    for i, x in tokens.items():
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[i], len(x), sum(counts[w] > 0 for w in x), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in x))
        assert row["score"] <= 0
    assert score_texts(empty).count() == 0


def test_personal_data(spark, empty):
    """All numbers, addresses and keys here are made up for the test."""
    keys = [f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}"' for i in range(30)]
    rows = [*keys, 'see token = "k-7731a" now', "mail a@b.com_x@y.z or 1.2.3.4.5.6.7.8, 1.2.3.999", "4111 1111 1111 1111 and +1 (017) 555-7713", "9" * 9000, "a@" + "b." * 9000 + "c", None, ""]
    found = by_id(pii.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    named = lambda i, spans="spans": [(pii.KINDS[s["kind"]], rows[i][s["start"] : s["stop"]]) for s in found[i][spans]]
    assert named(30) == [("identifier", "k-7731a")] and named(30, "base") == []
    assert named(31) == [("email", "a@b.com"), ("email", "_x@y.z"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert named(32) == [("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert named(33) == [] and len(named(34)) == 1 and found[35]["spans"] == found[36]["spans"] == []
    clean = by_id(pii.redact_documents(spark.createDataFrame([(1, "to a@b.com é 1.2.3.4!", 5), (2, None, 6)], "doc_id long, text string, _spans int")))
    assert (clean[1]["text"], clean[1]["_spans"], clean[2]["text"]) == ("to [email] é [ip]!", 5, None)
    assert pii.find_personal_data(empty).count() == 0


def test_long_tokens_are_redacted_whole(spark):
    """All tokens here are made up for the test."""
    label = "service_account_token_for_the_nightly_export"
    token = lambda i, n: (hashlib.sha256(str(i).encode()).hexdigest() * 16)[:n]
    rows = [f'{name} = "{token(i, n)}" end' for i, (name, n) in enumerate([("token", 40), (label, 40)] * 10 + [("token", 1000), (label, 1000), ("token", 100_000)])]
    clean = by_id(pii.redact_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [clean[i]["text"] for i in (20, 21, 22)] == ['token = "[identifier]" end', f'{label} = "[identifier]" end', 'token = "[identifier]" end']


def test_contexts_of_words_reveal_identifiers(spark):
    """All people, numbers and keys here are made up for the test."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [f"Her passport no. {key(i)} was lost" for i in range(30)] + [f"In version {i}.2 of the tool" for i in range(30)]
    rows += ["his passport no. X1234567, and more", "in version 7.9 as before", "passport no. 12é", "no passport here", "her passport no. 4111111111111112 was lost"]
    rows += [f'secret: "{key(i)}"' for i in range(30)] + ['secret: "swordfish"'] + [f"{label}: none" for label in ("secret", "notes", "colour", "extras")]
    found = by_id(pii.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    named = lambda i: [rows[i][s["start"] : s["stop"]] for s in found[i]["spans"]]
    assert [named(i) for i in range(60, 65)] == [["X1234567"], [], ["12é"], [], []]
    assert named(95) == ["swordfish"] and [named(i) for i in range(96, 100)] == [[]] * 4


def test_quick_patterns_match_what_plain_ones_do(spark):
    """Random made-up texts with every kind of white space, and with letters and digits beyond ASCII."""
    rng = random.Random(7)
    signs = "aZé१𝟙𐐷_1234567890.-+@:=\"',;<>() \t\n\x0b\f\r\x1c\x85\u00a0\u2003"
    parts = [*signs, *["10.2.3.4", "a.b@c-d.ef", "key: x1"] * 3]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(3000)] + ["no sign", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    plain = {
        pii.NUMBERED: r"""(?<![^\s"',;<>()=:])[^\s"',;<>()=:0-9]*[0-9](?:[^\s"',;<>()=:]*[\p{L}\p{N}])?""",
        pii.FORMATS["ip"]: r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        pii.FORMATS["email"]: pii.FORMATS["email"],
        pii.MENTION: pii.MENTION,
    }
    for quick, slow in plain.items():
        found = docs.select(F.transform(pii.matches(F.col("text"), quick), lambda m: m["value"]).alias("found"), F.regexp_extract_all("text", F.lit(slow), F.lit(0)).alias("all"))
        assert found.where("all is not null and found != all").count() == 0 < found.where("size(all) > 0").count()
    assert r"\s" not in pii.NUMBERED  # the matcher tests it for every character, far slower than single ones


def test_a_text_with_very_many_matches(spark):
    """Offsets and redaction of one text with 32,000 made-up addresses, against Python's own."""
    text = "".join(f"é{'x' * (i % 7)} user{i}@mail.example, " for i in range(32_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    row = docs.select(pii.base_spans(F.col("text")).alias("spans"), pii.redact(F.col("text"), pii.base_spans(F.col("text"))).alias("clean")).first()
    assert [(s["start"], s["stop"]) for s in row["spans"]] == [m.span() for m in pattern.finditer(text)]
    assert row["clean"] == pattern.sub("[email]", text)


def test_benchmark_leaks(spark, docs, texts, empty):
    items = {1: texts[61], 2: "far too short", 3: None, 4: "Ein Satz, den kein Dokument der Sammlung enthält, auch nicht fast"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    held = {i for i, t in texts.items() if t and texts[61].lower() in t.lower()}
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).where("edits = 0").collect()} == {(i, 1) for i in held}
    assert drop_leaked(docs, benchmark).where(F.col("doc_id").isin(list(held))).count() == 0
    assert find_leaks(empty, benchmark).count() == 0 and drop_leaked(docs, benchmark.limit(0)).count() == docs.count()


def test_edited_benchmark_items_are_found():
    rng = random.Random(2)
    items = [" ".join(f"w{rng.randrange(300)}" for _ in range(40)) for _ in range(50)]
    edited = []
    for item in items:
        words = item.split()
        for _ in range(4):
            words[rng.randrange(len(words))] = "changed"
            words.insert(rng.randrange(len(words)), "added")
        edited.append("before " * 50 + " ".join(words) + " after" * 50)
    found = {(r[0], r[1]) for r in BenchmarkIndex(list(range(50)), items).find(pa.array(edited))}
    assert len(found & {(i, i) for i in range(50)}) >= 45


def test_benchmark_items_that_lack_words_are_found_at_the_end_of_a_text():
    rng = random.Random(3)
    items = [" ".join(f"w{rng.randrange(3000)}" for _ in range(16)) for _ in range(100)]
    short = []
    for i, item in enumerate(items):
        words = item.split()
        for _ in range(1 + i % 3):
            del words[rng.randrange(len(words))]
        short.append(" ".join(words))
    index = BenchmarkIndex(list(range(100)), items)
    for texts in (short, ["before " * 50 + t for t in short]):
        found = {(r[0], r[1]) for r in index.find(pa.array(texts))}
        assert len(found & {(i, i) for i in range(100)}) >= 95


def test_piece_encoding_is_lossless_and_repeatable(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    one, again, other = (pieces.encode_documents(docs, path, seed=s) for s in (1, 1, 2))
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(one, path).collect()} == {i: t or "" for i, t in texts.items()}
    ids = lambda frame: {i: r["piece_ids"] for i, r in by_id(frame).items()}
    assert ids(one) == ids(again) != ids(other)
    assert pieces.encode_documents(empty, path).count() == 0


def test_encoded_documents_give_their_texts_back(spark, small_dir):
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as hash")
    got = pieces.sentencepiece(spark, small_dir).select("doc_id", "decoded_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, texts.collect()))


def test_every_merge_of_the_model_is_found_among_other_pairs():
    """Pairs that share a place in the lookup table are told apart, and strangers are not taken for them."""
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    assert (model.place[model._slot(model.pairs)] < 0).any()
    pairs = np.concatenate([model.pairs, np.random.default_rng(3).permutation(model.pairs) ^ 1])
    found = model.join((pairs >> 20).astype(np.int32), (pairs & 0xFFFFF).astype(np.int32))
    assert found.tolist() == [model.merges.get(pair, -1) for pair in pairs.tolist()]


def test_every_occurrence_of_a_word_has_its_own_dropout():
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    ids, counts = pieces.encode_texts(model, [" ".join(["international"] * 400)] * 2, np.array([1, 2], np.uint64), 0.1)
    forms = []
    for text in np.split(ids, np.cumsum(counts)[:-1]):
        words = "/".join(model.output[i].decode() for i in text.tolist()).split(" ")[1:]
        assert {w.replace("/", "") for w in words} == {"international"} and len(words) == 400
        forms.append([w.strip("/") for w in words])
    assert len(set(forms[0])) > 20 and forms[0] != forms[1]
    # Shared results equal those of merging each occurrence alone.
    letters = model.letters[[pieces.SPACE, *map(ord, "international")]]
    place = pieces.mix(np.arange(400).astype(np.uint64) + np.uint64(1))
    alone = [pieces.merge_by_agenda(model, letters, int(unit), 0.1) for unit in pieces.mix(np.uint64(1) ^ place)]
    assert ids[: counts[0]].tolist() == [i for word in alone for i in word]


def test_piece_encoding_without_dropout_equals_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    plain = [t or "" for t in texts.values()]
    ids, counts = pieces.encode_texts(pieces.load_model(path), plain, np.zeros(len(plain), np.uint64), 0.0)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == SentencePieceProcessor(model_file=path).encode(plain)


def test_learnt_judgements_on_labelled_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    for frame, verdict, label in (
        (quality_rules.judge_quality(docs), "kept", "quality"),
        (quality_classifier.score_quality(docs, labels, F.col("source"), F.col("lang")), "accepted", "quality"),
        (toxicity.score_toxicity(docs, labels), "predicted = 1", "toxic"),
    ):
        assert frame.count() == docs.count()
        known = frame.selectExpr("doc_id", f"{verdict} as verdict").join(labels, "doc_id")
        right = known.selectExpr(f"avg(double(verdict = ({label} = 1)))").first()[0]
        assert right > 0.93


def test_learnt_judgements_of_odd_rows(docs, texts, empty):
    none = docs.selectExpr("doc_id", "cast(null as int) as quality", "cast(null as int) as toxic")
    rules = by_id(quality_rules.judge_quality(docs))
    assert rules[len(texts) - 9]["n_words"] == 0 and not rules[len(texts) - 9]["kept"]
    assert quality_classifier.score_quality(docs, none, F.col("source"), F.col("lang")).where("text_quality = 0.5").count() == docs.count()
    assert toxicity.score_toxicity(docs, none).where("score between 0 and 1").count() == docs.count()
    assert quality_rules.judge_quality(empty).count() == 0
    assert quality_classifier.score_quality(empty, none, F.col("source"), F.col("lang")).count() == 0
    assert toxicity.score_toxicity(empty, none).count() == 0
