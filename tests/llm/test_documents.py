"""Operators on documents against brute-force versions, on small tables with odd rows.

All texts are made up for the tests, personal data included.
"""

import collections
import gc
import hashlib
import math
import os
import random
import re
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from satstream.llm import attention_lm, fingerprints, language, mixing, ngram_join, pseudonyms, repeats, subwords
from satstream.workspace import shared_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu") for b in ("n", "ra", "sto", "p", "vel")]


def make_rows():
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    shared = text(70)
    rows = [(i, text(draw.randint(1, 120)), "en", f"s{i % 3}", 1) for i in range(30)]
    original = text(80)
    for i in range(30, 42):  # near copies, which differ in a few words
        words = original.split()
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(80)] = "other"
        rows.append((i, " ".join(words), "en", "s1", 1))
    rows += [(i, f"{text(10)} {shared} {text(9)}", None, None, 1) for i in range(42, 46)]
    rows += [(46, None, "en", "s0", None), (47, "", None, "s0", 0), (48, " \t\n", "en", "", 3), (49, rows[3][1], "en", "s2", 1), (50, "ü" * 500, "de", "s2", 1)]
    rows += [(51, "ab " * 3000, "en", "s2", 1), (52, "One Two\tthree", "en", "s0", 1), (53, "one two THREE", "en", "s0", 1), rows[5], rows[5]]
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def pieces():
    return subwords.PieceModel.load()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_ngram_join_finds_every_link(docs, rows, none):
    sets = {r[0]: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words_of(r[1])) else set() for r in rows}
    above = {i: i for i in sets}

    def root(i):
        return i if above[i] == i else root(above[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                above[max(a, b)] = min(a, b)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect())
    assert found == sorted((r[0], len(sets[r[0]]), root(r[0])) for r in rows)
    assert any(root(i) != i for i in range(31, 42))
    assert ngram_join.similar_documents(none).count() == 0


def test_blocks_lose_no_link(docs, monkeypatch):
    whole = sorted(map(tuple, ngram_join.similar_documents(docs).collect()), key=str)
    monkeypatch.setattr(ngram_join, "MEETING_BLOCK", 3)
    monkeypatch.setattr(ngram_join, "SET_BLOCK", 2)
    assert sorted(map(tuple, ngram_join.similar_documents(docs).collect()), key=str) == whole


def test_only_sets_with_candidates_are_compared_whole(spark):
    nodes = spark.range(150_000).select(F.xxhash64("id").alias("node"))
    bits = ngram_join._filter(nodes)
    assert ngram_join._passes(nodes.toPandas()["node"].to_numpy(), bits).all()
    others = spark.range(150_000, 200_000).select(F.xxhash64("id").alias("node")).toPandas()["node"].to_numpy()
    assert ngram_join._passes(others, bits).mean() < 0.15


def test_repeats_are_those_of_brute_force(docs, rows, none):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    starts = collections.Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = []
    for key, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected.append((key, len(text), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()))
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert repeats.remove_repeats(none).count() == 0


def test_pieces_are_removed_once_the_repeats_are_known(spark, docs, rows):
    root = urlparse(shared_root(spark)).path
    before = set(os.listdir(root))
    found = repeats.remove_repeats(docs)
    assert [name[-6:] for name in set(os.listdir(root)) - before] == ["-spans"]
    assert found.count() == len(rows)


def test_subword_ids_are_those_of_the_library(docs, none, pieces):
    coded = subwords.decode(subwords.encode(docs.withColumn("token_ids", F.lit("clash")), pieces), pieces)
    for row in coded.collect():
        assert row.token_ids == (None if row.text is None else pieces.library.encode(row.text))
        assert row.decoded == row.text
    assert subwords.encode(none, pieces).count() == 0


def test_workers_forget_words_after_their_task(spark, docs, pieces):
    def held(batches):
        for _ in batches:
            gc.collect()
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "TextEncoder" for x in gc.get_objects())]})

    subwords.encode(docs, pieces).collect()
    assert spark.range(0, 24, 1, 24).mapInArrow(held, "n long").agg(F.sum("n")).first()[0] == 0


def test_unigram_model_takes_the_best_path():
    from sentencepiece import sentencepiece_model_pb2 as pb

    proto = pb.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = True
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3, 1), *((p, -len(p) ** 0.5 - i**1.3 / 9, 1) for i, p in enumerate(["a", "b", "ab", "▁a", "ba", "bab", "▁ab", "aba"]))]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    model = subwords.PieceModel(proto.SerializeToString())
    draw = random.Random(2)
    encoder = subwords.WordEncoder(model)
    for _ in range(200):
        text = "".join(draw.choice("aabb c") for _ in range(draw.randint(1, 12))).strip()
        words = encoder.words.findall(model.library.normalize(text))
        known = dict(encoder.encode(set(words)))
        assert [i for w in words for i in known[w]] == model.library.encode(text), text


def test_language_of_held_out_texts(spark, none):
    texts = {"en": "the weather was good and they went with their friends to the sea", "de": "das wetter war gut und sie gingen mit ihren freunden an das meer"}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choice(texts[lang].split()) for _ in range(12)), lang, "s", 1) for i in range(40) for lang in texts]
    docs = spark.createDataFrame([*rows, (90, None, "en", "s", 1), (91, "12 34!", "en", "s", 1), (92, "", None, "s", 1)], SCHEMA)
    languages = language.learn_languages(docs.where("doc_id < 20"))
    found = language.identify_language(docs.withColumn("score", F.lit("clash")), languages).collect()
    assert all(r.lang_pred == r.lang and r.lang_certain for r in found if 20 <= r.doc_id < 90)
    assert all((r.lang_pred, r.score, r.lang_certain) == ("und", 0, False) for r in found if r.doc_id >= 90)
    assert language.learn_languages(none) == {}
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_languages_of_few_texts_are_learnt(spark):
    # Each language has two texts, a thousand times each.
    docs = spark.range(16_000).selectExpr("concat('text ', id % 16) AS text", "concat('l', id % 8) AS lang")
    assert sorted(language.learn_languages(docs)) == [f"l{i}" for i in range(8)]


def test_mix_meets_its_targets(docs, rows, none):
    found = mixing.mix_sources(docs.withColumn("size", F.lit("clash"))).collect()
    assert len(found) == len(rows)
    sizes = collections.Counter()
    for r in rows:
        sizes[r[3]] += len(words_of(r[1]))
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights, target, left = dict(zip(order, (3, 1, 2, 3, 1, 2))), {}, 1.5 * sum(sizes.values())
    while True:  # what exceeds twice a source goes to the others by weight
        free = [s for s in order if s not in target]
        level = left / sum(weights[s] for s in free)
        full = [s for s in free if level * weights[s] > 2 * sizes[s]]
        if not full:
            target |= {s: level * weights[s] for s in free}
            break
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
    for r in found:
        assert math.isclose(r.target, target[r.source], abs_tol=1e-6) and r.taken == r.copies * r.size <= 2 * r.size
    for s in order:
        longest = max(r.size for r in found if r.source == s)
        assert abs(sum(r.taken for r in found if r.source == s) - target[s]) <= 2 * longest
    assert mixing.mix_sources(none).count() == 0


def test_pseudonyms_keep_format_and_link(spark, none):
    text = "card {} mail jo.doe7@mail.example.org at 10.0.3.255 call +1 (944) 555-6250 born {} id 123-45-6789. Fine: 4512160218721938 2001-02-30 999.1.1.1 3.14"
    values = [("4512160218721939", "1980-02-29"), ("4512 1602 1872 1939", "29.02.1980"), ("4539578763621486", "1980-03-01")]
    docs = spark.createDataFrame([(i, text.format(*v), None, None, 1) for i, v in enumerate(values)] + [(8, None, None, None, 1), (9, "plain", None, None, 1)], SCHEMA)
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "key").collect()}
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t)))
    cards = []
    for i, value in enumerate(values):
        new = found[i].text
        assert shape(new)[:40] == shape(text.format(*value))[:40] and found[i].n_replaced == 6
        assert new.endswith("Fine: 4512160218721938 2001-02-30 999.1.1.1 3.14") and "jo.doe7" not in new and "6250" not in new
        cards.append(re.sub(r"\D", "", re.match(r"card ([\d ]+) mail", new)[1]))
        digits = [int(d) for d in reversed(cards[-1])]
        assert sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2]) in range(0, 200, 10)
    assert cards[0] == cards[1] != cards[2]
    assert (found[8].text, found[8].n_replaced, found[9].text) == (None, 0, "plain")
    assert pseudonyms.pseudonymize(none, "key").count() == 0


def test_no_part_of_a_private_value_stays(spark):
    # Card numbers and credentials are made up for the test.
    card, spaced, long = "4512160218721939", "4512 1602 1872 1939", "aB3x" * 5000
    texts = [f"{card} 12/27", f"{card} 123", f"{spaced} 12/27", f"{spaced} 123 ok", f"7 {card}", f"7 {spaced}", 'TOKEN = "q7Rt5Zu8Kp"', "Api_Key: q7Rt5Zu8Kp", f"token={long} end"]
    found = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    stays = [i for i, text in enumerate(found) if any(part in text for part in (card, spaced, "q7Rt5Zu8Kp", "aB3x" * 4))]
    assert stays == []
    assert [len(t) for t in found] == [len(t) for t in texts]
    assert [t[-6:] for t in found[:1] + found[2:3]] == [" 12/27"] * 2 and found[1].endswith(" 123") and found[3].endswith(" 123 ok")
    assert found[4][:2] == found[5][:2] == "7 " and found[6].startswith('TOKEN = "') and found[8].endswith(" end")


def test_feistel_is_one_to_one(spark):
    pairs = spark.range(12 * 7).select(F.array(F.floor(F.col("id") / 7), F.col("id") % 7).alias("v"))
    mapped = pairs.select(pseudonyms.feistel(F.col("v"), F.array(F.lit(12), F.lit(7)).cast("array<long>"), F.lit("k")).alias("v"))
    assert {tuple(r.v) for r in mapped.collect()} == {(a, b) for a in range(12) for b in range(7)}


def test_fingerprints_of_edited_texts(docs, none):
    edited = docs.withColumn("edited", F.expr("concat(substring(text, 1, length(text) - 20), 'something else here')"))
    found = fingerprints.add_fingerprints(edited, {"text": "print", "edited": "edited_print"}, without=("edited",))
    found = found.withColumn("near", fingerprints.likeness(F.col("print"), F.col("edited_print"))).collect()
    long = [r for r in found if len(r.text or "") > 400 and r.doc_id < 46]
    assert long and all(r.near > 0.6 for r in long)
    by_text = collections.defaultdict(set)
    for r in found:
        by_text[r.text or ""].add(r.print)
    assert all(len(p) == 1 for p in by_text.values())
    assert fingerprints.add_fingerprints(none, {"text": "print"}).count() == 0


def test_language_model_and_word_counts(docs, rows, none, pieces, monkeypatch):
    monkeypatch.setattr(attention_lm.AttentionModel.learn.__func__, "__defaults__", (60, 16, 11))
    found = attention_lm.score_texts(docs, F.col("doc_id") % 5 == 1, pieces).collect()
    counts = collections.Counter(w for r in rows if r[0] % 5 != 1 for w in [*words_of(r[1]), None])
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    by_id = {r[0]: [*words_of(r[1]), None] for r in rows}
    for r in found:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in by_id[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(by_id[r.doc_id]), sum(counts[w] > 0 for w in by_id[r.doc_id]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0
    assert attention_lm.score_texts(none, F.lit(False), pieces).count() == 0


def test_language_model_leaves_all_words_to_the_library(pieces, monkeypatch):
    monkeypatch.setattr(subwords.WordEncoder, "encode", None)
    texts = ["", "One two\nThree  four ", "\n\n  a\u2581b", "\u00fc\u6f22\U0001f600\t\x00 \ufb01"]
    ids, starts = attention_lm._Encoder(pieces)(texts)
    sp = pieces.library
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [[sp.bos_id(), *sp.encode(t), sp.eos_id()] for t in texts]


def test_blocks_are_told_only_of_words_that_others_have(spark, pieces, monkeypatch):
    monkeypatch.setattr(attention_lm.AttentionModel.learn.__func__, "__defaults__", (5, 16, 11))
    root = urlparse(shared_root(spark)).path
    before = set(os.listdir(root))
    texts = ["one two two", "three two", "four one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = attention_lm.score_texts(docs, F.col("doc_id") == 1, pieces)
    (known,) = [name for name in set(os.listdir(root)) - before if name.endswith("-known")]
    assert spark.read.parquet(f"{root}/{known}").count() == 0
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in found.collect()) == [(0, 4, 4, 7), (1, 3, 2, 7), (2, 3, 3, 7)]


def test_language_model_beats_word_counts_on_held_out_texts(spark, pieces):
    # Made-up texts: sentences drawn from a small grammar.
    pick = random.Random(5).choice
    text = lambda: " ".join(f"the {pick(['old', 'small', 'red'])} {pick(['fox', 'boat', 'house'])} {pick(['sees', 'meets'])} the {pick(['river', 'garden', 'king'])} ." for _ in range(12))
    docs = spark.createDataFrame([(i, text()) for i in range(150)], "doc_id long, text string")
    found = attention_lm.score_texts(docs, F.col("doc_id") % 5 == 1, pieces).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.6 * found[1]


def test_language_model_learns_from_every_training_text(spark, pieces, monkeypatch):
    # Made-up texts without a passage to start from: what the model knows comes from going through all of them.
    monkeypatch.setattr(attention_lm, "PASSAGES", 0)
    pick = random.Random(6).choice
    text = lambda: " ".join(f"{pick(['old', 'small', 'red'])} {pick(['fox', 'boat', 'house'])} {pick(['sees', 'meets'])} the" for _ in range(150))
    docs = spark.createDataFrame([(i, text()) for i in range(150)], "doc_id long, text string").coalesce(1)
    found = attention_lm.score_texts(docs, F.col("doc_id") % 5 == 1, pieces).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.6 * found[1], found
