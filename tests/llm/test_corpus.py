"""Corpus operators on small tables with odd rows, against plain Python.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir, duck
from tidemark.llm import (
    exact_duplicates, fingerprints, mixing, near_duplicates, packing, personal_data, quality, recurrent, secrets,
    token_store, toxicity, weak_labels,
)
from tidemark.llm.shingles import shingle_hashes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "river stone cloud table green seven light music paper glass north bread winter garden silver".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


LONG = prose(1, 400)
TEXTS = [LONG, LONG, LONG.upper(), LONG + " More.", "", None, "   ", "one", "two words", "é ünïcode  doubled\n\n blanks",
         "mail anna@example.com or +49 30 1234567", "token = 'abcdefgh12345678'", prose(2, 5000), prose(3, 30)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, hash string, size long, part int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a row without any value but its id, and columns named like those of operators."""
    rows = [(i * 3, t, "en" if i % 2 else None, "a" if i < 9 else None, None, 0.5, "x", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def shingles(text: str | None, width: int) -> set:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def ids_of(end: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [e.ids + [end] for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_store_round_trip(spark, docs, scratch_dir):
    store = token_store.write_store(docs, f"file://{scratch_dir}/store", TOKENIZER)
    asked = docs.select("doc_id").union(spark.createDataFrame([(10**9 + i,) for i in range(50)], "doc_id long"))
    found = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist())
             for r in token_store.read_ids(store, asked).collect()}
    start, expected = 0, {}
    for i, ids in enumerate(ids_of(2)):
        expected[i * 3] = (start, ids)
        start += len(ids)
    assert found == expected


def test_minimal_perfect_hash():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64)
    sizes, bits = token_store.build_hash(np.unique(keys))
    assert sorted(token_store.slots(np.unique(keys), sizes, bits)) == list(range(len(np.unique(keys))))


def test_packing_is_gapless_and_whole(docs):
    ids = dict(zip(range(0, 3 * len(TEXTS), 3), ids_of(0)))
    rows = packing.pack_documents(docs, TOKENIZER, capacity=256).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert crc(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]) == r["ids_crc32"]
    assert max(ends.values()) <= 256
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))


def test_best_fit_closes_the_fullest():
    assert list(packing.best_fit([6, 5, 4, 7, 5], 10, 2)) == [(0, 0), (1, 0), (0, 6), (2, 0), (1, 5)]
    assert list(packing.best_fit([6, 7, 8, 3, 4], 10, 2)) == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


@pytest.mark.parametrize("width", [4, 5])
def test_word_orders_have_hashes_of_their_own(width):
    texts = ["the and and the x and the the and", "a b b a", "b a a b", " ".join("abba" + "baab" * 3 + "abab"), "a", "a a", "", None]
    texts.append(" ".join(np.random.default_rng(6).choice(["a", "b", "c"], 3000)))
    (_, hashes, offsets), = shingle_hashes(pa.array(texts), width)
    assert [len(set(hashes[a:b])) for a, b in zip(offsets, offsets[1:])] == [len(shingles(t, width)) for t in texts]
    assert len(set(hashes)) == len(set().union(*(shingles(t, width) for t in texts)))


def test_near_duplicates(docs):
    sets = [shingles(t, 4) for t in TEXTS]
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, width=4).collect()}
    assert {i: r["n_shingles"] for i, r in rows.items()} == {3 * i: len(s) for i, s in enumerate(sets)}
    assert {i: r["component_id"] for i, r in rows.items()} == {
        3 * i: 3 * min([j for j, o in enumerate(sets) if o and s and 5 * len(s & o) >= 4 * len(s | o)] or [i])
        for i, s in enumerate(sets)}


def test_near_duplicates_about_the_limit(spark):
    """Edits of one text, most pairs of which lie just above or just below the limit."""
    rng, base = np.random.default_rng(4), [f"{w}{i}" for i, w in enumerate(prose(5, 300).split())]
    texts = []
    for i in range(120):
        words = list(base[rng.integers(0, 12):])
        for at in rng.choice(len(words), rng.integers(3, 12), replace=False):
            words[at] = f"edit{rng.integers(0, 400)}"
        texts.append(" ".join(words))
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 5 * len(a & b) >= 4 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 5 < len(set(group)) < 100
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = near_duplicates.near_duplicate_groups(table, width=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_fingerprints(docs):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    for i, text in enumerate(TEXTS):
        following, row = TEXTS[i - 1] or "", rows[3 * i]
        changed = fingerprints.edited(text or "", following)
        assert row["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        for other, near in ((changed, row["near_edited"]), (following, row["near_next"])):
            a, b = shingles(text, 5), shingles(other, 5)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 0.15


def test_exact_duplicates_match_reference_sql(docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    con = duck(scratch_dir)
    con.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{scratch_dir}/documents.parquet/*.parquet'")
    got = exact_duplicates.exact_duplicates(docs, keep=F.max).collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(exact_duplicates.EXACT_DUPLICATES_SQL).fetchall())


def test_colliding_hashes_merge_nothing(docs):
    same = exact_duplicates.exact_duplicates(docs, content_hash=lambda text: F.lit("same"))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, exact_duplicates.exact_duplicates(docs).collect()))


def test_spans_count_characters(docs):
    secret = {r["doc_id"]: r for r in secrets.find_secrets(docs).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in secret[33]["found"]] == [("assign", 0, 25)]
    private = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in private[30]["found"]] == [("email", 5, 21), ("phone", 25, 39)]
    assert len(secret) == len(private) == len(TEXTS)


def test_window_entropy(spark):
    def brute(v: str) -> float:
        windows = [v[i:i + 20] for i in range(len(v) - 19)]
        return max([0.0, *(-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) for w in windows)])

    values = ["short", "a" * 30 + "bcdef", "k3J9dLq0ZxP7vR2mT8wYb5Nc1", "abab" * 9]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.window_entropy(F.col("v"))).collect()
    assert all(abs(e - brute(v)) < 1e-9 for v, e in rows)


@pytest.mark.parametrize("alphabet", ["0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
                                      "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"])
def test_random_keys_are_reported(spark, alphabet):
    """The keys are made up for this test."""
    rng = np.random.default_rng(8)
    keys = ["".join(rng.choice(list(alphabet), n)) for n in (20, 31) for _ in range(300)]
    table = spark.createDataFrame([(i, f"see {k} there") for i, k in enumerate(keys)], "doc_id long, text string")
    found = {r["doc_id"] for r in secrets.find_secrets(table).collect() if r["random"] or r["found"]}
    assert len(found & set(range(300))) >= 0.93 * 300
    assert len(found & set(range(300, 600))) >= 0.98 * 300


def test_long_words_and_paths_are_no_secrets(spark):
    clean = ("donaudampfschifffahrtsgesellschaft KRANKENVERSICHERUNGSNUMMER2024 geschwindigkeitsbegrenzung2023 "
             "covid19impfstoffzulassung WINDOWS10PROFESSIONALEDITION getUserAccountInformationById electroencephalographically "
             "src/main/java/com/company/service/UserService2 wp-content/uploads/2024/01/IMG20240115 user_account_history_2024 "
             "annual-report-2023-second-edition 550e8400-e29b-41d4-a716-446655440000")
    table = spark.createDataFrame([(1, clean)], "doc_id long, text string")
    assert [s["value"] for s in secrets.find_secrets(table).first()["random"]] == []


def plain_spans(text: str, patterns: dict, valid) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text) if valid(kind, m)]


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_certain_spans_equal_plain_patterns(spark, scale):
    folder = data_dir(scale)
    texts = {i: t or "" for i, t in duck(folder).execute("SELECT doc_id, text FROM documents").fetchall()}
    personal = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    forms = {"assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
             "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}

    def is_personal(kind: str, m: re.Match) -> bool:
        digits = re.sub("[^0-9]", "", m[0])
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    def is_secret(kind: str, m: re.Match) -> bool:
        return len(m[1] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]

    for job, patterns, valid, order in (
            (personal_data.personal_data_documents, personal, is_personal, lambda s: (list(personal).index(s[2]), s[0])),
            (secrets.secret_documents, forms, is_secret, lambda s: (s[0], list(forms).index(s[2])))):
        rows = job(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            expected = sorted(plain_spans(texts[r["doc_id"]], patterns, valid), key=order)
            written = ",".join(f"{kind}:{start}:{end}" for start, end, kind in expected)
            assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
            assert [r[f"n_{k}"] for k in patterns] == [sum(s[2] == k for s in expected) for k in patterns]


def test_spans_of_very_long_texts(spark):
    """The addresses and the key are made up for this test."""
    many = " ".join(f"write anna{i}@example.com now" for i in range(20_000))
    key = "".join(np.random.default_rng(1).choice(list("ABCDEFabcdefghijkXYZ0123456789"), 60_000))
    table = spark.createDataFrame([(1, many), (2, f"see {key} there")], "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in personal_data.find_personal_data(table).collect()}
    assert [(s["start"], s["end"]) for s in found[1]] == [m.span() for m in re.finditer(r"\S+@\S+", many)]
    random = {r["doc_id"]: r["random"] for r in secrets.find_secrets(table).collect()}
    assert [(s["start"], s["end"]) for s in random[2]] == [(4, 60_004)]


def test_names_without_title_and_european_numbers(spark):
    """People and numbers are made up for this test."""
    personal = ["Name: Maria Schmidt", "Telefon 030 1234567", "Tél. 06 12 34 56 78", "Phone: 212-555-0147", "contact Pierre Dubois",
                "teléfono: 612 345 678", "Mr. John Miller"]
    clean = ["The river was 120 km long in 1998", "version 3.11.2 of 2024-05-17", "Paris Match sold 400 000 copies", "see pages 100-200"]
    texts = [f"{t}, thank you." for t in personal * 30 + clean * 60]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["likely"] for r in personal_data.find_personal_data(table).collect()}
    assert [bool(found[i]) for i in range(len(personal))] == [True] * len(personal)
    assert [found[len(personal) * 30 + i] for i in range(len(clean))] == [[]] * len(clean)


def test_labelers_are_told_apart(spark):
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.3
    votes = [[int(t if rng.random() < p else not t) for p in (0.95, 0.8, 0.6)] for t in truth]
    model = weak_labels.estimate(spark.createDataFrame(votes, "a int, b int, c int"), ["a", "b", "c"])
    assert abs(model.positive - 0.3) < 0.08
    assert sum(model.right["a"]) > sum(model.right["b"]) > sum(model.right["c"])


def test_quality_separates_shouting_and_echoes(spark):
    def varied(seed: int) -> str:
        return " ".join("".join(pair) for pair in np.random.default_rng(seed).choice(WORDS, (80, 2)))

    good = [varied(i) for i in range(240)]
    poor = [varied(i).upper().replace(" ", "!! ") for i in range(30)] + [f"{w} " * 80 for w in WORDS] * 2
    rows = spark.createDataFrame(list(enumerate([*good, *poor, None])), "doc_id long, text string")
    score = [r["quality_score"] for r in quality.score_quality(rows).orderBy("doc_id").collect()]
    assert min(score[:240]) > 0.5
    assert np.mean(np.array(score[240:]) < 0.5) >= 0.9
    assert score[-1] == 0


def test_mixing_keeps_all_and_meets_weights(spark, docs):
    rows = spark.range(4000).selectExpr("id AS doc_id", "'a b c' AS text", "IF(id % 10 = 0, 'small', 'large') AS source")
    mixed = mixing.mix(rows, repetition=2.0).cache()
    counts = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("d"), F.first("mix_weight").alias("w")).collect()}
    assert (counts["small"]["d"], counts["large"]["d"], counts["large"]["n"]) == (400, 3600, 3600)
    assert abs(counts["small"]["n"] / (3600 + counts["small"]["n"]) - counts["small"]["w"]) < 0.005
    assert mixing.mix(docs).select("doc_id").distinct().count() == len(TEXTS)
    assert abs(mixing.exponent([(0.9, 1), (0.1, 1)], entropy=0.8) - 0.517) < 0.02


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    weights, ids = recurrent.new_weights([5, 4], 3, 4), rng.integers(0, 4, (6, 7, 2))
    label, importance = rng.integers(0, 2, 6).astype(float), rng.random(6)
    _, gradient = recurrent.gradients(weights, ids, label, importance)
    for name, value in weights.items():
        at, old = tuple(n - 1 for n in value.shape), value.flat[-1]
        losses = []
        for step in (1e-5, -1e-5):
            value[at] = old + step
            losses.append(recurrent.gradients(weights, ids, label, importance)[0])
        value[at] = old
        assert abs((losses[0] - losses[1]) / 2e-5 - gradient[name][at]) < 1e-6


def test_toxicity_on_held_out_texts():
    texts = [prose(i, 60) + (" you vile grumbler " if i % 4 == 0 else " ") + prose(i + 999, 60) for i in range(400)]
    toxic = np.arange(400) % 4 == 0
    model = toxicity.train(pa.array(texts[:300]), toxic[:300])
    score = model.score(pa.array([*texts[300:], "", None]))
    assert ((score[:100] >= 0.7) == toxic[300:]).all() and (score[100:] < 0.7).all()


@pytest.mark.parametrize("job", [
    near_duplicates.near_duplicate_groups, fingerprints.fingerprint_documents, exact_duplicates.exact_duplicates,
    secrets.find_secrets, personal_data.find_personal_data, quality.score_quality, mixing.mix,
    lambda d: packing.pack_documents(d, TOKENIZER), lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "part AS toxic"))])
def test_empty_tables(empty, job):
    assert job(empty).count() == 0


def test_mixing_weighs_sources_by_tokens(spark):
    # Two sources of as many words, but one of them without blanks and so with far more tokens.
    long = "0x9f3ac17be5d2" * 20
    rows = spark.createDataFrame([(i, long if i % 2 else "word", "code" if i % 2 else "prose") for i in range(200)],
                                 "doc_id long, text string, source string")
    tokens = {t: len(Tokenizer.from_file(TOKENIZER).encode(t).ids) for t in (long, "word")}
    mixed = mixing.mix(rows, repetition=3.0).collect()
    assert {(r["source"], r["mix_tokens"]) for r in mixed} == {("code", tokens[long]), ("prose", tokens["word"])}
    share = tokens[long] / (tokens[long] + tokens["word"])
    power = mixing.exponent([(share, 1), (1 - share, 1)], repetition=3.0)
    weight = next(r["mix_weight"] for r in mixed if r["source"] == "code")
    assert weight == pytest.approx(share**power / (share**power + (1 - share)**power))


def plain_pipeline(texts: list[str | None]) -> list[str | None]:
    """Texts that are left when equal ones and then near copies are removed."""
    unique = list({"".join(c.lower() if c.isascii() else c for c in t or ""): t for t in reversed(texts)}.values())
    group = {i: i for i in range(len(unique))}
    sets = [shingles(t, 5) for t in unique]
    for i in group:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = {k: group[j] if g == group[i] else g for k, g in group.items()}
    return [unique[i] for i in {g: i for i, g in group.items()}.values()]


def test_pipeline_loses_no_document(spark, scratch_dir, monkeypatch):
    # Ids that are missing or shared say nothing about the texts.
    texts = [*(t for t in TEXTS if t != LONG.upper()), *(prose(100 + i, 60) for i in range(12))]
    ids = [None if i % 5 == 0 else i // 3 for i in range(len(texts))]
    rows = spark.createDataFrame(list(zip(ids, texts)) * 2, "doc_id long, text string").selectExpr(
        "doc_id", "text", "'en' AS lang", "'web' AS source", "length(text) AS n_chars")
    rows.repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("all", lambda spark, docs, _: docs), *corpus_pipeline.STAGES[1:]])
    kept = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, kept, scratch_dir)
    left, expected = [r["text"] for r in kept.collect()], plain_pipeline(texts)
    assert len(left) == len(expected)
    assert {frozenset(shingles(t, 5)) for t in left if not shingles(t, 5) & shingles(LONG, 5)} == {
        frozenset(shingles(t, 5)) for t in expected if not shingles(t, 5) & shingles(LONG, 5)}
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    # One source is passed once, so the sequences hold every token of what was left, and the ends.
    tokenizer = Tokenizer.from_file(TOKENIZER)
    lengths = [len(tokenizer.encode(t or "").ids) + 1 for t in left]
    assert abs(sum(r["length"] for r in packed) - sum(lengths)) <= 4  # either of two near copies may stay
    assert sum(r["piece"] == 0 for r in packed) == len(left)
    places: dict[int, list[tuple[int, int]]] = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spots in places.values():
        assert [a + n for a, n in sorted(spots)] == [*(a for a, _ in sorted(spots)[1:]), sum(n for _, n in spots)]
        assert sum(n for _, n in spots) <= packing.CAPACITY


def test_pipeline_stages(spark, docs):
    kept = docs.union(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    assert {0} == {r["doc_id"] for r in kept.filter("doc_id < 12").collect()}
