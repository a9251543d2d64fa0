"""Corpus operators against brute force on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import arrays, decontamination, language_id, piece_tokens, repeated_bytes, repeated_lines, repeated_passages
from salesmart.llm import similar_documents, similar_vectors, suffix_tree_lm, token_files

SCHEMA = "doc_id long, text string, bucket string, runs int"  # the last two clash with names used inside
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: shared passages, copies, a long text of one word, odd white space, null and empty texts."""
    rng, words = random.Random(5), ["a", "The", "é", "漢字", "lamp", "x\x00y"]
    shared = [rng.choice(words) + str(rng.randrange(9)) for _ in range(200)]
    out = [(0, None), (1, ""), (2, " \n\t "), (3, "z " * 400), (4, "z " * 150)]
    for i in range(5, 60):
        own = [rng.choice(words) + str(rng.randrange(9)) for _ in range(rng.randrange(70))]
        at = rng.randrange(150)
        own[5:5] = shared[at : at + rng.randrange(50)]
        out.append((i, rng.choice([" ", "\n", "  "]).join(own)))
    return [*out, (60, out[20][1]), (61, out[20][1]), out[7], out[7], (None, "no id " * 30)]


def taken(df):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("length", [35, 4])
def test_repeated_passages(spark, rows, length):
    own = [(text or "").encode().split() for _, text in rows]
    seen = Counter(tuple(w[i : i + length]) for w in own for i in range(len(w) - length + 1))
    expected = []
    for (doc, _), w in zip(rows, own, strict=True):
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        expected.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    assert taken(repeated_passages.remove_repeated_passages(frame(spark, rows), length)) == sorted(expected, key=repr)


@pytest.mark.parametrize("length", [50, 7])
def test_repeated_bytes(spark, rows, length):
    own = [(math.inf if doc is None else doc, (text or "").encode()) for doc, text in rows]
    first: dict[bytes, float] = {}
    for doc, b in own:
        for i in range(len(b) - length + 1):
            first[b[i : i + length]] = min(first.get(b[i : i + length], math.inf), doc)
    expected = []
    for (doc, _), (order, b) in zip(rows, own, strict=True):
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if first[b[i : i + length]] < order:
                gone[i : i + length] = b"\x01" * length
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        expected.append((doc, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    assert taken(repeated_bytes.remove_repeated_bytes(frame(spark, rows), length)) == sorted(expected, key=repr)


def test_byte_stretches_travel_compressed(spark):
    # Made-up texts: later documents repeat parts of a passage, so some batches have copies to settle and some none.
    rng = random.Random(4)
    passage = " ".join(rng.choice(["river", "mill", "gate", "town"]) + str(rng.randrange(90)) for _ in range(3000))
    docs = spark.createDataFrame([(i, f"own{i} {passage[i * 40 :]} end{i}") for i in range(40)], "doc_id long, text string").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        sent = repeated_bytes.suspect_stretches(docs, 50).agg(F.sum(F.length("text")), F.sum(F.length("windows"))).first()
        found = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert 0 < sent[0] < 50 * sent[1]  # each stretch has 50 bytes or more
    assert found.pop(0) == docs.first()["text"]
    assert len(found) == 39 and max(map(len, found.values())) < 20


def test_memory_of_a_bucket_stays_near_its_text(spark):
    # Made-up texts: a passage with another word changed in each copy.
    rng = random.Random(6)
    passage = [rng.choice(["river", "mill", "gate", "town"]) + str(rng.randrange(900)) for _ in range(5000)]
    docs = spark.createDataFrame([(i, " ".join("own" + w if k % 97 == i else w for k, w in enumerate(passage))) for i in range(60)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        table = repeated_bytes.suspect_stretches(docs, 50).toArrow()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    size = int((arrays.unpacked(table["windows"], np.uint8).astype(int) + 49).sum())
    tracemalloc.start()
    found = repeated_bytes.bucket_runs(table, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows and size > 5 << 20
    assert peak < 15 * size


def test_sets_leave_out_ngrams_of_one_document(spark):
    # Made-up texts: near copies that differ in their last words.
    text = " ".join(f"w{k}" for k in range(200))
    docs = spark.createDataFrame([(i, f"{text} " + " ".join(f"own{i}x{k}" for k in range(10))) for i in range(4)], "doc_id long, text string")
    _, sets = similar_documents.ngram_sets(docs, 4, 85)
    sizes = sets.select("n", F.size(F.flatten("parts")).alias("stored")).collect()
    assert len(sizes) == 4 and all(r["n"] == 207 and r["stored"] >= 197 for r in sizes)
    assert sum(r["stored"] for r in sizes) < 4 * 207
    assert {r["component_id"] for r in similar_documents.group_similar_documents(docs, 4, 85).collect()} == {0}


def test_repeated_lines(spark):
    line = "A line that many documents share."
    docs = [(i, f"own {i}\n {line.upper() if i % 2 else line}\t\nshort") for i in range(5)] + [(9, None), (10, ""), (11, "only here, but long enough\n" * 4), (None, line)]
    found = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(frame(spark, docs)).collect()}
    assert [found[i]["text"] for i in range(4)] == [f"own {i}\nshort" for i in range(4)]
    assert found[4]["text"] == docs[4][1] and found[4]["n_dropped"] == 0
    assert (found[9]["n_lines"], found[9]["text"], found[10]["n_lines"]) == (1, "", 1)
    assert found[11]["n_dropped"] == 0 and found[None]["text"] == line


def test_pieces_equal_the_library(spark, rows):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), piece_tokens.PieceModel(path)
    rng = random.Random(2)
    odd = ["".join(rng.choice(["a", "th", "er", " ", "  ", "▁", "\n", "漢", "𝄞", "\x00", "<s>", "...", "é"]) for _ in range(30)) for _ in range(500)]
    for text in [*odd, "a" * 3000, " " * 40, *(t or "" for _, t in rows)]:
        ids = library.encode(text)
        assert model.encode(text) == ids and model.decode(ids) == library.decode(ids)
    found = {r["doc_id"]: r for r in piece_tokens.encode_documents(frame(spark, rows), path).collect()}
    assert (found[0]["n_tokens"], found[0]["text"]) == (1, "")
    assert {i: r["ids"] for i, r in found.items()} == {i: [*library.encode(text or ""), 2] for i, text in rows}
    assert found[9]["ids_sha256"] == hashlib.sha256(" ".join(map(str, [*library.encode(dict(rows)[9]), 2])).encode()).hexdigest()


def test_token_files_read_back(spark, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, docs, start, expected = Tokenizer.from_file(path), [r for r in rows if r[0] not in (7, None, 2)], 0, []
    for doc, text in sorted(docs):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    parts = token_files.write_token_files(frame(spark, docs), path, f"file://{tmp_path}/ids", end_id=2)
    assert sorted(taken(token_files.read_token_files(spark, f"file://{tmp_path}/ids", parts))) == expected


def test_similar_documents_form_groups(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(999)}" for _ in range(120)]
    docs = [(0, None), (1, ""), (2, "Two words"), (3, "two  WORDS"), (4, " ".join(base))]
    for i in range(5, 45):
        own = base.copy()
        for at in rng.sample(range(120), rng.randrange(6)):
            own[at] = f"n{i}-{at}"
        docs.append((i, " ".join(own)))
    sets = {}
    for i, text in docs:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = taken(similar_documents.group_similar_documents(frame(spark, [*docs, (None, docs[4][1])]), 4, 85).filter("doc_id is not null"))
    assert sorted(found) == [(i, len(sets[i]), group[i]) for i in sorted(sets)]


def test_overlaps_sum_over_fragments(monkeypatch):
    monkeypatch.setattr(similar_documents, "COLUMNS", 3)
    sets = [np.array(x) for x in ([1, 2, 3, 4, 5, 6, 7], [2, 4, 6, 8], [9])]
    assert similar_documents.overlaps(sets, sets).tolist() == [[7, 3, 0], [3, 4, 0], [0, 0, 1]]


def test_large_overlaps_compare_exactly():
    shared = np.arange(90_729)  # 85 % of the union of both sets
    left, right = (np.concatenate([shared, np.arange(n) + start]) for n, start in ((8_005, 100_000), (8_006, 200_000)))
    assert (185 * similar_documents.overlaps([left], [right]) >= 85 * np.array([[len(left) + len(right)]])).all()


def test_similar_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    x = np.concatenate([base, base[:6] + rng.normal(size=(6, 16)) * 0.25, base[:3] * 7, base[:2]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    label = np.arange(len(x))
    for _ in label:
        label = np.minimum(label, np.where(near, label, len(x)).min(axis=1))
    expected = [(i, int(n), int(c), i == c) for i, n, c in zip(range(len(x)), near.sum(axis=1), label, strict=True)] + [(i, 0, i, True) for i in range(len(x), len(x) + len(odd))]
    assert sorted(taken(similar_vectors.link_similar_vectors(df))) == expected


def test_benchmark_items_are_found(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"q{rng.randrange(400)}" for _ in range(n))
    items = [(i, f"{text(20)}? {text(6)}.") for i in range(30)] + [(30, None), (31, " "), (32, text(150))]
    docs = [(i, f"{text(90)}\n{items[i][1].upper()}\n{text(200)}") for i in range(5)] + [(5, items[32][1]), (6, text(500)), (7, items[8][1].split("?")[0] + "? " + text(300)), (8, None), (9, "")]
    found = decontamination.find_benchmark_items(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [*((i, i) for i in range(5)), (5, 32)]


def test_benchmark_items_are_found_with_characters_attached(spark):
    rng = random.Random(9)
    text = lambda n, kind="q": " ".join(f"{kind}{rng.randrange(400)}" for _ in range(n))
    items = [(i, f"{text(30)}. {text(n)}.") for i, n in enumerate([1, 2, 3, 5, 1, 4, 1, 2])] + [(8, text(30, "é"))]
    around = [("***", "&&&"), ("(", "%%%"), ("", "$$$"), ("###", ")"), ("ab", "cd"), ("ab", "cd")]
    docs = [(i, f"{text(70, 'own')} {a}{items[i][1]}{b} {text(90, 'own')}") for i, (a, b) in enumerate(around)]
    docs += [(i, f"{text(70, 'own')} {items[i][1].split('.')[0]}. other words {text(90, 'own')}") for i in (6, 7)]  # questions without their answers
    docs.append((8, items[8][1].upper()))
    found = decontamination.find_benchmark_items(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in (*range(6), 8)]


def test_languages_are_learned(spark):
    rng, syllables = random.Random(7), {"one": ["tha", "ing", "wer"], "two": ["eau", "é", "que"]}
    docs = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60)), lang) for i, lang in enumerate(["one", "two"] * 60)]
    df = spark.createDataFrame([*docs, (200, None, "one"), (201, "123 ...", "two"), (202, "", None)], "doc_id long, text string, lang string")
    network = language_id.train(df.filter("doc_id < 80"))
    found = {r["doc_id"]: r for r in language_id.identify_languages(df, network).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in docs[80:]]) > 0.95
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (200, 201, 202)] == [("und", 0.0)] * 3
    assert language_id.identify_languages(df, language_id.train(df.limit(0))).filter("lang_pred = 'und'").count() == len(docs) + 3


def test_languages_are_learned_from_texts_with_many_copies(spark):
    rng, syllables = random.Random(9), {"one": ["tha", "ing", "wer"], "two": ["eau", "é", "que"]}
    told = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))
    few = spark.createDataFrame([(told(lang), lang) for lang in ["one", "two"] * 5], "text string, lang string")
    network = language_id.train(few.crossJoin(spark.range(2000)))
    new = spark.createDataFrame([(i, told(lang), lang) for i, lang in enumerate(["one", "two"] * 20)], "doc_id long, text string, lang string")
    found = language_id.identify_languages(new, network, keep=("lang",)).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) > 0.9


def test_suffix_tree_scores(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(12)}" for _ in range(80))) for i in range(80)] + [(80, None), (81, "unseen words")]
    df = frame(spark, docs).withColumn("held_out", F.col("doc_id") % 4 == 0)
    found = {r["doc_id"]: r for r in suffix_tree_lm.score_documents(df).collect()}
    tokens = {i: [*(t or "").split(), None] for i, t in docs}
    seen = Counter(x for i, own in tokens.items() if i % 4 for x in own)
    total = sum(seen.values())
    for i, own in tokens.items():
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(seen[x] > 0 for x in own), total)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in own))
        assert found[i]["score"] < 0
    assert all(found[i]["score"] > found[i]["base_score"] for i in range(0, 80, 4))  # each text keeps to one of two sets of words


def test_suffix_tree_learns_rare_and_long_contexts(spark):
    """In made-up texts, the word after three others depends on all three, and each such run is rare."""
    rng = random.Random(11)
    runs = [(a, b, c) for a in range(3) for b in range(3) for c in range(3)]
    after = {run: f"next{k}" for k, run in enumerate(rng.sample(runs, len(runs)))}
    noise = lambda: " ".join(f"n{rng.randrange(3000)}" for _ in range(1500))
    told = lambda run: " ".join(f"{kind}{x}" for kind, x in zip("abc", run, strict=True))
    docs = [(i, f"{told(run)} {after[run]} {noise()}") for i, run in enumerate(runs * 30)]
    tests = [(10_000 + i, f"{told(run)} {after[run]}") for i, run in enumerate(runs)] + [(20_000 + i, f"{told(run)} {after[runs[i - 1]]}") for i, run in enumerate(runs)]
    df = frame(spark, docs + tests).withColumn("held_out", F.col("doc_id") >= 10_000)
    found = {r["doc_id"]: r["score"] for r in suffix_tree_lm.score_documents(df).filter("held_out").collect()}
    assert all(found[10_000 + i] > found[20_000 + i] + 1 for i in range(len(runs)))


def test_empty_tables(spark):
    none = frame(spark, [])
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert repeated_lines.remove_repeated_lines(none).count() == 0
    assert similar_documents.group_similar_documents(none).count() == 0
    assert similar_vectors.link_similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert suffix_tree_lm.score_documents(none.withColumn("held_out", F.lit(False))).count() == 0
    assert decontamination.find_benchmark_items(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_run_hashes_do_not_depend_on_place():
    data = np.frombuffer(b"xx same same yy", np.uint8)
    starts, ends, _ = arrays.words(data, np.array([0, len(data)]))
    hashes = arrays.word_hashes(data, starts, ends)
    assert hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3
