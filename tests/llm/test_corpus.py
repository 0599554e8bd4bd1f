"""Corpus operators against plain Python versions, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import string
import zlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from kosha.llm import line_rules, tables
from kosha.llm.cotraining import score_quality
from kosha.llm.decontaminate import find_overlaps
from kosha.llm.line_rules import judge
from kosha.llm.markov_model import score_texts
from kosha.llm.packing import pack, plan_slots
from kosha.llm.similarity_join import similar_components
from kosha.llm.substring_dedup import remove_repeats
from kosha.llm.token_counts import count_tokens
from kosha.llm.toxicity import score_toxicity
from kosha.llm.warc import read_archives, write_archives

GAP = "[\x20\x09-\x0d]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string, score int"


def words_of(text):
    return [w for w in re.split(GAP, text or "") if w]


def made_up_texts():
    """Random words, with copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    some = lambda n: rng.choices(vocabulary, k=n)
    passage, base, texts = some(45), some(200), []
    for i in range(60):
        words = some(rng.randint(1, 150))
        if i % 5 == 0:
            words[len(words) // 2 : len(words) // 2] = passage[i % 7 :]
        if i % 6 == 0:
            words = [*base]
            words[i] = "changed"
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n", ", "]) for w in words))
    odd = [None, "", " \n ", "one", "É ß 语言 <|endoftext|> x  y", "same " * 90, texts[1], texts[1].upper(), "w   v " * 30, texts[2] * 30]
    return texts + odd


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 8 == 0 else f"s{i % 2}", None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def collect(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_archives_round_trip(spark, texts, tmp_path):
    rows = [(i, None if i % 5 == 0 else "http://a b/\n", t) for i, t in enumerate([*texts, "long é " * 40_000, *texts[:20]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "w"))
    got = collect(read_archives(spark, str(tmp_path / "w")), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    last = {t: i for i, _, t in rows if t and len(t.encode()) >= 1000}
    for i, _, t in rows:
        data = (t or "").encode()
        own = last.get(t, i) == i
        expected = (len(data), hashlib.sha1(data).hexdigest(), "response" if own else "revisit", None if own else last[t])
        assert got[i] == expected
    assert len(got) == len(rows)


def test_long_pages_with_equal_or_no_ids_come_back(spark, tmp_path):
    long = [f"page {i} " * 20_000 for i in range(4)]
    rows = [(None, long[0]), (None, long[1]), (5, long[2]), (5, long[2]), (5, long[3])]
    write_archives(spark.createDataFrame([(i, "u", t) for i, t in rows], "page_id long, url string, html string"), str(tmp_path / "w"))
    got = [(r.page_id, r.payload and r.payload.decode()) for r in read_archives(spark, str(tmp_path / "w")).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_likelihood_counts_and_gain(docs, texts):
    scored = score_texts(docs, F.col("doc_id") % 7 == 2)
    got = collect(scored, "doc_id", "n_tokens", "held_out", "score", "base_score", "n_known", "train_tokens")
    train = {w.translate(LOWER) for i, t in enumerate(texts) if i % 7 != 2 for w in words_of(t)}
    for i, t in enumerate(texts):
        own = [w.translate(LOWER) for w in words_of(t)]
        assert got[i][0] == len(own) + 1 and got[i][4] == sum(w in train for w in own) + 1
        assert got[i][2] < 0
    assert len(got) == len(texts)


LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_quality_counts(docs, texts):
    got = collect(judge(docs), "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for i, t in enumerate(texts):
        words, seen = words_of(t), {}
        for k in range(len(words) - 2):
            seen.setdefault(tuple(words[k : k + 3]), []).append(k)
        covered = {k + j for v in seen.values() if len(v) > 1 for k in v for j in range(3)}
        lines = [x for x in (t or "").split("\n") if words_of(x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        assert got[i] == (*counts, len(words) < 50 or 2 * len(covered) > len(words))


def test_furniture_lines_go_and_copies_stay(spark):
    rng = random.Random(2)
    body = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    copy = body()
    rows = [(i, f"Menu: page {i}\n{body()}", "h") for i in range(40)] + [(100 + i, copy, "h") for i in range(40)]
    got = collect(judge(spark.createDataFrame(rows, "doc_id long, text string, source string")), "row.doc_id", "kept", "n_cut_words", "clean_text")
    assert all(kept for kept, _, _ in got.values())
    assert got[3][1] == 3 and "Menu" not in got[3][2]
    assert got[110][1:] == (0, copy)


@pytest.mark.parametrize("changed", ["any line", "longest line"])
def test_near_copies_are_not_furniture(spark, changed):
    rng = random.Random(4)
    line = lambda n=12: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    page = lambda: [line() for _ in range(9)] + [line(14)]
    base, rows = page(), []
    for i in range(300):
        lines = [*base] if i < 60 else page()
        if i < 60:
            lines[i % 10 if changed == "any line" else 9] = line(14)
        rows.append((i, "\n".join(["Home and contact", *lines]), "h"))
    got = collect(judge(spark.createDataFrame(rows, "doc_id long, text string, source string")), "row.doc_id", "kept", "n_cut_words")
    assert set(got.values()) == {(True, 3)}


@pytest.mark.parametrize("own_words", [25, 40])
def test_pages_that_are_mostly_menu_are_rejected(spark, own_words):
    """Twelve made-up menus of 60 words, each on 60 of its host's 300 pages."""
    rng = random.Random(own_words)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    rows = []
    for host in range(12):
        menu = text(60)
        rows += [(len(rows) + i, f"{menu}\n{text(own_words)}" if i < 60 else text(90), f"h{host}") for i in range(300)]
    judged = judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("row.source", "kept", "n_cut_words")
    found = {(r.source, r.n_cut_words, r.kept): r["count"] for r in judged.groupBy("source", "n_cut_words", "kept").count().collect()}
    assert found == {(f"h{h}", *k): n for h in range(12) for k, n in (((60, False), 60), ((0, True), 240))}


def test_repeats_of_texts_with_more_words_than_positions_have_bits(spark, docs, monkeypatch):
    columns = ["row.doc_id", "n_repeat_words"]
    want = collect(judge(docs), *columns)
    monkeypatch.setattr(line_rules, "POSITION_BITS", 3)
    assert collect(judge(docs.where("size(split(text, ' ')) > 60")), *columns).items() <= want.items()


def test_linked_components(docs, texts):
    for size, percent in ((4, 85), (5, 80)):
        sets = {}
        for i, t in enumerate(texts):
            w = [x.translate(LOWER) for x in words_of(t)]
            sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
        root = {i: i for i in sets}
        for i, a in sets.items():
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                    low, high = sorted((root[i], root[j]))
                    root = {k: low if v == high else v for k, v in root.items()}
        assert collect(similar_components(docs, size, percent), "doc_id", "n_shingles", "component_id") == {
            i: (len(s), root[i]) for i, s in sets.items()
        }


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        words = words_of(t)
        removed = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            removed |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in removed)
        expected[i] = (len(words), len(removed), hashlib.sha256(kept.encode()).hexdigest())
    assert collect(remove_repeats(docs), "row.doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_rows_keep_one_text(spark):
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(7, text, None, None, None, None, None)] * 3 + [(8, "other " + text, None, None, None, None, None)], SCHEMA)
    assert sorted((r.row.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(7, 0), (7, 50), (7, 50), (8, 50)]
    alone = docs.where("doc_id = 7")
    kept = drop_near_duplicates(spark, alone, "")
    assert [(r.doc_id, r.text) for r in kept.collect()] == [(7, text)]


def test_benchmark_overlaps_tolerate_substitutions(spark, docs):
    rng = random.Random(9)
    item = ["".join(rng.choices("klmnopqr", k=6)) for _ in range(30)]
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "Quite short, this.")], "item_id long, text string")
    more = [(900, "intro " * 9 + " ".join(changed).upper() + " end"), (901, "it is quite short this time"), (902, " ".join(reversed(item)))]
    found = find_overlaps(docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string")), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(900, 1), (901, 4)}


def test_every_allowed_substitution_is_found(spark):
    rng = random.Random(8)
    items = {n: ["".join(rng.choices("klmnopqr", k=6)) for _ in range(n)] for n in (4, 5, 9, 10, 12, 13)}
    rows = []
    for n, item in items.items():
        for other in itertools.combinations(range(n), n // 5):
            rows.append((1000 * n + len(rows), " ".join(["before", *("other" if k in other else w for k, w in enumerate(item)), "after"])))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id, r.doc_start, r.n_words) for r in found.collect()) == [(i, i // 1000, 1, i // 1000) for i, _ in rows]


def test_packing_is_gapless_and_tight(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tables.tokenizer_path("word_bpe_49k.json"))
    capacity, sequences = 256, {}
    rows = pack(docs, tables.tokenizer_path("word_bpe_49k.json"), capacity).collect()
    own = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for r in rows:
        ids = own[r.doc_id][r.start : r.start + r.length]
        assert r.start == r.piece * capacity and len(ids) == r.length
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, own.values()))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    assert len(sequences) <= 1.05 * sum(map(len, own.values())) / capacity + 1


def test_plan_places_every_piece_once():
    rng = random.Random(3)
    counts = {rng.randint(1, 100): rng.randint(1, 500) for _ in range(60)}
    used, placed = {}, dict.fromkeys(counts, 0)
    for length, low, high, first, each, base in plan_slots(counts, 100):
        assert low == placed[length]
        placed[length] = high
        for k in range(high - low):
            used.setdefault(first + k // each, []).append((base + k % each * length, length))
    assert placed == counts
    assert all(sum(n for _, n in v) <= 100 and len({o for o, _ in v}) == len(v) for v in used.values())


def test_token_counts(docs, texts):
    from tokenizers import Tokenizer

    path = tables.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert collect(count_tokens(docs, path), "doc_id", "n_bytes", "n_tokens") == expected


def test_classifiers_on_held_out_rows(spark, sf_mid):
    docs, labels = (spark.read.parquet(os.path.join(sf_mid, f"{t}.parquet")) for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    toxic = score_toxicity(docs, labels, fold).join(labels, "doc_id").where("held_out").toPandas()
    assert toxic[toxic.toxic == 1].score.mean() > 5 * toxic[toxic.toxic == 0].score.mean()
    assert (toxic.predicted[toxic.toxic == 0] == 0).mean() > 0.98
    quality = score_quality(docs, labels, fold).join(labels, "doc_id").where("held_out").toPandas()
    assert (quality.predicted == quality.quality).mean() > 0.95


def test_views_teach_each_other_when_labels_are_few(spark):
    """Made-up texts whose words and whose sources both hint at their quality; 40 of 2,000 are labelled."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(600)]
    rows, labels = [], []
    for i in range(2000):
        good = rng.randrange(2)
        words = rng.choices(vocabulary, k=60) + rng.choices(vocabulary[300 * good : 300 * good + 300], k=20)
        rng.shuffle(words)
        rows.append((i, " ".join(words), "en", f"s{good if rng.random() < 0.95 else 1 - good}", 80))
        labels.append((i, good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    right = []
    for rounds in (0, 2):
        scored = score_quality(docs, known, F.col("doc_id") >= 40, rounds=rounds, sure=0.8).where("held_out").join(known, "doc_id")
        right.append(scored.select(F.avg(((F.col("text_score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0])
    assert right[0] < 0.8 and right[1] > right[0] + 0.1


def test_empty_tables_give_empty_results(spark, nothing):
    none, never = spark.createDataFrame([], "doc_id long, quality int, toxic int"), F.lit(False)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    word, byte = (tables.tokenizer_path(f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    for df in (
        judge(nothing),
        similar_components(nothing),
        remove_repeats(nothing),
        find_overlaps(nothing, benchmark),
        pack(nothing, word),
        count_tokens(nothing, byte),
        score_texts(nothing, never),
        score_toxicity(nothing, none, never),
        score_quality(nothing, none, never),
    ):
        assert df.count() == 0


def test_rows_without_an_id_stay(spark, tmp_path):
    rows = [(None, "some words here " * 30, None, None, None, None, None)] * 2 + [(5, None, None, None, None, None, None)]
    docs, never = spark.createDataFrame(rows, SCHEMA), F.lit(False)
    labels = spark.createDataFrame([(5, 1, None), (None, None, 1)], "doc_id long, quality int, toxic int")
    word, byte = (tables.tokenizer_path(f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    for df in (
        judge(docs),
        similar_components(docs),
        remove_repeats(docs),
        pack(docs, word),
        count_tokens(docs, byte),
        score_texts(docs, never),
        score_toxicity(docs, labels, never),
        score_quality(docs, labels, never),
    ):
        assert df.count() == 3
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"))
    write_archives(pages, str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 3
