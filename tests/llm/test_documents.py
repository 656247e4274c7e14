"""Corpus operations on documents, against plain versions of the same rules.

The texts, and the personal data in them, are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from spendlens.llm import contamination, language, packing, personal, quality, queries, repeats, simhash
from tests.conftest import ODD, SF

WORDS = [a + b + c for a in ("ta", "ro", "mi", "ke") for b in ("lu", "sa", "no", "pi") for c in ("n", "r", "st", "da", "vel")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, **more):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # columns that operations might use themselves
    return df.withColumns({c: F.lit("mine") for c in ("score", "spans", "base", "kept", "component_id", "bucket")})


def empty(spark):
    return documents(spark, ["x"]).where("false")


def folder(path, name="documents"):
    df = pd.read_parquet(f"{path}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)


# --- near duplicates


def plain_print(text):
    words = [w for w in re.split("[ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups(prints, radius):
    top = {i: i for i in prints}

    def find(i):
        return i if top[i] == i else find(top[i])

    for a in sorted(prints):
        for b in sorted(prints):
            if b < a and (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = find(a), find(b)
                top[max(x, y)] = min(x, y)
    return {i: find(i) for i in prints}


def test_near_duplicates_match_all_pairs(spark):
    long = prose(1, 300)
    texts = [long, long.replace(WORDS[3], WORDS[4], 1), long + " end", None, "", "One two", "one TWO", "É é", prose(2, 400), long]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {i: plain_print(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == groups(prints, 4)
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_tree_search_joins_what_all_pairs_join():
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(5)}
    while len(prints) < 300:
        x = rng.choice(sorted(prints))
        for _ in range(rng.randrange(1, 6)):
            x ^= 1 << rng.randrange(64)
        prints.add(x)
    prints = dict(enumerate(sorted(prints)))
    top = {b: a for a, b in simhash.shard_links(list(prints.values()), list(prints), 4)}
    assert {i: top.get(i, i) for i in prints} == groups(prints, 4)


# --- repeated passages


def plain_cut(texts):
    seen, out = set(), {}
    for i, t in sorted(texts.items()):
        cut = bytearray(len(t))
        for p in range(len(t) - 99):
            piece = t[p : p + 100]
            if piece in seen:
                cut[p : p + 100] = b"\1" * 100
            seen.add(piece)
        spans = len(re.findall(rb"\x01+", bytes(cut)))
        out[i] = (len(t), sum(cut), spans, bytes(c for c, x in zip(t, cut) if not x))
    return out


def test_repeats_match_a_table_of_all_strings(spark):
    rng, base = random.Random(3), prose(3, 400)
    texts = [base, None, "", "a" * 1500, "a" * 99, "a" * 100, "é" * 70, base]
    for i in range(25):
        a = rng.randrange(1500)
        part = base[a : a + rng.randrange(60, 480)]
        texts.append(prose(i, 8) + (part if i % 3 else part[:150] + "#" + part[150:]) + "ab" * 150 * (i % 5 == 0))
    want = plain_cut({i: (t or "").encode() for i, t in enumerate(texts)})
    for most in (20_000, 3, 0):  # pieces of one minimizer that a task compares
        rows = repeats.without_repeats(documents(spark, texts).repartition(4), most).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == want
    assert repeats.without_repeats(empty(spark)).count() == 0


def test_texts_that_share_an_id(spark):
    base, own, third = prose(3, 60), prose(4, 60), prose(5, 60)
    rows = [(1, base), (2, base), (2, own), (2, own), (2, third + base), (None, base), (None, own), (3, own + "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for most in (20_000, 0):
        kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in repeats.without_repeats(docs, most).collect())
        assert kept == sorted([(0, base), (0, own), (1, base), (2, ""), (2, own), (2, own), (2, third), (3, "!")])


def test_settled_pieces_do_not_depend_on_batches():
    rng = random.Random(5)
    rows = sorted((rng.randrange(6), rng.randrange(60), rng.randrange(40), rng.randrange(8)) for _ in range(400))
    rows = pd.DataFrame([(m, p % 9, d, p, 5 if s else -5) for m, d, p, s in rows], columns=["minimizer", "piece", "doc_id", "start", "strings"])

    def settled(size, most):
        parts = repeats._settle((rows[i : i + size] for i in range(0, len(rows), size)), most)
        return pd.concat(parts).drop_duplicates().sort_values(["minimizer", "doc_id", "start"]).to_numpy().tolist()

    assert settled(7, 1000) == settled(400, 1000)
    assert all(common and not copy for *_, copy, common in settled(1, 0))


# --- personal data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def valid(kind, m):
        d = re.sub("[^0-9]", "", m)
        if kind == "ip":
            return all(int(p) <= 255 for p in m.split("."))
        return kind == "email" or (13 <= len(d) <= 19 and luhn(d) if kind == "card" else 9 <= len(d) <= 15)

    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_base_spans_match_the_plain_patterns(spark):
    texts = [
        "a@b.c@d.e", "x.y@@z.com é@é.fr ü.a@b-c.d.e. aa@b.com_x@y.z", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004",
        "4111 1111-1111 1111 4111  1111", "+1 (659) 555-3949+44 20 7946 0958", "1 " * 20000, "1" * 50000, "", None,
        "é😀 4111111111111111 😀 8.8.8.8", "9.9.9.9@a.b +1.2.3.4.5.6.7.8.9",
    ]
    found = personal.find_spans(documents(spark, texts), None)
    rows = found.select("doc_id", personal.listed("base").alias("b"), personal.redacted("text", "spans").alias("t")).collect()
    assert {r.doc_id: r.b for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.t for r in rows}[9] == "é😀 [CARD] 😀 [IP]"


def plain_redacted(text, spans):
    out, at = [], 0
    for start, end, kind in sorted((int(a), int(b), list(PLAIN).index(k)) for k, a, b in (s.split(":") for s in spans.split(",") if s)):
        if start >= at:
            out += [text[at:start], f"[{list(PLAIN)[kind].upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_texts_with_very_many_spans(spark):
    # a server log made up for the test: far more spans than are looked at together, of all kinds, some overlapping
    line = "{0} é user{0}@mail{1}.example from 10.{1}.0.{1} called +1 (659) 555-{2} paid 4111 1111 1111 1111, +4111111111111111\n"
    texts = ["".join(line.format(i, i % 250, 1000 + i % 9000) for i in range(n)) for n in (63, 64, 65, 3000)]
    docs = documents(spark, texts)
    always = (lambda f: F.lit(1.0), [0.5] * 4)  # a model that takes every candidate
    for model in (None, always):
        found = personal.find_spans(docs, model)
        rows = found.select("doc_id", personal.listed("base").alias("b"), personal.listed("spans").alias("s"), personal.redacted("text", "spans").alias("t")).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert r.b == plain_spans(texts[r.doc_id]) and set(r.b.split(",")) <= set(r.s.split(","))
            assert r.t == plain_redacted(texts[r.doc_id], r.s)


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    parts = ["a@b.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (659) 555-3949"]
    texts = [None, "", *parts, ", ".join(parts), "; ".join([parts[3], *parts[:2] * 3, parts[3], parts[0]])]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.personal_data(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [spans.count(f"{k}:") for k in PLAIN]
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_candidates_find_fused_numbers(spark):
    rng = random.Random(1)
    texts = []
    for i in range(400):
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        texts.append(f"{prose(i, 20)} {phone} {prose(i, 5)} {rng.randrange(10**8, 10**9)}.{i} {prose(i, 3)}")
    docs = documents(spark, texts + ["call 1 (659) 555-3949 now"])
    model = personal.train(docs)
    rows = {r.doc_id: r for r in personal.find_spans(docs, model).select("doc_id", personal.listed("base").alias("b"), personal.listed("spans").alias("s")).collect()}
    assert all(set(r.b.split(",")) - {""} <= set(r.s.split(",")) for r in rows.values())
    assert rows[400].b == "" and rows[400].s == "phone:5:21"
    assert personal.train(empty(spark)) is None


def test_common_national_numbers_are_found(spark):
    rng, texts = random.Random(2), []
    for i in range(600):
        area, line = rng.randrange(200, 999), f"555-{rng.randrange(1000, 9999)}"
        phone = (f"+1 ({area}) {line}", f"+1 ({area}) {line}", f"({area}) {line}" if i % 2 else f"1 ({area}) {line}")[i % 3]
        texts.append(f"{prose(i, 20)} {phone} {prose(i, 5)} {rng.randrange(10**8, 10**9)}.{i} {prose(i, 3)}")
    docs = documents(spark, texts)
    found = personal.find_spans(docs, personal.train(docs)).select("doc_id", personal.redacted("text", "spans").alias("t")).collect()
    assert not [r.t for r in found if "555-" in r.t]
    assert all(re.search(rf"[0-9]{{9}}\.{r.doc_id} ", r.t) for r in found)  # other numbers stay


def test_rare_forms_are_learned_from_all_documents(spark):
    # numbers occur only in texts with a high hash, which a sample by hash would leave out
    made = spark.range(6000).select(F.format_string("call +1 (%d) 555-%d now, order %d.%d", 200 + F.col("id") % 799, 1000 + F.col("id"), 10**8 + F.col("id") * 7919, "id").alias("text"))
    rare = made.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) > 0.92 * (1 << 30))
    docs = rare.unionByName(spark.range(22_000).select(F.concat(F.lit("text "), "id").alias("text")))
    found = personal.find_spans(spark.createDataFrame([("call 1 (659) 555-3949 now",)], "text string"), personal.train(docs))
    assert found.select(personal.listed("spans")).first()[0] == "phone:5:21"


# --- benchmark passages


def test_contamination_finds_edited_items_and_nothing_else(spark):
    items = [(i, prose(100 + i, 20 + 5 * i)) for i in range(8)] + [(8, None), (9, "two words")]
    texts, want = [None, "", prose(1, 500)], {}
    for i, text in items[:8]:
        words = text.split()
        words[5] = "other"
        del words[9]
        want[len(texts)] = (i, 2)
        texts.append(f"{prose(i, 40)} {' '.join(words).upper()}. {prose(i + 50, 40)}")
        texts.append(f"{prose(i, 40)} {' '.join(words[: len(words) // 2])}. {prose(i + 50, 40)} two words")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (5000, 3):
        rows = contamination.contaminated(documents(spark, texts), benchmark, block=block).collect()
        assert {r.doc_id: (r.item_id, r.edits) for r in rows} == want
    assert contamination.contaminated(documents(spark, texts), benchmark.where("false")).count() == 0


@pytest.mark.parametrize("letters", ["天地玄黄宇宙洪荒日月盈昃", "あいうえおカキクケコ", "กขคงจฉชซ"])
def test_items_in_scripts_without_spaces(spark, letters):
    rng = random.Random(8)
    item = "".join(rng.choice(letters) for _ in range(60))
    others = ["".join(rng.choice(letters) for _ in range(300)) for _ in range(4)]
    big = (1 << 60) + 1
    texts = [(big, f"{others[0]}{item}{others[1]}"), (2, others[2] + item[:20] + "x" + item[21:]), (3, others[3]), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    found = contamination.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.edits) for r in found} == {(big, 0), (2, 1)}


def test_short_items_match_whole_lines_only(spark):
    items = [(1, "Two words."), (2, "天地"), (3, "one\ntwo three"), (4, "..."), (5, "two WORDS")]
    texts = ["two words in a line", "first\n - TWO  words!\nlast\ntwo words", "天地", "天地玄", "One two, three", "one\ntwo three", "...", None, ""]
    found = contamination.contaminated(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0), (1, 5, 0), (2, 2, 0), (4, 3, 0), (5, 3, 0)]


# --- languages


def test_languages_of_held_out_documents(spark):
    found = queries.document_languages(spark, SF).where("held_out").join(queries.table(spark, SF, "documents"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_vectors_keep_their_values():
    for text in ("x", prose(1, 300), "Größe élan " * 9):
        v, row = language.letter_runs(text), np.zeros(language.WIDTH + 1, np.float32)
        language.unpack(memoryview(language.packed(v)), row)
        assert (row[:-1] == v.astype(np.float32)).all() and row[-1] == 0
    assert language.packed(language.letter_runs("12")) is None


def test_undetermined_texts(spark):
    docs = documents(spark, [None, "", "12 34!", prose(1, 50)])
    rows = language.predict(docs, language.train(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "en"] and rows[0].score == 0
    assert {r.lang_pred for r in language.predict(docs, language.train(empty(spark))).collect()} == {"und"}


# --- quality


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split("[ \t\n\v\f\r]+", text) if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search("[^ \t\n\v\f\r]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


@pytest.mark.parametrize("text", [None, "", "\n \n", "a b\na b\n \n ", prose(1, 30) + "\n" + prose(1, 30), "x " * 40, "# é|é\v$"])
def test_text_counts(text):
    assert quality.text_counts(text) == plain_counts(text)


def test_outliers_are_rejected_and_clean_texts_kept(spark):
    texts = [prose(i, random.Random(i).randrange(40, 400)) for i in range(200)]
    texts += [prose(900, 100).replace(" ", "### "), "short", None, prose(901, 10) * 9]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(200))
    assert [rows[i].base_failed for i in range(200, 204)] == [False, True, True, True]
    assert not any(rows[i].kept for i in range(200, 204))


def test_verdicts_do_not_depend_on_the_size_of_a_group(spark):
    texts = [prose(i, 40 + 7 * i) for i in range(40)]
    texts += [f"{prose(50, 6)}\n{prose(51, 90)}\n{prose(50, 6)}", prose(900, 100).replace(" ", "### ")]
    docs = documents(spark, texts)
    for copies in (1, 100):
        rows = quality.quality_verdicts(docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))))
        assert {(r.doc_id, r.kept) for r in rows.collect()} == {(i, i < 41) for i in range(42)}


def test_failed_documents_shape_no_estimate(spark):
    texts = [prose(i, 10) for i in range(300)] + [prose(i, 300 + 10 * i) for i in range(40)]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, texts)).collect()}
    assert [rows[i].kept for i in range(340)] == [False] * 300 + [True] * 40
    assert rows[0].distance is None
    assert quality.quality_verdicts(documents(spark, texts[:3])).where("kept").count() == 0
    assert quality.quality_verdicts(empty(spark)).count() == 0


# --- packing


def test_boundaries_have_the_least_padding():
    from itertools import combinations

    lengths, counts = [1, 2, 5, 9, 10, 30], [5, 1, 4, 2, 7, 1]

    def padded(tops):
        return sum(n * min(t for t in tops if t >= x) for x, n in zip(lengths, counts))

    best = min(padded((*tops, 30)) for tops in combinations(lengths[:-1], 2))
    assert padded(packing.boundaries(lengths, counts, 3)) == best


def test_batches_keep_every_document_within_the_budget(spark):
    texts = [prose(i, i % 90) for i in range(300)] + [None, prose(1, 2000)]
    rows = packing.pack(documents(spark, texts), budget=1000, buckets=4, rows_per_shard=50).toPandas()
    assert sorted(rows.doc_id) == list(range(302)) and rows.bucket_tokens.nunique() == 4
    assert (rows.n_tokens <= rows.bucket_tokens).all()
    sizes = rows.groupby("batch_id").bucket_tokens.agg(["sum", "count"])
    assert ((sizes["sum"] <= 1000) | (sizes["count"] == 1)).all()
    assert packing.pack(empty(spark)).count() == 0


# --- pipeline


def test_pipeline_stages_keep_the_columns_and_the_clean_documents(spark):
    docs = queries.table(spark, ODD, "documents").withColumns({c: F.lit("mine") for c in ("score", "spans", "base")})
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, ODD)
        assert kept.columns == docs.columns and kept.where("spans <> 'mine' OR score <> 'mine' OR base <> 'mine'").isEmpty()
    batches = corpus_pipeline.pack_batches(spark, kept, ODD)
    assert 800 < batches.count() < docs.count()


def test_pipeline_removes_rows_whatever_their_ids(spark, tmp_path):
    a, b, c, item = prose(1, 200), prose(2, 200), prose(3, 200), prose(4, 30)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, f"{prose(5, 90)} {item}"), (3, f"{prose(6, 90)} {item}"), (3, prose(7, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), *rows[6:]], key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:6], rows[8]], key=str)
