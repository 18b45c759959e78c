"""The text operators against plain versions of the same rules, on small made-up rows with odd ones among them."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from corpus_pipeline import drop_benchmark_leaks, drop_near_copies, drop_toxic, mix, run
from lakeledger.llm import personal_data, repeats
from lakeledger.llm.decontamination import contaminated_passages
from lakeledger.llm.language_model import END, PAD, STEP, score_texts, windows_of
from lakeledger.llm.mixing import mix_sources, source_targets
from lakeledger.llm.personal_data import find_personal_data, mask_personal_data
from lakeledger.llm.relative_lz import remove_repeated_sequences
from lakeledger.llm.simhash import near_duplicate_groups
from lakeledger.llm.suffix_repeats import remove_repeated_strings
from lakeledger.llm.token_counts import PieceCounter, count_tokens
from lakeledger.llm.top_k import top_k
from lakeledger.llm.toxicity import fit_severity, score_severity

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(1, 6))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def table(spark, rows):
    """Documents with repeated rows and a column whose name some operators use themselves."""
    return spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, version int").repartition(4)


ODD = [(900, None), (901, ""), (902, " \t\n "), (903, "é𝄞 " * 40), (904, "same " * 200), (904, "same " * 200)]


def without(rows, length, cut, join):
    texts = [(i, cut((t or "").encode())) for i, t in rows]
    seen = Counter(tuple(s[a:a + length]) for _, s in texts for a in range(len(s) - length + 1))
    out = []
    for i, s in texts:
        gone = bytearray(len(s))
        for a in range(len(s) - length + 1):
            if seen[tuple(s[a:a + length])] > 1:
                gone[a:a + length] = b"\1" * length
        kept = join([x for x, g in zip(s, gone, strict=True) if not g])
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone, strict=False))
        out.append((i, len(s), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("name, value", [("MOST_PIECES", 2000), ("MOST_PIECES", 2), ("_STEP", 70)])
def test_repeats_are_removed(spark, monkeypatch, name, value):
    monkeypatch.setattr(repeats, name, value)
    shared = [prose(30) for _ in range(4)]
    rows = ODD + [(i, prose(5) + RANDOM.choice(shared)[RANDOM.randint(0, 30):] + prose(3) + RANDOM.choice(shared)) for i in range(60)]
    found = remove_repeated_strings(table(spark, rows), 40).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == without(rows, 40, bytes, bytes)
    found = remove_repeated_sequences(table(spark, rows), 8)
    assert sorted(map(tuple, found.collect())) == [(*row[:3], row[4]) for row in without(rows, 8, bytes.split, b" ".join)]


def fingerprint(text):
    words = (text or "").lower().encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    base = [prose(120).split() for _ in range(12)]
    rows = ODD + [(i, " ".join(base[i % 12][:k] + ["new"] + base[i % 12][k + 1:])) for i in range(100) for k in [i % 120]]
    prints = {i: fingerprint(t) for i, t in rows}
    label = {i: i for i in prints}
    for _ in prints:  # smallest label of all linked rows, until nothing changes
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == label:
            break
        label = new
    found = near_duplicate_groups(table(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in found} == {(i, prints[i], label[i]) for i in prints}


def test_one_text_without_words_stays(spark):
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, prose(50))]
    assert sorted(r.doc_id for r in drop_near_copies(spark, table(spark, rows), "").collect()) == [1, 4]


def test_mix_reaches_targets(spark):
    rows = [(i, [None, "a", "b", "c"][min(3, i % 7)], RANDOM.choice([0, 5, 20, None])) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sources = documents.groupBy("source").agg({"size": "sum"}).toDF("source", "source_size").selectExpr(
        "*", "case source when 'a' then 40 else 1 end as weight")
    targets = source_targets(sources)
    assert abs(targets.agg({"target": "sum"}).first()[0] - sum(r[2] or 0 for r in rows)) < 1e-3
    mixed = mix_sources(documents, targets).toPandas()
    assert len(mixed) == 3000 and (mixed["taken"] <= 3 * mixed["size"]).all()
    by_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert ((by_source["taken"] - by_source["target"]).abs() <= 40).all()
    assert mix_sources(documents.limit(0), source_targets(sources.limit(0))).count() == 0


def test_mix_of_repeated_and_missing_ids(spark):
    rows = [(None if i % 5 == 0 else i, ["a", "b"][i % 2], 10 + i) for i in range(80)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sources = documents.groupBy("source").agg({"size": "sum"}).toDF("source", "source_size").selectExpr("*", "if(source = 'a', 5, 1) as weight")
    mixed = mix_sources(documents, source_targets(sources)).toPandas()
    assert len(mixed) == len(rows) and (mixed["taken"] <= 3 * mixed["size"]).all() and mixed[mixed["doc_id"].isna()]["taken"].sum() > 0
    by_source = mixed.groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((by_source["taken"] - by_source["target"]).abs() <= 90).all()


def test_pipeline_stages_with_repeated_rows_missing_ids_and_clashing_columns(spark, tmp_path):
    toxic, item = "vile grim " * 20, prose(30)
    texts = [(i, prose(60)) for i in range(1, 60)] + [(None, prose(60)), (None, item), (70, item + " " + prose(9)), (71, None), (72, "")]
    labelled = [(100 + i, prose(30) + (toxic if i % 2 else "")) for i in range(100)]
    rows = [(i, t, "ab"[n % 2], 1.5, "x", 9) for n, (i, t) in enumerate([*texts, *labelled])]
    documents = spark.createDataFrame(rows * 2, "doc_id long, text string, source string, severity double, grade string, repeats int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, i % 2) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def stage(function, given):
        kept = function(spark, given, str(tmp_path)).cache()
        assert kept.columns[:6] == documents.columns and kept.where("severity != 1.5 or grade != 'x' or repeats != 9").count() == 0
        return kept

    clean = stage(drop_toxic, documents)
    assert clean.count() == 2 * (len(rows) - 50)
    single = stage(drop_near_copies, clean)
    assert single.count() == len(rows) - 50 - 1  # of the two texts without words one stays
    unleaked = stage(drop_benchmark_leaks, documents)
    assert unleaked.count() == 2 * (len(rows) - 2)
    mixed = stage(mix, documents)
    assert mixed.count() <= 2 * len(rows) and mixed.where("mix_repeats not between 1 and 3 or text is null").count() == 0
    assert mixed.where("doc_id is null").count() > 0
    assert run(spark, str(tmp_path)).where("text like '%vile grim%'").count() == 0
    assert mix(spark, documents.limit(0), str(tmp_path)).count() == 0


def test_benchmark_passages_with_replaced_words(spark):
    item = prose(30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = ODD + [(1, prose(50) + " " + " ".join(item).upper() + ". " + prose(9)), (2, " ".join(changed)), (3, prose(300))]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "a b")], "item_id long, text string")
    for block in (32 << 20, 10):
        found = contaminated_passages(table(spark, rows), benchmark, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 5), (2, 5)}
    assert next(r for r in found if r.doc_id == 1)[2:] == (50, 80, 30)


def test_short_benchmark_items_with_any_words_replaced(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(5, 13)}
    rows = [(n, " ".join("other" if i in gone else w for i, w in enumerate(words)))
            for n, words in items.items() for gone in combinations(range(n), n // 5)]
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = contaminated_passages(table(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(n, n) for n, _ in rows]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é ann@mail.example.com 10.0.0.255 300.1.1.1 card 4111 1111 1111 1111 +1 (555) 555-0100 or call 555-201-3344 now, 7 of 12"
    rows = ODD + [(1, text)]
    found = {r.doc_id: r for r in find_personal_data(table(spark, rows)).collect()}
    cut = [(s.kind, text[s.start:s.end]) for s in found[1].base]
    assert cut == [("email", "ann@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert [text[s.start:s.end] for s in found[1].spans if s not in found[1].base] == ["555-201-3344"]
    assert not any(found[i].spans for i, _ in ODD)
    masked = {r.doc_id: r.text for r in mask_personal_data(table(spark, rows)).collect()}
    assert masked[1] == "é <email> <ip> 300.1.1.1 card <card> <phone> or call <phone> now, 7 of 12" and masked[900] is None


def test_labels_do_not_depend_on_batches(monkeypatch):
    # Made-up numbers, one run of them very long.
    texts = ["or call 555-201-3344 now, 7 of 12", "555 555 0123 " * 3000, "", "id 8839201 or (555) 555-0142"]
    model = personal_data.fit_chain()
    together = personal_data.chain_spans(texts, model)
    monkeypatch.setattr(personal_data, "BATCH_WORDS", 1)
    assert together == personal_data.chain_spans(texts, model) and together[0] and together[3]


def test_severity_on_held_out_texts(spark):
    rows = [(i, prose(40) + (" vile grim" * (i % 3 + 1) if i % 4 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(400)] + [(5000, None)], "doc_id long, toxic boolean")
    model = fit_severity(table(spark, rows), labels.selectExpr("doc_id", "int(toxic) as grade"))
    scored = {r.doc_id: r.toxic_probability for r in score_severity(table(spark, rows + ODD), model).collect()}
    assert np.mean([(scored[i] > 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    assert all(scored[i] < 0.5 for i, _ in ODD)


def test_piece_counts(spark):
    pieces = [b"ab", b"abcd", b"abcde", b"cdx", b"bcdey", b"eyz", b" a"]
    known, counter = {*pieces, *(bytes([b]) for b in range(256))}, PieceCounter(pieces)

    def greedy(word):
        count = 0
        while word:
            word = word[max(n for n in range(1, 6) if word[:n] in known):]
            count += 1
        return count

    for _ in range(5000):
        word = bytes(RANDOM.choices(b"abcdexyz", k=RANDOM.randint(0, 14)))
        assert counter[word] == greedy(word), word
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(table(spark, [*ODD, (1, "ab\tq")]), pieces).collect()}
    assert found[1] == (2, 4) and found[900] == found[902] == (0, 0)


def test_nearest_vectors(spark):
    rows = [(i, [RANDOM.randint(-9, 9) for _ in range(RANDOM.choice([20, 20, 7]))]) for i in range(300)] + [(400, None), (401, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k(vectors, vectors.where("vec_id % 20 = 0"), k=5, block_rows=90).collect()
    expected = []
    for i, x in rows:
        if i % 20 == 0 and x is not None:
            scores = sorted((-sum(a * b for a, b in zip(x, y, strict=False)), j) for j, y in rows if y is not None and j != i)
            expected += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == expected


def test_nearest_vectors_of_large_numbers_and_repeated_ids(spark):
    rows = [(i % 70, [RANDOM.choice([-1, 1]) * (2 ** 30 + RANDOM.randint(0, 3)) for _ in range(3)]) for i in range(150)]
    rows += [(20, [5, 5, i]) for i in range(30)]
    for some in (rows, [(i, [x % 1000 for x in v]) for i, v in rows]):
        vectors = spark.createDataFrame(some, "vec_id long, vector array<long>")
        found = top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20, block_rows=200).collect()
        expected = []
        for i, x in some:
            if i % 20 == 0:
                scores = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), j) for j, y in some if j != i)
                expected += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:20])]
        assert sorted(map(tuple, found)) == sorted(expected)


def test_language_model(spark):
    sizes = [0, 1, 31, 32, 33, 64, 100]
    first = np.cumsum([0, *sizes])
    inputs, targets, text = windows_of(np.arange(first[-1]) % 200, first)
    for i in range(len(sizes)):
        own = (np.arange(first[i], first[i + 1]) % 200).tolist()
        assert targets[text == i][targets[text == i] != PAD].tolist() == [*own, END]
        assert [x for x in inputs[text == i][:, STEP:].ravel() if x != PAD] == [END, *own]
    # Two made-up languages: the words before tell which one comes next.
    rows = [(i, " ".join(RANDOM.choice(WORDS[:200] if i % 2 else WORDS[200:]) for _ in range(60))) for i in range(400)]
    found = score_texts(table(spark, rows + ODD).selectExpr("doc_id", "text", "doc_id % 5 = 0 as held_out")).toPandas()
    held = found[found["held_out"] & (found["doc_id"] < 400)]
    assert held["score"].sum() > held["base_score"].sum() and (found["score"] < 0).all() and len(found) == len(rows + ODD)


def test_attention_learns_from_all_words_of_long_texts(spark):
    # Two made-up languages again, in few texts: a small part of each would not tell them apart.
    rows = [(i, " ".join(RANDOM.choice(WORDS[:200] if i % 2 else WORDS[200:]) for _ in range(8000))) for i in range(12)]
    found = score_texts(table(spark, rows).selectExpr("doc_id", "text", "doc_id < 2 as held_out")).where("held_out").toPandas()
    assert ((found["score"] - found["base_score"]) / found["n_tokens"]).min() > 0.1
