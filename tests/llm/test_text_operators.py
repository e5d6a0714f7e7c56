"""The text operators on small made-up rows, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedline.llm import (
    bpe, exact_dedup, fuse_filter, language_id, lm_scoring, mixing, near_dedup, quality_classifier, quality_rules, sharding, token_store)
from feedline.llm.queries import tokenizer_definition
from feedline.llm.words import random_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, id long, shard string"


def made_up_rows() -> list[tuple]:
    """Invented texts: ordinary ones, copies, near copies, NULL, empty and odd ones, a long one."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(40, 90))) for _ in range(30)]
    base = texts[0].split()
    for k in range(8):
        near = list(base)
        near[5 * k] = "changed"
        texts.append(" ".join(near))
    texts += [texts[1], texts[1], texts[2].upper(), None, "", " \n\t", "one", "one", "one two", "　", "x" * 3000, "12 34", " ".join(texts[:20]) * 5]
    rows = [(i, t, "en" if i % 2 else "de", [None, "a", "b", ""][i % 4], None, 5, 6, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0, "t") for i in range(40)] + [(1, 1, 0, "t"), (None, 1, 0, None)],
                                 "doc_id long, quality int, toxic int, text string")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text) -> list[bytes]:
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = {}
    for i, text, *_ in made_up_rows():
        w = [x.lower() for x in words_of(text)]
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    ids = sorted(i for i in sets if i is not None)
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in ids):
            break
    got = near_dedup.near_duplicates(docs, 4).collect()
    assert len(got) == len(made_up_rows())
    for r in got:
        if r.doc_id is not None:
            assert (r.component_id, r.n_shingles, r.kept) == (group[r.doc_id], len(sets[r.doc_id]), group[r.doc_id] == r.doc_id)
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_links_of_a_large_loose_group_match_all_pairs(spark, monkeypatch):
    """Many copies of one text, most pairs of which are just short of the threshold, in several blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rnd = random.Random(11)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(60):
        words = list(base)
        for k in rnd.sample(range(120), rnd.randint(2, 5)):
            words[k] = f"made{i}x{k}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k:k + 4]) for k in range(117)} for _, t in rows]
    group = list(range(60))
    for _ in range(60):
        for i in range(60):
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    assert 1 < len(set(group)) < 60
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_fuse_filter_has_no_false_negative():
    for n in (0, 1, 5, 3000):
        keys = random_words(n, 1)
        made = fuse_filter.build(keys)
        assert made.may_contain(keys).all()
        assert made.may_contain(random_words(20_000, 2)).mean() < 0.01


def test_exact_duplicates(docs, nothing):
    rows = made_up_rows()
    for r in exact_dedup.exact_duplicates(docs).collect():
        text = next(t or "" for i, t, *_ in rows if i == r.doc_id)
        same = [i for i, t, *_ in rows if (t or "") == text]
        assert r.group_size == len(same) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.keep_id == max(i for i in same if i is not None) and r.kept == (r.keep_id == r.doc_id)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t, *_ in rows})
    assert kept.columns == docs.columns and exact_dedup.drop_exact_duplicates(nothing).count() == 0


def test_language_model_baseline_and_normalised_model(docs, nothing):
    held = F.col("doc_id") % 7 == 2

    def tokens(text) -> list:
        return [x.lower() for x in words_of(text)] + [0]

    seen = Counter(x for i, t, *_ in made_up_rows() if i is None or i % 7 != 2 for x in tokens(t))
    total = sum(seen.values())
    texts = dict((i, t) for i, t, *_ in made_up_rows())
    for r in lm_scoring.score_texts(docs, held).collect():
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(x in seen for x in own), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in own), rel_tol=1e-9)
        assert r.score < 0
    share = np.full(6, 1 / 6)
    learner = lm_scoring.Learner(lm_scoring.first_weights(share), share)
    learner.learn(*np.random.default_rng(1).integers(0, 6, (3, 5000)))
    two, one, true = np.indices((6, 6, 6))
    assert np.allclose((10.0 ** lm_scoring.next_class(learner.weights).log(two, one, true)).sum(axis=2), 1, atol=1e-3)
    assert lm_scoring.score_texts(nothing, held).count() == 0


def test_language_model_learns_contexts_of_words_beyond_the_commonest(spark):
    """In these invented texts 400 equally common words come in fixed pairs, so half of all words are foreseeable."""
    rnd = random.Random(4)
    texts = [" ".join(f"a{k} b{k}" for k in (rnd.randrange(200) for _ in range(100))) for _ in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    gain = lm_scoring.score_texts(docs, F.col("doc_id") % 7 == 2).where("held_out").agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.8
    few, many = lm_scoring.classes_for(10**5), lm_scoring.classes_for(10**7)
    assert many.own > 2 * few.own and many.shared > 2 * few.shared


def test_near_duplicates_at_a_low_similarity(spark):
    """Invented pairs of texts that share 20 of 40 words, exactly half."""
    assert near_dedup.band_rows(80) == 6 and near_dedup.band_rows(50) < 6
    rows = [(2 * k + side, " ".join([f"s{k}x{i}" for i in range(20)] + [f"o{k}x{side}x{i}" for i in range(10)]))
            for k in range(60) for side in (0, 1)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 50).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_mix_that_ends_with_a_block(spark):
    """Sources of equal one-word texts, so that a target can end exactly where a block ends."""
    for many in (1000, 3000):
        rows = [(i, "w", "a" if i < many else "b", 7, 8) for i in range(many + 10)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _shard int, _id int")
        taken = {(r.target, r.taken) for r in mixing.mix_sources(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()}
        assert len(taken) == 2 and all(abs(target - got) <= 1 for target, got in taken)
        mixed = mixing.mixed_documents(docs)
        assert mixed.columns == docs.columns and mixed.where("_shard = 7 and _id = 8").count() == sum(got for _, got in taken)


def test_mix_meets_targets(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(made_up_rows())
    total = sum(r["size"] for r in rows)
    targets = {r.target: 0 for r in rows}
    for r in rows:
        targets[r.target] += r.taken
        assert 0 <= r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
    assert math.isclose(sum(targets), 1.5 * total, rel_tol=1e-9)
    # Documents are used whole, so a source misses its target by less than its longest one.
    assert all(abs(taken - target) < max(r["size"] for r in rows if r.target == target) for target, taken in targets.items())
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_mix_writes_each_shard_apart(spark, docs):
    planned = mixing.mix_sources(docs).select("doc_id", F.explode("shards").alias("shard"))
    cuts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    written = mixing.mixed_documents(docs).select("doc_id", F.floor(F.spark_partition_id() / cuts).alias("shard"))
    known = "doc_id is not null and doc_id <> 3"  # document 3 is there three times
    assert Counter(map(tuple, written.where(known).collect())) == Counter(map(tuple, planned.where(known).collect()))


def test_smallest_capacity_matches_trying_all(spark):
    for sizes in ([5, 5, 5, 5], [1], [9, 1, 1, 1], [3, 1, 4, 1, 5, 9, 2, 6]):
        for shards in (1, 2, 3, 8):
            def runs(capacity: int, sizes=sizes) -> int:
                count, fill = 1, 0
                for x in sizes:
                    count, fill = (count, fill + x) if fill + x <= capacity else (count + 1, x)
                return count
            want = next(c for c in range(max(sizes), sum(sizes) + 1) if runs(c) <= shards)
            line = f"transform(array({','.join(map(str, sizes))}), x -> bigint(x))"
            assert spark.sql(f"select {sharding.smallest_capacity('s', shards)} from (select {line} as s)").first()[0] == want


def test_shards_are_gapless_and_keep_equal_texts_together(docs, nothing):
    rows = sharding.shard_texts(docs, 3).collect()
    assert len(rows) == len(made_up_rows())
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    homes = {}
    for r in rows:
        assert homes.setdefault((r.text_crc32, r["size"]), r.shard) == r.shard
    assert sharding.shard_texts(nothing).count() == 0


def test_quality_rules_count_as_stated(docs, labels, nothing):
    texts = dict((i, t) for i, t, *_ in made_up_rows())
    for r in quality_rules.judge_texts(docs, labels).collect():
        own = [x.decode() for x in words_of(texts[r.doc_id])]
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if words_of(x)]
        fives = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        seen = Counter(fives)
        inside = {i + k for i, x in enumerate(fives) if seen[x] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(own) < 10 or 100 * len(inside) > 20 * len(own)) and not (r.base_failed and r.kept)
    assert quality_rules.judge_texts(nothing, labels).count() == 0


def test_best_labels_match_trying_all_sequences():
    from itertools import product

    rng = np.random.default_rng(0)
    first = np.concatenate([[0], np.cumsum(rng.integers(0, 6, 40))])
    scores = -rng.exponential(3, (first[-1], 3)).astype(np.float32)
    got = language_id.label_words(scores, first, 4.0)

    def value(at: int, path) -> float:
        return sum(scores[at + i, x] for i, x in enumerate(path)) - 4 * sum(x != y for x, y in zip(path, path[1:], strict=False))

    for a, b in zip(first[:-1], first[1:], strict=True):
        if b > a:
            assert math.isclose(value(a, got[a:b]), max(value(a, p) for p in product(range(3), repeat=b - a)), abs_tol=1e-4)


def test_languages_of_odd_texts(docs, nothing):
    rows = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") % 3 == 1).collect()}
    for i, text, *_ in made_up_rows():
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= rows[i].score <= 1
    assert language_id.identify_languages(nothing, F.lit(False)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_models_on_held_out_documents(spark, data_root, folder):
    from feedline.llm import queries

    tables = os.path.join(data_root, folder)
    truth = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    good = queries.text_quality(spark, tables).join(truth, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert good.first()[0] > 0.95
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    right = queries.text_languages(spark, tables).join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.95


def test_quality_of_odd_texts(docs, labels, nothing):
    rows = quality_classifier.score_quality(docs, labels, F.col("doc_id") % 4 == 2).collect()
    assert len(rows) == len(made_up_rows()) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    assert quality_classifier.drop_low_quality(nothing, labels).count() == 0


def test_pair_scores_equal_the_sum_over_all_pairs():
    """Two texts of four words each in three buckets, with two shapes."""
    rng = np.random.default_rng(2)
    weights = {"words": rng.normal(size=(3, 1 + 5)), "shapes": rng.normal(size=(2, 1 + 5)), "bias": np.array([0.3])}
    uses, shapes = np.array([[2, 1, 1], [0, 4, 0]]), rng.normal(size=(2, 2))
    got = quality_classifier.pair_scores(weights, uses / 4, shapes, np.array([4.0, 4.0]))[0]
    for d in range(2):
        parts = [(weights["words"][b], 1 / 4) for b in range(3) for _ in range(uses[d, b])] + [(weights["shapes"][k], shapes[d, k]) for k in range(2)]
        want = 0.3 + sum(w[0] * x for w, x in parts)
        want += sum(parts[i][0][1:] @ parts[j][0][1:] * parts[i][1] * parts[j][1] for i in range(len(parts)) for j in range(i))
        assert math.isclose(got[d], want)


def test_wavelet_matrix_answers():
    rng = np.random.default_rng(0)
    for n in (1, 511, 512, 513, 3000):
        ids = rng.integers(0, 700, n).astype(np.uint16)
        matrix = token_store.WaveletMatrix.from_bytes(token_store.WaveletMatrix.build(ids, 10).to_bytes())
        assert (matrix.read() == ids).all() and all(matrix.access(i) == ids[i] for i in range(0, n, 37))
        for token in ids[:5].tolist():
            at = np.flatnonzero(ids == token)
            assert matrix.count(token) == len(at) and [matrix.locate(token, k) for k in range(len(at))] == at.tolist()


def alike_words() -> list[str]:
    """Two long words made up so that any polynomial of their letters modulo a power of two is the same."""
    turns = [bin(i).count("1") % 2 for i in range(2048)]
    return ["".join("ab"[t] for t in turns), "".join("ba"[t] for t in turns)]


def test_long_words_made_to_collide_have_their_own_hashes():
    from feedline.llm import words

    found = words.find_words(pa.array([" ".join([*alike_words(), alike_words()[0].upper()])]), fold_case=True).hashes()
    assert found[0] != found[1] and found[0] == found[2]


def odd_strings() -> list[str]:
    """Strings made up of characters that tokenizers treat in special ways."""
    rnd = random.Random(1)
    letters = "aaabbeet   \n\t'sSΣσİßéÉ  　\x1c\x85１２12½中文かな한글😀!?.,<|>#\x00​ŉ"
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 60))) for _ in range(1500)]
    return texts + alike_words() + ["a" * 3000, "the<|endoftext|> <|startoftext|>x", "x <|endoftext|>\n", "\n <|endoftext|> a", "don't they'll", ""]


def test_tokens_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    texts = odd_strings()
    definition = tokenizer_definition("word_bpe_49k.json")
    library, own = Tokenizer.from_str(definition), bpe.WordBpe(definition)
    ids, first = own.encode(pa.array(texts))
    for i, (text, decoded) in enumerate(zip(texts, own.decode(ids, first), strict=True)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids[first[i]:first[i + 1]].tolist() == want
        assert decoded.decode() == library.decode(want, skip_special_tokens=False)
    definition = tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    ids, first = token_store.PieceEncoder(definition).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[first[i]:first[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_stored_tokens_come_back(spark, docs, scratch):
    from tokenizers import Tokenizer

    definition = tokenizer_definition("byte_bpe_50k.json")
    library, path, at = Tokenizer.from_str(definition), f"{scratch}/token-files", 0
    rows = docs.where("doc_id is not null")
    token_store.write_tokens(rows, definition, path)
    got = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    for r, (i, text) in zip(got, sorted((i, t or "") for i, t, *_ in made_up_rows() if i is not None), strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert tuple(r) == (i, at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        at += len(ids)
    every = [(i, k, x) for i, t in sorted((i, t or "") for i, t, *_ in made_up_rows() if i is not None)
             for k, x in enumerate([*library.encode(t, add_special_tokens=False).ids, 0])]
    places, common = [0, 17, len(every) - 1, len(every)], Counter(x for *_, x in every).most_common(2)
    assert {tuple(r) for r in token_store.tokens_at(spark, path, places).collect()} == {(p, every[p][2]) for p in places[:3]}
    assert {tuple(r) for r in token_store.count_tokens(spark, path, [x for x, _ in common]).collect()} == set(common)
    found = token_store.find_token(spark, path, common[0][0]).collect()
    assert Counter(map(tuple, found)) == Counter((i, k) for i, k, x in every if x == common[0][0])
    assert token_store.count_tokens(spark, path, [60_000]).first().uses == 0


def test_pipeline_keeps_columns_and_drops_copies(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, tables)
        assert docs.columns == before.columns
        if name == "exact_copies":
            kept = {r.text or "": r.doc_id for r in before.groupBy("text").agg(F.max("doc_id").alias("doc_id")).collect()}
            assert sorted(r.doc_id for r in docs.collect()) == sorted(kept.values())
        if name == "near_copies":
            groups = near_dedup.near_duplicates(before, 5, 80).groupBy("component_id").count().count()
            assert docs.count() == groups
    assert corpus_pipeline.run(spark, tables).columns == ["doc_id", "ids", "decoded"]


def test_pipeline_stages_on_no_documents(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "odd")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{tables}/documents.parquet").where("false"), tables).count() == 0
