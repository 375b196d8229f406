"""Corpus operators against brute force on small invented rows, odd ones included."""

import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from perfscope.llm import (decontaminate, language_id, line_dedup, neighbours, ngram_join, quality, set_links, sharding,
                           token_files, toxicity, word_bpe, word_sets)
from perfscope.llm.jobs import tokenizer
from perfscope.llm.tables import PassingTables
from perfscope.llm.wavelet import WaveletMatrix, write_matrix
from perfscope.session import work_root

# All texts here are made up for the tests.
KINDS = "doc_id long, text string, score string, node string"


def some_words(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abdeiklmnorstu") for _ in range(r.randint(2, 7))) for _ in range(n)]


def odd_rows() -> list[tuple]:
    base = some_words(80, 1)
    near = base[:40] + ["changed"] + base[41:]
    return [(1, " ".join(base), "a", "b"), (2, " ".join(near), None, None), (3, " ".join(base), "a", "b"),
            (3, " ".join(base), "a", "b"), (4, None, None, None), (5, "", None, None), (6, " \n ", None, None),
            (None, " ".join(some_words(30, 2)), None, None), (7, "one", None, None), (8, "one", None, None),
            (9, "\n".join(" ".join(some_words(12, s)) for s in range(300)), None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), KINDS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KINDS)


def jaccard(x: set, y: set) -> float:
    return len(x & y) / len(x | y)


def test_ngram_components_match_all_pairs(spark):
    base, rows = some_words(60, 3), []
    for i in range(60):
        r, words = random.Random(i), list(base if i % 3 else some_words(60, 3 + i // 6))
        for _ in range(r.randint(0, 3)):
            words[r.randrange(60)] = f"w{r.randrange(5)}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(w[j:j + 3]) for j in range(len(w) - 2)} for i, w in ((i, t.split()) for i, t in rows)}
    head = {i: i for i in sets}
    for _ in sets:  # smallest id passes along links until nothing changes
        head = {i: min(head[j] for j in sets if jaccard(sets[i], sets[j]) >= 0.9) for i in sets}
    found = ngram_join.components_by_document(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == head
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert len(set(head.values())) < len(head)


def test_near_duplicates_of_odd_rows(docs, empty):
    left = ngram_join.first_of_each_group(docs).collect()
    assert sorted((r.doc_id or 0) for r in left) == [0, 1, 4, 5, 6, 7, 9]
    assert ngram_join.first_of_each_group(empty).count() == 0


def test_lines_match_all_pairs(spark):
    r, rows = random.Random(5), []
    kinds = [some_words(20, s) for s in range(6)]
    for i in range(40):
        lines = [list(r.choice(kinds)) for _ in range(3)]
        for line in lines:
            for _ in range(r.randint(0, 2)):
                line[r.randrange(20)] = f"w{r.randrange(9)}"
        short = [["few", "words"], [f"w{i % 7}"], [], kinds[i % 3][:4 + i % 2], kinds[i % 5][:3 + i % 3]]
        rows.append((i, "\n".join(map(" ".join, lines + short))))
    lines = [(i, j, set(line.split())) for i, text in rows for j, line in enumerate(text.split("\n")) if line.split()]
    head = list(range(len(lines)))
    for _ in range(12):
        head = [min(head[b] for b in range(len(lines)) if jaccard(lines[a][2], lines[b][2]) >= 0.8) for a in range(len(lines))]
    gone = {lines[a][:2] for a in range(len(lines)) if head[a] != a}
    want = {i: "\n".join(x for j, x in enumerate(text.split("\n")) if (i, j) not in gone) for i, text in rows}
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == want and gone


def test_lines_of_odd_rows(docs, empty):
    found = line_dedup.without_repeated_lines(docs.drop("node"))
    assert found.count() == docs.count()
    assert {r.text for r in found.where("doc_id = 4").collect()} == {None}
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_planted_passages_are_found(spark, docs):
    item, other = " ".join(some_words(40, 50)), " ".join(some_words(25, 51))
    rows = [(1, f"{' '.join(some_words(90, 52))} {item.upper()}. {' '.join(some_words(9, 53))}"), (2, other.replace(" ", " \n ")),
            (3, " ".join(some_words(200, 54))), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "")], "item_id long, text string")
    found = decontaminate.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {r.doc_id: [(h.item_id, h.first_word) for h in r.leaks] for r in found} == {1: [(7, 90)], 2: [(8, 0)], 3: [], 4: [], 5: []}
    assert decontaminate.with_leaks(docs, bench.limit(0)).where("size(leaks) > 0").count() == 0


def test_altered_passages_are_all_found():
    r, items, texts, want = random.Random(7), [], [], []
    for i in range(3000):
        words = some_words(r.randint(15, 59), 1000 + i)
        altered = list(words)
        for _ in range(r.randint(1, 2)):
            at = r.choice([0, 1, len(words) - 2, len(words) - 1, r.randrange(len(words))])
            altered[at:at + r.randint(0, 1)] = r.choice([[], ["changed"]])
        items.append((i, " ".join(words)))
        texts.append(" ".join(some_words(9, 5000 + i) + altered + some_words(9, 9000 + i)))
        item, text = decontaminate.weighted_shingles(words), texts[-1].split()
        want.append(max(decontaminate.similarity(decontaminate.weighted_shingles(text[j:j + len(words)]), item) for j in range(len(text))))
    found = decontaminate.passages(texts, decontaminate.ItemIndex(items), 0.8)
    assert [[(h["item_id"], h["similarity"]) for h in hits] for hits in found] == [[(i, s)] if s >= 0.8 else [] for i, s in enumerate(want)]
    assert sum(s >= 0.8 for s in want) > 500


def test_long_items_alone_are_found():
    item = " ".join(some_words(300, 60))
    index = decontaminate.ItemIndex([(1, item)])
    found = decontaminate.passages([f"{' '.join(some_words(20, 61))} {item}", "other words"], index, 0.8)
    assert [[(h["item_id"], h["first_word"], h["similarity"]) for h in hits] for hits in found] == [[(1, 20, 1.0)], []]


def test_windows_without_a_shingle_of_the_item_are_not_compared(monkeypatch):
    words = some_words(30, 62)
    index, compared = decontaminate.ItemIndex([(1, " ".join(words))]), []
    spans = decontaminate.spans
    monkeypatch.setattr(decontaminate, "spans", lambda starts, reach: compared.append(starts) or spans(starts, reach))
    # The same words in another order have the same fingerprint.
    assert decontaminate.passages([" ".join(words[::-1])], index, 0.8) == [[]] and not compared
    assert len(decontaminate.passages([" ".join(words)], index, 0.8)[0]) == 1 and compared


def test_fingerprints_count_bits_of_each_window():
    hashes = np.random.default_rng(1).integers(0, 2**63, 300, dtype=np.uint64)
    for length in (1, 7, 200):
        prints = decontaminate.fingerprints(decontaminate.running_bits(hashes), length)
        bits = hashes[5:5 + length, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
        assert int(prints[5]) == sum(1 << (i % 8 * 8 + i // 8) for i in range(64) if 2 * int(bits[:, i].sum()) > length)


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", token_files.PieceEncoder), ("word_bpe_49k.json", word_bpe.WordBpe)])
def test_ids_equal_the_library(name, encoder):
    r = random.Random(4)
    texts = ["", " ", "a<|endoftext|>b  c", "Ünï İ ΑΣ Σ don't I'LL 12 ½", "\x1c a\x85b​ c", "x" * 3000, "  \n\n a \t b ", " ".join(some_words(99, 5))]
    texts += ["".join(chr(r.choice([r.randrange(9, 127), r.randrange(160, 500)])) for _ in range(50)) for _ in range(300)]
    definition = tokenizer(name)
    library, own = Tokenizer.from_str(definition), encoder(definition)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in own.encode(texts)] == want
    assert not len(own.encode([None])[0])
    if isinstance(own, word_bpe.WordBpe):
        assert [own.decode(ids) for ids in want] == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_very_long_words_equal_the_library():
    r, definition = random.Random(8), tokenizer("word_bpe_49k.json")
    words = ["".join(some_words(n, n)) for n in (50, 60, 400, 40_000)] + ["a" * 1001, "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(30_000))]
    library, own = Tokenizer.from_str(definition), word_bpe.WordBpe(definition)
    assert [ids.tolist() for ids in own.encode(words)] == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]


def test_sums_of_tables_exceed_32_bits(spark):
    def count(batches):
        rows = sum(batch.num_rows for batch in batches)
        return np.full(1 << word_sets.BUCKET_BITS, rows * 2**31, np.uint64)

    assert set(word_sets.summed_tables(spark.range(6), count).tolist()) == {6 * 2**31}


def test_wavelet_matrix_answers_as_the_sequence():
    tokens = np.random.default_rng(3).integers(0, 50, 400_000).astype(np.uint32)
    out = io.BytesIO()
    write_matrix(out, tokens)
    matrix = WaveletMatrix(out)
    assert (matrix.tokens() == tokens).all()
    for i in (0, 131_071, 131_072, 399_999):
        token, before = int(tokens[i]), int((tokens[:i] == tokens[i]).sum())
        assert (matrix.access(i), matrix.rank(token, i), matrix.select(token, before)) == (token, before, i)
    assert matrix.rank(99) == 0


def test_token_files_of_odd_rows(docs, empty):
    definition = tokenizer("byte_bpe_50k.json")
    found = token_files.read_token_files(*token_files.write_token_files(docs, definition, 500), token_files.ids_crc32).collect()
    rows = sorted(found, key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert token_files.read_token_files(*token_files.write_token_files(empty, definition), token_files.ids_crc32).count() == 0


def test_shards_are_even_and_gapless(spark, docs, empty):
    rows = [(i, "hot text" if i % 3 == 0 else " ".join(some_words(5, i))) for i in range(3000)]
    found = sharding.with_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))
    assert sharding.with_shards(docs).count() == docs.count() and sharding.with_shards(empty).count() == 0


def test_few_ranges_of_a_large_corpus_are_divided(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_BYTES", 2000)
    monkeypatch.setattr(sharding, "LEAST_RANGES", 2)
    monkeypatch.setattr(sharding, "MOST_RANGES", 3)
    texts = ["hot text"] * 12_000 + [f"text {i % 6000}" for i in range(12_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.with_shards(rows, 8).join(rows, "doc_id").toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    assert found[found.text != "hot text"].groupby("text").shard.nunique().max() == 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))


def test_equal_texts_share_a_shard_beside_heavy_ones(spark):
    for heavy in ([(-i, "hot text") for i in range(1, 12_000)],
                  [(i * 10_000 - 200_000, " ".join(some_words(150, i % 10))) for i in range(20)]):
        pairs = [(i, f"text {i % 6000}") for i in range(12_000)]
        rows = spark.createDataFrame(heavy + pairs, "doc_id long, text string")
        found = sharding.with_shards(rows, 8).join(rows, "doc_id").toPandas()
        assert len(found) == len(heavy) + len(pairs)
        torn = found[found.text.str.startswith("text ")].groupby("text").shard.nunique()
        assert torn.max() == 1
        sizes = found.groupby("shard")["size"].sum()
        assert len(sizes) == 8 and sizes.max() < 1.03 * sizes.min()
        assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))


def test_neighbours_match_all_pairs(spark):
    x = np.random.default_rng(2).normal(size=(2000, 16))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (None, [1.0] * 16), (5004, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(rows, rows.where("vec_id % 50 = 0")).toPandas()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, part in found.groupby("query_id"):
        cosines = x @ x[q]
        cosines[q] = -2
        hits += len(set(np.argsort(-cosines)[:5]) & set(part.vec_id))
        assert np.allclose(part.score, cosines[part.vec_id]) and list(part["rank"]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 40
    assert neighbours.nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0


def test_neighbours_of_vectors_of_several_lengths(spark):
    rows = [(1, [1.0]), (2, [1.0, 0.0]), (3, [1.0, 0.1]), (4, [0.0, 1.0]), (5, [1.0, 0.0, 0.0]), (6, [1.0, 1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = neighbours.nearest_vectors(vectors, vectors, 1).collect()
    assert {r.query_id: r.vec_id for r in found} == {2: 3, 3: 2, 4: 3, 5: 6, 6: 5}


def test_equal_vectors_tie_by_id(spark):
    rng = np.random.default_rng(6)
    kinds = rng.normal(size=(8, 64))
    rows = [(i, kinds[i * 7 % 8].tolist()) for i in range(900)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    for row in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5).groupBy("query_id").agg(
            F.expr("transform(array_sort(collect_list(struct(rank, vec_id))), x -> x.vec_id)").alias("found")).collect():
        twins = [i for i in range(900) if i % 8 == row.query_id % 8 and i != row.query_id]
        assert row.found == twins[:5]


def test_models_on_held_out_rows(spark, sf001, docs, empty):
    stored, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    train, test = stored.where("doc_id % 4 > 0"), stored.where("doc_id % 4 = 0")
    profiles = language_id.learn_profiles(train.where("lang is not null").select("text", "lang"))
    found = language_id.with_language(test, profiles)
    assert found.where("lang_pred = lang").count() > 0.95 * test.where("lang is not null").count()
    assert {r.lang_pred for r in language_id.with_language(docs, profiles).where("doc_id in (4, 5, 6)").collect()} == {"und"}
    toxic = toxicity.learn_toxicity(train.select("doc_id", "text"), labels)
    scored = toxicity.with_toxicity(test, toxic).join(labels, "doc_id").withColumnRenamed("score", "s")
    assert scored.where("(s >= 0.5) = (toxic = 1)").count() > 0.95 * scored.count()
    model = quality.learn_quality(train, labels)
    rated = quality.with_quality(test, model).join(labels, "doc_id").withColumnRenamed("score", "s")
    assert rated.where("(s >= 0.3) = (quality = 1)").count() > 0.95 * rated.count()
    for rows in (docs, empty):
        assert toxicity.with_toxicity(rows, toxic).count() == quality.with_quality(rows, model).count() == rows.count()


def test_every_stage_takes_odd_rows(spark, docs, empty):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for rows in (docs, empty):
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, rows, folder)
            assert i == len(corpus_pipeline.STAGES) - 1 or out.columns == rows.columns
            assert out.count() <= rows.count()


def test_line_dedup_leaves_no_large_table_behind(spark):
    before = set(os.listdir(work_root(spark)))
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[i:i + 40]) + "\n" + " ".join(words[i:i + 39])) for i in range(200)]
    line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(work_root(spark))) - before}
    assert left == {"lines", "first-lines", "links"}


def test_quality_is_learned_from_every_labelled_text(spark):
    texts = [" ".join(some_words(30, i)) + (" !! ?? ** 77" * (i % 9) if i % 3 == 0 else ".") for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels, 60)
    assert np.allclose(model["mean"], np.mean([quality.features(text) for text in texts], axis=0))
    rated = quality.with_quality(docs, model).join(labels, "doc_id")
    assert rated.where("(score >= 0.3) = (quality = 1)").count() > 220


def test_prefix_tokens_are_paired_slice_by_slice(spark):
    records = spark.createDataFrame([(i, [i // 2, 1000 + i]) for i in range(100)], "node long, prefix array<long>")
    sizes = []

    def neighbours_of(postings):
        sizes.append(postings.count())
        x, y = (postings.select("token", F.struct("node").alias(side)) for side in "xy")
        return x.join(y, "token").where("x.node < y.node")

    pairs = set_links._pairs_by_token(records, neighbours_of, PassingTables(spark, "test"))
    assert sorted(map(tuple, pairs.collect())) == [(i, i + 1) for i in range(0, 100, 2)]
    assert sum(sizes) == 200 and max(sizes) <= 60


def test_long_lines_that_share_half_their_words_are_ruled_out_by_parities(spark):
    tokens = np.random.default_rng(5).integers(0, 2**42, (40, 225), dtype=np.uint64)

    def described(sets: np.ndarray) -> list[dict]:
        return [{"size": 150, "pos": 0, "parity": int(word_sets.parities(s, [0])[0]),
                 "upper": int(word_sets.upper_parities(s, [0])[0])} for s in sets]

    def reachable(other: np.ndarray) -> int:
        rows = list(zip(described(tokens[:, :150]), described(other)))
        each = "struct<size:int,pos:int,parity:long,upper:long>"
        return spark.createDataFrame(rows, f"x {each}, y {each}").where(set_links._reachable(80, True)).count()

    assert reachable(tokens[:, 75:]) <= 2
    assert reachable(tokens[:, 16:166]) == 40  # these share 134 of 166
