"""Decontamination, tokens, packing, language, model and shards on small odd texts."""

import collections
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltlens.llm import decontaminate, language_id, language_model, packing, sharding, token_counts
from voltlens.llm.elias_fano import EliasFano, Rows, _nth_one, build
from voltlens.llm.encoder import Encoder, EncoderSpec, tokenizer_file

VOCABULARY = "word_bpe_49k.json"


def test_benchmark_windows_are_found_and_cut(spark, docs, texts, no_docs):
    words = texts[60].split()
    items = [(1, " ".join(words[500:530])), (2, "one, TWO"), (3, None), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for limit in (decontaminate.MAX_WINDOWS, 5):  # the second takes several scans
        found = decontaminate.scan_documents(docs, benchmark, max_windows=limit)
        hits = {r.doc.doc_id: (r.scan.n_hit, r.scan["items"]) for r in found.filter("scan.n_hit > 0").collect()}
        assert hits == {60: (30, ["1"]), 53: (2, ["2"]), 54: (2, ["2"])}
    cut = decontaminate.remove_passages(docs, benchmark).filter("doc_id = 60").first().text
    assert cut.split() == words[:500] + words[530:]
    assert decontaminate.drop_contaminated(docs, benchmark).count() == len(texts) - 3
    assert decontaminate.drop_contaminated(no_docs, benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_pieces_give_the_ids_of_whole_texts():
    path = tokenizer_file(VOCABULARY)
    library, own = Tokenizer.from_file(path), Encoder(EncoderSpec(path))
    rng = np.random.default_rng(3)
    letters = list("aZé'ſ.,-=<|>7٣ \n\t̸́ 　ΣßİK中😀\x1c\x85") + ["'s", "'RE", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choice(letters, rng.integers(0, 30))) for _ in range(3000)]
    for group in ([t] for t in texts), [texts]:
        for part in group:
            ids, first = own.encode([t.encode() for t in part])
            for i, t in enumerate(part):
                assert ids[first[i] : first[i + 1]].tolist() == library.encode(t, add_special_tokens=False).ids, repr(t)


def test_new_pieces_are_encoded_together():
    encoder = Encoder(EncoderSpec(tokenizer_file("word_bpe_49k.json")))
    library, given = encoder._library, []
    encoder._library = lambda texts: given.extend(texts) or library(texts)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Made up for the test: some 1,400 different words, then a text with control characters.
    made_up = [f"{a}{b}x {b}{a}\u00e9".encode() for a in letters for b in letters]
    for group in (made_up, [b"plain \x01 and in\x01side", b"", b"\x01"]):
        ids, first = encoder.encode(group)
        whole = [encoder._whole([text])[0].tolist() for text in group]
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == whole
        if group is made_up:
            assert len(given) - len(made_up) < 10


def test_packed_pieces_cover_every_document_without_padding(docs, texts, no_docs):
    spec = EncoderSpec(tokenizer_file(VOCABULARY))
    library = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    pieces = packing.pack_documents(docs, spec).collect()
    parts, sequences = collections.defaultdict(dict), collections.defaultdict(dict)
    for p in pieces:
        parts[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id][p.offset] = p.length
    for i, text in texts.items():
        whole = [token for _, ids in sorted(parts[i].items()) for token in ids]
        assert whole == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for lengths in sequences.values():
        total = sum(lengths.values())
        assert total <= 4096 and total & (total - 1) == 0
        assert sorted(lengths) == [sum(n for o, n in lengths.items() if o < at) for at in sorted(lengths)]
    assert packing.pack_documents(no_docs, spec).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_token_counts_are_cached(docs, texts, scratch_dir):
    spec = EncoderSpec(tokenizer_file(VOCABULARY))
    library = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    want = {i: (len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in texts.items()}
    stored = []
    for _ in range(2):
        found = token_counts.count_tokens(docs, spec, f"{scratch_dir}/cache").collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == want
        stored.append(docs.sparkSession.read.parquet(f"{scratch_dir}/cache").count())
    assert stored[0] == stored[1] < len(texts)


def test_language_of_held_out_texts():
    samples = {"en": "the cat sat on that other mat with them ", "de": "der hund und die katze schlafen nicht auf "}
    classifier = language_id.Classifier([(k, v.encode()) for k, v in samples.items()])
    assert classifier.classify("that cat with the other mat")[0] == "en"
    assert classifier.classify("die katze und der hund")[0] == "de"
    for text in (None, "", "12 34 !"):
        assert classifier.classify(text) == ("und", 0.0, True)


def test_elias_fano_finds_exactly_its_values():
    rng = np.random.default_rng(1)
    for size, top in ((0, 9), (1, 9), (500, 600), (3000, 1 << 63)):
        values = np.unique(rng.integers(0, top, size, dtype=np.uint64))
        asked = np.unique(np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64)]))
        rows = {name: Rows(array, np.array([0])) for name, array in build(values).items()}
        found = EliasFano(rows).find(np.zeros(len(asked), int), asked)
        place = {v: i for i, v in enumerate(values.tolist())}
        assert found.tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_nth_one_of_a_number():
    numbers = np.array([1, 1 << 63, 2**64 - 1, 0xF0F0, 0x8000000180000001, *np.random.default_rng(1).integers(0, 2**63, 200)], np.uint64)
    for number in numbers:
        places = [i for i in range(64) if int(number) >> i & 1]
        found = _nth_one(np.full(len(places), number), np.arange(len(places), dtype=np.uint64))
        assert found.tolist() == places


def test_model_counts_are_exact_and_probabilities_add_up(docs, texts):
    model = language_model.train(docs)
    scores = docs.select("doc_id", language_model.scores_under(model)("text").alias("s")).collect()
    tokens = {i: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in texts.items()}
    counts = collections.Counter(w for ws in tokens.values() for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert (model["n_tokens"], model["n_words"]) == (n, v)
    for r in scores:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[r.doc_id])
        assert r.s.base_score == pytest.approx(base) and r.s.n_tokens == len(tokens[r.doc_id])
    # After "one" comes a known word, the end or an unknown word: together that is certain.
    known = language_model.tokens_of([" ".join(w for w in counts if w).encode(), b"neverseen"])[0]
    distinct = np.unique(known)
    one = np.searchsorted(distinct, language_model.tokens_of([b"one"])[0][0])
    first = np.full(len(distinct), one)
    probability = language_model.Model(model).look_up(distinct, first, np.arange(len(distinct)))[1]
    assert probability.sum() == pytest.approx(1, rel=1 / language_model.STEPS)


def test_model_keeps_pairs_seen_once(spark):
    model = language_model.Model(language_model.train(spark.createDataFrame([("red blue green",)], "text string")))
    distinct = np.unique(language_model.tokens_of([b"red blue green"])[0])
    red, blue, green = np.searchsorted(distinct, language_model.tokens_of([b"red blue green"])[0][:3])
    after_red = model.look_up(distinct, np.array([red, red]), np.array([blue, green]))[1]
    assert after_red[0] > 2 * after_red[1]


def test_scores_use_two_words_of_context(docs, texts):
    """Against the same sums over plain counters, with the model in one part and in many."""
    tokens = {i: [None] + re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in texts.items()}
    alone = collections.Counter(w for ws in tokens.values() for w in ws[1:])
    after = collections.defaultdict(collections.Counter)
    for ws in tokens.values():
        for k in range(1, len(ws)):
            for n in (1, 2)[:k]:
                after[tuple(ws[k - n : k])][ws[k]] += 1

    def probability(context, word):
        if not context:
            return (alone[word] - 0.75) / alone.total()
        seen = after[context]
        return (seen[word] - 0.75 + 0.75 * len(seen) * probability(context[1:], word)) / seen.total()

    want = {i: sum(math.log10(probability(tuple(ws[max(k - 2, 0) : k]), ws[k])) for k in range(1, len(ws))) for i, ws in tokens.items()}
    for part_bytes in (language_model.PART_BYTES, 20_000):
        model = language_model.train(docs, part_bytes=part_bytes)
        assert (model["n_tokens"], model["n_words"]) == (alone.total(), len(alone))
        scores = docs.select("doc_id", language_model.scores_under(model)("text").alias("s")).collect()
        step = math.log10(2) / language_model.STEPS  # error of one stored probability
        assert all(abs(r.s.score - want[r.doc_id]) <= step * r.s.n_tokens for r in scores)


def test_followers_of_a_frequent_word_are_spread(spark):
    """Half of all words are "the"; the others are made up for the test."""
    rows = [(" ".join(f"the w{k}" for k in range(i, i + 500)),) for i in range(0, 20_000, 500)]
    model = language_model.Model(language_model.train(spark.createDataFrame(rows, "text string"), part_bytes=20_000))
    held = model.level["pair"].n.tolist()
    assert len(held) > 5 and max(held) < 2 * sum(held) / len(held)
    the = language_model.tokens_of([b"the"])[0][:1]
    assert model.look_up(the, np.array([0]), np.array([0]))[0].tolist() == [20_000]


def test_followers_of_a_frequent_pair_are_spread(spark):
    """Every third word follows "of the"; against the same model in one part. Texts are made up for the test."""
    rows = [(" ".join(f"of the w{k % 7000}" for k in range(i, i + 500)),) for i in range(0, 20_000, 500)]
    texts = spark.createDataFrame(rows, "text string")
    asked = [rows[3][0].encode(), b"of the w5 of the unknown the of w5 w6", b"unknown words"]
    whole, cut = (language_model.Model(language_model.train(texts, part_bytes=size)) for size in (1 << 30, 20_000))
    held = cut.level["triple"].n.tolist()
    assert len(held) > 5 and max(held) < 2 * sum(held) / len(held)
    for a, b in zip(whole.score(asked), cut.score(asked)):
        assert a == pytest.approx(b, rel=1 / language_model.STEPS)


def test_model_beats_single_words_on_held_out_texts(docs):
    copies = docs.filter("doc_id BETWEEN 10 AND 39")
    model = language_model.train(copies.filter("doc_id < 30"))
    held_out = copies.filter("doc_id >= 30").select(language_model.scores_under(model)("text").alias("s"))
    assert all(r.s.score > r.s.base_score / 2 for r in held_out.collect())


def test_shards_fit_their_limit(docs, texts, no_docs):
    limit = 4000
    many = docs.union(docs.filter("doc_id = 1").crossJoin(docs.sparkSession.range(50)).drop("id").select(
        "doc_id", "text", "lang", "row", F.lit(1).alias("id"), "digest"))
    rows = sharding.assign_shards(many, max_bytes=limit).collect()
    size, members = collections.Counter(), collections.Counter()
    for r in rows:
        size[r.shard] += r.n_bytes
        members[r.shard] += 1
    assert len(rows) == len(texts) + 50
    assert all(size[s] <= limit or members[s] == 1 for s in size)
    assert all(r.shard_bytes == size[r.shard] for r in rows)
    assert sharding.assign_shards(no_docs).count() == 0


def test_every_row_is_written_to_one_shard(spark, docs, no_docs, scratch_dir):
    """Repeated rows, repeated ids and NULL ids included."""
    rows = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    sharding.write_shards(rows, f"{scratch_dir}/shards", max_bytes=4000)
    found = spark.read.parquet(f"{scratch_dir}/shards")
    assert found.select("shard").distinct().count() > 10
    left, right = (collections.Counter(df.select(*docs.columns).collect()) for df in (found, rows))
    assert left == right
    sharding.write_shards(no_docs, f"{scratch_dir}/none")


def test_filled_cache_encodes_nothing(docs, scratch_dir, monkeypatch):
    spec = EncoderSpec(tokenizer_file(VOCABULARY))
    first = token_counts.count_tokens(docs.filter("doc_id < 100"), spec, f"{scratch_dir}/cache").collect()

    def refuse(spec):
        @F.arrow_udf("bigint")
        def count(texts: pa.Array) -> pa.Array:
            assert not len(texts), "a text was encoded again"
            return pa.array([], pa.int64())

        return count

    monkeypatch.setattr(token_counts, "_counter", refuse)
    again = token_counts.count_tokens(docs.filter("doc_id < 100"), spec, f"{scratch_dir}/cache").collect()
    assert sorted(again) == sorted(first)
