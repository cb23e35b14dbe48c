"""The jobs over whole tables against plain Python, and the pipeline stage by stage."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from voltlens.llm import decontaminate, exact_dedup, language_id, packing, token_counts
from voltlens.llm.encoder import tokenizer_file


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def rows(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_leaks(spark, folder, rows):
    windows = collections.defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        found = words(item.text)
        for a in range(max(len(found) - 9, min(len(found), 1))):
            windows[tuple(found[a : a + 10])].add(str(item.item_id))
    lengths = {len(w) for w in windows}
    for r in decontaminate.benchmark_leaks(spark, folder).collect():
        text, hit, items = words(rows[r.doc_id].text), set(), set()
        for n in lengths:
            for a in range(len(text) - n + 1):
                if found := windows.get(tuple(text[a : a + n])):
                    hit.update(range(a, a + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want = (len(text), len(hit), len(items), digest, bool(hit))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == want


def test_tokens_of_whole_documents(spark, folder, rows):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = {i: library.encode(r.text or "", add_special_tokens=False).ids for i, r in rows.items()}
    counts = token_counts.document_token_counts(spark, folder).collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in counts} == {i: (len(t), len(t) > 2048) for i, t in ids.items()}
    covered = collections.Counter()
    for r in packing.packed_pieces(spark, folder).collect():
        whole = [*ids[r.doc_id], packing.END_ID]
        piece = np.array(whole[r.start : r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece.tobytes()), len(whole))
        covered[r.doc_id] += r.length
    assert covered == {i: len(t) + 1 for i, t in ids.items()}


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = language_id.predict_languages(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    known = [r.lang_pred == langs[r.doc_id] for r in found if r.held_out and r.lang_pred != "und"]
    assert len(known) > 200 and np.mean(known) > 0.97


def test_dictionaries_learn_from_other_folds_and_fill_up(spark):
    """Made-up words. A language with few texts takes more from each."""
    letters = str.maketrans("0123456789", "abcdefghij")
    long = " ".join(str(i).translate(letters) for i in range(100_000, 140_000))
    labelled = spark.createDataFrame([(i, f"{long} own{i}", "xx") for i in range(3)], "doc_id bigint, text string, lang string")
    ((lang, content),) = language_id.learn_dictionaries(labelled)
    assert lang == "xx" and 0.9 * language_id.DICTIONARY_BYTES < len(content) <= language_id.DICTIONARY_BYTES
    kept = {r.doc_id for r in language_id.training_rows(spark.range(100).toDF("doc_id")).collect()}
    assert kept == {i for i in range(100) if zlib.crc32(str(i).encode()) % 4 != 2}


def test_pipeline_stages(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled, folder).count() == len(rows)
    judged = {r.doc_id for r in language_id.predict_languages(spark, folder).filter("NOT rejected").collect()}
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, folder).collect()} == judged
    single = {r.doc_id for r in exact_dedup.exact_copies(spark, folder).filter("kept").collect()}
    assert {r.doc_id for r in corpus_pipeline.drop_exact_copies(spark, docs, folder).collect()} == single
    clean = {r.doc_id for r in decontaminate.benchmark_leaks(spark, folder).filter("NOT contaminated").collect()}
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == clean

    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed <= clean and len(packed) > len(rows) / 2
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", rows[i].text) for i in packed]
    assert len(texts) == len(set(texts))


def test_pipeline_on_empty_tables(spark, folder, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, folder).count() == 0, name


def test_dictionary_samples_the_smallest_hashes_of_a_large_language(spark):
    """Ids written as text stand in for documents; one of them makes up a third of the rows."""
    numbered = spark.range(6000).selectExpr("concat('word', translate(id, '0123456789', 'abcdefghij')) AS text")
    labelled = numbered.union(spark.range(3000).selectExpr("'wordcopied' AS text")).withColumn("lang", F.lit("xx"))
    smallest = labelled.distinct().orderBy(F.xxhash64("text")).limit(language_id.SAMPLE_DOCS).collect()
    ((lang, content),) = language_id.learn_dictionaries(labelled)
    assert lang == "xx"
    assert content == " ".join(r.text for r in smallest).encode()
