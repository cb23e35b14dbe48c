"""Exact and near deduplication against brute force."""

import hashlib
import re
from itertools import combinations

from pyspark.sql import functions as F

import corpus_pipeline
from voltlens.llm import bloom, exact_dedup, near_dedup


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies_match_brute_force(docs, texts):
    marked = exact_dedup.mark_copies(docs, exact_dedup.text_digest(F.col("text")), F.col("doc_id"))
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in texts.items()}
    for r in marked.collect():
        group = [i for i, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
    digest = docs.filter("doc_id = 2").select(exact_dedup.text_digest(F.col("text"))).first()[0]
    assert digest == hashlib.sha256(plain[2].encode()).hexdigest()


def test_repeated_rows_and_null_ids_leave_one_row(spark, docs, no_docs):
    twice = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    left = exact_dedup.drop_copies(twice)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect())
    nameless = spark.createDataFrame([(None, "a"), (None, "a")], "doc_id bigint, text string")
    assert exact_dedup.drop_copies(nameless).count() == 1
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_near_copies_match_brute_force(docs, texts, no_docs):
    sets = {}
    for i, text in texts.items():
        w = re.findall("[^\x20\x09-\x0d]+", _lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.id: (r.n_shingles, r.component) for r in near_dedup.group_near_copies(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert sorted(r.doc_id for r in near_dedup.drop_near_copies(docs).collect()) == sorted(set(group.values()))
    assert near_dedup.drop_near_copies(no_docs).count() == 0


def test_full_filters_change_nothing(docs, monkeypatch):
    """Filters of two words let nearly every row through."""
    def results():
        exact = exact_dedup.mark_copies(docs, exact_dedup.text_digest(F.col("text")), F.col("doc_id"))
        return [sorted(map(repr, df.collect())) for df in (exact, near_dedup.group_near_copies(docs))]

    want = results()
    monkeypatch.setattr(bloom, "words_for", lambda keys: 2)
    assert results() == want


def test_pipeline_drops_near_copies_from_80_percent(spark):
    """Texts without their last words, which keep 160 and 159 of 200 shingles; made up for the test."""
    rows = []
    for i, cut in ((1, 40), (3, 41)):
        words = [f"w{i}x{k}" for k in range(204)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-cut]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


def test_lower_thresholds_take_fewer_bins():
    assert [near_dedup.bins_per_band(p) for p in (100, 85, 80)] == [8, 8, 6]
