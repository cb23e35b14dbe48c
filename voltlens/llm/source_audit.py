"""How far the sources of a language differ in the words they use.

Tasks count terms with Arrow's own functions: a batch of texts is lower-cased, split,
dictionary-encoded and grouped without a step of Python per word. Spark merges these partial
counts. Terms that too few documents of a language have are left out; the others are cut into
shards by their hash, each with the counts of all sources for its terms, and every shard adds
its part to the divergence between the sources.

All arithmetic is exact. A group's probability of a term is smoothed by one count and given in
billionths; the divergence of ``p`` from ``q`` is the sum of ``(p - q)^2 / q``, rounded down
for each term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.llm.storage import read_corpus_table, written

#: Terms are runs of letters A-Z and of all characters beyond ASCII; this is what lies between.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: Text split at once, in bytes.
SPLIT_TOGETHER = 4 << 20
#: Partial counts that a task holds before it hands them on.
HELD_COUNTS = 400_000
#: Counts compared by one task.
SHARD_COUNTS = 200_000
#: Cells of a block of terms by sources.
BLOCK_CELLS = 1 << 20

_KEYS = ["lang", "source", "term"]
_COUNTS = "lang string, source string, term string, n bigint, docs bigint"
_SCORES = "lang string, source string, part string, item string, value bigint"


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``SPLIT_TOGETHER`` bytes of text, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        limit = (ends[at - 1] if at else 0) + SPLIT_TOGETHER
        end = max(int(np.searchsorted(ends, limit, side="right")), at + 1)
        yield batch.slice(at, end - at)
        at = end


def _terms_of(piece: pa.RecordBatch) -> pa.Table:
    """Counts of each term by language and source, and the documents that have it.

    Every language and source also gets a row for the empty term, so that none is forgotten.
    """
    lang, source, text = (pc.fill_null(piece[c], "") for c in ("lang", "source", "text"))
    split = pc.split_pattern_regex(pc.ascii_lower(text), pattern=BETWEEN_TERMS)
    terms = pc.list_flatten(split).dictionary_encode()
    found = pa.table({"doc": pc.list_parent_indices(split), "code": terms.indices})
    found = found.group_by(["doc", "code"]).aggregate([([], "count_all")])
    group = {name: values.dictionary_encode() for name, values in (("lang", lang), ("source", source))}
    codes = pa.table({
        **{name: values.indices.take(found["doc"]) for name, values in group.items()},
        "code": found["code"], "n": found["count_all"],
    })
    sums = codes.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")])
    named = pa.table({
        **{name: values.dictionary.take(sums[name]) for name, values in group.items()},
        "term": terms.dictionary.take(sums["code"]), "n": sums["n_sum"], "docs": sums["n_count"],
    })
    groups = pa.table({"lang": lang, "source": source}).group_by(["lang", "source"]).aggregate([])
    zeros = pa.array(np.zeros(len(groups), np.int64))
    empty = pa.table({"lang": groups["lang"], "source": groups["source"], "term": pa.array([""] * len(groups)), "n": zeros, "docs": zeros})
    return pa.concat_tables([named.filter(pc.not_equal(named["term"], "")), empty])


def _merged(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(_KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.rename_columns([*_KEYS, "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: documents to partial counts, merged while they fit in memory."""
    held, size = [], 0
    for batch in batches:
        for piece in _pieces(batch):
            held.append(_terms_of(piece))
            size += len(held[-1])
            if size > 2 * HELD_COUNTS:
                held = [_merged(held)]
                size = len(held[0])
                if size > HELD_COUNTS:
                    yield from held[0].to_batches(max_chunksize=50_000)
                    held, size = [], 0
    if held:
        yield from _merged(held).to_batches(max_chunksize=50_000)


def count_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, source, term, n, n_lang, leads)`` for the terms that enough documents of a language have.

    ``n_lang`` is the term's count in the whole language. ``leads`` is true in one row for each
    term of a language. Every language and source has a row with an empty term and no count.
    """
    partial = docs.select("lang", "source", "text").mapInArrow(_count_terms, _COUNTS)
    # Divided by term, not by source as well: both steps below then need no other exchange.
    sums = partial.repartition("lang", "term").groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    seen = sums.select(
        *_KEYS, "n",
        F.sum("docs").over(term).alias("docs"), F.sum("n").over(term).alias("n_lang"),
        ((F.row_number().over(term.orderBy("source")) == 1) & (F.col("term") != "")).alias("leads"),
    )
    return seen.filter((F.col("docs") >= least_documents) | (F.col("term") == "")).drop("docs")


def billionths(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / (total + terms))``, by long division so that nothing overflows."""
    divisor = total + terms
    rest, found = count + 1, np.zeros_like(count)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, divisor)
        found = found * 1000 + more
    return found + 1


def _compare(sizes: dict[str, tuple[int, int, dict[str, int]]]) -> Callable:
    """For applyInArrow: a shard of one language's terms to its part of the divergences.

    ``sizes`` has for each language its number of terms, its sum of counts, and the sum for
    each source.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        lang = table["lang"][0].as_py()
        terms, total, by_source = sizes[lang]
        names, totals = pa.array(by_source, pa.string()), np.array(list(by_source.values()))
        code = table["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(code, kind="stable")
        code, n = code[order], table["n"].to_numpy()[order]
        source = pc.index_in(table["source"].combine_chunks(), names).to_numpy()[order]

        apart = np.zeros((len(names), len(names)), np.int64)  # row: p, column: q
        step = max(1, BLOCK_CELLS // len(names))
        for first in range(0, int(code[-1]) + 1, step):
            a, b = np.searchsorted(code, [first, first + step])
            counts = np.zeros((int(code[b - 1]) + 1 - first, len(names)), np.int64)
            counts[code[a:b] - first, source[a:b]] = n[a:b]
            p = billionths(counts, totals, terms)
            for k in range(len(names)):
                q = p[:, k : k + 1]
                apart[:, k] += ((p - q) ** 2 // q).sum(axis=0)
        p_at, q_at = np.nonzero(~np.eye(len(names), dtype=bool))
        yield _scores(lang, names.take(pa.array(p_at)), "pair", names.take(pa.array(q_at)), apart[p_at, q_at])

        p = billionths(n, totals[source], terms)
        q = billionths(table["n_lang"].to_numpy()[order], total, terms)
        more = np.flatnonzero(p > q)
        item = table["term"].combine_chunks().take(pa.array(order[more]))
        yield _scores(lang, names.take(pa.array(source[more])), "term", item, ((p - q) ** 2 // q)[more])

    return compare


def _scores(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(value), pa.string()), source, pa.array([part] * len(value), pa.string()), item, pa.array(value)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for ``docs(lang, source, text)``.

    Part ``pair`` has the divergence of a source from each other source of its language. Part
    ``term`` has the ``top_terms`` terms that a source uses more than its language does, by
    their share of the divergence. Ranks start at 1, the largest value first, ties by item.

    NULL in any column counts as empty text. A language without terms that enough documents
    share has pairs of value 0 and no terms. An empty table gives an empty result. Names and
    sums of the sources pass through the Spark driver; the result has a row for each pair of
    them.
    """
    counts = written(count_terms(docs, least_documents), "term_counts")
    groups = counts.groupBy("lang", "source").agg(
        F.sum("n").alias("n"), F.count_if("leads").alias("terms"), F.count_if(F.col("term") != "").alias("counts")
    )
    sizes, rows = {}, 0
    for group in groups.collect():
        terms, total, by_source = sizes.get(group["lang"], (0, 0, {}))
        sizes[group["lang"]] = (terms + group["terms"], total + group["n"], by_source | {group["source"]: group["n"]})
        rows += group["counts"]

    shard = F.pmod(F.xxhash64("term"), F.lit(rows // SHARD_COUNTS + 1)).alias("shard")
    shards = counts.filter("term != ''").groupBy("lang", shard)
    scores = written(shards.applyInArrow(_compare(sizes), _SCORES), "source_scores")
    silent = [lang for lang, (terms, _, _) in sizes.items() if not terms]
    quiet = counts.filter(F.col("lang").isin(silent)).select("lang", "source").distinct()
    others = quiet.select("lang", F.col("source").alias("item"))
    zero = quiet.join(others, "lang").filter("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")
    )
    pairs = (
        scores.filter("part = 'pair'").unionByName(zero)
        .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    )
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked_pairs = pairs.withColumn("rank", F.row_number().over(by_value))
    ranked_terms = scores.filter("part = 'term'").withColumn("rank", F.row_number().over(by_value))
    return ranked_pairs.unionByName(ranked_terms.filter(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of all documents, and the terms that set each apart."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
),
o AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM o GROUP BY ALL HAVING count(DISTINCT id) >= 3),
v AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
s AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM o SEMI JOIN kept USING (lang, term) GROUP BY ALL),
total AS (SELECT lang, source, sum(n) AS total FROM c GROUP BY ALL),
p AS (
  SELECT s.lang, s.source, term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 1)) // (coalesce(total, 0) + v.v)::HUGEINT AS p,
         1 + (1000000000::HUGEINT * (kept.n + 1)) // (v.n + v.v)::HUGEINT AS q
  FROM s JOIN kept USING (lang) JOIN v USING (lang) LEFT JOIN c USING (lang, source, term)
  LEFT JOIN total USING (lang, source)
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // b.p) AS value
  FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
scores AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
  FROM s a JOIN s b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (((p - q) * (p - q)) // q)::BIGINT FROM p WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM scores QUALIFY part = 'pair' OR rank <= 200
"""
