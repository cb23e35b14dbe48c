"""Language identification by compressed size.

One zstandard dictionary per language holds raw sample text of that language. A text is
compressed with each dictionary, and the language whose dictionary saves most wins. What
repeats inside a text says nothing about its language, so each text is first reduced to
its distinct lower-case words, in order of appearance; all words of the text take part.

The dictionaries are fitted on a bounded sample: ``SAMPLE_DOCS`` labelled documents per
language, ``DICTIONARY_BYTES`` of text. Every document is then judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.llm.storage import read_corpus_table

SAMPLE_DOCS = 200
DICTIONARY_BYTES = 65536
#: More languages than this are refused, which bounds what is sent to the executors.
MAX_LANGUAGES = 500
LEVEL = 6
UNKNOWN = "und"
#: The best and second-best sizes must differ by this share, or the text is rejected.
MIN_MARGIN = 0.002
#: Shorter word lists compress to nearly the same size in any language, so their margin
#: says nothing; they are never rejected for it.
MARGIN_FROM_BYTES = 200

RESULT_TYPE = "struct<lang_pred: string, score: double, rejected: boolean>"

# Letters A-Z become lower case, other ASCII characters separate words, the rest stays.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def distinct_words(text: str) -> bytes:
    """The text's distinct words in lower case, in order of appearance, space-separated."""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    return b" ".join(dict.fromkeys(words))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def learn_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_languages: int = MAX_LANGUAGES,
) -> list[tuple[str, bytes]]:
    """``(language, dictionary)`` pairs, the language with most documents first.

    Rows with a NULL text or language are left out. The sample is the ``SAMPLE_DOCS`` rows
    of each language whose texts have the smallest hashes. A dictionary takes up to
    ``DICTIONARY_BYTES``, in equal shares from the sampled texts.
    """
    usable = labelled.select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("order")
    ).filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = usable.groupBy("lang").agg(
        F.count("*").alias("n"), F.approx_count_distinct("order").alias("n_texts")
    )
    found = counts.orderBy(F.desc("n"), "lang").limit(max_languages + 1).collect()
    languages = [r["lang"] for r in found]
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages in the labelled rows")
    if not languages:
        return []
    # The rank is taken on hashes alone; texts are then read only for the chosen rows.
    limits = F.create_map(*[F.lit(v) for r in found for v in (r["lang"], _hash_limit(r["n_texts"]))])
    candidates = usable.select("lang", "order").filter(F.col("order") <= limits[F.col("lang")])
    ranked = candidates.distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    )
    last = ranked.filter(F.col("rank") <= SAMPLE_DOCS).groupBy("lang").agg(F.max("order").alias("last"), F.max("rank").alias("n"))
    snippets = F.lit(None).cast("string")
    for row in last.collect():
        chosen = (F.col("lang") == row["lang"]) & (F.col("order") <= row["last"])
        # Sixteen times its share of the dictionary has enough distinct words to fill that.
        snippet = F.substring("text", 1, 16 * (DICTIONARY_BYTES // row["n"]))
        snippets = F.coalesce(F.when(chosen, snippet), snippets)
    snippets = usable.select("lang", "order", snippets.alias("s")).filter("s IS NOT NULL")
    samples: dict[str, list[bytes]] = {language: [] for language in languages}
    for row in snippets.dropDuplicates(["lang", "order"]).orderBy("lang", "order").collect():
        samples[row["lang"]].append(distinct_words(row["s"]))
    return [(language, _fill(samples[language])) for language in languages]


def _hash_limit(n_texts: int) -> int:
    """A hash that about eight times ``SAMPLE_DOCS`` of ``n_texts`` distinct texts stay below.

    Hashes are spread evenly, so fewer than ``SAMPLE_DOCS`` never remain, while a language
    of any size leaves only these few to rank.
    """
    return -(2**63) + min(2**64 - 1, 8 * SAMPLE_DOCS * 2**64 // max(n_texts, 1))


def _fill(samples: list[bytes]) -> bytes:
    """Samples joined to one dictionary, each with an equal share of it."""
    share = DICTIONARY_BYTES // max(len(samples), 1)
    return b" ".join(s[:share] for s in samples)[:DICTIONARY_BYTES]


class Classifier:
    """Compressors of all languages; ties go to the language listed first."""

    def __init__(self, dictionaries: list[tuple[str, bytes]], min_margin: float = MIN_MARGIN):
        self.languages = [language for language, _ in dictionaries]
        self.min_margin = min_margin
        self.compressors = []
        for _, content in dictionaries:
            known = zstandard.ZstdCompressionDict(
                content or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            known.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)
            )

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, rejected)``; the score is the margin, from 0 to 1."""
        if text is None or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        words = distinct_words(text)
        sizes = [len(c.compress(words)) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1 :]
        margin = (min(others) - sizes[best]) / min(others) if others else 1.0
        narrow = margin < self.min_margin and len(words) >= MARGIN_FROM_BYTES
        return self.languages[best], margin, narrow


def language_of(dictionaries: list[tuple[str, bytes]], min_margin: float = MIN_MARGIN):
    """A column function: text to ``struct<lang_pred, score, rejected>``.

    ``lang_pred`` is ``und`` for NULL and for texts without a letter, which are always
    rejected; a text with a narrow margin keeps its best guess and is marked rejected.
    """

    @F.arrow_udf(RESULT_TYPE)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(dictionaries, min_margin)
        for texts in batches:
            found = [classifier.classify(t.as_py()) for t in texts]
            columns = list(zip(*found)) or [(), (), ()]
            types = (pa.string(), pa.float64(), pa.bool_())
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["lang_pred", "score", "rejected"]
            )

    return classify.asNondeterministic()  # so that a filter on the result doesn't run it twice


def keep_identified(docs: DataFrame, dictionaries: list[tuple[str, bytes]]) -> DataFrame:
    """``docs`` without those whose language is rejected; columns are unchanged.

    Without any dictionary no language can be told, and all documents stay.
    """
    if not dictionaries:
        return docs
    whole = docs.select(F.struct("*").alias("doc"))
    judged = whole.withColumn("found", language_of(dictionaries)(F.col("doc")["text"]))
    return judged.filter("NOT found.rejected").select(
        *[F.col("doc")[c].alias(c) for c in docs.columns]
    )


def _fold(doc_id: str = "doc_id") -> Column:
    """Documents fall into four folds by their id; fold 2 is held out of learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 4


def training_rows(docs: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out fold."""
    return docs.filter(_fold() != 2)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of three folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(training_rows(docs))
    found = docs.select(
        "doc_id",
        F.coalesce(_fold() == 2, F.lit(False)).alias("held_out"),
        language_of(dictionaries)("text").alias("found"),
    )
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.rejected")
