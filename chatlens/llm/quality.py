"""Quality rules: which documents read like trusted text.

Two sets of rules decide. The first are counts within the document: too few words, or too many
words in three-word windows that come back. The second compares its words and word pairs, hashed
into buckets, with two multinomials: one from documents people marked as good, one from the whole
corpus. The mean log-likelihood ratio per n-gram does not depend on length, and a document is kept
when it reaches a fixed threshold. Everything is built-in column functions, so rows never leave the
JVM, and scoring needs no shuffle: the model is one bounded array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.corpus import documents, staged

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Hash buckets of the n-grams: 256 KB of weights.
BUCKETS = 1 << 16
#: Good documents whose n-grams make up the trusted side, chosen by a hash of their id.
TRUSTED_DOCUMENTS = 20_000
#: Weight of the whole corpus's distribution within the trusted one, in n-grams. With few trusted
#: documents most n-grams are missing there by chance, which then says little against a document.
SMOOTHING = 6 * BUCKETS
#: Mean log ratio per n-gram from which a document is kept.
THRESHOLD = -0.07


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of anything but ASCII white space; none for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, f"[{WHITE}]+"))


def _joined(hashes: Column) -> Column:
    """A hash for each two neighbours."""
    pairs = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), pairs), F.slice(hashes, F.lit(2), pairs),
                      lambda a, b: F.xxhash64(a, b))


def _hashed(df: DataFrame) -> DataFrame:
    """``_words`` hashed one by one (``_one``), in twos (``_two``) and in threes (``_three``)."""
    return (df.withColumn("_one", F.transform("_words", lambda x: F.xxhash64(x)))
            .withColumn("_two", _joined(F.col("_one"))).withColumn("_three", _joined(F.col("_two"))))


def _covered(hashes: Column) -> Column:
    """How many words the windows cover whose hash occurs twice or more."""
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = _let(ranked, lambda r: F.sort_array(F.transform(
        F.filter(r, lambda x, i: F.coalesce(x.h == F.get(r, i - 1).h, F.lit(False))
                 | F.coalesce(x.h == F.get(r, i + 1).h, F.lit(False))), lambda x: x.i)))
    steps = _let(starts, lambda s: F.transform(
        s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        F.aggregate(steps, F.lit(0), lambda total, n: total + n))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _bucket(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BUCKETS)).cast("int")


def weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row, ``weights``: the log ratio of each bucket between the documents whose ``doc_id`` is
    in ``trusted`` and all ``docs``. All zero when there are no trusted documents.

    ``trusted`` is broadcast; keep it to a bounded number of rows, as :func:`trusted_ids` does.
    """
    marked = docs.join(F.broadcast(trusted.select("doc_id").distinct().withColumn("good", F.lit(1))),
                       "doc_id", "left").select("good", words(F.col("text")).alias("_words"))
    grams = _hashed(marked).select("good", F.explode(F.concat("_one", "_two")).alias("gram"))
    counts = grams.select("good", _bucket(F.col("gram")).alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("good").alias("good"))
    filled = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(
        counts, "bucket", "left").na.fill(0)
    table = filled.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("t"),
        F.sum("raw").alias("n_raw"), F.sum("good").alias("n_good"))
    chance = lambda x: (x.raw + 1) / (F.col("n_raw") + BUCKETS)
    ratio = lambda x: F.log((x.good / chance(x) + SMOOTHING) / (F.col("n_good") + SMOOTHING))
    return table.select(F.transform("t", lambda x: F.when(F.col("n_good") > 0, ratio(x)).otherwise(
        0.0).cast("float")).alias("weights"))


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of at most ``limit`` documents labelled as good, those with the smallest hash."""
    return labels.where("quality = 1").select("doc_id").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(limit)


def judge(docs: DataFrame, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a struct ``quality``: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, ratio (the mean log ratio per n-gram; null without words) and kept.

    A null or empty text has no words and is not kept. A column named quality is replaced.
    """
    text, w = F.coalesce(F.col("text"), F.lit("")), F.col("_words")
    hashed = _hashed(docs.withColumn("_words", words(F.col("text"))))
    total = _let(F.col("_weights"), lambda m: sum(F.aggregate(
        grams, F.lit(0.0), lambda s, g: s + F.get(m, _bucket(g))) for grams in ("_one", "_two")))
    n, repeated = F.size(w), F.col("_repeated")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    return hashed.withColumn("_repeated", _covered(F.col("_three"))).withColumn(
        "_weights", model.scalar()).withColumn(
        "_ratio", F.when(n > 0, total / (2 * n - 1))).withColumn("quality", F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated.cast("long").alias("n_repeat_words"),
            failed.alias("base_failed"), F.col("_ratio").alias("ratio"),
            (~failed & (F.col("_ratio") >= threshold)).alias("kept"),
        )).drop("_words", "_one", "_two", "_three", "_repeated", "_weights", "_ratio")


def accepted(docs: DataFrame, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that are kept, with the columns they came with.

    A filter is moved below the columns it tests and then computes them anew for every use. The row
    number, which has no other purpose, holds it back.
    """
    judged = judge(docs, model, threshold).withColumn("_row", F.monotonically_increasing_id())
    return judged.where("quality.kept and _row >= 0").select(docs.columns)


def learned(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The weights for ``docs``, with the dataset's ``labels`` as the trusted side."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return staged(weights(docs, trusted_ids(labels)), "quality-weights")


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = documents(spark, base_dir, "doc_id", "text")
    return judge(docs, learned(spark, docs, base_dir)).select("doc_id", "quality.*")
