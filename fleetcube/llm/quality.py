"""Quality rules: how far a document's make-up lies from its language.

Two histograms describe a document: the classes of its characters and its use
of common function words.  The same histograms summed over all documents of a
language are that language's reference.  A document is rejected when either
histogram lies further from every reference, by the Jensen-Shannon distance,
than a limit allows.  Small samples differ from their source by chance, so
short texts are not judged by histograms, and the limits widen with fewer
words.  Counting rules for very short and very repetitive texts come first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.scratch import saved
from fleetcube.llm.words import read_table

#: White space that separates words.
SPACE = r"[\x20\x09-\x0D]+"

#: Character classes besides lower-case letters and white space, which form the first class; the rest forms the last.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:'\"()\-]", r"[#*$%&|<>]")

#: Frequent function words of the languages with a reference.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "be", "by", "on", "as", "from"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "auf", "ist", "im", "dem", "nicht", "ein"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "no"),
}
_WORDS = tuple(dict.fromkeys(w for words in COMMON_WORDS.values() for w in words))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(documents: DataFrame) -> DataFrame:
    """Counts and histograms of every document, each from its own row alone.

    Returns ``document`` (the whole input row), the :data:`COUNTS`,
    ``n_chars``, and ``char_counts`` and ``word_counts`` with one count per class or common word
    and the rest last.  A null text counts as empty.

    Repeated 3-word windows are found by sorting: each window becomes one
    number, its hash in the high bits and its position in the low bits, as many
    as the text needs.  Equal windows are then neighbours, and their positions,
    sorted again, tell how many words they cover.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    df = (documents.select(F.struct("*").alias("document"))
          .withColumn("_hashes", F.transform(F.array_remove(F.split(text, SPACE), ""), lambda w: F.xxhash64(w)))
          .withColumn("_bits", F.length(F.bin(F.size("_hashes"))))
          .withColumn("_windows", F.sort_array(F.expr("""
              transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)), (h, i) ->
                  shiftleft(shiftrightunsigned(
                      h ^ shiftleft(get(_hashes, i + 1), 1) ^ shiftleft(get(_hashes, i + 2), 2), _bits), _bits)
                  | i)""")))
          .withColumn("_repeats", F.array_sort(F.array_distinct(F.flatten(F.expr("""
              transform(array_remove(zip_with(_windows, slice(_windows, 2, greatest(size(_windows) - 1, 0)), (x, y) ->
                            if(shiftrightunsigned(x ^ y, _bits) = 0,
                               shiftleft(x & (shiftleft(1L, _bits) - 1), 32) | (y & (shiftleft(1L, _bits) - 1)), -1L)), -1L),
                        both -> array(shiftright(both, 32), both & 4294967295L))""")))))
          .withColumn("_solid", reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), " \t\n\v\f\r", text))
          .withColumn("_rest", F.regexp_replace("_solid", r"\p{Ll}+", ""))
          .withColumn("_classes", F.array(*[
              F.length("_rest") - F.length(F.regexp_replace("_rest", c + "+", "")) for c in CHARACTER_CLASSES]))
          .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
          .withColumn("_common", F.filter("_hashes", lambda h: h.isin(*[F.xxhash64(F.lit(w)) for w in _WORDS])))
          .withColumn("_used", F.transform(F.array(*[F.xxhash64(F.lit(w)) for w in _WORDS]),
                                           lambda h: F.size("_common") - F.size(F.array_remove("_common", h)))))
    return df.select(
        "document",
        F.size("_hashes").cast("long").alias("n_words"), F.length(text).alias("n_chars"),
        F.length("_solid").cast("long").alias("word_chars"),
        F.get("_classes", F.lit(CHARACTER_CLASSES.index(r"[#*$%&|<>]"))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(_repeats, (p, i) -> least(coalesce(get(_repeats, i + 1) - p, 3L), 3L)),
                            0L, (total, n) -> total + n)""").alias("n_repeat_words"),
        F.concat(F.array(F.length(text) - F.length("_rest")), "_classes",
                 F.array(F.length("_rest") - F.aggregate("_classes", F.lit(0), lambda s, n: s + n))).alias("char_counts"),
        F.concat("_used", F.array(F.size("_hashes") - F.size("_common"))).alias("word_counts"))


def language_references(measured: DataFrame) -> dict[str, dict[str, list[float]]]:
    """What is usual in each language of :data:`COMMON_WORDS`, over all its documents.

    Character classes take the median share over the documents, which a
    minority of odd ones cannot shift; common words, absent from many short
    texts, take their share of all words.  At most one row per language reaches
    the driver.  A language without any text has no reference.
    """
    def median_share(i: int) -> Column:
        return F.percentile_approx(F.get("char_counts", F.lit(i)) / F.col("n_chars"), 0.5, 1000)

    chars = F.array(*[median_share(i) for i in range(len(CHARACTER_CLASSES) + 2)])
    words = F.array(*[F.sum(F.get("word_counts", F.lit(i))) for i in range(len(_WORDS) + 1)])
    rows = (measured.where(F.col("document.lang").isin(*COMMON_WORDS) & (F.col("n_words") > 0))
            .groupBy(F.col("document.lang").alias("lang")).agg(chars.alias("char_counts"), words.alias("word_counts"))
            .orderBy("lang").collect())
    return {r["lang"]: {c: [n / sum(r[c]) for n in r[c]] for c in ("char_counts", "word_counts")} for r in rows}


def divergence(shares: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a column of shares and a reference."""
    return F.expr(f"""
        sqrt(greatest(0D, aggregate(
            zip_with({shares}, array({", ".join(f"{q!r}D" for q in reference)}),
                     (p, q) -> if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D)),
            0D, (s, x) -> s + x) / 2))""")


def judge(
    measured: DataFrame,
    max_char_distance: float = 0.13,
    max_word_distance: float = 0.3,
    char_allowance: float = 1.0,
    word_allowance: float = 1.5,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
) -> DataFrame:
    """Add ``char_distance``, ``word_distance``, ``base_failed`` and ``kept`` to the rows of :func:`measure`.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_share`` of their words in repeated 3-word windows.  Any other
    document is kept if it lies within both limits of some language, each limit
    widened by its allowance over the square root of ``n_words``.  The nearest language counts
    if ``lang`` is null or has a reference, so a wrong label among those rejects
    nothing; documents in any other language are left to the base rules.  Null and
    empty texts fail the base rules; repeated rows are judged alike; without
    any reference the base rules decide alone.  ``measured`` is read twice, so
    pass a stored table.
    """
    references = language_references(measured)
    shares = (measured.withColumn("char_shares", F.transform("char_counts", lambda n: n / F.greatest("n_chars", F.lit(1))))
              .withColumn("word_shares", F.transform("word_counts", lambda n: n / F.greatest("n_words", F.lit(1)))))
    near = [F.struct(F.greatest(F.col(f"_c{i}") / max_char_distance, F.col(f"_w{i}") / max_word_distance),
                     F.col(f"_c{i}").alias("chars"), F.col(f"_w{i}").alias("words")) for i in range(len(references))]
    for i, r in enumerate(references.values()):
        shares = (shares.withColumn(f"_c{i}", divergence("char_shares", r["char_counts"]))
                  .withColumn(f"_w{i}", divergence("word_shares", r["word_counts"])))
    nearest = F.array_min(F.array(*near)) if near else F.lit(None).cast("struct<chars:double,words:double>")
    spread = 1 / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(max_repeat_share))
    within = ((F.col("char_distance") <= max_char_distance + char_allowance * spread)
              & (F.col("word_distance") <= max_word_distance + word_allowance * spread))
    unknown = F.col("document.lang").isNotNull() & ~F.col("document.lang").isin(*references)
    return (shares.withColumn("_near", nearest)
            .select("document", *COUNTS, F.col("_near.chars").alias("char_distance"), F.col("_near.words").alias("word_distance"),
                    base.alias("base_failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce(within, F.lit(True)) | unknown)))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass :func:`judge`; all their columns and repeated rows stay as they are."""
    return judge(saved(measure(documents), "quality")).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, verdict and distances of every document."""
    measured = measure(read_table(spark, folder, "documents").select("doc_id", "lang", "text"))
    verdicts = judge(saved(measured.withColumn("document", F.struct("document.doc_id", "document.lang")), "quality"))
    return verdicts.select("document.doc_id", *COUNTS, "base_failed", "kept", "char_distance", "word_distance")
