"""Groups of spelling variants: words that differ by one edit, led by the most frequent.

The index lists words by grams: the letters at given places of a word, with one gap. Of the two
grams that halve a gap, one edit can affect just one, so a word shares at least one of its two
grams with every word that is one edit away. How long a gram has to be follows from the words: where
a gram is frequent, its list is dropped from the dictionary and its words are listed by the two
longer grams that halve its gap, until a list is short or the gap is one letter. Words on a
common list are then compared exactly. No list outgrows the alphabet by much, however many words
begin or end alike.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.tables import read_corpus, shared_checkpoint

LETTERS = "a-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word leads a variant that is at most a fifth as frequent.
LEAD = 5
# Longer lists are split by longer grams.
LONG_LIST = 24
# One run in so many loses a letter.
SLIP = 199


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n`` of the words in ``documents(doc_id, text)`` with at least 6 letters and 5
    occurrences. A to Z are read in lower case. One run of letters in 199, picked by a hash of the
    document's id and the run, has one letter left out, as a steady supply of misspellings."""
    text = F.translate("text", CAPITALS, SMALL)
    runs = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(
        F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))).alias("run"))
    hashed = runs.select("run", F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary")).alias("hash"))
    word = F.expr(f"""IF(hash % {SLIP} = 0, concat(substring(run, 1, CAST(hash % length(run) AS INT)),
        substring(run, CAST(hash % length(run) AS INT) + 2)), run)""")
    return hashed.groupBy(word.alias("word")).agg(F.count("*").alias("n")).filter(
        (F.col("n") >= LEAST_COUNT) & (F.length("word") >= LEAST_LETTERS))


def gram() -> Column:
    """The list that a word is on for the gap between ``low`` and ``high``. Places are those of the
    shorter word of a pair, which has ``size`` letters; behind the gap they count from the end."""
    return F.expr("xxhash64(size, low, high, left(word, low), right(word, size - high))")


def word_lists(words: DataFrame) -> DataFrame:
    """``gram, word, n, size``: all words on lists that are short or have a gap of one letter."""
    # A word is the shorter or equal one of a pair, or the one with a letter more.
    roles = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")).filter(
        F.col("size") >= LEAST_LETTERS)
    halves = F.expr("inline(array(struct(low, (low + high) DIV 2 AS high), struct((low + high) DIV 2 AS low, high)))")
    rows = roles.withColumns({"low": F.lit(0), "high": F.col("size")})
    done = None
    while True:
        rows = shared_checkpoint(rows.select("word", "n", "size", halves).withColumn("gram", gram()))
        # A list needs two words, one of them in the role of the shorter word.
        lists = rows.groupBy("gram").agg(F.count("*").alias("words"), F.count_if(F.length("word") == F.col("size")).alias("shorter")).filter(
            "words > 1 AND shorter > 0")
        listed = rows.join(lists.select("gram", "words"), "gram")
        is_final = (F.col("words") <= LONG_LIST) | (F.col("high") - F.col("low") == 1)
        final = listed.filter(is_final).select("gram", "word", "n", "size")
        done = final if done is None else done.union(final)
        rows = shared_checkpoint(listed.filter(~is_final).drop("gram", "words"))
        if rows.isEmpty():
            return done


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two words that differ by one inserted, deleted or replaced letter."""
    lists = shared_checkpoint(word_lists(words))
    shorter = lists.filter(F.length("word") == F.col("size")).select("gram", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = lists.select("gram", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = shorter.join(other, "gram").filter("(length(a) < length(b) OR a < b) AND levenshtein(a, b, 1) = 1").select(
        "a", "a_n", "b", "b_n").distinct()
    return pairs.select(F.inline(F.expr("""array(struct(a AS word, a_n AS n, b AS near, b_n AS near_n),
        struct(b AS word, b_n AS n, a AS near, a_n AS near_n))""")))


def with_root(forms: DataFrame) -> DataFrame:
    """``forms(word, n, form, form_n, ...)`` with ``root``, the last word that forms lead to, or the
    word itself.

    Counts grow fivefold from each word to its form, which bounds the length of a chain; each step
    doubles how far a word has got.
    """
    roots = shared_checkpoint(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    most = forms.agg(F.max("n")).first()[0] or 1
    longest = max(1.0, log(most, LEAD))
    for _ in range(ceil(log(longest, 2))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = shared_checkpoint(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words(word, n)``, distinct words of
    at least 6 letters.

    ``form`` is the most frequent of the ``n_near`` words that are one edit away, the first in
    code-point order of equals, if it is at least five times as frequent; otherwise null, and ``root``
    is the word itself.
    """
    words = shared_checkpoint(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = F.expr(f"-best.minus_n >= {LEAD} * n")
    forms = shared_checkpoint(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.minus_n")).alias("form_n")))
    return with_root(forms).select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants among all words of the corpus."""
    return spelling_variants(word_counts(read_corpus(spark, data_dir, "documents")))
