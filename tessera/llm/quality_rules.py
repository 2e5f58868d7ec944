"""Document rules and the verdict on their hosts.

A document fails when it is very short, mostly repeats itself or is garbled by
symbols.  A host whose documents fail too often is rejected as a whole.  Small hosts have noisy
failure rates, so each rate is drawn towards the usual one: the rates of all
hosts fit a beta distribution, which serves as prior for every single host.

Everything here is made of built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import written

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Prose has hardly any of the counted symbols; garbled text has one in ten characters or more.
MOST_SYMBOL_PERCENT = 5
# A host is rejected once its shrunk failure rate exceeds this.
MOST_HOST_FAILURES = 0.8

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"


def _removed(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def document_measures(documents: DataFrame) -> DataFrame:
    """Rule measures of each text, and whether it fails: ``base_failed`` by length
    or repetition, ``garbled`` by the share of symbols in its words.

    A window is eight words in a row.  ``n_repeat_words`` counts the words inside
    windows that occur twice or more in the text, the first time included.
    Texts without a repeated window, nearly all, skip the search for its places.
    """
    base = documents.select("doc_id", F.col("source").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    split = base.select(
        "doc_id", "host", "text",
        F.transform(F.filter(F.split("text", _SPACE), lambda word: word != ""), lambda word: F.xxhash64(word)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"))
    windows = split.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - _removed(F.col("text"), _SPACES)).cast("long")
        .alias("word_chars"),
        _removed(F.col("text"), _SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"""case when size(words) > {WINDOW} then
                   transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW})))
                   else array() end""").alias("windows"))
    # Sorted by hash, equal windows are neighbours.  Their places, sorted again,
    # each cover the words up to the next place, eight at most.
    measured = windows.withColumn("n_repeat_words", F.expr(f"""
        case when size(array_distinct(windows)) = size(windows) then 0L else
          aggregate(
            array_sort(transform(
              filter(
                transform(array(array_sort(transform(windows, (w, i) -> struct(w as w, i as i)))),
                          s -> transform(s, (x, k) -> struct(x.i as i,
                               (k > 0 and s[greatest(k - 1, 0)].w = x.w)
                               or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].w = x.w) as again)))[0],
                x -> x.again),
              x -> x.i)),
            struct(0L as covered, -{WINDOW} as last),
            (a, i) -> struct(a.covered + least({WINDOW}, i - a.last) as covered, i as last),
            a -> a.covered)
        end"""))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    garbled = 100 * F.col("n_symbols") > MOST_SYMBOL_PERCENT * F.col("word_chars")
    return measured.drop("windows").withColumn("base_failed", failed).withColumn("garbled", garbled)


def host_verdicts(measures: DataFrame) -> DataFrame:
    """``host``, its shrunk failure rate and ``host_rejected``.  Every failure counts,
    whichever rule found it.

    The prior's mean is the hosts' mean rate.  Its strength follows from how much
    the rates spread beyond what chance gives for hosts of their sizes: without
    such spread all hosts are taken to be alike and the prior rules."""
    hosts = (measures.where("host is not null").groupBy("host")
             .agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("base_failed") | F.col("garbled")).cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("n")
    moments = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
                        F.avg(1 / F.col("n")).alias("inverse"))
    chance = F.col("mean") * (1 - F.col("mean"))
    real = F.greatest(F.col("spread") - chance * F.col("inverse"), F.lit(1e-6))
    prior = moments.select("mean", F.greatest(chance / real - 1, F.lit(1.0)).alias("strength"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return (hosts.join(F.broadcast(prior), F.lit(True))
            .select("host", shrunk.alias("host_failure_rate"), (shrunk > MOST_HOST_FAILURES).alias("host_rejected")))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``.  A document is kept
    if it passes all rules, that on symbols included, and its host is not rejected.

    ``documents`` needs ``doc_id``, ``text`` and ``source``, the host.  One row
    per input row.  A null or empty text has no words and fails.  A document
    without a host is judged alone.  Repeated rows count each time.
    """
    measures = written(document_measures(documents), "rule-measures")
    return (measures.join(host_verdicts(measures), "host", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~F.col("garbled") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
                    "host_failure_rate"))


def without_rejected(documents: DataFrame) -> DataFrame:
    """``documents`` that pass the rules and whose host does.  Each row is judged by
    its own text and host, also where it has no doc_id or shares one."""
    named = documents.select(F.struct("*").alias("document"), "source", "text",
                             F.struct("doc_id", F.xxhash64("source", "text").alias("content")).alias("doc_id"))
    rejected = judge_documents(named).where("not kept").select("doc_id").distinct()
    return named.select("document", "doc_id").join(rejected, "doc_id", "left_anti").select("document.*")
