"""Quality rules judged by host.

Every document is measured against fixed rules. A host's share of documents that
fail a rule is drawn towards the share usual among hosts by a beta prior fitted to all
hosts, so that a host with few documents isn't condemned by one or two of them. A host whose share
still lies far outside what is usual among hosts is rejected with all its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ourives.llm.storage import materialize

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _measures(docs: DataFrame, host: str, row: list) -> DataFrame:
    """Per row: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACES, "") != "")
    split = docs.select(
        *row, "doc_id", F.col(host).alias("host"), F.length(F.translate(text, _SPACES, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).alias("n_symbols"),
        lines.alias("lines"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    # windows of three words; those found again stand side by side once sorted
    hashed = split.withColumn("windows", F.expr(
        "CASE WHEN size(words) < 3 THEN array() ELSE transform(slice(words, 1, size(words) - 2), "
        "(w, i) -> xxhash64(w, words[i + 1], words[i + 2])) END"))
    ordered = hashed.withColumn("places", F.expr(
        "CASE WHEN size(array_distinct(windows)) = size(windows) THEN array() "
        "ELSE array_sort(transform(windows, (h, i) -> struct(h, i))) END"))
    repeated = ordered.withColumn("starts", F.expr(
        "filter(transform(places, (p, i) -> CASE WHEN (i > 0 AND places[greatest(i - 1, 0)].h = p.h) "
        "OR (i + 1 < size(places) AND places[least(i + 1, size(places) - 1)].h = p.h) THEN p.i ELSE -1 END), i -> i >= 0)"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("starts", lambda i: F.array(i, i + 1, i + 2)))))
    return repeated.select(
        *["row"] * len(row), "doc_id", "host", F.size("words").cast("long").alias("n_words"), F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"))


def judge_by_host(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                  max_symbol_percent: int = 10, max_dup_lines_per_100_words: int = 5, max_word_chars: int = 20,
                  deviations: float = 3.0, least_deviation: float = 0.1, with_row: bool = False) -> DataFrame:
    """Measure and judge every document (``doc_id``, ``text`` and the host column).

    A document fails on its own if it has under ``min_words`` words, or if over
    ``max_repeat_percent`` of them lie in three-word windows that recur in it. Symbols,
    repeated lines and overlong words count as failures of its host only.

    A host is rejected if its share of failed documents, after shrinking, is over the hosts' median by more than
    ``deviations`` standard deviations. These follow from the hosts' median distance to the median, which a few bad
    hosts don't move, and count as ``least_deviation`` at least: where hosts are alike, small differences condemn none.

    Returns ``doc_id``, the measures, ``base_failed``, ``kept``, ``host``, ``failed`` (any
    rule) and ``host_rate`` (the host's share of failures after shrinking); ``with_row`` adds
    the whole input row as ``row``. A null text has no
    words and fails. Rows without a host are judged on their own and have no
    ``host_rate``; rows without ``doc_id`` and repeated rows are judged like others.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    other = ((100 * F.col("n_symbols") > max_symbol_percent * F.col("word_chars"))
             | (100 * F.col("n_dup_lines") > max_dup_lines_per_100_words * F.col("n_words"))
             | (F.col("word_chars") > max_word_chars * F.col("n_words")))
    row = [F.struct(*docs.columns).alias("row")] * with_row
    judged = materialize(_measures(docs, host, row).withColumn("base_failed", base).withColumn("failed", base | other))
    hosts = materialize(judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("failed").alias("bad")))
    # the prior's mean and strength follow from the mean and spread of the hosts' shares
    found = hosts.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"), F.var_samp(F.col("bad") / F.col("n")).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise")).first()
    mean = found.mean or 0.0
    chance = mean * (1 - mean)
    spread = max((found.spread or 0.0) - chance * (found.noise or 0.0), 1e-4)  # without what small hosts vary by chance
    strength = max(chance / spread - 1, 1.0)
    rates = hosts.select("host", ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))
    usual = rates.agg(F.percentile_approx("host_rate", 0.5)).first()[0] or 0.0
    distance = rates.agg(F.percentile_approx(F.abs(F.col("host_rate") - usual), 0.5)).first()[0] or 0.0
    limit = usual + deviations * max(1.4826 * distance, least_deviation)  # the factor makes a normal spread's standard deviation of it
    return judged.join(rates, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= limit)).alias("kept"),
        "host", "failed", "host_rate", *["row"] * with_row)
