"""Rule-based quality filtering with a ledger of failed rules.

``ledger`` measures every text and evaluates every rule once. It keeps the
measurements and one bit for each rule that fails. Policies are named sets of
rules, so a new policy version, or a study of what each rule removes, is a
bitwise test over the small ledger and never reads the texts again.

Everything is built from SQL functions: no Python runs on the executors, and no
step shuffles texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What fails a text, over the measurements of ``ledger``. A rule's place is its
#: bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "4 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
}

#: The rules whose failure rejects a text, by policy version. Published versions stay as they are.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
SPACES = " \t\n\u000b\f\r"


def _words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    plain = reduce(lambda out, space: F.replace(out, F.lit(space), F.lit(" ")), SPACES[1:], text)
    return F.array_remove(F.split(plain, " "), "")


#: Words that lie in a 3-word window which the text holds twice or more. ``windows``
#: has a hash for each window. ``placed`` has them sorted, each with its lowest
#: ``bits`` replaced by its place, so that equal windows are neighbours; the places
#: of equal neighbours are widened to the three words they cover. A text without
#: equal windows, the usual case, needs no sorting.
PLACED = """
    case when size(array_distinct(windows)) < size(windows) then
        sort_array(transform(windows, (w, i) -> shiftleft(w, bits) | i)) end"""
REPEAT_WORDS = """
    case when placed is null then 0 else size(array_distinct(flatten(array_compact(zip_with(
        placed, slice(placed, 2, n), (x, y) ->
            case when shiftright(x ^ y, bits) = 0 and get(windows, int(x & places)) = get(windows, int(y & places)) then
                array(x & places, (x & places) + 1, (x & places) + 2, y & places, (y & places) + 1, (y & places) + 2) end
    ))))) end"""


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs`` as a struct), the ``MEASURES`` and ``failed``, a bit for each failed rule.

    A null text counts as empty and has no words. ``n_lines`` counts lines with a
    word, ``n_dup_lines`` those of them that equal an earlier one. Equal rows are
    measured alike, and none is dropped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
        _words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"))
    counted = split.selectExpr(
        "row", "n_symbols", "n_capitals", "size(words) as n", "transform(words, w -> xxhash64(w)) as hashes",
        "cast(length(array_join(words, '')) as long) as word_chars", "cast(size(lines) as long) as n_lines",
        "cast(size(lines) - size(array_distinct(lines)) as long) as n_dup_lines")
    windows = counted.withColumn("windows", F.expr(
        "slice(transform(hashes, (w, i) -> xxhash64(w, get(hashes, i + 1), get(hashes, i + 2))), 1, greatest(n - 2, 0))"))
    placed = windows.withColumns({"bits": F.expr("length(bin(n))"), "places": F.expr("shiftleft(1L, length(bin(n))) - 1")})
    placed = placed.withColumn("placed", F.expr(PLACED))
    measured = placed.select("row", F.col("n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
                             "n_lines", "n_dup_lines", F.expr(REPEAT_WORDS).cast("long").alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failed = reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long").alias("failed")
    # one element for each row: a filter on the results would otherwise be pushed down with all that they are made of
    return measured.select("row", F.explode(F.array(F.struct(*MEASURES, failed))).alias("results")).select("row", "results.*")


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: texts that fail it, and texts that only this rule rejects.

    One aggregation over the distinct bit masks, which are at most two to the number of rules.
    """
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("mask")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                                for bit, rule in enumerate(RULES) if rule in POLICIES[policy]))).alias("r")
    hit = F.col("mask").bitwiseAND(F.col("r.bit")) != 0
    return masks.select("mask", "n", rules).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"))
