"""Quality rules: a decision list learned from labelled statistics of texts.

Sequential covering learns one rule at a time for the texts labelled 0. A rule
grows by the threshold that gains most information on two thirds of the rows
and is pruned on the rest; the rows that it covers are then set aside. The list
becomes one ordered conditional expression.

Spark counts labelled rows per statistic and interval; the driver sees only
those counts, whose number doesn't depend on the data. Null texts are empty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.session import run_dir

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_shouts long, n_capitals long"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that occur twice or more, the first time included.

    Runs are compared by a 64-bit hash. Sorting them finds the repeated ones in
    n log n steps, and their positions in order give the words they cover.
    """
    next_words = lambda at: [F.get(words, at + k) for k in range(1, WINDOW)]
    runs = F.slice(
        F.transform(words, lambda word, at: F.xxhash64(word, *next_words(at))), 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))
    )
    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(_covered_words(r)))


def _covered_words(runs: Column) -> Column:
    """Words covered by runs whose hash occurs more than once."""
    placed = F.sort_array(F.transform(runs, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    same = lambda s, r, i: (r["h"] == F.get(s, i + 1)["h"]) | ((i > 0) & (r["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))
    repeated = lambda s: F.filter(s, lambda r, i: F.coalesce(same(s, r, i), F.lit(False)))
    positions = _let(placed, lambda s: F.sort_array(F.transform(repeated(s), lambda r: r["at"])))
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    cover = lambda acc, at: F.struct(
        (acc["total"] + F.least(F.lit(WINDOW), at + WINDOW - acc["end"])).alias("total"), (at + WINDOW).alias("end")
    )
    return F.aggregate(positions, start, cover, lambda acc: acc["total"])


def text_counts(text: Column) -> Column:
    """The ``COUNTS`` of a text as a struct; words are separated by ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    return F.struct(
        _let(
            words,
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")),
        ).alias("words"),
        without(BLANKS).alias("blanks"),
        F.length(text).alias("chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, and with the counts in a column ``counts``."""
    rows = docs.withColumn("counts", text_counts(F.col(text))).drop(text)
    c = F.col("counts")
    flat = F.struct(
        c["words"]["n_words"].alias("n_words"),
        (c["chars"] - c["blanks"]).cast("long").alias("word_chars"),
        c["n_symbols"],
        c["n_dup_lines"],
        c["words"]["n_repeat_words"].alias("n_repeat_words"),
        c["n_shouts"],
        c["n_capitals"],
    )
    return rows.withColumn("counts", flat)


def statistics(counts: Column) -> dict[str, Column]:
    """What rules may test: counts relative to the length of the text."""
    words, chars = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["word_chars"], F.lit(1))
    return {
        "words": counts["n_words"].cast("double"),
        "word_length": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "repeated_lines": counts["n_dup_lines"].cast("double"),
        "repeated_words": counts["n_repeat_words"] / words,
        "shouts_per_word": counts["n_shouts"] / words,
        "capitals": counts["n_capitals"] / chars,
    }


@dataclass(frozen=True)
class Test:
    """``statistic >= cut`` or, with ``above`` false, ``statistic < cut``."""

    statistic: str
    cut: float
    above: bool


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a text that meets all tests of one is rejected."""

    rules: tuple[tuple[Test, ...], ...]

    def accepts(self, counts: Column) -> Column:
        """The list as one conditional expression, true for texts that no rule covers."""
        values, verdict = statistics(counts), F.lit(True)
        for rule in reversed(self.rules):
            met = F.lit(True)
            for test in rule:
                met &= values[test.statistic] >= test.cut if test.above else values[test.statistic] < test.cut
            verdict = F.when(met, False).otherwise(verdict)
        return verdict


@dataclass(frozen=True)
class Settings:
    """``least_share``: share of the rows labelled 0 that a rule must cover; ``precision``: of its rows, those labelled 0."""

    cuts: int = 24
    max_rules: int = 8
    max_tests: int = 3
    least_share: float = 0.01
    precision: float = 0.9


def learn(labelled: DataFrame, counts: str, label: str, key: str, settings: Settings = Settings()) -> DecisionList:
    """Learn rules from rows with ``counts``, a ``label`` (1 keep, 0 reject) and a ``key`` that splits them.

    Rows without a label don't take part. Without rows labelled 0 the list is
    empty and accepts everything. A rule that proves too weak is given up, and no
    later one starts with a test of the same statistic and direction.
    """
    values = statistics(F.col(counts))
    shares = [(k + 0.5) / settings.cuts for k in range(settings.cuts)]
    # cuts come from the rows labelled 0 as well, however few they are
    known = labelled.filter(F.col(label).isNotNull())
    bounds = known.groupBy(label).agg(*(F.percentile_approx(v, shares, 10_000).alias(n) for n, v in values.items())).collect()
    cuts = {n: sorted({c for row in bounds for c in row[n] or ()}) for n in values}
    at_most = lambda bounds, value: F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda cut: cut <= value))
    bins = F.array(*(at_most(cuts[n], v) for n, v in values.items()))
    path = run_dir(labelled.sparkSession, "quality-rules")
    (
        known.select(bins.alias("bins"), (F.col(label) == 0).alias("bad"), (F.pmod(F.xxhash64(key), F.lit(3)) > 0).alias("grow"))
        .groupBy("bins", "bad", "grow")
        .count()
        .write.parquet(path)
    )
    left, names, rules, weak = labelled.sparkSession.read.parquet(path), list(values), [], set()
    total = left.filter("bad").agg(F.sum("count")).first()[0] or 0
    while len(rules) < settings.max_rules:
        grown = _grow(left, names, cuts, settings, weak)
        if not grown:
            break
        rule = _prune(left, names, cuts, grown, settings, total)
        if not rule:
            weak.add((grown[0].statistic, grown[0].above))
            continue
        rules.append(tuple(rule))
        left = left.filter(~_covered(rule, names, cuts))
    return DecisionList(tuple(rules))


def _covered(rule: list[Test], names: list[str], cuts: dict[str, list[float]]) -> Column:
    met = F.lit(True)
    for test in rule:
        value, at = F.get("bins", F.lit(names.index(test.statistic))), cuts[test.statistic].index(test.cut)
        met &= value > at if test.above else value <= at
    return met


def _grow(left: DataFrame, names: list[str], cuts: dict[str, list[float]], settings: Settings, weak: set[tuple[str, bool]]) -> list[Test]:
    """Add the test with the highest information gain until the rule covers no row labelled 1; ``weak`` tests start none."""
    rule: list[Test] = []
    rows = left.filter("grow")
    while len(rule) < settings.max_tests:
        inside = rows.filter(_covered(rule, names, cuts))
        per_bin = inside.select("bad", "count", F.posexplode("bins").alias("statistic", "bin")).groupBy("statistic", "bin", "bad").agg(F.sum("count"))
        table: dict[tuple[int, bool], dict[int, int]] = {}
        for statistic, at, bad, n in per_bin.collect():
            table.setdefault((statistic, bad), {})[at] = n
        bad, good = (sum(table.get((0, side), {}).values()) for side in (True, False))
        if not bad or not good:
            break
        best, gain = None, 0.0
        for k, name in enumerate(names):
            for at, cut in enumerate(cuts[name]):
                below = [sum(n for b, n in table.get((k, side), {}).items() if b <= at) for side in (True, False)]
                for above, (b, g) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    if not rule and (name, above) in weak:
                        continue
                    if b and (found := b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))) > gain:
                        best, gain = Test(name, cut, above), found
        if best is None:
            break
        rule.append(best)
    return rule


def _prune(left: DataFrame, names: list[str], cuts: dict[str, list[float]], rule: list[Test], settings: Settings, total: int) -> list[Test]:
    """Drop last tests while that helps on the rows kept aside; give up a rule that is too weak there."""
    sums = [
        F.sum(F.when(_covered(rule[:k], names, cuts) & (F.col("bad") == bad), F.col("count")).otherwise(0))
        for k in range(1, len(rule) + 1)
        for bad in (True, False)
    ]
    counts = [n or 0 for n in left.filter("NOT grow").agg(*sums).first()]
    worth = [(b - g) / (b + g) if b + g else -1.0 for b, g in zip(counts[::2], counts[1::2], strict=True)]
    size = worth.index(max(worth)) + 1
    bad, good = counts[2 * size - 2 : 2 * size]
    strong = bad and bad >= settings.precision * (bad + good) and 3 * bad >= settings.least_share * total
    return rule[:size] if strong else []
