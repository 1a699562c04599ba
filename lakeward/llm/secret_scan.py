"""Secret scans by fixed patterns and by character Markov models, in Spark expressions only.

Fixed patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Two Markov models of characters, one of random strings and
one of ordinary identifiers, then judge every long word: a word whose
transitions are likelier under the first is a secret too. ``learn`` fits both
from labelled samples.

Null texts are empty and hold no secrets. Spans count characters, their ends are
exclusive, and spans of different kinds may overlap. Without samples of either
label a model is uniform.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pattern of each kind, the group that holds the secret and the secret's least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WORD = r"[A-Za-z0-9+/_-]{16,}={0,2}"
FIRST, SYMBOLS = ord("+"), ord("z") - ord("+") + 1  # the range of character codes that holds all of a word's
SPAN = "struct<start:long,end:long,value:string>"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running_totals(steps: Column, block: int = 256) -> Column:
    """Sum of every prefix of an array; arrays grow a block at a time, so long ones aren't copied for each element."""
    none, total = F.array().cast("array<long>"), lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
    append = lambda state, step: F.struct((state["at"] + step).alias("at"), F.concat(state["all"], F.array(state["at"] + step)).alias("all"))
    within = lambda start, values: F.aggregate(values, F.struct(start.alias("at"), none.alias("all")), append, lambda state: state["all"])
    blocks = F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(block)), lambda first: F.slice(steps, first, block))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<array<long>>").alias("all"))
    extend = lambda state, values: F.struct(
        (state["at"] + total(values)).alias("at"), F.concat(state["all"], F.array(within(state["at"], values))).alias("all")
    )
    return F.flatten(F.aggregate(blocks, start, extend, lambda state: state["all"]))


def _spans(text: Column, pattern: str, group: int = 0, shortest: int = 0) -> Column:
    """Matches of a pattern, leftmost first and without overlaps, whose ``group`` has ``shortest`` characters or more."""
    lengths = lambda values: F.transform(values, lambda value: F.length(value).cast("long"))

    def placed(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = _running_totals(F.zip_with(lengths(between), lengths(found), lambda a, b: a + b))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        sized = F.arrays_zip(ends.alias("end"), lengths(found).alias("size"), values.alias("value"))
        spans = F.transform(sized, lambda s: F.struct((s["end"] - s["size"]).alias("start"), s["end"].alias("end"), s["value"].alias("value")))
        return F.filter(spans, lambda s: F.length(s["value"]) >= shortest)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(found, lambda f: F.when(F.size(f) > 0, placed(f)).otherwise(F.array().cast(f"array<{SPAN}>")))


def find(text: Column) -> Column:
    """Spans (``start, end, value``) of each kind of ``PATTERNS`` and, as ``words``, of all long words."""
    text = F.coalesce(text, F.lit(""))
    kinds = [_spans(text, *rule).alias(kind) for kind, rule in PATTERNS.items()]
    return F.struct(*kinds, _spans(text, WORD).alias("words"))


def has_letter(word: Column) -> Column:
    """Numbers alone are neither identifiers nor secrets."""
    return word.rlike("[A-Za-z]")


def samples(found: DataFrame, column: str = "found") -> DataFrame:
    """Labelled samples ``value, secret`` from findings: values of the fixed patterns against all other long words with a letter."""
    known = F.flatten(F.array(*(F.transform(F.col(column)[kind], lambda s: s["value"]) for kind in PATTERNS)))
    words = F.filter(F.transform(F.col(column)["words"], lambda s: s["value"]), has_letter)
    labelled = lambda values, secret: found.select(F.explode(values).alias("value"), F.lit(secret).alias("secret"))
    return labelled(known, True).union(labelled(words, False)).groupBy("value").agg(F.max("secret").alias("secret"))


def _likely(pairs: dict[tuple[int, int], int], any_symbol: float, backoff: int = 5):
    """Probability of a character after another; rare pairs fall back on how common the second character is."""
    firsts, seconds = Counter(), Counter()
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    alone = lambda b: (seconds[b] + 1) / (seconds.total() + SYMBOLS)
    learned = lambda a, b: (pairs.get((a, b), 0) + backoff * alone(b)) / (firsts[a] + backoff)
    return lambda a, b: any_symbol / SYMBOLS + (1 - any_symbol) * learned(a, b)


def learn(labelled: DataFrame, any_symbol: float = 0.5) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters, random string against identifier.

    ``labelled`` holds ``value, secret``. Random strings come in many alphabets, so
    ``any_symbol`` of their model's probability is spread evenly over all characters.
    """
    code = lambda at: F.ascii(F.substring("value", at, F.lit(1))) - FIRST
    places = labelled.filter(F.length("value") > 1).select("value", "secret", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at"))
    pairs = places.select("secret", code(F.col("at")).alias("a"), code(F.col("at") + 1).alias("b"))
    counts = {True: {}, False: {}}
    for row in pairs.filter(f"least(a, b) >= 0 and greatest(a, b) < {SYMBOLS}").groupBy("secret", "a", "b").count().collect():
        counts[row["secret"]][row["a"], row["b"]] = row["count"]  # two rows a pair of characters at most
    random, ordinary = _likely(counts[True], any_symbol), _likely(counts[False], 0)
    return [math.log(random(a, b) / ordinary(a, b)) for a in range(SYMBOLS) for b in range(SYMBOLS)]


def log_odds(word: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a long word's characters; above 0 it looks more like a random string."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    code = lambda at: F.ascii(F.substring(word, at, F.lit(1))) - FIRST
    return F.aggregate(F.sequence(F.lit(2), F.length(word)), F.lit(0.0), lambda total, at: total + F.get(table, code(at - 1) * SYMBOLS + code(at)))


def random_words(words: Column, ratios: list[float], least: float = 7.0) -> Column:
    """Long words with a letter that are e^``least`` times likelier as random strings than as identifiers."""
    return F.filter(words, lambda w: has_letter(w["value"]) & (log_odds(w["value"], ratios) >= least))


def listed(kinds: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans, comma-joined by start, then in the order of ``kinds``."""
    ranked = lambda rank: lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))
    ordered = F.array_sort(F.flatten(F.array(*(F.transform(spans, ranked(rank)) for rank, spans in enumerate(kinds.values())))))
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
