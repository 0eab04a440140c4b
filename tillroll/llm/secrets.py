"""Find secrets in texts with patterns and with character Markov models, in Spark functions only.

Three patterns find secrets of known forms.  For other long strings, two first-order Markov models of
characters, one of random strings and one of ordinary identifiers, are compared: a string is reported
if the first explains it better by a given log-likelihood ratio.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spans of each kind, in the order in which kinds are listed: pattern, group that holds the secret, least length.
KNOWN_FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
RANDOM = "random"
# Strings that the models compare, and the characters in them.
STRINGS = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
IDENTIFIERS = r"[A-Za-z_]{12,}"
SPAN = "struct<start:int,kind:int,stop:int>"


def _longer_runs(pattern: str, least: int) -> str:
    """The pattern of one character class repeated, for runs of ``least`` characters or more only."""
    return pattern[:-1] + f"{{{least},}}"


def _spans(text: Column, pattern: str, kind: int, passes) -> Column:
    """Sorted spans of the matches of ``pattern`` in ``text`` for which ``passes(match)`` holds.

    Matches and the stretches between them alternate, so their lengths add up to positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        stop = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(passes(part["match"]), F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"))
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda state: state["found"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def _has_length(least: int):
    """Condition for ``F.filter``, which would pass an element's position as a second argument."""
    return lambda string: F.length(string) >= least


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``(string, secret)``: each different value of a known form, and each long identifier, in all texts."""
    secrets = [
        F.filter(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), _has_length(least))
        for pattern, group, least in KNOWN_FORMS.values()
    ]
    named = F.array(
        F.struct(F.concat(*secrets).alias("strings"), F.lit(True).alias("secret")),
        F.struct(F.regexp_extract_all("text", F.lit(IDENTIFIERS), F.lit(0)).alias("strings"), F.lit(False).alias("secret")),
    )
    return docs.select(F.explode(named).alias("s")).select(F.explode("s.strings").alias("string"), "s.secret").distinct()


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of following characters, random against ordinary, by pair number.

    ``samples(string, secret)`` are labelled strings.  Characters outside the alphabet are left out.  A
    pair that neither kind of sample shows counts as equally likely in both; so does every pair if there
    are no samples.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substring("string", i, F.lit(2)))
    counted = samples.where("length(string) > 1").select("secret", F.explode(pairs).alias("pair")).groupBy("secret", "pair").count()
    counts: dict[bool, dict[str, int]] = {True: defaultdict(int), False: defaultdict(int)}
    for secret, pair, n in counted.where(F.col("pair").rlike(f"^[{ALPHABET}]{{2}}$")).collect():
        counts[secret][pair] += n
    random, ordinary = (_chances(counts[secret]) for secret in (True, False))
    return [math.log(r / o) for r, o in zip(random, ordinary)]


def _chances(counts: dict[str, int], weight: float = 5.0) -> list[float]:
    """Chance of each character after each other, mixed with that of the character anywhere."""
    total = sum(counts.values()) + 0.5 * len(ALPHABET)
    anywhere = [(sum(counts[a + b] for a in ALPHABET) + 0.5) / total for b in ALPHABET]
    after = {a: sum(counts[a + b] for b in ALPHABET) for a in ALPHABET}
    return [(counts[a + b] + weight * p) / (after[a] + weight) for a in ALPHABET for b, p in zip(ALPHABET, anywhere)]


def _ratio(string: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string of alphabet characters."""
    weights = F.split(F.lit(",".join(f"{w:.5f}" for w in model)), ",").cast("array<double>")
    numbers = F.split(F.lit(",".join(str(max(ALPHABET.find(chr(i)), 0)) for i in range(128))), ",").cast("array<int>")

    def step(state: Column, char: Column) -> Column:
        number = numbers[F.ascii(char)]
        weight = F.when(state["last"] >= 0, weights[state["last"] * len(ALPHABET) + number]).otherwise(0.0)
        return F.struct(number.alias("last"), (state["sum"] + weight).alias("sum"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.split(string, ""), start, step, lambda state: state["sum"])


def find_secrets(docs: DataFrame, model: list[float], least_ratio: float = 12.0) -> DataFrame:
    """Add ``known`` and ``random`` to ``docs``: spans of secrets in its ``text``, by start.

    A span has ``start`` and ``stop`` (code points, end exclusive) and ``kind``, a number as :func:`kind_name`
    takes it.  ``known`` has the matches of known forms.  ``random`` has strings of 16 or more characters
    whose log-likelihood ratio reaches ``least_ratio`` and that do not overlap a known one.  Null and empty
    texts have none.  All other columns are kept; columns with the two names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    (assign, _, least), access, digits = KNOWN_FORMS.values()
    known = F.concat(
        _spans(text, assign, 0, lambda match: F.length(F.regexp_extract(match, assign, 2)) >= least),
        _spans(text, _longer_runs(access[0], access[2] - len("AKIA")), 1, lambda match: F.lit(True)),
        _spans(text, _longer_runs(digits[0], digits[2]), 2, lambda match: F.lit(True)),
    )
    random = _spans(text, STRINGS, 3, lambda match: _ratio(match, model) >= least_ratio)
    found = docs.withColumns({"known": F.array_sort(known), "random": random})
    return found.withColumn("random", F.filter("random", _apart_from_known))


def _apart_from_known(span: Column) -> Column:
    return ~F.exists("known", lambda known: (known["start"] < span["stop"]) & (span["start"] < known["stop"]))


def is_kind(name: str):
    """Condition for ``F.filter`` on spans: whether one is of this kind."""
    kind = (*KNOWN_FORMS, RANDOM).index(name)
    return lambda span: span["kind"] == kind


def kind_name(kind: Column) -> Column:
    return F.array(*[F.lit(name) for name in (*KNOWN_FORMS, RANDOM)])[kind]


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind_name(s["kind"]), s["start"], s["stop"])), ",")
