"""Finding personal data by bootstrapping from well-formed examples, in native expressions.

Strictly formatted emails, IP addresses, card numbers and phone numbers are the seeds. The words
around a mention make lexical patterns, such as `call me _`, and patterns and the identifiers that
fill them form a graph. A pattern is trusted for a kind when most of its distinct fillers are known
to be of that kind. Its other fillers then become known, with the pattern's confidence, and vouch
for further patterns in the next iteration. This finds what no format covers, such as a phone number
without a country code, wherever it occurs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from starmart.llm.corpus import select_keyed_texts
from starmart.session import materialize

# The seed formats. Look-behinds and possessive quantifiers change no match; they keep the search
# linear and off the stack on very long runs.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = tuple(PII_PATTERNS)

# What may fill a pattern: grouped digits, or a token with a digit or an at sign, however spelled.
_IDENTIFIER = (
    r"(?<![\p{L}0-9@._%+*(\[\])-])(?:"
    r"[+(]?[0-9][0-9 ().-]{4,30}[0-9](?![\p{L}0-9@])"
    r"|[\p{L}0-9._%+-]++(?:\(at\)|\[at\])[\p{L}0-9.-]*[\p{L}0-9]"
    r"|[\p{L}._%+*-]*+(?=[0-9@])[\p{L}0-9@._%+*:-]*[\p{L}0-9])"
)
_MIN_IDENTIFIER_CHARS = 6
_CONTEXT_CHARS = 48
_CONTEXT_WORD = r"\p{L}++[^\p{L}0-9]{0,4}+"
# Every pattern counts as having this many more unknown fillers, so few seeds earn no trust.
_PRIOR_UNKNOWN = 2


@dataclass(frozen=True)
class PersonalData:
    """The `row_key` of all searched `rows`, and the `spans` that were found in them.

    A span has `row_key`, `kind`, `start`, `end`, `value`, `confidence` and `is_seed`. Offsets count
    code points from 0, and the end is exclusive. Repeated rows give theirs once.
    """

    rows: DataFrame
    spans: DataFrame

    def by_document(self) -> DataFrame:
        """`doc_id` and `spans` of every row, ordered as `KINDS` and then by start, or empty."""
        order = array_position(lit(list(PII_KINDS)), col("kind")).alias("order")
        span = struct(order, "start", "end", "kind", "confidence", "is_seed")
        listed = sort_array(collect_list(span)).alias("spans")
        gathered = materialize(self.spans.groupBy("row_key").agg(listed), "spans")
        rows = self.rows.join(gathered, "row_key", "left")
        return rows.select("row_key.doc_id", coalesce("spans", array()).alias("spans"))


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.7, iterations: int = 3
) -> PersonalData:
    """Find the seeds, and what so many iterations of bootstrapping add to them, in one scan.

    Seeds are the leftmost non-overlapping matches of each format that pass its check, and have
    confidence 1. A discovered span never overlaps a seed. Ties between kinds go to the last by
    name, and copies of a text add no confidence.
    """
    scanned = materialize(_find_matches(select_keyed_texts(docs)), "matches")
    mentions = materialize(
        _extract_mentions(scanned.filter("value IS NOT NULL").distinct()), "mentions"
    )
    seeds = mentions.filter(col("kind").isNotNull())
    candidates = mentions.filter(col("kind").isNull()).drop("kind")
    discovered = candidates.join(
        _bootstrap(mentions, min_confidence, iterations), "instance"
    )
    spans = seeds.withColumns(
        {"confidence": lit(1.0), "is_seed": lit(True)}
    ).unionByName(discovered.withColumn("is_seed", lit(False)))
    return PersonalData(
        scanned.filter("opens_row").select("row_key"),
        spans.select(
            "row_key", "kind", "start", "end", "value", "confidence", "is_seed"
        ),
    )


def _extract_mentions(matches: DataFrame) -> DataFrame:
    """Seeds, and with a null `kind` the other identifiers, each with its place and patterns."""
    in_order = Window.partitionBy("row_key", "kind").orderBy("number")
    end = F.sum(col("gap") + length("value")).over(in_order)
    placed = matches.withColumns({"start": end - length("value"), "end": end})
    plausible = placed.filter(_is_plausible(col("kind"), col("value")))

    is_seed = col("kind").isNotNull()
    document = Window.partitionBy("row_key")
    seed_before = F.max(when(is_seed, col("end"))).over(document.orderBy("start"))
    seed_after = F.min(when(is_seed, col("start"))).over(
        document.orderBy(desc("start"))
    )
    overlaps = (seed_before > col("start")) | (seed_after < col("end"))
    apart = plausible.withColumn("usable", is_seed | ~overlaps.eqNullSafe(True)).filter(
        "usable"
    )
    instance = lower("value").alias("instance")
    return apart.select(
        "row_key", "kind", "start", "end", "value", instance, "patterns"
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Each search's matches, numbered, with the length of the `gap` since the one before.

    Every text has exactly one record that `opens_row`; its `value` is null if nothing matches.
    """

    def search(kind: str | None, pattern: str) -> Column:
        values = regexp_extract_all("text", lit(pattern), 0)
        gaps = when(size(values) > 0, split("text", pattern))
        name = lit(kind).cast("string")
        return struct(name.alias("kind"), values.alias("value"), gaps.alias("before"))

    searches = [
        search(kind, pattern)
        for kind, pattern in (PII_PATTERNS | {None: _IDENTIFIER}).items()
    ]
    fruitful = F.filter(array(*searches), lambda search: size(search.value) > 0)
    tried = when(col("text").rlike(r"[0-9@(\[]"), fruitful)
    searched = texts.select("row_key", posexplode_outer(tried).alias("search", "found"))
    found = searched.select("row_key", "search", "found.*").withColumn(
        "after", F.slice("before", 2, size("value"))
    )
    zipped = posexplode_outer(arrays_zip("value", "before", "after")).alias(
        "number", "match"
    )
    return found.select("row_key", "search", "kind", zipped).select(
        "row_key",
        (zeroifnull(col("search") + col("number")) == 0).alias("opens_row"),
        "kind",
        "number",
        "match.value",
        length("match.before").alias("gap"),
        when(isnotnull("match.value"), _context_patterns(col("match"))).alias(
            "patterns"
        ),
    )


def _context_patterns(match: Column) -> Column:
    """The word before the mention, the two words before it, and the words on both sides of it."""

    def words(context: Column, pattern: str) -> Column:
        return regexp_substr(regexp_replace(lower(context), r"\s+", " "), lit(pattern))

    reach = lit(_CONTEXT_CHARS)
    left = F.right(match.before, reach)
    right = F.left(match.after, reach)
    one = words(left, _CONTEXT_WORD + r"\z")
    two = words(left, _CONTEXT_WORD * 2 + r"\z")
    following = words(right, r"\A[^\p{L}0-9]{0,4}\p{L}+")
    slot = lit("_")
    return array_compact(
        array(concat(one, slot), concat(two, slot), concat(one, slot, following))
    )


def _is_plausible(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    octets = split(value, r"\.")
    return (
        when(kind == "email", True)
        .when(kind == "ip", forall(octets, lambda part: part.try_cast("int") <= 255))
        .when(
            kind == "card", when(length(digits).between(16, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(length(value) >= _MIN_IDENTIFIER_CHARS)
    )


def _passes_luhn(digits: Column) -> Column:
    from_right = regexp_extract_all(reverse(digits), lit("."), 0)
    terms = transform(
        from_right, lambda digit, place: digit.cast("int") * (place % 2 + 1)
    )
    total = aggregate(terms, lit(0), lambda s, n: s + when(n > 9, n - 9).otherwise(n))
    return total % 10 == 0


def _bootstrap(
    mentions: DataFrame, min_confidence: float, iterations: int
) -> DataFrame:
    """`instance`, `kind` and `confidence` of the identifiers that are seeds or were discovered."""
    filled = mentions.select("instance", explode("patterns").alias("pattern"))
    edges = materialize(filled.distinct(), "pattern-graph")
    certain = mentions.filter(col("kind").isNotNull()).select(
        "instance", lit(1.0).alias("confidence"), "kind"
    )
    known = materialize(_select_most_confident(certain), "instances")
    for _ in range(iterations):
        scored = _score_patterns(edges.join(known, "instance", "left"))
        trusted = materialize(
            scored.filter(col("confidence") >= min_confidence), "patterns"
        )
        if trusted.isEmpty():
            break
        vouched = edges.join(trusted, "pattern").drop("pattern")
        known = materialize(
            _select_most_confident(certain.unionByName(vouched)), "instances"
        )
    return known


def _score_patterns(fillers: DataFrame) -> DataFrame:
    """Each pattern's likeliest kind, and that kind's confidence-weighted share of its fillers."""

    def claim(kind: str) -> Column:
        support = F.sum(when(col("kind") == kind, col("confidence")).otherwise(0.0))
        share = support / (count("*") + _PRIOR_UNKNOWN)
        return struct(share.alias("confidence"), lit(kind).alias("kind"))

    best = greatest(*map(claim, PII_KINDS)).alias("best")
    return fillers.groupBy("pattern").agg(best).select("pattern", "best.*")


def _select_most_confident(claims: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return claims.groupBy("instance").agg(best).select("instance", "best.*")
