"""Learn context patterns from known identifiers and use them to discover new identifiers.

A *pattern* is a cue of one or two words on one side of an identifier, such as "reach me" before
it. Patterns and co-occurring values form a bipartite graph. Confidence propagates from the seeds:
each pattern is scored from its values, and each value from its patterns.
(Agichtein and Gravano, "Snowball", 2000; Pantel and Pennacchiotti, "Espresso", 2006.)
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.llm.expressions import find_all
from watchfloor.llm.personal_data.recognizers import CONTEXTUAL_KIND
from watchfloor.operators.columns import stack_records
from watchfloor.operators.joins import prefilter, skew_join
from watchfloor.sources.scratch import materialize, materialize_with_metrics

# Cues that precede identifiers with no distinctive format.
SEED_CUES = ("password", "passwd", "token", "api key", "ssn", "iban", "passport number")

_PATTERN_COLUMNS = ["side", "cue"]


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for accepting patterns and values.

    A pattern needs `min_support` distinct known values and a confidence of `min_confidence`,
    computed as sum(value confidence) / (value count + 1). In addition, a `min_specificity` fraction
    of its cue's occurrences in the corpus must be adjacent to a candidate identifier, which
    excludes words such as "the". The lower-case `seed_cues` are accepted from the start.

    A value becomes known if a `min_specificity` fraction of its mentions match accepted patterns,
    which excludes values such as a common date. It then supports patterns in the next iteration.
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2
    seed_cues: tuple[str, ...] = SEED_CUES

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise InvalidRequest("bootstrapping needs at least one iteration")

    def is_seed_pattern(self) -> Column:
        """Return a predicate that is true if a row's pattern is one of the `seed_cues`."""
        return (F.col("side") == "before") & F.col("cue").isin(list(self.seed_cues))


def discover_identifiers(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the candidates in materialized `mentions` that match an accepted pattern or known value.

    `mentions` has `kind`, `value`, `before` and `after`, extracted from the corpus `texts`.
    Mentions of non-contextual kinds are the seeds. Edges are deduplicated, so duplicate documents
    add no support. Scoring stops early once an iteration finds no new value. A mention may be
    returned more than once.
    """
    edges = materialize(_build_candidate_edges(mentions, texts, settings))
    seeds = (
        edges.filter("is_seed")
        .select("value", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    known_values, previous_count = seeds, 0
    for _ in range(settings.iterations):
        patterns = materialize(_score_patterns(edges, known_values, settings))
        values, metrics = materialize_with_metrics(
            _score_values(edges, patterns, settings), n=F.count("*")
        )
        if metrics["n"] == previous_count:
            break
        known_values = seeds.union(values)
        previous_count = metrics["n"]

    candidates = mentions.filter(F.col("kind") == CONTEXTUAL_KIND)
    value_matches = skew_join(candidates, values, ["value"], "left_semi")
    cue_matches = skew_join(
        _explode_cues(candidates), patterns, _PATTERN_COLUMNS, "left_semi"
    )
    return value_matches.unionByName(cue_matches.drop(*_PATTERN_COLUMNS))


def _score_patterns(
    edges: DataFrame, known_values: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    is_supported = F.count("confidence") >= settings.min_support
    learned_confidence = F.when(is_supported, F.sum("confidence") / (F.count("*") + 1))
    return (
        skew_join(edges, known_values, ["value"], "left")
        .groupBy(*_PATTERN_COLUMNS)
        .agg(
            F.when(settings.is_seed_pattern(), 1.0)
            .otherwise(learned_confidence)
            .alias("confidence")
        )
        .filter(F.col("confidence") >= settings.min_confidence)
    )


def _score_values(
    edges: DataFrame, patterns: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Score values by noisy-or of both sides. Same-side cues overlap, so only the best counts."""

    def error_probability(side: str) -> Column:
        return 1 - F.max(
            F.when(F.col("side") == side, F.col("confidence")).otherwise(0.0)
        )

    return (
        skew_join(edges.filter(~F.col("is_seed")), patterns, _PATTERN_COLUMNS)
        .groupBy("value")
        .agg(
            (1 - error_probability("before") * error_probability("after")).alias(
                "confidence"
            ),
            F.max("share_of_value").alias("specificity"),
        )
        .filter(F.col("specificity") >= settings.min_specificity)
        .drop("specificity")
    )


def _build_candidate_edges(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the edges (side, cue, value, is_seed, share_of_value) of eligible patterns."""
    use_count = F.count("*").alias("uses")
    edges = materialize(
        _explode_cues(mentions).groupBy(*_PATTERN_COLUMNS, "value").agg(use_count)
    )
    pattern_stats = edges.groupBy(*_PATTERN_COLUMNS).agg(
        F.sum("uses").alias("uses"), F.count("*").alias("values")
    )
    patterns, metrics = materialize_with_metrics(
        pattern_stats.filter(
            (F.col("values") >= settings.min_support) | settings.is_seed_pattern()
        ),
        n=F.count("*"),
    )
    corpus_counts = (
        prefilter(_extract_corpus_cues(texts), patterns, ["cue"], metrics["n"])
        .groupBy("cue")
        .count()
    )
    is_specific = F.col("uses") >= settings.min_specificity * F.col("count")
    specific_patterns = patterns.join(corpus_counts, "cue").filter(
        is_specific | settings.is_seed_pattern()
    )

    values = mentions.groupBy("value").agg(
        F.bool_or(F.col("kind") != CONTEXTUAL_KIND).alias("is_seed"),
        F.count("*").alias("mentions"),
    )
    candidate_edges = skew_join(
        skew_join(edges, specific_patterns, _PATTERN_COLUMNS, "left_semi"),
        values,
        ["value"],
    )
    share = F.col("uses") / F.col("mentions")
    return candidate_edges.select(
        *_PATTERN_COLUMNS, "value", "is_seed", share.alias("share_of_value")
    )


def _extract_cue_words(text_col: str) -> Column:
    return find_all(F.lower(text_col), r"\p{L}+")


def _explode_cues(mentions: DataFrame) -> DataFrame:
    """Explode each mention into one row per adjacent pattern (side, cue)."""

    def build_cue(side: str, *positions: int) -> dict:
        words = [
            F.try_element_at(f"words_{side}", F.lit(position)) for position in positions
        ]
        has_enough_words = F.size(f"words_{side}") >= len(words)
        return {"side": side, "cue": F.when(has_enough_words, F.concat_ws(" ", *words))}

    word_columns = {
        f"words_{side}": _extract_cue_words(side) for side in ("before", "after")
    }
    cues = [
        build_cue("before", -1),
        build_cue("before", -2, -1),
        build_cue("after", 1),
        build_cue("after", 1, 2),
    ]
    exploded = mentions.withColumns(word_columns).select(
        *mentions.columns, stack_records(cues)
    )
    return exploded.filter(F.col("cue").isNotNull())


def _extract_corpus_cues(texts: DataFrame) -> DataFrame:
    """Return every unigram and bigram in the corpus as the `cue` column."""
    words = F.col("words")
    pairs = F.arrays_zip(
        words.alias("word"), F.slice(words, 2, F.size(words)).alias("next")
    )
    ngrams = F.array(F.col("word"), F.concat("word", F.lit(" "), "next"))
    pairs_df = texts.select(_extract_cue_words("text").alias("words")).select(
        F.inline(pairs)
    )
    return pairs_df.select(F.explode(ngrams).alias("cue"))
