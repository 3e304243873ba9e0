"""Mix sources to target weights by Poisson resampling, using only built-in functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.llm.corpus import (
    nest_input_columns,
    unnest_input_columns,
    text_or_empty,
)
from watchfloor.operators.columns import with_expensive_column
from watchfloor.operators.joins import lookup_join
from watchfloor.sources.scratch import materialize_with_metrics

_SAMPLING_COLUMNS = ("target_weight", "rate", "copies", "copy", "shuffle_key")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    show_draw: bool = True,
) -> DataFrame:
    """Upsample or downsample documents so that each `source` has its target share of the bytes.

    The targets are `weights`, normalized over the sources present in the input; sources without a
    weight are dropped. If `weights` is omitted, each target is proportional to the source's size
    to the power of 1 / `temperature`. The expected output size is `epochs` times the input size.

    A source's sampling `rate` is its target bytes divided by its actual bytes. Each document
    appears `copies` times, sampled from a Poisson distribution with that mean using a hash of
    `seed`, `doc_id` and `text`, so reruns and task retries are deterministic. Rows are globally
    sorted by a pseudo-random `shuffle_key`. With `show_draw`, the output includes those three
    columns plus `target_weight` and the zero-based `copy` index; otherwise only the input columns.

    A document's size is its UTF-8 byte length plus one, so null and empty texts are also sampled
    and are returned unchanged. A null source or id is treated like any other value. Duplicate rows
    each get the same number of copies. Other columns pass through unless replaced by a result
    column of the same name. The result is empty if the input is empty or has no weighted source.
    """
    if not (temperature > 0 and 0 < epochs < math.inf):
        raise InvalidRequest("temperature and epochs must be positive")
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise InvalidRequest("source weights must be finite and not negative")

    nested = nest_input_columns(
        documents,
        # Wrap the source in a struct to make the join key null-safe.
        origin=F.struct(F.col("source").cast("string").alias("name")),
        size=F.octet_length(text_or_empty()).cast("long") + 1,
        draw=F.xxhash64(F.lit(seed), "doc_id", text_or_empty()),
    )
    with_rates = lookup_join(
        nested,
        _compute_sampling_rates(nested, weights, temperature, epochs),
        ["origin"],
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    with_copies = with_expensive_column(
        with_rates, "copies", poisson_quantile(uniform, F.col("rate"))
    )
    replicas = with_copies.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    # Duplicate rows share a key, so also sort by input partition to let Spark split a skewed key.
    shuffled = replicas.withColumns(
        {
            "shuffle_key": F.xxhash64("draw", "copy"),
            "input_partition": F.spark_partition_id(),
        }
    ).orderBy("shuffle_key", "input_partition")
    return (
        unnest_input_columns(shuffled, *_SAMPLING_COLUMNS)
        if show_draw
        else unnest_input_columns(shuffled)
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least `probability`.

    Terms are computed in log space because exp(-mean) underflows for means above about 700.
    The search is capped where the tail probability is far below double precision.
    """

    def make_state(count: Column, log_term: Column, previous_cdf: Column) -> Column:
        return F.struct(
            count.alias("count"),
            log_term.alias("log_term"),
            previous_cdf.alias("below"),
        )

    def advance(state: Column, count: Column) -> Column:
        cdf = state["below"] + F.exp(state["log_term"])
        next_state = make_state(count, state["log_term"] + F.log(mean / count), cdf)
        return F.when(cdf >= probability, state).otherwise(next_state)

    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int"))
    return F.aggregate(counts, make_state(F.lit(0), -mean, F.lit(0.0)), advance)[
        "count"
    ]


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    source_sizes = df.groupBy("origin").agg(F.sum("size").alias("size"))
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight = _lookup_source_weight(F.col("origin")["name"], weights)
    sources, totals = materialize_with_metrics(
        source_sizes.withColumn("weight", weight),
        size=F.sum("size"),
        weight=F.sum("weight"),
    )
    target_weight = F.col("weight") / (totals["weight"] or 1.0)
    rate = target_weight * epochs * (totals["size"] or 0) / F.col("size")
    return sources.filter(F.col("weight") > 0).select(
        "origin", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _lookup_source_weight(
    source: Column, weights: Mapping[str | None, float]
) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(F.try_element_at(weight_map, source), F.lit(0.0))
    )
