"""Group near duplicates by LSH banding of SetSketch registers, without enumerating candidate pairs.

Each distinct text is a *node*. The smallest node in an LSH bucket is its `leader`, and all buckets
with the same leader form a *candidate group*, so every candidate pair falls within some group. The
more near duplicates a text has, the more groups it is in. Groups whose leaders share the same
smallest leader are therefore combined into a deduplicated *supergroup* (the `family` column).

Tasks compare texts within *cells* of bounded size. A small supergroup is a single cell. An
oversized one (`crowded`) is first hash-partitioned into cells twice with different salts, which
connects large clusters of near duplicates at linear cost. Texts that may still be missing an edge
are then compared block by block with the rest of their groups, so no candidate is dropped.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.llm.corpus import document_key, stage, materialize_result, text_or_empty
from watchfloor.llm.near_duplicates.set_sketch import REGISTER_DTYPE, SetSketch
from watchfloor.llm.near_duplicates.shingles import (
    SimilaritySettings,
    count_shingles,
    link_similar_texts,
    sketch_texts,
)
from watchfloor.operators.components import connected_components
from watchfloor.operators.joins import prefilter, skew_join
from watchfloor.operators.ranking import top_n_per_key
from watchfloor.sources.scratch import materialize, materialize_with_metrics

# Shingles per unit of block capacity (the `places` column); longer texts use several units.
_SHINGLES_PER_PLACE = 2000
_CIRCLE = ("family", "leader")


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_texts: int = 256,
) -> DataFrame:
    """Link documents with similar word shingle sets and label the connected components.

    ASCII letters are lowercased and words are split on ASCII whitespace; a text shorter than the
    shingle size is a single shingle. Returns, for each input row, `doc_id`, `n_shingles`,
    `component_id` (the smallest id in its component), `kept` (whether the row has that id) and its
    `document_key` as `key`. A task compares at most two blocks of about `block_texts` texts at a
    time; that setting doesn't affect the result.

    Null, empty and blank texts have no shingles and never match. Each row is labelled by its own
    text, so duplicate rows get the same result. A null id is never the `component_id` of a
    component that has a non-null id. Texts are never truncated, and the similarity threshold is
    inclusive. Other columns are ignored, and empty input gives an empty result.
    """
    if (
        min(similarity.shingle_words, block_texts) < 1
        or not 0 < similarity.percent <= 100
    ):
        raise InvalidRequest(
            "shingles and blocks can't be empty; percent is from 1 to 100"
        )
    return materialize_result(
        documents.sparkSession,
        lambda: _compute_duplicate_groups(documents, similarity, block_texts),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all columns."""
    canonical_keys = (
        group_near_duplicates(documents, similarity)
        .filter("kept")
        .select("key")
        .distinct()
    )
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = top_n_per_key(
        keyed, ["key"], [F.xxhash64(F.to_json("row"))], 1, "rank"
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def _compute_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings, block_texts: int
) -> DataFrame:
    texts = documents.select(
        document_key().alias("key"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        text_or_empty().alias("text"),
    )
    schema = f"key {dict(texts.dtypes)['key']}, digest binary, n_shingles long, registers binary"
    sketches = stage(
        texts.mapInArrow(partial(sketch_texts, similarity=similarity), schema)
    )
    nodes = stage(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "key.text_hash", "n_shingles", "registers")
        .agg(F.min("key.doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    groups = materialize(
        _with_supergroups(stage(_build_candidate_groups(nodes, similarity.sketch)))
    )
    supergroups, metrics = materialize_with_metrics(
        _compute_supergroup_sizes(groups, block_texts),
        crowded=F.count_if(F.col("blocks") > 1),
    )
    members = stage(_with_texts(nodes, _assign_initial_cells(supergroups), texts))
    initial_merges = _compare(
        members.withColumn("component", F.col("node")).withColumn(
            "cell", F.explode("cells")
        ),
        similarity,
    )
    labelled = members.select("digest", "doc_id", F.col("node").alias("component"))
    labelled = _relabel_components(labelled, initial_merges)
    if metrics["crowded"]:
        oversized = _relabel_components(
            _get_oversized_groups(groups, supergroups), initial_merges
        )
        merges = _merge_remaining_components(
            oversized, members.filter("crowded"), similarity, block_texts
        )
        labelled = _relabel_components(labelled, merges)

    ids_by_digest = _assign_component_ids(
        materialize(labelled), nodes.filter(F.col("copies") > 1)
    )
    component_id = F.coalesce("component_id", "key.doc_id")
    return skew_join(sketches, ids_by_digest, ["digest"], "left").select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
        "key",
    )


def _build_candidate_groups(nodes: DataFrame, sketch: SetSketch) -> DataFrame:
    band_bytes = sketch.band_width * REGISTER_DTYPE.itemsize
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(sketch.bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("registers", band * band_bytes + 1, band_bytes)
        ),
    )
    size_units = F.greatest(F.lit(1), F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE))
    entries = nodes.select(
        "node", size_units.alias("places"), F.explode(buckets).alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    collisions = stage(bucket_stats.filter(F.col("n") > 1).drop("n"))
    with_leaders = skew_join(
        prefilter(entries, collisions, ["bucket"], collisions.count()),
        collisions,
        ["bucket"],
    )
    return with_leaders.select("leader", "node", "places").distinct()


def _with_supergroups(groups: DataFrame) -> DataFrame:
    """Add each group's supergroup id, `family`: the smallest leader of any group containing its leader."""
    supergroup_ids = (
        groups.groupBy("node").agg(F.min("leader")).toDF("leader", "family")
    )
    return skew_join(groups, supergroup_ids, ["leader"])


def _compute_supergroup_sizes(groups: DataFrame, block_texts: int) -> DataFrame:
    """Return each supergroup's distinct nodes, along with its total size in `blocks`."""
    supergroups = groups.select("family", "node", "places").distinct()
    sizes = supergroups.groupBy("family").agg(
        F.ceil(F.sum("places") / block_texts).alias("blocks")
    )
    return skew_join(supergroups, sizes, ["family"])


def _assign_initial_cells(supergroups: DataFrame) -> DataFrame:
    """Assign each node up to two `cells` per band, flagging nodes in oversized supergroups as `crowded`."""
    salts = F.sequence(F.lit(1), F.least("blocks", F.lit(2)))
    cell = F.xxhash64("family", "deal", _block(F.col("blocks"), "deal"))
    return (
        supergroups.withColumn("deal", F.explode(salts))
        .groupBy("node")
        .agg(
            F.collect_list(cell).alias("cells"), (F.max("blocks") > 1).alias("crowded")
        )
    )


def _with_texts(nodes: DataFrame, candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `candidates`, one row per node, to their sketches and deduplicated texts."""
    keyed_nodes = nodes.withColumn("key", F.struct("doc_id", "text_hash"))
    keyed_candidates, metrics = materialize_with_metrics(
        keyed_nodes.select("key", "node").join(candidates, "node"), n=F.count("*")
    )
    # Match the join key types: even a nullability mismatch adds a cast that reshuffles the texts.
    join_key = F.col("key").cast(keyed_candidates.schema["key"].dataType).alias("key")
    candidate_texts, sketches = (
        prefilter(df, keyed_candidates, ["key"], metrics["n"])
        for df in (
            texts.select(join_key, "text"),
            keyed_nodes.select(join_key, "digest", "doc_id", "n_shingles", "registers"),
        )
    )
    return (
        candidate_texts.dropDuplicates(["key"])
        .join(keyed_candidates, "key")
        .join(sketches, "key")
        .drop("key")
    )


def _get_oversized_groups(groups: DataFrame, supergroups: DataFrame) -> DataFrame:
    """Return the groups in multi-block supergroups, initializing each node as its own `component`."""
    oversized = groups.join(
        supergroups.filter(F.col("blocks") > 1), ["family", "node"], "left_semi"
    )
    return oversized.withColumn("component", F.col("node"))


def _merge_remaining_components(
    crowded: DataFrame,
    members: DataFrame,
    similarity: SimilaritySettings,
    block_texts: int,
) -> DataFrame:
    """Return the (node, component) merges for components left disconnected by the first pass."""
    unresolved = _get_unresolved_members(materialize(crowded), members, similarity)
    cells = _assign_remaining_cells(
        materialize(_coalesce_groups(unresolved, block_texts)), block_texts
    )
    return _compare(
        cells.select("cell", "node", "component").join(members, "node"), similarity
    )


def _assign_component_ids(
    labelled: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Map `digest` to `component_id` for texts that are in a candidate group or have exact duplicates."""
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    member_ids = skew_join(labelled, component_ids, ["component"]).select(
        "digest", "component_id"
    )
    candidate_ids = member_ids.union(exact_duplicates.select("digest", "doc_id"))
    return candidate_ids.groupBy("digest").agg(
        F.min("component_id").alias("component_id")
    )


def _block(num_blocks: Column, *salts: str) -> Column:
    return F.pmod(F.xxhash64("node", *salts), num_blocks)


def _compare(cells: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    edges = (
        cells.select("cell", "component", "text", "n_shingles", "registers")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: link_similar_texts(cell, similarity), "a long, b long"
        )
    )
    return connected_components(stage(edges))


def _relabel_components(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = skew_join(rows, merges.toDF("component", "merged"), ["component"], "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _get_unresolved_members(
    crowded: DataFrame, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the members of groups that still span multiple components, pruning unmatchable texts.

    A text is unmatchable if too many of its shingles occur in none of the other texts. This exact
    filter eliminates groups of unrelated documents that only share a common passage.
    """
    is_split = (F.min("component") < F.max("component")).alias("divided")
    split_groups = (
        crowded.groupBy("leader").agg(is_split).filter("divided").select("leader")
    )
    unresolved = materialize(skew_join(crowded, split_groups, ["leader"]))
    texts = members.join(unresolved.select("node"), "node", "left_semi").select(
        "node", "text"
    )
    unshared_counts = (
        texts.mapInArrow(
            partial(count_shingles, similarity=similarity),
            "shingle long, holders long, node long",
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("node").alias("node"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .count()
    )
    num_shingles = F.col("n_shingles")
    unmatchable = unshared_counts.join(
        members.select("node", "n_shingles"), "node"
    ).filter(100 * (num_shingles - F.col("count")) < similarity.percent * num_shingles)
    return materialize(unresolved.join(unmatchable, "node", "left_anti"))


def _plan_group_comparisons(groups: DataFrame, block_texts: int) -> DataFrame:
    """Compute each group's largest component (`main`), block counts and shuffle cost (`sent`)."""
    component_sizes = groups.groupBy(*_CIRCLE, "component").agg(
        F.sum("places").alias("places")
    )
    main_size = F.max("places")
    minor_size = F.sum("places") - F.max("places")
    main_blocks = F.ceil(main_size / block_texts)
    minor_blocks = F.ceil(minor_size / block_texts)
    return component_sizes.groupBy(*_CIRCLE).agg(
        F.max(F.struct("places", "component"))["component"].alias("main"),
        main_blocks.alias("main_blocks"),
        minor_blocks.alias("stray_blocks"),
        (
            main_size * minor_blocks + minor_size * (main_blocks + minor_blocks - 1)
        ).alias("sent"),
    )


def _coalesce_groups(groups: DataFrame, block_texts: int) -> DataFrame:
    """Merge a supergroup's candidate groups into one when that shuffles fewer texts to cells."""
    merged_groups = groups.withColumn("leader", F.col("family")).distinct()
    separate_costs, merged_costs = (
        _plan_group_comparisons(grouping, block_texts)
        .groupBy("family")
        .agg(F.sum("sent").alias(name))
        for name, grouping in (("apart", groups), ("together", merged_groups))
    )
    with_costs = skew_join(
        groups, separate_costs.join(merged_costs, "family"), ["family"]
    )
    leader = F.when(F.col("together") < F.col("apart"), F.col("family")).otherwise(
        F.col("leader")
    )
    return with_costs.withColumn("leader", leader).select(*groups.columns).distinct()


def _assign_remaining_cells(unresolved: DataFrame, block_texts: int) -> DataFrame:
    """Assign cells so each text outside its group's largest component is compared with the whole group.

    Blocks aren't paired with themselves: pairing with any other block also compares their own texts.
    """
    main_blocks = F.col("main_blocks")
    minor_blocks = F.col("stray_blocks")
    is_minor = F.col("component") != F.col("main")
    block = F.when(is_minor, _block(minor_blocks)).otherwise(
        minor_blocks + _block(main_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks) - 1,
    )
    cell = F.xxhash64(*_CIRCLE, F.least(block, "partner"), F.greatest(block, "partner"))
    with_plan = skew_join(
        unresolved,
        _plan_group_comparisons(unresolved, block_texts).filter(minor_blocks > 0),
        _CIRCLE,
    )
    paired = with_plan.withColumn("partner", F.explode(partner_blocks)).filter(
        F.col("partner") != block
    )
    return paired.withColumn("cell", cell)
