"""Build and persist an HNSW graph per embedding shard, search all shards, and merge the results."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.llm.arrays import lengths_to_bounds, concat_ranges
from watchfloor.llm.neighbours.hnsw import MAX_NODES, NO_NODE, Graph
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.ranking import top_n_per_key
from watchfloor.sources.scratch import materialize

# One row per shard. Node n maps to ids[id_bounds[n]:id_bounds[n + 1]]. `vectors` and `neighbours`
# are flattened matrices; `neighbours` concatenates the layers, starting with layer 0.
INDEX_SCHEMA = """
    dimension int, shard long, ids array<long>, id_bounds array<long>, vectors array<double>,
    layer_sizes array<long>, layer_widths array<long>, neighbours array<int>"""

# Caps the vector data in a shard or query block at 32 MB, regardless of dimension.
_MAX_VALUES = 1 << 22


@dataclass(frozen=True)
class GraphSettings:
    """HNSW build settings: `degree` edges per node (doubled in layer 0), beam width `build_beam`."""

    shard_rows: int = 10_000
    degree: int = 16
    build_beam: int = 80
    seed: int = 0


def build_index(
    embeddings: DataFrame, path: str, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index every valid (`vec_id`, `embedding`) row into a new Parquet directory at `path`.

    Rows are dropped if the id is null or the vector is null, empty, zero or has a null or
    non-finite component. Duplicate ids keep the greatest vector. Each dimension is sharded
    separately. Rows are hash-partitioned by id, so identical vectors spread over all shards and
    share one node within each. Other columns are ignored; empty input produces an empty index.
    """
    if settings.degree < 2 or not 0 < settings.shard_rows <= MAX_NODES:
        raise InvalidRequest(
            f"need a degree of 2 or more, and 1 to {MAX_NODES} rows in a shard"
        )
    shards = _assign_partitions(embeddings, "shard", settings.shard_rows).groupBy(
        "dimension", "shard"
    )
    graphs = shards.applyInArrow(
        lambda table: _build_shard_index(table, settings), INDEX_SCHEMA
    )
    # Write one row per file: each row is megabytes wide, and Parquet would buffer a hundred.
    graphs.write.option("maxRecordsPerFile", 1).parquet(path)
    return embeddings.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    top_k: int,
    beam: int = 160,
    block_rows: int = 10_000,
) -> DataFrame:
    """Find the approximate `top_k` matches by inner product for each query (`vec_id`, `embedding`).

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision inner product
    of the original vectors. Ties go to the smaller id. A query never matches its own id, and gets
    all vectors of its dimension if there are at most `top_k`. Queries are filtered and deduplicated
    like the indexed rows, and run against each shard in blocks of `block_rows`. A wider `beam`
    improves recall.
    """
    if min(top_k, block_rows) < 1:
        raise InvalidRequest("count and block_rows must be at least 1")
    blocks = materialize(_assign_partitions(queries, "block", block_rows))
    group_keys = ["dimension", "shard", "block"]
    shard_results = (
        _replicate_across_partitions(index, blocks, "block")
        .groupBy(*group_keys)
        .cogroup(
            _replicate_across_partitions(blocks, index, "shard").groupBy(*group_keys)
        )
        .applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, top_k, max(beam, top_k + 1)
            ),
            "query_id long, vec_id long, score double",
        )
    )
    merged = top_n_per_key(
        shard_results, ["query_id"], [F.desc("score"), "vec_id"], top_k, "rank"
    )
    return merged.select("query_id", "rank", "vec_id", "score")


def _is_valid_vector(vector: Column) -> Column:
    # Spark sorts NaN above infinity, and a null component makes the whole predicate null.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _assign_partitions(
    embeddings: DataFrame, partition_col: str, partition_rows: int
) -> DataFrame:
    """Return the valid, deduplicated rows with their `dimension` and shard or block id."""
    vector = F.col("embedding").cast("array<double>")
    valid_df = materialize(
        embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
        .filter(F.col("vec_id").isNotNull() & _is_valid_vector(F.col("vector")))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )
    max_rows = F.least(F.lit(partition_rows), F.ceil(_MAX_VALUES / F.col("dimension")))
    partition_counts = valid_df.groupBy("dimension").agg(
        F.ceil(F.count("*") / max_rows).alias("parts")
    )
    return lookup_join(valid_df, partition_counts, ["dimension"]).select(
        "dimension",
        F.pmod(F.xxhash64("vec_id"), "parts").alias(partition_col),
        "vec_id",
        "vector",
    )


def _replicate_across_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    max_partition_ids = other_df.groupBy("dimension").agg(
        F.max(partition_col).alias("last")
    )
    partition_ids = F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias(
        partition_col
    )
    return lookup_join(df, max_partition_ids, ["dimension"]).select(
        *df.columns, partition_ids
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _build_shard_index(table: pa.Table, settings: GraphSettings) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    unique_vectors, row_to_vector = np.unique(
        _to_matrix(table), axis=0, return_inverse=True
    )
    order = np.random.default_rng(settings.seed).permutation(len(unique_vectors))
    vectors = unique_vectors[order]
    row_to_node = np.argsort(order)[row_to_vector]
    layers = Graph.build(vectors, settings.degree, settings.build_beam).layers
    sizes, widths = np.array([layer.shape for layer in layers]).T
    arrays = {
        "ids": ids[np.lexsort((ids, row_to_node))],
        "id_bounds": lengths_to_bounds(np.bincount(row_to_node)),
        "vectors": vectors.ravel(),
        "layer_sizes": sizes,
        "layer_widths": widths,
        "neighbours": np.concatenate([layer.ravel() for layer in layers]),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(flat)], flat)
        for name, flat in arrays.items()
    }
    return pa.table(
        {
            "dimension": table["dimension"][:1],
            "shard": table["shard"][:1],
            **list_columns,
        }
    )


def _search_shard(shard: pa.Table, block: pa.Table, top_k: int, beam: int) -> pa.Table:
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):

        def read_array(name: str) -> np.ndarray:
            return shard[name][0].values.to_numpy()

        ids = read_array("ids")
        id_bounds = read_array("id_bounds")
        queries = _to_matrix(block)
        vectors = read_array("vectors").reshape(-1, queries.shape[1])
        sizes = read_array("layer_sizes")
        widths = read_array("layer_widths")
        flat_layers = np.split(read_array("neighbours"), np.cumsum(sizes * widths)[:-1])
        layers = [flat.reshape(size, -1) for flat, size in zip(flat_layers, sizes)]
        # Ties go to the smaller id, so only the smallest ids of a duplicated vector can qualify.
        ids_per_node = np.minimum(np.diff(id_bounds), top_k + 1)

        nearest_nodes = Graph.of(vectors, layers).search(queries, beam)
        for query_id, query, nodes in zip(
            block["vec_id"].to_numpy(), queries, nearest_nodes
        ):
            nodes = nodes[nodes != NO_NODE]
            # Sum left to right so that identical vectors get exactly the same score in every shard.
            scores = np.repeat(
                np.cumsum(vectors[nodes] * query, axis=1)[:, -1], ids_per_node[nodes]
            )
            candidate_ids = ids[concat_ranges(id_bounds[nodes], ids_per_node[nodes])]
            best = np.lexsort((candidate_ids, -scores))
            best = best[candidate_ids[best] != query_id][:top_k]
            hits.append(
                (np.full(len(best), query_id), candidate_ids[best], scores[best])
            )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), names=["query_id", "vec_id", "score"]
    )
