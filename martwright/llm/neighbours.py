"""Approximate nearest neighbours by cosine: an NN-descent graph (Dong, Charikar and Li, 2011) and greedy search.

A neighbour of a neighbour is likely to be a neighbour. Each iteration runs a local join: it compares every node's
forward and reverse neighbours pairwise, and each of them keeps its best candidates. Search runs the same loop for a
query: it scores the neighbours of the nodes that were just added to its beam, until the beam stops changing.

Both keep one row per node or query: its ``code`` (the unrounded vector and its norm), the best neighbours so far
(``others``), their ``scores``, and flags for those added in the last iteration (``fresh``). Scores are doubles
throughout, since lower precision cannot distinguish the cosine similarities of near-duplicates.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    nth_value,
    pmod,
    row_number,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from martwright.llm.workers import materialize_and_free_shuffle, distribute_package
from martwright.runtime import configured, parallelism, scratch_folder

ENTRY_POINTS = 8
CANDIDATES_PER_LOCAL_JOIN = 6
NEIGHBOURHOOD_DEGREES = 3
PROBE_QUERIES = 200
HOT_VISITS = 2_000
MAX_HOT_PIVOTS = 1_000
NO_THRESHOLD = -2.0
CANDIDATES_SCHEMA = "node long, others array<long>, scores array<double>"
NEIGHBOUR_LISTS_SCHEMA = "node long, code binary, others array<long>, scores array<double>, fresh array<boolean>, bar double"
# One row can hold all vectors of a neighbourhood, and a batch is copied several times, mostly outside the JVM heap.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index. ``points`` holds the distinct vectors in ``rows``, and ``adjacency`` holds their neighbours."""

    rows: DataFrame
    points: DataFrame
    adjacency: DataFrame
    entry_points: list[int]
    dimensions: int


def build_graph(
    embeddings: DataFrame, degree: int = 24, tolerance: float = 0.4
) -> NeighbourGraph:
    """Index each ``embedding`` by ``vec_id``, iterating until the fraction of new edges is at most ``tolerance``.

    Rows with a null id are dropped, as are vectors that are null, zero or contain null or non-finite values. Shorter
    vectors are padded with zeros. Duplicate rows count once, and other columns are ignored.
    """
    distribute_package(embeddings.sparkSession)
    rows = _filter_valid_embeddings(embeddings).withColumn("node", xxhash64("vector"))
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    points = materialize_and_free_shuffle(
        rows.dropDuplicates(["node"]).select(
            "node", _encode_vector(dimensions, _value_type(embeddings))
        )
    )
    num_groups = max(points.count() // (2 * degree), 1)
    # Initialize the neighbour lists with local joins over two random groupings.
    pivots = array(
        *(
            pmod(xxhash64("node", lit(seed)), lit(num_groups)) + seed * num_groups
            for seed in range(2)
        )
    )
    neighbour_lists = _init_neighbour_lists(points)
    neighbourhoods = neighbour_lists.select(
        explode(pivots).alias("pivot"), "node", "code", "bar", lit(True).alias("fresh")
    )
    neighbourhoods = neighbourhoods.repartition("pivot")
    while True:
        candidates = _map_group_batches(
            neighbourhoods, "pivot", partial(_local_join, dimensions), CANDIDATES_SCHEMA
        )
        neighbour_lists = _update_neighbour_lists(neighbour_lists, candidates, degree)
        neighbourhoods = _build_neighbourhoods(
            neighbour_lists, NEIGHBOURHOOD_DEGREES * degree
        )
        if _new_edge_fraction(neighbour_lists) <= tolerance:
            break
    adjacency = _map_group_batches(
        neighbourhoods,
        "pivot",
        _collect_members,
        "pivot long, members array<long>, codes binary",
    )
    entry_points = [
        row.node
        for row in points.select("node").orderBy("node").limit(ENTRY_POINTS).collect()
    ]
    return NeighbourGraph(
        rows, points, _write_bucketed(adjacency, "pivot"), entry_points, dimensions
    )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam: int = 256,
    min_recall: float = 0.94,
) -> DataFrame:
    """Return each query's approximate top ``k`` rows: ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score``.

    Search starts at the query's own vector if it is indexed, otherwise at the entry points. A larger index needs a
    wider ``beam``, so ``PROBE_QUERIES`` of the queries are also run by brute force, and the beam is doubled while
    their ``recall`` by id (reported on every row) is below ``min_recall``. Once recall stalls, a growing number of
    entry points is added as well, up to all points, so the search always reaches the target recall if it is achievable.

    Queries have a ``vec_id`` and an ``embedding`` and are validated like indexed rows; for duplicate ids, the
    smallest vector is used. A row with the query's own id is never returned. Ties go to the smaller id.
    """
    distinct_queries = (
        _filter_valid_embeddings(queries)
        .groupBy(col("vec_id").alias("node"))
        .agg(F.min("vector").alias("vector"))
    )
    code = _encode_vector(graph.dimensions, _value_type(queries))
    queries = materialize_and_free_shuffle(
        distinct_queries.select("*", code, xxhash64("vector").alias("own_node"))
    )
    beams = _init_neighbour_lists(queries.select("node", "code"))
    beam = max(beam, k + 1)
    joined_queries = queries.join(
        graph.points.selectExpr("node AS own_node", "array(node) AS own"),
        "own_node",
        "left",
    )
    start_nodes = explode(
        coalesce("own", lit(graph.entry_points).cast("array<long>"))
    ).alias("pivot")
    beams = _beam_search(
        graph,
        beams,
        materialize_and_free_shuffle(
            joined_queries.select(
                "node", "code", _no_threshold().alias("bar"), start_nodes
            )
        ),
        beam,
    )
    # Among duplicate vectors, only those with the smallest ids can appear in a result.
    rows = materialize_and_free_shuffle(
        _top_n_per_key(graph.rows.distinct(), "node", [col("vec_id")], k + 1).drop(
            "rank"
        )
    )
    rerank = partial(_rerank_candidates, queries, rows, graph.dimensions, k)
    ground_truth = rerank(_brute_force_candidates(queries, rows, graph.dimensions, k))
    results = rerank(_beam_candidates(beams, queries))
    previous_recall, num_entries = -1.0, 1
    while (recall := _compute_recall(results, ground_truth)) < min_recall and min(
        beam, num_entries
    ) < (num_points := graph.points.count()):
        stalled = recall <= previous_recall or num_entries > 1
        beam, previous_recall = 2 * beam, recall
        if stalled:
            num_entries *= ENTRY_POINTS
            beams = _seed_entry_points(
                graph, beams, max(num_points // num_entries, 1), beam
            )
        beams = _beam_search(
            graph, beams, _explode_edges(beams.withColumn("bar", _no_threshold())), beam
        )
        results = rerank(_beam_candidates(beams, queries))
    return results.withColumn("recall", lit(recall))


def _beam_search(
    graph: NeighbourGraph, beams: DataFrame, frontier: DataFrame, width: int
) -> DataFrame:
    """Expand each query's ``pivot`` nodes, then the nodes newly added to its beam, until no beam changes."""
    while (
        top_pivots := frontier.groupBy("pivot")
        .count()
        .orderBy(desc("count"))
        .limit(MAX_HOT_PIVOTS)
        .collect()
    ):
        query_pivots = frontier.select("node", "code", "bar", "pivot")
        hot_pivots = [node for node, n in top_pivots if n > HOT_VISITS]
        is_hot = col("pivot").isin(hot_pivots)
        visits = query_pivots.where(~is_hot).join(
            graph.adjacency.hint("merge"), "pivot"
        )
        if hot_pivots:
            # Broadcast the adjacency rows of hot pivots to avoid a skewed join.
            visits = visits.union(
                query_pivots.join(broadcast(graph.adjacency.where(is_hot)), "pivot")
            )
        beams = _update_neighbour_lists(
            beams,
            visits.mapInArrow(
                partial(_score_visits, graph.dimensions), CANDIDATES_SCHEMA
            ),
            width,
        )
        frontier = _explode_edges(beams).where("fresh")
    return beams


def _seed_entry_points(
    graph: NeighbourGraph, beams: DataFrame, stride: int, width: int
) -> DataFrame:
    """Merge a one-in-``stride`` sample of the points into every beam, whether or not an edge leads to them."""
    entry_points = graph.points.where(col("node") % stride == 0).selectExpr(
        "array(node) AS members", "code AS codes"
    )
    visits = beams.select("node", "code", _no_threshold().alias("bar")).crossJoin(
        entry_points
    )
    return _update_neighbour_lists(
        beams,
        visits.mapInArrow(partial(_score_visits, graph.dimensions), CANDIDATES_SCHEMA),
        width,
    )


def _beam_candidates(beams: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``node`` and ``score`` for each query's own node and every node in its beam."""
    self_matches = queries.select("node", "own_node", lit(1.0))
    return (
        _explode_edges(beams)
        .select("node", "pivot", "score")
        .union(self_matches)
        .toDF("query_id", "node", "score")
    )


def _rerank_candidates(
    queries: DataFrame, rows: DataFrame, dimensions: int, k: int, candidates: DataFrame
) -> DataFrame:
    """Return each query's top ``k`` rows among the candidate nodes.

    Floating-point rounding in a matrix product depends on its shape, so every row that could reach the top ``k``
    within rounding error is rescored with a fixed summation order.
    """
    candidate_rows = candidates.join(rows.select("node", "vec_id"), "node").where(
        col("vec_id") != col("query_id")
    )
    by_id = candidate_rows.repartition("query_id").groupBy("query_id", "vec_id")
    best_scores = by_id.agg(
        F.max("score").alias("score"), collect_set("node").alias("nodes")
    )
    kth_score = nth_value("score", k).over(
        Window.partitionBy("query_id").orderBy(desc("score"))
    )
    shortlist = best_scores.withColumn(
        "gap", coalesce(kth_score - col("score"), lit(0))
    ).where(col("gap") <= _rounding_error_bound(dimensions))
    pairs = shortlist.select("query_id", "vec_id", explode("nodes").alias("node")).join(
        rows, ["node", "vec_id"]
    )
    pairs = pairs.join(
        queries.selectExpr("node AS query_id", "vector AS query"), "query_id"
    )
    scored = pairs.groupBy("query_id", "vec_id").agg(
        F.max(_cosine_similarity("query", "vector")).alias("score")
    )
    ranked = _top_n_per_key(scored, "query_id", [desc("score"), col("vec_id")], k)
    return materialize_and_free_shuffle(
        ranked.select("query_id", "rank", "vec_id", "score")
    )


def _brute_force_candidates(
    queries: DataFrame, rows: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Return brute-force candidates for a bounded sample of queries, guaranteed to include the ``k`` nearest rows."""
    probe_queries = (
        queries.orderBy(xxhash64("node"))
        .limit(PROBE_QUERIES)
        .select("node", "code")
        .toArrow()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(probe_queries) else ():
            batch = batch.sort_by("vec_id")
            query_ids = probe_queries["node"].to_numpy()
            vec_ids = batch["vec_id"].to_numpy()
            scores = (
                _decode_unit_vectors(probe_queries["code"], dimensions)
                @ _decode_unit_vectors(batch["code"], dimensions).T
            )
            scores[query_ids[:, None] == vec_ids] = NO_THRESHOLD
            top_scores = np.sort(
                np.maximum.reduceat(scores, find_runs(vec_ids)[0], axis=1), axis=1
            )[:, -k:]
            query_indices, row_indices = np.nonzero(
                scores >= top_scores[:, :1] - _rounding_error_bound(dimensions)
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_indices],
                    "node": batch["node"].take(row_indices),
                    "score": scores[query_indices, row_indices],
                }
            )

    encoded_rows = rows.select("vec_id", "node", _encode_vector(dimensions, "f8"))
    return encoded_rows.mapInArrow(
        score_batches, "query_id long, node long, score double"
    )


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` id pairs that appear in ``results``."""
    total = ground_truth.count()
    return (
        results.join(
            broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
        ).count()
        / total
        if total
        else 1.0
    )


def _rounding_error_bound(dimensions: int) -> float:
    """Return a bound on how much summation order can change the difference between two cosine similarities."""
    return 4 * (dimensions + 4) * math.ulp(1.0)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _cosine_similarity(one: str, other: str) -> Column:
    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: coalesce(x * y, lit(0.0)))
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    return try_divide(dot(one, other), sqrt(dot(one, one)) * sqrt(dot(other, other)))


def _value_type(embeddings: DataFrame) -> str:
    """Return the NumPy dtype that stores the embedding values without loss of precision."""
    return (
        "f4" if embeddings.select("embedding").dtypes[0][1] == "array<float>" else "f8"
    )


def _encoded_dtype(dimensions: int, value_type: str) -> np.dtype:
    return np.dtype([("length", "f8"), ("values", value_type, (dimensions,))])


def _encode_vector(dimensions: int, value_type: str) -> Column:
    @arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), max(dimensions, sizes.max(initial=0))))
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
            vectors.flatten().to_numpy()
        )
        # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        codes = np.empty(len(matrix), _encoded_dtype(dimensions, value_type))
        codes["length"], codes["values"] = (
            np.linalg.norm(matrix, axis=1),
            matrix[:, :dimensions],
        )
        return binary_array(codes.view(np.uint8), np.full(len(codes), codes.itemsize))

    return encode("vector").alias("code")


def _decode_vectors(codes: pa.Array, count: int, dimensions: int) -> np.ndarray:
    """Decode the ``count`` concatenated vectors in ``codes``, inferring their dtype from the byte size."""
    data = flatten_bytes(codes)[0]
    float32_dtype = _encoded_dtype(dimensions, "f4")
    return data.view(
        float32_dtype
        if len(data) == count * float32_dtype.itemsize
        else _encoded_dtype(dimensions, "f8")
    )


def _decode_unit_vectors(codes: pa.Array, dimensions: int) -> np.ndarray:
    decoded = _decode_vectors(codes, len(codes), dimensions)
    return decoded["values"] / decoded["length"][:, None]


def _no_threshold() -> Column:
    return lit(NO_THRESHOLD)


def _init_neighbour_lists(points: DataFrame) -> DataFrame:
    empty_columns = {
        "others": array().cast("array<long>"),
        "scores": array().cast("array<double>"),
    }
    return points.withColumns(
        {
            **empty_columns,
            "fresh": array().cast("array<boolean>"),
            "bar": _no_threshold(),
        }
    )


def _explode_edges(neighbour_lists: DataFrame) -> DataFrame:
    edges = inline(arrays_zip("others", "scores", "fresh")).alias(
        "pivot", "score", "fresh"
    )
    return neighbour_lists.select("node", "code", "bar", edges)


def _new_edge_fraction(neighbour_lists: DataFrame) -> float:
    return (
        neighbour_lists.select(explode("fresh").alias("fresh"))
        .agg(avg(col("fresh").cast("int")))
        .first()[0]
        or 0
    )


def _top_n_per_key(
    rows: DataFrame, key: str, order_by: list[Column], most: int
) -> DataFrame:
    """Return the top ``most`` rows per key, with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(col("rank") <= most)


def _build_neighbourhoods(neighbour_lists: DataFrame, most: int) -> DataFrame:
    """Return the neighbourhood of each ``pivot``: all its forward neighbours and its closest reverse neighbours."""
    reverse_edges = _explode_edges(neighbour_lists)
    forward_edges = reverse_edges.select(
        col("node").alias("pivot"), col("pivot").alias("node"), "fresh"
    )
    forward_edges = forward_edges.join(
        neighbour_lists.select("node", "code", "bar"), "node"
    ).withColumn("score", lit(2.0))
    return _top_n_per_key(
        reverse_edges.unionByName(forward_edges),
        "pivot",
        [desc("score"), col("node")],
        most,
    ).drop("score", "rank")


def _update_neighbour_lists(
    neighbour_lists: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Merge candidates into the neighbour lists, using only each node's best candidate rows to limit skew from hubs."""
    rows = neighbour_lists.select("node", "code", "others", "scores").unionByName(
        candidates, allowMissingColumns=True
    )
    priority = when(col("code").isNull(), array_max("scores")).otherwise(2)
    top_rows = _top_n_per_key(
        rows,
        "node",
        [priority.desc(), xxhash64("others")],
        NEIGHBOURHOOD_DEGREES * width,
    ).drop("rank")
    with configured(neighbour_lists.sparkSession, SMALL_BATCH_CONF):
        return materialize_and_free_shuffle(
            _map_group_batches(
                top_rows,
                "node",
                partial(_merge_candidates, width),
                NEIGHBOUR_LISTS_SCHEMA,
            )
        )


def _map_group_batches(
    rows: DataFrame, key: str, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to batches of many small, complete groups. ``rows`` must be partitioned by ``key``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_runs(batch[key].to_numpy())[0][-1]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield func(batch[:last_group_start])
        yield from map(func, pending)

    return rows.sortWithinPartitions(key).mapInArrow(map_partition, schema)


def _write_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Write ``rows`` to shared scratch space, bucketed by ``key`` so that joins on it don't reshuffle them."""
    spark = rows.sparkSession
    table_name = f"martwright_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(parallelism(spark), key)
        .write.bucketBy(parallelism(spark), key)
        .sortBy(key)
    )
    with configured(spark, SMALL_BATCH_CONF):
        writer.saveAsTable(
            table_name, format="parquet", path=scratch_folder(spark, "graph")
        )
    bucketed = spark.table(table_name)
    # The DataFrame retains the bucketing metadata, and dropping an external table leaves its files in place.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def _deduplicate_members(meetings: pa.RecordBatch) -> pa.RecordBatch:
    meetings = meetings.sort_by(
        [("pivot", "ascending"), ("node", "ascending"), ("fresh", "descending")]
    )
    return meetings.take(
        find_runs(meetings["pivot"].to_numpy(), meetings["node"].to_numpy())[0]
    )


def _collect_members(meetings: pa.RecordBatch) -> pa.RecordBatch:
    meetings = _deduplicate_members(meetings)
    group_starts, sizes = find_runs(meetings["pivot"].to_numpy())
    data, code_sizes = flatten_bytes(meetings["code"])
    member_columns = {
        "members": list_array(meetings["node"], sizes),
        "codes": binary_array(data, sizes * code_sizes[0]),
    }
    return pa.record_batch(
        {"pivot": meetings["pivot"].take(group_starts), **member_columns}
    )


def _build_candidate_batch(
    nodes: np.ndarray, counts: np.ndarray, others: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    target_nodes = nodes[counts > 0]
    sizes = counts[counts > 0]
    return pa.record_batch(
        {
            "node": target_nodes,
            "others": list_array(others, sizes),
            "scores": list_array(scores, sizes),
        }
    )


def _local_join(dimensions: int, meetings: pa.RecordBatch) -> pa.RecordBatch:
    """Return each node's best candidates per pivot above its threshold (``bar``), skipping pairs already compared."""
    meetings = _deduplicate_members(meetings)
    nodes = meetings["node"].to_numpy()
    thresholds = meetings["bar"].to_numpy()
    vectors = _decode_unit_vectors(meetings["code"], dimensions)
    is_old = ~meetings["fresh"].to_numpy(zero_copy_only=False)
    candidates = []
    for start, size in zip(*find_runs(meetings["pivot"].to_numpy())):
        group = slice(start, start + size)
        scores = vectors[group] @ vectors[group].T
        scores[is_old[group, None] & is_old[group]] = NO_THRESHOLD
        np.fill_diagonal(scores, NO_THRESHOLD)
        cutoffs = np.sort(scores, axis=1)[
            :, -min(CANDIDATES_PER_LOCAL_JOIN, size), None
        ]
        node_indices, candidate_indices = np.nonzero(
            (scores >= cutoffs) & (scores > thresholds[group, None])
        )
        candidates.append(
            (
                start + node_indices,
                nodes[start + candidate_indices],
                scores[node_indices, candidate_indices],
            )
        )
    node_indices, candidate_nodes, scores = map(np.concatenate, zip(*candidates))
    return _build_candidate_batch(
        nodes, np.bincount(node_indices, minlength=len(nodes)), candidate_nodes, scores
    )


def _score_visits(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score the neighbours of each visited node and yield those above the query's threshold (``bar``)."""
    for visits in batches:
        queries, sizes = (
            _decode_unit_vectors(visits["code"], dimensions),
            pc.list_value_length(visits["members"]).to_numpy(),
        )
        codes = _decode_vectors(visits["codes"], sizes.sum(), dimensions)
        groups = np.split(codes["values"], sizes_to_offsets(sizes)[1:-1])
        scores = (
            np.concatenate([members @ query for members, query in zip(groups, queries)])
            / codes["length"]
        )
        above_threshold = scores > np.repeat(visits["bar"].to_numpy(), sizes)
        counts = np.bincount(
            parent_indices(sizes)[above_threshold], minlength=len(visits)
        )
        yield _build_candidate_batch(
            visits["node"].to_numpy(),
            counts,
            visits["members"].flatten().to_numpy()[above_threshold],
            scores[above_threshold],
        )


def _merge_candidates(width: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep each node's top ``width`` distinct neighbours. A full list's lowest score is its threshold (``bar``)."""
    is_candidate = rows["code"].is_null().to_numpy(zero_copy_only=False)
    row_indices = pc.list_parent_indices(rows["others"]).to_numpy()
    node_indices = parent_indices(find_runs(rows["node"].to_numpy())[1])[row_indices]
    is_new = is_candidate[row_indices]
    neighbours = rows["others"].flatten().to_numpy()
    scores = rows["scores"].flatten().to_numpy()
    pair_keys = node_indices << 32 | np.unique(neighbours, return_inverse=True)[1]
    order = np.argsort(pair_keys << 1 | is_new)
    order = order[find_runs(pair_keys[order])[0]]
    order = order[np.lexsort((-scores[order], node_indices[order]))]
    neighbour_lists = rows.filter(~is_candidate)
    neighbour_counts = np.bincount(node_indices[order], minlength=len(neighbour_lists))
    sizes = np.minimum(neighbour_counts, width)
    top_indices = order[concat_ranges(sizes_to_offsets(neighbour_counts)[:-1], sizes)]
    thresholds = np.full(len(neighbour_lists), NO_THRESHOLD)
    thresholds[sizes == width] = scores[
        top_indices[np.cumsum(sizes)[sizes == width] - 1]
    ]
    columns = {"others": neighbours, "scores": scores, "fresh": is_new}
    list_columns = {
        name: list_array(values[top_indices], sizes) for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "node": neighbour_lists["node"],
            "code": neighbour_lists["code"],
            **list_columns,
            "bar": thresholds,
        }
    )
