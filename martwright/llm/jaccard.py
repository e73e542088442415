"""Exact Jaccard similarity join on word shingles, using the size-aware heavy-light method (Deng, Tao and Li, 2018).

Shingles are sorted by corpus frequency, and similar sets must have overlapping prefixes. Light sets (short prefixes)
enumerate the two-shingle subsets of their prefix and use them as join keys. Heavy sets scan the posting list of each
prefix shingle in an inverted index of all sets. The boundary is the prefix size with the lowest estimated cost.

A cluster of near duplicates can fill entire posting lists and produce too many pairs to enumerate. To find connected
components, each list is first compared against two leader sets. After that, only sets outside a list's largest
component need to scan it.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.arrays import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    find_runs,
)
from martwright.llm.blocks import Blocks, read_counts, get_texts
from martwright.llm.words import extend_hashes, split_words
from martwright.llm.workers import materialize_and_free_shuffle
from martwright.operators.components import connected_components
from martwright.operators.joins import salted_join

BITMAP_WORDS = 16
MAX_LIGHT_PREFIX = 64
SETS_SCHEMA = (
    "doc_id long, size long, fingerprint binary, shared array<long>, bitmap array<long>"
)


def similarity_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in its component).

    A document is represented by the 64-bit hashes of its distinct shingles, after lowercasing A-Z and splitting on
    ASCII whitespace. A text with fewer than ``shingle_words`` words is a single shingle. Two documents are connected
    if their Jaccard similarity is at least ``min_percent`` percent. Null and blank texts have empty sets and match
    nothing.

    Rows with a null ID are dropped. Rows that share an ID each produce an output row, but form a single node with
    the union of their edges. Other columns are ignored.
    """
    sets = _Sets.of(docs, shingle_words, min_percent)
    entries = sets.index_entries()
    edges = materialize_and_free_shuffle(sets.verify(sets.pairs_with_leaders(entries)))
    components = _assign_component_ids(edges)
    cross_edges = materialize_and_free_shuffle(
        sets.verify(sets.pairs_across(entries, components))
    )
    if not cross_edges.isEmpty():
        star_edges = components.select(
            col("id").alias("one"), col("component").alias("other")
        )
        components = _assign_component_ids(
            star_edges.union(cross_edges.select("one", "other"))
        )
    assignments = salted_join(sets.members(), components, ["id"], "left")
    return assignments.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component, id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping from ``doc_id`` to ``representative``.

    Pairs have the columns ``one``, ``other`` and ``jaccard``. Documents with identical sets are represented by their
    smallest ID. Shingling and edge cases follow ``similarity_components``; prefer that function when large clusters
    of near duplicates would make the number of pairs quadratic.
    """
    sets = _Sets.of(docs, shingle_words, min_percent)
    singleton_components = sets.distinct.select(
        "id", col("id").alias("component")
    ).distinct()
    edges = sets.verify(sets.pairs_across(sets.index_entries(), singleton_components))
    return edges, sets.members().select("doc_id", col("id").alias("representative"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ID in each component, breaking ties by text and preserving all columns."""
    components = similarity_components(docs, shingle_words, min_percent)
    canonical_ids = materialize_and_free_shuffle(
        components.where(col("doc_id") == col("component_id")).select("doc_id")
    )
    canonical_docs = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        canonical_docs.withColumn("place", row_number)
        .where(col("place") == 1)
        .select("row.*")
    )


@dataclass(frozen=True)
class _Sets:
    """Shingle sets for all documents (``every``) and the deduplicated sets that could have a match (``distinct``).

    A shingle unique to one document cannot be in an intersection, so only the ``shared`` shingles are stored, in
    ascending order of frequency. Singleton shingles still count toward ``size`` and sort before the shared ones.
    """

    every: DataFrame
    distinct: DataFrame
    percent: int

    @classmethod
    def of(cls, docs: DataFrame, width: int, percent: int) -> "_Sets":
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be from 1 to 100 percent."
            )
        blocks = Blocks.of(docs)
        # Collisions between short keys can only overestimate a frequency, which affects ordering but not matches.
        frequencies = blocks.count_keys(
            partial(_document_frequencies, width), key_bytes=4
        )
        doc_sets = materialize_and_free_shuffle(
            blocks.combine(
                frequencies, partial(_build_ordered_sets, width, percent), SETS_SCHEMA
            )
        )
        aggs = (first(name).alias(name) for name in ("size", "shared", "bitmap"))
        grouped = doc_sets.where(col("fingerprint").isNotNull()).groupBy("fingerprint")
        return cls(
            doc_sets,
            materialize_and_free_shuffle(
                grouped.agg(F.min("doc_id").alias("id"), *aggs)
            ),
            percent,
        )

    def members(self) -> DataFrame:
        """Return each document's set ``size`` and the representative ``id`` of its set."""
        docs = self.every.select("doc_id", "size", "fingerprint")
        is_isolated = col("fingerprint").isNull()
        mapped = salted_join(
            docs.where(~is_isolated),
            self.distinct.select("fingerprint", "id"),
            ["fingerprint"],
        )
        return mapped.unionByName(
            docs.where(is_isolated).withColumn("id", col("doc_id"))
        ).drop("fingerprint")

    def index_entries(self) -> DataFrame:
        """Build the inverted index entries by ``key``. A candidate pair needs ``scans`` set on at least one entry."""
        n_singletons = col("size") - size("shared")
        min_overlap = expr(f"(size * {self.percent} + 99) div 100")
        prefix_len = (size("shared") - min_overlap + 1).cast("int")
        prefixes = self.distinct.select(
            "id",
            "size",
            n_singletons.alias("lone"),
            prefix_len.alias("reach"),
            F.slice("shared", 1, prefix_len + 1).alias("prefix"),
        )
        # Requiring an overlap of two shingles instead of one needs a prefix that is one shingle longer.
        can_pair = size("prefix") > col("reach")
        is_light = can_pair & (
            col("reach") <= _cheapest_boundary(prefixes.where(can_pair))
        )

        def build_entries(index: Column) -> Column:
            shingle = get("prefix", index)
            tail = F.slice(
                "prefix", index + 2, when(is_light, col("reach")).otherwise(0)
            )
            previous = coalesce(get("prefix", index - 1), xxhash64("id")).alias(
                "previous"
            )
            fields = (col("size") - col("lone") - index).alias("rest"), previous
            scans = lit(True).alias("scans")
            subsets = transform(
                tail,
                lambda x: struct(xxhash64(shingle, x).alias("key"), scans, *fields),
            )
            return array_append(
                subsets,
                struct(shingle.alias("key"), (~is_light).alias("scans"), *fields),
            )

        entries = flatten(transform(sequence(lit(0), col("reach") - 1), build_entries))
        return materialize_and_free_shuffle(
            prefixes.select("id", "size", inline(entries))
        )

    def pairs_with_leaders(self, entries: DataFrame) -> DataFrame:
        """Pair each set with the two leaders of each of its posting lists.

        The leaders are the set with the fewest rarer shingles and an arbitrary set chosen by ID hash.
        """
        set_info = struct("size", "id", "rest")
        sort_keys = col("size") - col("rest"), xxhash64("id")
        leader_aggs = (
            F.min(when(col("scans"), struct(key, set_info.alias("set")))).set
            for key in sort_keys
        )
        posting_lists = entries.groupBy("key").agg(
            array(*leader_aggs).alias("leaders"), count("*").alias("length")
        )
        leaders = materialize_and_free_shuffle(
            posting_lists.where("length > 1").select(
                "key", explode(array_distinct("leaders")).alias("y")
            )
        )
        candidates = salted_join(
            entries.select("key", set_info.alias("x")), leaders, ["key"]
        )
        return _distinct_pairs(candidates.where(self._enough_left()))

    def pairs_across(self, entries: DataFrame, components: DataFrame) -> DataFrame:
        """Return cross-component pairs that share a posting list and pass the positional and bitmap filters."""
        labelled = materialize_and_free_shuffle(
            entries.join(components, "id", "left").withColumn(
                "component", coalesce("component", "id")
            )
        )
        mixed_lists = materialize_and_free_shuffle(
            labelled.groupBy("key", "component")
            .agg(count("*").alias("length"), bool_or("scans").alias("scans"))
            .groupBy("key")
            .agg(
                max_by("component", "length").alias("main"),
                expr("count(*) > 1 AND bool_or(scans) AS mixed"),
            )
            .where("mixed")
            .drop("mixed")
        )
        sketches = self.distinct.select(
            "id", "size", (col("size") - size("shared")).alias("lone"), "bitmap"
        )
        postings = materialize_and_free_shuffle(
            salted_join(labelled, mixed_lists, ["key"]).join(sketches, ["id", "size"])
        )
        set_info = struct(
            "id", "size", "rest", "previous", "component", "lone", "bitmap"
        )
        # Non-scanning entries join only to scanning ones, so two light sets never match on a single shingle.
        scan_flags = explode(array_distinct(array(lit(True), ~col("scans")))).alias(
            "scans"
        )
        probes = postings.where(col("component") != col("main")).select(
            "key", scan_flags, set_info.alias("y")
        )
        candidates = salted_join(
            postings.select("key", "scans", set_info.alias("x")),
            probes,
            ["key", "scans"],
        )
        # Sets that also share the previous shingle were already paired in that shingle's posting list.
        is_new = (col("x.previous") != col("y.previous")) & (
            col("x.component") != col("y.component")
        )
        return _distinct_pairs(
            candidates.where(is_new & self._enough_left() & self._bitmaps_close())
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their exact ``jaccard`` similarity."""
        for side in ("one", "other"):
            cols = (
                col("id").alias(side),
                col("size").alias(f"{side}_size"),
                col("shared").alias(f"{side}_shared"),
            )
            pairs = pairs.join(self.distinct.select(*cols), side)
        overlap = size(array_intersect("one_shared", "other_shared"))
        size_sum = col("one_size") + col("other_size")
        jaccard = (overlap / (size_sum - overlap)).alias("jaccard")
        return pairs.where(self._links(overlap, size_sum)).select(
            "one", "other", jaccard
        )

    def _links(self, overlap: Column, size_sum: Column) -> Column:
        return overlap.cast("long") * (100 + self.percent) >= size_sum * self.percent

    def _enough_left(self) -> Column:
        """Apply the positional filter: overlap is bounded by the shorter suffix from the first common shingle."""
        return self._links(least("x.rest", "y.rest"), col("x.size") + col("y.size"))

    def _bitmaps_close(self) -> Column:
        """Apply the bitmap filter: each differing parity bit implies a shingle in the symmetric difference."""
        xor_words = (
            col("x.bitmap")[i].bitwiseXOR(col("y.bitmap")[i])
            for i in range(BITMAP_WORDS)
        )
        min_distance = reduce(
            add, map(bit_count, xor_words), col("x.lone") + col("y.lone")
        )
        return min_distance * (100 + self.percent) <= (
            col("x.size") + col("y.size")
        ) * (100 - self.percent)


def _cheapest_boundary(prefixes: DataFrame) -> int:
    """Return the prefix size up to which enumerating subsets is cheaper than scanning posting lists.

    In both cases, a set's cost is its number of posting lists times their length, estimated from its first list.
    """

    def sum_list_lengths(n_shingles: int) -> dict[int, int]:
        counts = prefixes.groupBy(
            xxhash64(F.slice("prefix", 1, n_shingles)).alias("key"), "reach"
        ).count()
        costs = counts.withColumn(
            "met",
            col("count").cast("double")
            * F.sum("count").over(Window.partitionBy("key")),
        )
        return dict(
            costs.where(col("reach") <= MAX_LIGHT_PREFIX)
            .groupBy("reach")
            .sum("met")
            .collect()
        )

    shingle_costs = sum_list_lengths(1)
    subset_costs = sum_list_lengths(2)
    cost_deltas = [
        subset_costs.get(n, 0) * n * (n + 1) / 2 - shingle_costs.get(n, 0) * n
        for n in range(MAX_LIGHT_PREFIX + 1)
    ]
    cumulative_costs = np.cumsum(cost_deltas)
    return int(np.flatnonzero(cumulative_costs == cumulative_costs.min())[-1])


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    pairs = candidates.select(
        least("x.id", "y.id").alias("one"), greatest("x.id", "y.id").alias("other")
    )
    return pairs.where(col("one") != col("other")).distinct()


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in the edge list to ``component``, the smallest ID in its connected component."""
    labels = connected_components(edges.select(col("one").alias("node"), "other"))
    min_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize_and_free_shuffle(
        salted_join(labels, min_ids, ["label"]).select(
            col("node").alias("id"), "component"
        )
    )


def _build_shingle_sets(
    width: int, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles, and the row index and shingle index of each set member."""
    words = split_words(get_texts(block))
    hashes = words.hashes()
    row_ids = parent_indices(words.sizes)
    remaining = sizes_to_offsets(words.sizes)[1:][row_ids] - np.arange(len(row_ids))
    shingles = hashes
    for shift in range(1, width):
        shingles = extend_hashes(
            shingles, np.roll(hashes, -shift) * (remaining > shift)
        )
    is_start = remaining >= np.minimum(words.sizes, width)[row_ids]
    distinct, shingle_ids = np.unique(shingles[is_start], return_inverse=True)
    members = np.sort(row_ids[is_start] << 32 | shingle_ids)
    members = members[find_runs(members)[0]]
    return distinct, members >> 32, members & 0xFFFFFFFF


def _document_frequencies(width: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    distinct, _, shingle_ids = _build_shingle_sets(width, block)
    return distinct, np.bincount(shingle_ids)


def _build_ordered_sets(
    width: int, percent: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Build one row per document, with its shared shingles sorted by frequency.

    Documents with too many singleton shingles to meet the threshold get a null fingerprint and no shingles.
    """
    distinct, row_ids, shingle_ids = _build_shingle_sets(width, block)
    frequencies = read_counts(answers)[shingle_ids]
    sizes, n_shared = (
        np.bincount(ids, minlength=len(block))
        for ids in (row_ids, row_ids[frequencies > 1])
    )
    can_match = (sizes > 0) & (100 * n_shared >= percent * sizes)
    indices = np.flatnonzero((frequencies > 1) & can_match[row_ids])
    indices = indices[np.lexsort((frequencies[indices], row_ids[indices]))]
    shingles = distinct[shingle_ids[indices]]
    shared_offsets = sizes_to_offsets(n_shared * can_match)
    bitmaps = np.zeros((can_match.sum(), BITMAP_WORDS), np.uint64)
    words, bits = np.divmod(shingles % np.uint64(64 * BITMAP_WORDS), np.uint64(64))
    np.bitwise_xor.at(
        bitmaps,
        ((np.cumsum(can_match) - 1)[row_ids[indices]], words.astype(np.intp)),
        np.uint64(1) << bits,
    )
    fingerprints = [None] * len(block)
    set_offsets = sizes_to_offsets(sizes)
    for row in np.flatnonzero(can_match):
        fingerprints[row] = xxhash.xxh3_128_digest(
            distinct[shingle_ids[set_offsets[row] : set_offsets[row + 1]]]
        )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": list_array(shingles.view(np.int64), np.diff(shared_offsets)),
            "bitmap": list_array(
                bitmaps.view(np.int64).reshape(-1), can_match * BITMAP_WORDS
            ),
        }
    )
