"""Detect benchmark contamination with a prefix-filtered set join, using only built-in DataFrame functions.

Each benchmark item is split into sliding windows, and each window is a set of shingles with their offsets. A document
that contains a window contains all of its shingles, so the shingle with the lowest corpus frequency is a sufficient
prefix (Chaudhuri, Ganti and Kaushik, 2006) and is used as the only join key. Its offset determines the window's start
position in the document. Out-of-bounds candidates are dropped, and the rest are verified word by word.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from martwright.llm.workers import materialize_and_free_shuffle, text_or_empty

SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 3
MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_ELEMENT = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hits`` (0-based word positions) and the matching ``item_ids`` for each row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of a benchmark ``text``, or the whole text if it is shorter. Every word in an occurrence of a
    window counts as a hit. Null and empty texts have no words, and items without words produce no windows.

    Items with a null ``item_id`` produce hits but are omitted from ``item_ids``; duplicate items count once. Each
    input row produces one output row, even if its ``doc_id`` is duplicated or null. Other columns are ignored.
    """
    occurrences = _with_occurrences(
        docs.select("doc_id", "text"), benchmark, window_words, whole_rows=False
    )
    hit_ranges = transform(
        "found", lambda match: sequence(match.start, match.start + match.length - 1)
    )
    return occurrences.select(
        col("row.doc_id").alias("doc_id"),
        col("n_words").cast("long"),
        sort_array(array_distinct(flatten(hit_ranges))).alias("hits"),
        sort_array(array_distinct(flatten("found.item_ids"))).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports any hits, preserving all columns."""
    return (
        _with_occurrences(docs, benchmark, window_words, whole_rows=True)
        .where(size("found") == 0)
        .select("row.*")
    )


def _split_words(column: str) -> Column:
    lowercased = translate(
        text_or_empty(column), string.ascii_uppercase, string.ascii_lowercase
    )
    # Splitting is several times cheaper than matching each word with regexp_extract_all.
    return array_remove(split(lowercased, SEPARATOR_PATTERN), "")


def _row_key() -> Column:
    # Key collisions are safe: colliding rows share candidates, but each is verified against its own words.
    return xxhash64("doc_id", "text").alias("key")


def _with_occurrences(
    docs: DataFrame, benchmark: DataFrame, window_words: int, whole_rows: bool
) -> DataFrame:
    """Return each ``row`` with its ``n_words`` and its benchmark window occurrences in ``found``.

    Unless ``whole_rows`` is set, ``row`` may contain only ``doc_id``.
    """
    windows = materialize_and_free_shuffle(
        _build_benchmark_windows(benchmark, window_words)
    )
    width = least(size("window"), lit(SHINGLE_WORDS))
    row_bytes = octet_length(array_join("window", "")) + BYTES_PER_ELEMENT * (
        size("window") + size("item_ids")
    )
    total_bytes, widths = windows.agg(F.sum(row_bytes), collect_set(width)).first()
    can_broadcast = (total_bytes or 0) <= MAX_BROADCAST_BYTES
    # Larger benchmarks use shuffle joins, where Spark splits partitions skewed by frequent shingles.
    prepare = broadcast if can_broadcast else materialize_and_free_shuffle

    doc_shingles = _build_document_shingles(docs, widths)
    window_shingles = _build_window_shingles(windows, width)
    lookup = prepare(window_shingles.select("shingle").distinct())
    postings = doc_shingles.select("key", "n_words", "position", "shingle").join(
        lookup, "shingle", "left_semi"
    )
    if can_broadcast and not whole_rows:
        prefixes = prepare(
            materialize_and_free_shuffle(_select_prefixes(window_shingles, postings))
        )
        return _verify_map_side(_find_candidates(doc_shingles, prefixes, "left"))
    postings = materialize_and_free_shuffle(postings)
    return _verify_with_join(
        docs,
        _find_candidates(
            postings, prepare(_select_prefixes(window_shingles, postings)), "inner"
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with the ``item_ids`` of the items that contain it."""
    items = benchmark.select("item_id", _split_words("text").alias("words")).where(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = explode(
        transform(starts, lambda start: F.slice("words", start, window_words))
    )
    return (
        items.withColumn("window", window)
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _build_window_shingles(windows: DataFrame, width: Column) -> DataFrame:
    """Explode each window into hashed shingles of ``width`` words, one per ``offset``."""
    hashes = transform(
        sequence(lit(1), size("window") - width + 1),
        lambda start: xxhash64(F.slice("window", start, width)),
    )
    return windows.select(
        "window", "item_ids", posexplode(hashes).alias("offset", "shingle")
    )


def _select_prefixes(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's rarest shingle as its ``prefix``, dropping windows with a shingle not in the corpus."""
    frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    rarest = F.min(
        struct(coalesce("frequency", lit(0)).alias("frequency"), "shingle", "offset")
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "item_ids")
        .agg(rarest.alias("rarest"))
        .where(col("rarest.frequency") > 0)
        .select(
            "window", "item_ids", col("rarest.shingle").alias("prefix"), "rarest.offset"
        )
    )


def _find_candidates(shingles: DataFrame, prefixes: DataFrame, how: str) -> DataFrame:
    """Join document shingles to window prefixes where the window fits in the document at the implied ``start``."""
    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + size("window") <= col("n_words"))
    return shingles.join(
        prefixes, (col("shingle") == col("prefix")) & in_bounds, how
    ).withColumn("start", start)


def _window_matches_at(start: Column, window: Column) -> Column:
    return F.slice("words", start + 1, size(window)) == window


def _occurrence_struct(start: Column, window: Column, item_ids: Column) -> Column:
    return struct(
        start.alias("start"), size(window).alias("length"), item_ids.alias("item_ids")
    )


def _verify_map_side(candidates: DataFrame) -> DataFrame:
    """Verify candidates map-side so that only IDs and confirmed occurrences are shuffled."""
    start, window = col("start"), col("window")
    occurrence = when(
        _window_matches_at(start, window),
        _occurrence_struct(start, window, col("item_ids")),
    )
    # Keep the first position (null if there are no words) so that documents without matches stay in the output.
    is_first = coalesce("position", lit(0)) == 0
    return (
        candidates.where(is_first | _window_matches_at(start, window))
        .select("key", "serial", "doc_id", "n_words", occurrence.alias("occurrence"))
        # The serial is nondeterministic across task retries, so it must not be part of the partition key.
        .repartition("key")
        .groupBy("key", "serial", "doc_id", "n_words")
        .agg(collect_set("occurrence").alias("found"))
        .select(struct("doc_id").alias("row"), "n_words", "found")
    )


def _verify_with_join(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join candidates back to the full document rows and verify them word by word."""
    grouped = candidates.groupBy("key").agg(
        collect_set(struct("start", "window", "item_ids")).alias("candidates")
    )
    joined = docs.select(struct("*").alias("row"), _row_key()).join(
        materialize_and_free_shuffle(grouped), "key", "left"
    )
    # Use explode to tokenize once per row; a plain column expression would be inlined and evaluated per candidate.
    with_words = joined.withColumn("words", explode(array(_split_words("row.text"))))
    verified = F.filter(
        "candidates",
        lambda candidate: _window_matches_at(candidate.start, candidate.window),
    )
    occurrences = transform(
        verified,
        lambda match: _occurrence_struct(match.start, match.window, match.item_ids),
    )
    return with_words.select(
        "row",
        size("words").alias("n_words"),
        coalesce(occurrences, array()).alias("found"),
    )


def _build_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each document into hashed shingles, one per ``position`` and shingle width.

    ``serial`` distinguishes duplicate rows. Whole-stage codegen shares a row's ``words`` array across its positions,
    but a shuffle or write would copy it for each position, so drop that column before either.
    """
    names = [f"word_{i}" for i in range(SHINGLE_WORDS)]
    shifted = (
        F.slice("words", i + 1, size("words")).alias(name)
        for i, name in enumerate(names)
    )
    hashes = [
        xxhash64(*(col("gram")[name] for name in names[:width]))
        for width in widths or [SHINGLE_WORDS]
    ]
    shingle = hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    return (
        docs.select("doc_id", _row_key(), _split_words("text").alias("words"))
        .withColumns(
            {"serial": monotonically_increasing_id(), "n_words": size("words")}
        )
        .select("*", posexplode_outer(arrays_zip(*shifted)).alias("position", "gram"))
        .select(
            "doc_id",
            "key",
            "serial",
            "words",
            "n_words",
            "position",
            shingle.alias("shingle"),
        )
    )
