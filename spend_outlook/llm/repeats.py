"""Exact byte-level substring deduplication of a corpus, using suffix arrays.

A *window* is the first ``min_bytes`` of a suffix. Longer matches are covered by the matches of their windows, so
suffixes only need to be sorted to that depth.

A suffix array of the whole corpus would be many times its size, and most suffixes have no match. It is therefore built
in independent buckets, and only for candidate suffixes:

1. Split each text into segments of suffixes whose windows share an *anchor* (minimizer), the minimum hash of their
   n-grams. Identical windows have the same anchor regardless of position. Only the anchors are shuffled.
2. Fetch the bytes of segments whose anchor occurs more than once and partition them by anchor. Each bucket's suffix
   array and longest previous factors then identify the suffixes that have an earlier match.
3. Split skewed anchors, which have too many suffixes for one bucket, across several buckets. The first occurrences in
   each bucket are then compared by digest.

One search supports multiple values of ``min_bytes``. Any prefix of a match is also a match, so the minimum determines
the anchors, the maximum is the sort depth, and a suffix's longest previous factor shows which thresholds it meets.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_128_digest

from spend_outlook.errors import SettingsError
from spend_outlook.llm.common import (
    explode_salts,
    concat_ranges,
    run_starts,
    compute_salt,
    collect_salts,
    rebatch_by_group,
)
from spend_outlook.storage import scratch_folder, temporary_folder

MAX_LENGTH = 2**16

# Short enough to match any fifty words of prose, but longer than a stock phrase or a licence line.
PASSAGE_BYTES = 200

_BUCKET_SUFFIXES = 250_000

# Texts are scanned this many windows at a time, so that a position within a block fits in the bit mask.
_BLOCK_SIZE = 2**16
_POSITION_MASK = np.uint64(_BLOCK_SIZE + MAX_LENGTH - 1)

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SORTED_BYTES = 8 * 2**20

# Document key and corpus sort order: the id (nulls last), plus a hash to distinguish texts with the same id.
_DOCUMENT_KEY = ["id", "version"]

_SEGMENT_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (*_DOCUMENT_KEY, "anchor", "start", "suffixes")
        ),
        ("recurs", pa.bool_()),
    ]
)
_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64())]

# Every substring of up to ``reach`` bytes within a repeat also occurs elsewhere (at an earlier position if ``is_later``).
_REPEAT_SCHEMA = pa.schema(
    [*_SPAN_FIELDS, ("reach", pa.int64()), ("is_later", pa.bool_())]
)
_MATCH_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("version", pa.int64()),
        *_REPEAT_SCHEMA,
        ("digest", pa.binary()),
    ]
)
_CUT_RESULT_TYPE = pa.struct(
    [("kept", pa.binary()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
)
_REPORT_TYPE = pa.struct(
    {
        **dict.fromkeys(["n_bytes", "n_removed", "n_spans"], pa.int64()),
        **dict.fromkeys(["kept_sha256", "text"], pa.string()),
        **dict.fromkeys(["n_cut", "n_in_passages"], pa.int64()),
    }
)


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = 400,
    passage_bytes: int = PASSAGE_BYTES,
) -> DataFrame:
    """Return duplication statistics and the deduplicated text for each document.

    n_removed, n_spans and kept_sha256 describe the result of removing every occurrence, including the first, of repeated
    substrings of ``min_bytes``. ``text`` keeps the first occurrence of each passage of ``passage_bytes`` and drops the
    later ones, which removes ``n_cut`` bytes. ``n_in_passages`` counts the bytes in any occurrence of a repeated
    passage. Null text is treated as empty, and other edge cases are handled as in :func:`cut_repeats`.
    """

    def build_report(data: bytes, repeats: list[tuple]) -> tuple:
        removed = _merge_repeat_spans(repeats, min_bytes, False)
        passages = _merge_repeat_spans(repeats, passage_bytes, False)
        digest = hashlib.sha256(_remove_spans(data, removed)).hexdigest()
        cut_spans = _align_to_char_boundaries(
            data, _merge_repeat_spans(repeats, passage_bytes, True)
        )
        return (
            len(data),
            _total_span_length(removed),
            len(removed),
            digest,
            _remove_spans(data, cut_spans),
            _total_span_length(cut_spans),
            _total_span_length(passages),
        )

    # Compute both removals in one UDF. Chained UDFs would each need a Python worker and a copy of the texts.
    report = _apply_per_document(
        build_report, _REPORT_TYPE, F.coalesce("row.text", F.lit(""))
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs_with_repeats = _with_repeats(
        docs, [min_bytes, passage_bytes], _BUCKET_SUFFIXES
    )
    return docs_with_repeats.select("row.doc_id", report.alias("report")).select(
        "doc_id", "report.*"
    )


def cut_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    *,
    bucket_suffixes: int = _BUCKET_SUFFIXES,
) -> DataFrame:
    """Return each row's doc_id, n_bytes, remaining UTF-8 bytes (``kept``) and removed ``spans`` (start, end).

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs earlier in the corpus, ordered by id.
    If ``keep_first`` is false, the first occurrence is removed too. Matches may overlap and be in the same document,
    but never cross document boundaries. ``bucket_suffixes`` bounds task memory and doesn't affect the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts are not truncated.
    Rows with the same id and text count as one document and get the same result. Null ids sort last, and different
    texts with the same id are ordered by hash. Other columns are ignored, and empty input returns no rows.
    """

    def deduplicate_text(data: bytes, repeats: list[tuple]) -> tuple:
        spans = _merge_repeat_spans(repeats, min_bytes, keep_first)
        return _remove_spans(data, spans), spans

    text = F.coalesce("row.text", F.lit(""))
    return (
        _with_repeats(docs.select("doc_id", "text"), [min_bytes], bucket_suffixes)
        .withColumn(
            "cut", _apply_per_document(deduplicate_text, _CUT_RESULT_TYPE, text)
        )
        .select(
            "row.doc_id", F.octet_length(text).cast("long").alias("n_bytes"), "cut.*"
        )
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    *,
    bucket_suffixes: int = _BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove the spans that ``cut_repeats`` finds from each text, preserving all other columns.

    Characters only partially covered by a span are kept, so texts remain valid UTF-8. Rows reduced to nothing but
    whitespace are dropped. Texts without repeats, including nulls, are unchanged.
    """

    def deduplicate_text(data: bytes, repeats: list[tuple]) -> bytes:
        return _remove_spans(
            data,
            _align_to_char_boundaries(
                data, _merge_repeat_spans(repeats, min_bytes, keep_first)
            ),
        )

    has_removals = (
        F.array_contains("repeats.is_later", True)
        if keep_first
        else F.col("repeats").isNotNull()
    )
    text = F.col("row.text")
    is_unchanged = ~has_removals.eqNullSafe(True)
    return (
        _with_repeats(docs, [min_bytes], bucket_suffixes)
        .withColumn(
            "kept",
            _apply_per_document(
                deduplicate_text, pa.binary(), F.when(is_unchanged, "").otherwise(text)
            ).cast("string"),
        )
        .where(is_unchanged | F.col("kept").rlike(r"\S"))
        .select(
            F.col("row")
            .withField("text", F.when(is_unchanged, text).otherwise(F.col("kept")))
            .alias("row")
        )
        .select("row.*")
    )


def _with_repeats(
    docs: DataFrame, lengths: Sequence[int], bucket_suffixes: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its sorted, possibly overlapping ``repeats`` (null if none)."""
    if not all(1 <= length <= MAX_LENGTH for length in lengths):
        raise SettingsError(f"A repeat must be 1 to {MAX_LENGTH} bytes long")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64("text").alias("version"),
    )
    return rows.join(
        _find_repeats(rows, sorted(set(lengths)), bucket_suffixes),
        _DOCUMENT_KEY,
        "left",
    )


def _find_repeats(
    rows: DataFrame, lengths: list[int], bucket_suffixes: int
) -> DataFrame:
    """Materialize all ``repeats`` for each of the ascending ``lengths``, omitting documents that have none."""
    spark = rows.sparkSession
    output_dir = scratch_folder(rows.sparkSession, "repeats")
    min_length, depth = lengths[0], lengths[-1]
    texts = rows.select(
        *_DOCUMENT_KEY, F.col("row.text").cast("binary").alias("text")
    ).where(F.length("text") >= min_length)

    with temporary_folder(spark, "suffixes") as temp_dir:
        _find_segments(texts, min_length).write.parquet(f"{temp_dir}/stretches")
        segments = spark.read.parquet(f"{temp_dir}/stretches").withColumn(
            "salt", compute_salt(*_DOCUMENT_KEY, "start")
        )

        # Collect each document's candidate segments. ``part`` is 0 unless the anchor is split across buckets.
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(
                ((F.count("*") > 1) | F.bool_or("recurs")).alias("is_shared"),
                F.ceil(F.sum("suffixes") / bucket_suffixes).alias("parts"),
                collect_salts(),
            )
            .where(F.col("is_shared"))
            .select("anchor", "parts", explode_salts())
        )
        part = F.when(F.col("parts") == 1, 0).otherwise(
            1 + F.pmod(F.hash(*_DOCUMENT_KEY, "start"), F.col("parts"))
        )
        (
            segments.join(shared_anchors, ["anchor", "salt"])
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                F.collect_set(
                    F.struct(
                        "anchor", part.alias("part"), "start", "suffixes", "recurs"
                    )
                ).alias("wanted")
            )
            .write.parquet(f"{temp_dir}/wanted")
        )

        # Fetch the bytes of the candidate segments and search each bucket.
        segment_bytes = F.substring(
            "text",
            (F.col("start") + 1).cast("int"),
            (F.col("suffixes") + depth - 1).cast("int"),
        )
        candidate_segments = (
            texts.dropDuplicates(_DOCUMENT_KEY)
            .join(spark.read.parquet(f"{temp_dir}/wanted"), _DOCUMENT_KEY)
            .select(*_DOCUMENT_KEY, "text", F.inline("wanted"))
            .withColumn("bytes", segment_bytes)
            .drop("text")
        )
        _search_buckets(candidate_segments, lengths).write.parquet(
            f"{temp_dir}/findings"
        )
        matches = spark.read.parquet(f"{temp_dir}/findings")

        # Compare first occurrences across the parts of each split anchor. A digest has at most one row per part.
        digest_window = Window.partitionBy("digest").orderBy(*_DOCUMENT_KEY, "start")
        cross_part_matches = (
            matches.where(F.col("digest").isNotNull())
            .withColumn("is_later", F.row_number().over(digest_window) > 1)
            .withColumn("has_later", F.lead("start").over(digest_window).isNotNull())
            .where(F.col("is_later") | F.col("has_later"))
        )
        (
            matches.where(F.col("digest").isNull())
            .unionByName(cross_part_matches.drop("has_later"))
            .repartition(*_DOCUMENT_KEY)
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                F.sort_array(F.collect_list(F.struct(*_REPEAT_SCHEMA.names))).alias(
                    "repeats"
                )
            )
            .write.parquet(output_dir)
        )
    return spark.read.parquet(output_dir)


# Span removal


def _apply_per_document(
    func: Callable[[bytes, list[tuple]], object], return_type: pa.DataType, text: Column
) -> Column:
    """Apply ``func`` to the bytes of ``text`` and the row's ``repeats`` in an Arrow UDF."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply(texts: pa.Array, repeat_lists: pa.Array) -> pa.Array:
        repeats = zip(
            *(np.array(field).tolist() for field in repeat_lists.flatten().flatten()),
            strict=True,
        )
        documents = zip(
            texts, repeat_lists.value_lengths().fill_null(0).to_pylist(), strict=True
        )
        return pa.array(
            (
                func(data.as_py(), list(islice(repeats, count)))
                for data, count in documents
            ),
            return_type,
        )

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again when filtering on its result.
    return apply.asNondeterministic()(text.cast("binary"), F.col("repeats"))


def _merge_repeat_spans(
    repeats: list[tuple], length: int, keep_first: bool
) -> list[tuple[int, int]]:
    """Merge a text's repeated substrings of ``length`` bytes into maximal spans."""
    spans = []
    for start, end, match_length, is_later in repeats:
        if match_length < length or (keep_first and not is_later):
            continue
        if not spans or start > spans[-1][1]:
            spans.append((start, end))
        elif end > spans[-1][1]:
            spans[-1] = spans[-1][0], end
    return spans


def _align_to_char_boundaries(
    data: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Shrink each span to exclude partially covered UTF-8 characters."""

    def is_continuation_byte(offset: int) -> bool:
        return offset < len(data) and data[offset] >> 6 == 0b10

    aligned = []
    for start, end in spans:
        while start < end and is_continuation_byte(start):
            start += 1
        while start < end and is_continuation_byte(end):
            end -= 1
        aligned.append((start, end))
    return aligned


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )


def _total_span_length(spans: list[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)


# Partitioning suffixes by anchor


def _find_segments(texts: DataFrame, window_size: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indexed_texts = enumerate(batch["text"])
            blocks = [
                (row, *segments)
                for row, text in indexed_texts
                for segments in split_by_anchor(text.as_py(), window_size)
            ]
            rows, *columns = zip(*blocks, strict=True)
            doc_keys = batch.select(_DOCUMENT_KEY).take(
                np.repeat(rows, [len(anchors) for anchors in columns[0]])
            )
            yield pa.record_batch(
                [*doc_keys.columns, *map(np.concatenate, columns)], _SEGMENT_SCHEMA
            )

    return texts.mapInArrow(segment_batches, from_arrow_schema(_SEGMENT_SCHEMA))


def split_by_anchor(text: bytes, window_size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Split a text into segments of consecutive windows with the same anchor.

    Yields four arrays: the anchor, the offset of the first window, the window count, and whether the anchor occurs at
    multiple positions in the segment. A segment can only match itself if it does.
    """
    ngram_size = max(window_size // 3, 1)
    for block_start in range(0, len(text) - window_size + 1, _BLOCK_SIZE):
        block = np.frombuffer(text, np.uint8)[
            block_start : block_start + _BLOCK_SIZE + window_size - 1
        ]
        hashes = _rolling_reduce(block.astype(np.uint64), ngram_size, _hash_pair)
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        anchor_positions = (
            _rolling_reduce(packed, window_size - ngram_size + 1, np.minimum)
            & _POSITION_MASK
        ).view(np.int64)
        anchors = hashes.view(np.int64)[anchor_positions]
        starts = np.flatnonzero(run_starts(anchors))
        counts = np.append(starts[1:], len(anchors)) - starts
        yield anchors[starts], block_start + starts, counts, anchor_positions[
            starts
        ] != anchor_positions[starts + counts - 1]


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first ^ first >> 29) * _HASH_FACTOR + second) * _HASH_FACTOR


# Matching within a bucket


def _search_buckets(segments: DataFrame, lengths: list[int]) -> DataFrame:
    """Find the repeats in each bucket, and emit a ``digest`` for first occurrences that may also be in other parts."""
    bucket_key = ["anchor", "part"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, bucket_key):
            batch = batch.sort_by(
                [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
            )
            # Most repeats span whole segments, so deduplicate the segments before sorting their suffixes.
            content_keys = (
                batch["bytes"].dictionary_encode().indices.to_numpy()
                + len(batch) * batch["suffixes"].to_numpy()
            )
            _, first_rows, codes, counts = np.unique(
                content_keys, return_index=True, return_inverse=True, return_counts=True
            )
            duplicate_rows = np.flatnonzero(counts[codes] > 1)
            sizes = pc.binary_length(batch["bytes"]).to_numpy()[duplicate_rows]
            yield _build_match_batch(
                batch,
                duplicate_rows,
                0,
                sizes,
                sizes,
                first_rows[codes[duplicate_rows]] != duplicate_rows,
            )

            batch = batch.take(np.sort(first_rows))
            _, anchor_codes, anchor_counts = np.unique(
                batch["anchor"].to_numpy(), return_inverse=True, return_counts=True
            )
            needs_search = (
                (anchor_counts[anchor_codes] > 1)
                | np.array(batch["recurs"])
                | (batch["part"].to_numpy() > 0)
            )
            if needs_search.any():
                yield from _search_suffixes(batch.filter(needs_search), lengths)

    return (
        segments.repartition(*bucket_key)
        .sortWithinPartitions(*bucket_key)
        .mapInArrow(search_partition, from_arrow_schema(_MATCH_SCHEMA))
    )


def _search_suffixes(
    batch: pa.RecordBatch, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the suffix matches in a batch of segments, which must be sorted in corpus order."""
    counts = batch["suffixes"].to_numpy()
    depth = lengths[-1]
    widths = counts + depth - 1
    data = b"".join(
        segment.ljust(width, b"\0")
        for segment, width in zip(batch["bytes"].to_pylist(), widths, strict=True)
    )
    base_offsets = np.cumsum(widths) - widths
    rows = np.repeat(np.arange(len(batch)), counts)
    starts = concat_ranges(base_offsets, counts)
    sizes = np.minimum(
        (base_offsets + pc.binary_length(batch["bytes"]).to_numpy())[rows] - starts,
        depth,
    )

    # Round match lengths down to the requested lengths, so that adjacent suffixes merge into one match.
    rounded_lengths = np.zeros(depth + 1, np.int32)
    for length in lengths:
        rounded_lengths[length:] = length
    longest_previous, longest_any = (
        rounded_lengths[raw_lengths]
        for raw_lengths in compute_match_lengths(data, starts, sizes, lengths[0], depth)
    )
    for match_lengths, is_later in (
        (longest_previous, True),
        (longest_any * (longest_any > longest_previous), False),
    ):
        runs = np.flatnonzero(run_starts(rows, match_lengths))
        run_lengths = np.diff(runs, append=len(starts))[match_lengths[runs] > 0]
        runs = runs[match_lengths[runs] > 0]
        offsets = starts[runs] - base_offsets[rows[runs]]
        yield _build_match_batch(
            batch,
            rows[runs],
            offsets,
            run_lengths + match_lengths[runs] - 1,
            match_lengths[runs],
            is_later,
        )

    is_split = (batch["part"].to_numpy() > 0)[rows]
    for length in lengths:
        first_indices = np.flatnonzero(
            is_split & (longest_previous < length) & (sizes >= length)
        )
        digests = [
            xxh3_128_digest(data[start : start + length])
            for start in starts[first_indices].tolist()
        ]
        yield _build_match_batch(
            batch,
            rows[first_indices],
            starts[first_indices] - base_offsets[rows[first_indices]],
            length,
            length,
            False,
            digests,
        )


def _build_match_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    offsets: ArrayLike,
    sizes: ArrayLike,
    match_lengths: ArrayLike,
    is_later: ArrayLike,
    digests: list[bytes] | None = None,
) -> pa.RecordBatch:
    """Build a record batch of matches that start at ``offsets`` within the segments indexed by ``rows``."""
    starts = batch["start"].to_numpy()[rows] + offsets
    repeats = (
        starts,
        starts + sizes,
        np.full(len(rows), match_lengths, np.int64),
        np.full(len(rows), is_later, bool),
    )
    digest = (
        pa.array(digests, pa.binary()) if digests else pa.nulls(len(rows), pa.binary())
    )
    return pa.record_batch(
        [*batch.select(_DOCUMENT_KEY).take(rows).columns, *repeats, digest],
        _MATCH_SCHEMA,
    )


def compute_match_lengths(
    data: bytes, starts: np.ndarray, sizes: np.ndarray, min_length: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's longest match length with an earlier suffix and with any other (0 below ``min_length``).

    Suffixes begin at ``starts``, which must be ascending. Each has ``sizes`` bytes and is zero-padded to ``depth``.

    To bound memory, suffixes are first hash-partitioned on a few sampled bytes. A partition that is still large, as
    with periodic text, is sorted in chunks, each together with the first occurrences found so far.
    """
    buffer = np.frombuffer(data, np.uint8)
    windows = sliding_window_view(buffer, depth)
    chunk_size = _SORTED_BYTES // depth
    keys = np.zeros(len(starts), np.uint64)
    for sample_offset in np.linspace(0, min_length - 1, 6, dtype=int):
        keys = (keys + buffer[sample_offset:][starts]) * _HASH_FACTOR
    partition_ids = ((keys >> 32) % (2 * len(starts) // chunk_size + 1)).astype(
        np.uint16
    )
    partition_order = np.argsort(partition_ids, kind="stable")

    longest_previous, longest_any = np.zeros((2, len(starts)), np.int32)
    for partition in np.split(
        partition_order, np.flatnonzero(run_starts(partition_ids[partition_order]))[1:]
    ):
        first_indices = partition[:0]
        for chunk_start in range(0, len(partition), chunk_size):
            suffixes = np.append(
                first_indices, partition[chunk_start : chunk_start + chunk_size]
            )
            # The sort is stable, so a zero-padded suffix precedes a longer one that continues with real zero bytes.
            sorted_by_size = suffixes[np.argsort(sizes[suffixes], kind="stable")]
            order, lcp = build_suffix_array(windows[starts[sorted_by_size]])
            positions = sorted_by_size[order]
            lcp = np.minimum(
                lcp, np.minimum(sizes[positions], np.roll(sizes[positions], 1))
            )
            lcp[lcp < min_length] = 0
            longest_any[positions] = np.maximum.reduce(
                [longest_any[positions], lcp, np.roll(lcp, -1)]
            )

            # A suffix equal to its predecessor is a later duplicate and can't improve any other suffix's match.
            is_duplicate = lcp == sizes[positions]
            longest_previous[positions[is_duplicate]] = lcp[is_duplicate]
            longest_previous[positions[~is_duplicate]], _ = longest_previous_factors(
                positions[~is_duplicate], lcp[~is_duplicate]
            )
            first_indices = suffixes[longest_previous[suffixes] < sizes[suffixes]]
    return longest_previous, longest_any


def build_suffix_array(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of a byte matrix's rows and their longest common prefix (LCP) array."""
    count, length = windows.shape
    strings = pa.Array.from_buffers(
        pa.binary(length), count, [None, pa.py_buffer(windows)]
    )
    order = pc.sort_indices(strings).to_numpy().astype(np.int64)
    sorted_windows = windows[order]
    mismatches = sorted_windows[1:] != sorted_windows[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return order, np.append(
        0, np.where((first_mismatch > 0) | mismatches[:, 0], first_mismatch, length)
    )


def longest_previous_factors(
    positions: ArrayLike, lcp: ArrayLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of the longest earlier match for each suffix array entry.

    The best such match is the previous or the next entry with a smaller position (Crochemore and Ilie, "Computing
    Longest Previous Factor in Linear Time and Applications", 2008). The position is -1 if there is no match.
    """
    positions, lcp = np.asarray(positions, np.int64), np.asarray(lcp, np.int64)
    prev_lcp, prev_positions = _find_previous_smaller(positions, lcp)
    next_lcp, next_positions = (
        values[::-1]
        for values in _find_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])
    )
    return np.maximum(prev_lcp, next_lcp), np.where(
        prev_lcp >= next_lcp, prev_positions, next_positions
    )


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's LCP length with the nearest preceding entry that has a smaller position, and that position.

    Uses vectorized pointer jumping: an entry that points to a greater position follows that entry's pointer.
    """
    active = np.arange(len(positions))
    pointers, min_lcp = active - 1, lcp.copy()
    while len(
        active := active[
            (min_lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
    ):
        skipped = pointers[active]
        pointers[active], min_lcp[active] = pointers[skipped], np.minimum(
            min_lcp[active], min_lcp[skipped]
        )
    return min_lcp, np.where(min_lcp > 0, positions[pointers], -1)
