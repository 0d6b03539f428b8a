"""Fingerprints for paragraph-level set differences between texts, based on invertible Bloom lookup tables (IBLTs).

Each paragraph's digest is inserted into one cell in each of three rows. A cell stores a count, the XOR of its digests
and the XOR of their checksums. Subtracting two sketches cancels their shared paragraphs. The result is decoded by
peeling: a pure cell (one with a single digest) yields that digest, and removing it from its other cells exposes more
pure cells. If peeling stalls, the difference exceeds the sketch's capacity and both sketches are rebuilt with more
cells (Eppstein, Goodrich, Uyeda and Varghese, "What's the Difference?", 2011).

Sketching and peeling are per-row array expressions, so they need no shuffle and no Python on the executors.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.columns import let
from spend_outlook.ranking import number_rows
from spend_outlook.storage import scratch_folder

_SKETCH_ROWS = 3

# Cells per sketch row. Fingerprints use the first width, and retries use the larger ones in order.
_WIDTHS = [8 * 4**retry for retry in range(13)]

# Peeling that has not finished after this many passes is treated as stalled and retried on a larger sketch.
_MAX_PEEL_PASSES = 64

_CELLS_TYPE = "array<struct<count:int,digest:bigint,checksum:bigint>>"

# Composite row key. Keep these as separate columns: with a single struct key, every join reshuffles the texts.
_KEY = ["has_id", "id", "version"]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and distinct paragraph count."""
    docs = with_fingerprint(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return docs.select(
        "doc_id", "sketch.fingerprint", F.size("sketch.digests").alias("paragraphs")
    )


def with_successor(docs: DataFrame, prefix_length: Column) -> DataFrame:
    """Return each row's doc_id and text with the next row's sketch (``next_sketch``) and prefix (``next_opening``).

    ``prefix_length`` is in characters and is evaluated on the current row's text. Rows are ordered by descending id,
    with null ids last and ties broken by text hash; the last row wraps around to the first. Every row has exactly one
    successor, so a duplicated row is followed by its duplicate. Null text is treated as empty, long texts are read in
    full, other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    path = scratch_folder(docs.sparkSession, "order")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.isnotnull("doc_id"), F.coalesce("doc_id", F.lit(0)), F.xxhash64(text), text
    )
    texts = texts.toDF(*_KEY, "text")

    # Sort only the keys. Each distinct text is then shuffled once, to join to both its predecessors and its own rows.
    texts.select(*_KEY, prefix_length.cast("int").alias("chars")).write.parquet(path)
    numbered_keys, row_count = number_rows(
        spark.read.parquet(path), [F.desc(name) for name in _KEY], "number"
    )
    next_number = F.col("number") % max(row_count, 1) + 1
    predecessors = numbered_keys.select(
        F.struct(*_KEY).alias("owner"), "chars", next_number.alias("number")
    )
    successors = numbered_keys.select(*_KEY, "number").join(predecessors, "number")

    distinct_texts = texts.dropDuplicates(_KEY)
    next_sketches = with_fingerprint(
        distinct_texts.join(successors, _KEY), name="next_sketch"
    ).select("owner.*", "next_sketch", F.left("text", "chars").alias("next_opening"))
    doc_id = F.when(F.col("has_id"), F.col("id")).alias("doc_id")
    return distinct_texts.join(next_sketches, _KEY).select(
        doc_id, "text", "next_sketch", "next_opening"
    )


def compare_versions(rows: DataFrame) -> DataFrame:
    """Compare the ``text`` of each ``with_successor`` row with its ``edited_text`` and with the next row's text.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, the Jaccard similarities near_edited and
    near_next, and the number of paragraphs the edit removed and added. Rows are processed independently, and null text
    is treated as empty.
    """
    rows = rows.fillna("", ["text", "edited_text"])
    rows = with_fingerprint(
        with_fingerprint(rows, "text", "own"), "edited_text", "edited"
    )
    rows = with_difference(
        with_difference(rows, "own", "edited", "to_edited"),
        "own",
        "next_sketch",
        "to_next",
    )
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "own.fingerprint",
        F.col("edited.fingerprint").alias("edited_fingerprint"),
        F.col("to_edited.likeness").alias("near_edited"),
        F.col("to_next.likeness").alias("near_next"),
        F.size("to_edited.removed").alias("paragraphs_removed"),
        F.size("to_edited.added").alias("paragraphs_added"),
    )


def with_fingerprint(
    rows: DataFrame, text: str = "text", name: str = "sketch"
) -> DataFrame:
    """Add a struct column ``name`` with the text's ``fingerprint`` (a bounded-length string) and paragraph ``digests``.

    A paragraph is a line trimmed of surrounding whitespace. Blank lines, duplicate paragraphs and paragraph order are
    ignored, and null text is treated as empty. Long texts are read in full. Rows, including duplicates, are processed
    independently, and empty input gives empty output. An existing column called ``name`` is replaced; all other
    columns are preserved.
    """
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\r")),
    )
    all_digests = F.transform(
        F.filter(lines, lambda line: line != ""),
        lambda paragraph: F.xxhash64(paragraph),
    )

    def build_fingerprint(digests: Column) -> Column:
        cells = _build_sketch(_singleton_cells(digests), F.lit(_WIDTHS[0]))
        return F.struct(
            _format_fingerprint(cells).alias("fingerprint"), digests.alias("digests")
        )

    return rows.withColumn(name, let(F.array_distinct(all_digests), build_fingerprint))


def with_difference(
    rows: DataFrame, old_col: str, new_col: str, name: str = "difference"
) -> DataFrame:
    """Add a struct column ``name`` with the difference between two columns produced by ``with_fingerprint``.

    The struct holds the sorted digests of the ``removed`` and ``added`` paragraphs, the number of ``cells`` needed to
    decode them, and ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty. Fingerprints
    alone can decode about a dozen differences; the digests are only read on a retry. The result is null if either
    input is null, and the job fails rather than return a partial difference. An existing column called ``name`` is
    replaced; all other columns are preserved.
    """
    old, new = F.col(old_col), F.col(new_col)

    def is_decoded(state: Column) -> Column:
        return F.forall(state["cells"], lambda cell: cell == _empty_cell())

    def try_decode(previous_state: Column, width: Column) -> Column:
        def get_cells(sketch: Column) -> Column:
            rebuilt = _build_sketch(_singleton_cells(sketch["digests"]), width)
            return F.when(
                width == _WIDTHS[0], _parse_fingerprint(sketch["fingerprint"])
            ).otherwise(rebuilt)

        sketches = F.transform(F.array(old, new), get_cells)
        state = _peel(
            let(sketches, lambda pair: _subtract_cells(pair[0], pair[1])), width
        )
        return F.when(is_decoded(previous_state), previous_state).otherwise(state)

    def summarize(state: Column) -> Column:
        removed = F.filter(state["found"], lambda entry: entry["count"] == 1)["digest"]
        added = F.filter(state["found"], lambda entry: entry["count"] == -1)["digest"]
        old_count = F.size(old["digests"])
        similarity = F.coalesce(
            F.try_divide(old_count - F.size(removed), old_count + F.size(added)),
            F.lit(1.0),
        )
        result = F.struct(
            F.sort_array(removed).alias("removed"),
            F.sort_array(added).alias("added"),
            F.size(state["cells"]).alias("cells"),
            similarity.alias("likeness"),
        )
        return F.when(is_decoded(state), result).otherwise(
            F.raise_error("Even the largest sketch could not be peeled")
        )

    initial_state = F.lit(None).cast(
        f"struct<cells:{_CELLS_TYPE},found:{_CELLS_TYPE},moving:boolean>"
    )
    difference = F.aggregate(F.lit(_WIDTHS), initial_state, try_decode, summarize)
    return rows.withColumn(name, F.when(old.isNotNull() & new.isNotNull(), difference))


def _cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("checksum")
    )


def _empty_cell() -> Column:
    zero = F.lit(0)
    return _cell(zero, zero.cast("long"), zero.cast("long"))


def _combine_cells(one: Column, other: Column, sign: int) -> Column:
    """Add or subtract two cells. XOR is its own inverse, so ``sign`` only affects the count."""
    return _cell(
        one["count"] + other["count"] * sign,
        one["digest"].bitwiseXOR(other["digest"]),
        one["checksum"].bitwiseXOR(other["checksum"]),
    )


def _subtract_cells(left_cells: Column, right_cells: Column) -> Column:
    return F.zip_with(
        left_cells, right_cells, lambda left, right: _combine_cells(left, right, -1)
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


def _cell_index(digest: Column, row: Column, width: Column) -> Column:
    """Return the flat index of the cell a digest hashes to in the given sketch row."""
    return row * width + F.pmod(F.xxhash64(digest, row), width)


def _singleton_cells(digests: Column) -> Column:
    """Wrap each digest in a single-entry cell."""
    return F.transform(
        digests, lambda digest: _cell(F.lit(1), digest, _checksum(digest))
    )


def _build_sketch(entries: Column, width: Column) -> Column:
    """Aggregate the entries into the cells of a sketch.

    Filtering all entries for every cell would take quadratic time. Instead, entries are sorted by cell using packed
    keys, with the cell index in the high 32 bits and the 1-based entry index in the low 32 bits. A marker with entry
    index 0 precedes each cell's entries.
    """

    def get_entry_index(key: Column) -> Column:
        return key.bitwiseAND(2**32 - 1).cast("int")

    def build_sorted_keys(items: Column) -> Column:
        def pack_row_keys(row: Column) -> Column:
            return F.transform(
                items,
                lambda item, i: F.shiftleft(_cell_index(item["digest"], row, width), 32)
                + i
                + 1,
            )

        markers = F.sequence(
            F.lit(0), F.shiftleft(width.cast("long") * _SKETCH_ROWS, 32), F.lit(2**32)
        )
        return F.sort_array(
            F.concat(
                markers,
                F.flatten(F.transform(F.lit(list(range(_SKETCH_ROWS))), pack_row_keys)),
            )
        )

    def aggregate_cells(items: Column, keys: Column) -> Column:
        def sum_between(marker: Column, next_marker: Column) -> Column:
            total = F.aggregate(
                F.sequence(marker + 1, next_marker - 1),
                _empty_cell(),
                lambda acc, pos: _combine_cells(
                    acc, F.element_at(items, get_entry_index(keys[pos])), 1
                ),
            )
            return F.when(marker + 1 < next_marker, total).otherwise(_empty_cell())

        cell_indices = F.sequence(F.lit(0), width * _SKETCH_ROWS - 1)
        return let(
            F.filter(
                F.sequence(F.lit(0), F.size(keys) - 1),
                lambda pos: get_entry_index(keys[pos]) == 0,
            ),
            lambda markers: F.transform(
                cell_indices, lambda i: sum_between(markers[i], markers[i + 1])
            ),
        )

    return let(
        entries,
        lambda items: let(
            build_sorted_keys(items), lambda keys: aggregate_cells(items, keys)
        ),
    )


def _peel(cells: Column, width: Column) -> Column:
    """Peel pure cells, up to the pass limit, and return the remaining ``cells`` and the decoded entries (``found``)."""

    def peel_once(state: Column, _: Column) -> Column:
        def is_peelable(cell: Column, index: Column) -> Column:
            # An entry may occupy several pure cells and must only be peeled from the first.
            def is_earlier_duplicate(row: Column) -> Column:
                other_index = _cell_index(cell["digest"], row, width).cast("int")
                return (other_index < index) & (state["cells"][other_index] == cell)

            is_pure = (F.abs(cell["count"]) == 1) & (
                cell["checksum"] == _checksum(cell["digest"])
            )
            return is_pure & ~F.exists(
                F.lit(list(range(_SKETCH_ROWS - 1))), is_earlier_duplicate
            )

        def remove_entries(pure: Column) -> Column:
            changed = F.size(pure) > 0
            rest = F.when(
                changed, _subtract_cells(state["cells"], _build_sketch(pure, width))
            ).otherwise(state["cells"])
            return F.struct(
                rest.alias("cells"),
                F.concat(state["found"], pure).alias("found"),
                changed.alias("moving"),
            )

        return F.when(
            state["moving"], let(F.filter(state["cells"], is_peelable), remove_entries)
        ).otherwise(state)

    initial = F.struct(
        cells.alias("cells"),
        F.array().cast(_CELLS_TYPE).alias("found"),
        F.lit(True).alias("moving"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.least(width * _SKETCH_ROWS, F.lit(_MAX_PEEL_PASSES))),
        initial,
        peel_once,
    )


def _format_fingerprint(cells: Column) -> Column:
    """Serialize cells as comma-separated ``count:digest:checksum`` triples in hexadecimal."""
    fields = ("count", "digest", "checksum")
    return F.array_join(
        F.transform(
            cells,
            lambda cell: F.concat_ws(":", *(F.hex(cell[name]) for name in fields)),
        ),
        ",",
    )


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        count, digest, checksum = (F.conv(fields[i], 16, -10) for i in range(3))
        return _cell(count.cast("int"), digest.cast("long"), checksum.cast("long"))

    return F.transform(
        F.transform(F.split(fingerprint, ","), lambda text: F.split(text, ":")),
        parse_cell,
    )
