"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are randomly partitioned into groups of bounded size, and each group is packed independently. A group is an
unbiased sample of the corpus, so it has short documents to fill the gaps left by long ones, and the output sequences
are shuffled. Only documents longer than a sequence are split.
"""

import math
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from spend_outlook.errors import SettingsError
from spend_outlook.llm.common import run_starts, slice_by_weight
from spend_outlook.storage import scratch_folder

_TEXT_BYTES_PER_BATCH = 8 * 2**20

# Approximate size limit of each worker's word-to-token-ids cache. Uncached words are re-encoded in every batch.
_REMEMBERED_WORDS = 2_000_000

_PLAIN_WORD = re.compile("([A-Za-z]+)([.,;:!?]*)")

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_ORIGIN_FIELDS = [
    (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")
]
_PIECES_SCHEMA = pa.schema(
    [*_ORIGIN_FIELDS, ("repeat", pa.int64()), ("ids", pa.binary())]
)
_PACKED_PIECE_TYPE = pa.struct([*_ORIGIN_FIELDS, ("offset", pa.int64())])
_SEQUENCES_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(_PACKED_PIECE_TYPE)),
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer settings: a ``tokenizers`` library file and the end-of-document token id.

    A relative ``path`` is resolved against TOKENIZER_DIR. Only the driver needs the file.

    Set ``by_word`` if the tokenizer drops whitespace and encodes each word independently. Each distinct word is then
    encoded once, which is several times faster and produces the same token ids.

    Also set ``plain_words`` if, for ASCII letters followed by any of ``.,;:!?``, the tokenizer only lowercases them
    and passes the letters and the punctuation to its model separately. Such words are then sent directly to the model,
    which takes less than half the time.
    """

    path: str
    end_id: int
    by_word: bool = False
    plain_words: bool = False

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), self.path)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


DEFAULT_VOCABULARY = Vocabulary(
    "word_bpe_49k.json", end_id=2, by_word=True, plain_words=True
)


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return each document piece's position in the packed 4096-token sequences, with a checksum of its token ids."""
    sequences = pack_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary
    )
    piece_bytes = F.substring(
        "ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_bytes).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    group_tokens: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, one per row: sequence_id, ids and pieces.

    ``ids`` holds the unpadded token ids as little-endian uint32. ``pieces`` lists their sources in order: doc_id,
    start (in the document), length, doc_tokens and offset (in the sequence). Each group holds about ``group_tokens``
    tokens and leaves about half of its last sequence unused.

    A null or empty text yields only the end-of-document token. A long text fills whole sequences, and its remainder is
    packed. Every row is packed, even with a null id; duplicate rows in the same batch are assigned to groups
    independently. Ties in length are broken in seeded random order. Other columns are ignored, and empty input returns
    no rows.
    """
    if capacity < 1:
        raise SettingsError("A sequence must hold at least one token")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )

    # Tokenization dominates the cost. Materialize the result so that executor loss can't recompute or change it.
    path = scratch_folder(docs.sparkSession, "tokens")
    _tokenize(texts, vocabulary, capacity).write.parquet(path)
    pieces = docs.sparkSession.read.parquet(path)

    n_groups = math.ceil((pieces.agg(F.sum("length")).first()[0] or 1) / group_tokens)
    return (
        pieces.withColumn(
            "draw", F.xxhash64("doc_id", "start", "repeat", "ids", F.lit(seed))
        )
        .withColumn("group", F.pmod("draw", F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity),
            from_arrow_schema(_SEQUENCES_SCHEMA),
        )
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin with enough free space, and return the bin indices.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their subtree, so each
    lookup takes O(log n) time.
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space, bins = [capacity] * (2 * n_leaves), []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins.append(node - n_leaves)
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack one group's pieces into sequences."""
    lengths = group["length"].to_numpy()
    longest_first = np.lexsort((group["draw"].to_numpy(), -lengths))
    bins = np.array(first_fit(lengths[longest_first].tolist(), capacity))
    bin_order = np.argsort(bins, kind="stable")
    group, bins = group.take(longest_first[bin_order]), bins[bin_order]

    # Concatenate the pieces, then split at bin boundaries.
    lengths = group["length"].to_numpy()
    pieces = zip(group["ids"].to_pylist(), lengths.tolist(), strict=True)
    token_ids = np.concatenate(
        [np.frombuffer(data, f"<u{len(data) // length}") for data, length in pieces],
        dtype="<u4",
    )
    positions = np.cumsum(lengths) - lengths
    bin_starts = np.flatnonzero(run_starts(bins))
    offsets = positions - positions[bin_starts][bins]
    origin_columns = [group[name].combine_chunks() for name, _ in _ORIGIN_FIELDS]
    piece_metadata = pa.StructArray.from_arrays(
        [*origin_columns, offsets], fields=list(_PACKED_PIECE_TYPE)
    )
    columns = {
        "sequence_id": (group["group"][0].as_py() << 32) + np.arange(len(bin_starts)),
        "ids": [
            sequence.tobytes()
            for sequence in np.split(token_ids, positions[bin_starts[1:]])
        ],
        "pieces": pa.ListArray.from_arrays(
            np.append(bin_starts, len(group)), piece_metadata
        ),
    }
    return pa.table(columns, schema=_SEQUENCES_SCHEMA)


def _tokenize(texts: DataFrame, vocabulary: Vocabulary, capacity: int) -> DataFrame:
    """Tokenize documents into pieces of at most ``capacity`` tokens, stored as uint16 until packing if the ids fit."""
    # Each Python worker reuses its copy of a broadcast value across tasks, so the word cache persists too.
    broadcast_state = texts.sparkSession.sparkContext.broadcast((vocabulary.load(), {}))

    def split_into_pieces(
        doc_ids: list[int | None], encoded: pa.ListArray
    ) -> Iterator[tuple]:
        doc_id_counts = Counter()
        for doc_id, encoded_doc in zip(doc_ids, encoded, strict=True):
            token_ids = np.append(
                encoded_doc.values.to_numpy(), np.uint32(vocabulary.end_id)
            )
            token_ids = token_ids.astype("<u2" if token_ids.max() < 2**16 else "<u4")
            doc_id_counts[doc_id] += 1
            for start in range(0, len(token_ids), capacity):
                piece = token_ids[start : start + capacity]
                yield doc_id, start, len(piece), len(token_ids), doc_id_counts[
                    doc_id
                ], piece.tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = broadcast_state.value
        for batch in batches:
            for chunk in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
            ):
                if vocabulary.by_word:
                    encoded = encode_by_word(
                        tokenizer, batch["text"][chunk], cache, vocabulary.plain_words
                    )
                else:
                    encoded = _encode(tokenizer, batch["text"][chunk])
                rows = split_into_pieces(batch["doc_id"][chunk].to_pylist(), encoded)
                yield pa.record_batch(list(zip(*rows, strict=True)), _PIECES_SCHEMA)

    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_PIECES_SCHEMA))


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    strings = texts.to_numpy(zero_copy_only=False)
    return pa.array(
        (tokenizer.encode(text, add_special_tokens=False).ids for text in strings),
        _TOKEN_IDS_TYPE,
    )


def _encode_plain_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids, skipping normalization and pre-tokenization for words matching ``_PLAIN_WORD``."""
    model_tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if plain_match := _PLAIN_WORD.fullmatch(word):
            letters, punctuation = plain_match.groups()
            return [
                token.id
                for token in model_tokenize(letters.lower())
                + model_tokenize(punctuation)
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return pa.array(
        map(encode_word, words.to_numpy(zero_copy_only=False)), _TOKEN_IDS_TYPE
    )


def encode_by_word(
    tokenizer: Tokenizer,
    texts: pa.Array,
    cache: dict[str, pa.Array],
    plain_words: bool = False,
) -> pa.ListArray:
    """Encode each text by concatenating its words' token ids. ``cache`` stores the per-word ids across calls."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    dict_encoded = word_lists.flatten().dictionary_encode()
    cached_words = cache.get("words", pa.array([], pa.string()))
    cached_ids = cache.get("ids", pa.array([], _TOKEN_IDS_TYPE))

    dict_indices = pc.index_in(cached_words, dict_encoded.dictionary)
    hit_indices = dict_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(dict_encoded.dictionary)), hit_indices)
    new_words = dict_encoded.dictionary.take(miss_indices)
    new_ids = (_encode_plain_words if plain_words else _encode)(tokenizer, new_words)
    if len(cached_words) < _REMEMBERED_WORDS:
        cache.update(
            words=pa.concat_arrays([cached_words, new_words]),
            ids=pa.concat_arrays([cached_ids, new_ids]),
        )

    dict_order = np.argsort(np.concatenate([hit_indices, miss_indices]))
    ids_per_word = (
        pa.concat_arrays([cached_ids.filter(dict_indices.is_valid()), new_ids])
        .take(dict_order)
        .take(dict_encoded.indices)
    )
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
    )
