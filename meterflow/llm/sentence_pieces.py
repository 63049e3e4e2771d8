"""Column functions for SentencePiece BPE encoding and decoding, vectorized over flat arrays.

The ``sentencepiece`` library is only used to load and validate the model. Models must be BPE with
byte fallback and no normalisation other than marking spaces, as is true of most language models.
"""

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.llm.batches import (
    SLICE_BYTES,
    PerWorker,
    iter_document_slices,
    map_arrow_batches,
    map_texts,
)
from meterflow.llm.documents import sanitize_text
from meterflow.llm.merging import MergeTable, merge_words
from meterflow.llm.ragged import Ragged, lengths_to_offsets, iter_chunk_bounds
from meterflow.llm.word_cache import WordCache, are_never_split

SPACE_MARK = "▁"

_PROBE_TEXT = "  Unbelievably,\tthe ＷＩＤＥ ﬁeld's 12345 années… 梦 \U0001f9ea\n"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(text: Column | str, model_path: str) -> Column:
    """Encode each full text as ``array<int>`` token ids, without BOS/EOS ids or sampling.

    Null or empty text produces an empty array.
    """
    encoder = PerWorker(PieceEncoder, Path(model_path).read_bytes())

    def encode(texts: Ragged) -> pa.Array:
        return encoder.get().encode(texts).to_lists()

    return map_texts(text, "array<int>", encode)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. A null or empty array produces an empty string.

    As in ``sentencepiece``, control ids produce no output and each invalid UTF-8 byte becomes
    U+FFFD. Null or out-of-vocabulary ids are decoded as the unknown piece.
    """
    decoder = PerWorker(PieceDecoder, Path(model_path).read_bytes())

    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        rows = Ragged(
            id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )
        chunks = (
            rows.between(*bounds)
            for bounds in iter_chunk_bounds(rows.offsets, SLICE_BYTES // 4)
        )
        return pa.concat_arrays([decoder.get().decode(chunk) for chunk in chunks])

    return F.arrow_udf(decode, "string")(ids)


def encode_and_decode(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and ``decoded`` text, as seen by a model.

    Results match ``encode_pieces`` and ``decode_pieces`` for every row, regardless of ``doc_id``.
    Chaining those would need two Python workers per task, each holding a full batch; this uses one
    worker and streams its output in slices. Other columns are dropped.
    """
    model_proto = Path(model_path).read_bytes()
    encoder = PerWorker(PieceEncoder, model_proto)
    decoder = PerWorker(PieceDecoder, model_proto)

    def round_trip_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_document_slices(batches):
            ids = encoder.get().encode(texts)
            columns = [doc_ids, ids.to_lists(), decoder.get().decode(ids)]
            yield pa.record_batch(columns, names=["doc_id", "ids", "decoded"])

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return map_arrow_batches(
        texts_df, round_trip_batches, "doc_id long, ids array<int>, decoded string"
    )


def _byte_ids(model: SentencePieceProcessor) -> list[int]:
    ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(model.is_byte(ids)):
        raise ValueError("Only SentencePiece models with byte fallback are supported.")
    return ids


class PieceEncoder:
    """BPE encoder that splits each word into characters and merges pairs in piece score order."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self._byte_ids = np.array(_byte_ids(model), np.int32)
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }

        # Two pieces merge if their concatenation is in the vocabulary; equal scores share a rank.
        _, ranks = np.unique(
            -np.array(model.get_score([*vocab.values()])), return_inverse=True
        )
        self._table = MergeTable(
            {
                (vocab[text[:split]], vocab[text[split:]]): (rank, piece_id)
                for (text, piece_id), rank in zip(vocab.items(), ranks.tolist())
                for split in range(1, len(text))
                if text[:split] in vocab and text[split:] in vocab
            }
        )

        self._character_ids = np.full(0x110000, -1, np.int32)
        for text, piece_id in vocab.items():
            if len(text) == 1:
                self._character_ids[ord(text)] = piece_id
        self._character_ids[ord(SPACE_MARK)] = self._character_ids[ord(" ")]
        self._cache = WordCache(self._merge)

        probe_ids = self.encode(Ragged.from_bytes([_PROBE_TEXT])).values.tolist()
        if not are_never_split(list(vocab)) or probe_ids != model.encode(_PROBE_TEXT):
            raise ValueError(
                "Only BPE models that keep text unnormalised are supported."
            )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as token ids, prepending a space (dummy prefix) to non-empty texts."""
        non_empty = texts.lengths > 0
        prefixed = np.insert(texts.values, texts.offsets[:-1][non_empty], ord(" "))
        return self._cache.encode(
            Ragged(prefixed, lengths_to_offsets(texts.lengths + non_empty))
        )

    def _merge(self, words: Ragged) -> Ragged:
        """Apply BPE merges. Unknown characters fall back to byte pieces, which never merge."""
        is_lead_byte = words.values & 0xC0 != 0x80
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        piece_ids = self._character_ids[code_points][np.cumsum(is_lead_byte) - 1]
        symbols = np.where(piece_ids < 0, self._byte_ids[words.values], piece_ids)
        return merge_words(
            Ragged(symbols, words.offsets).keep(is_lead_byte | (piece_ids < 0)),
            self._table,
        )


class PieceDecoder:
    """Decoder that maps token ids to bytes using a lookup table.

    The table stores every piece twice. The second copy is used for the first piece of a text and
    omits the leading space added during encoding.
    """

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self._size = model.get_piece_size()
        self._unknown = model.unk_id()
        all_ids = list(range(self._size))
        self._is_control = np.array(model.is_control(all_ids))
        overrides = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(_byte_ids(model))
        }
        overrides |= dict.fromkeys(np.flatnonzero(self._is_control).tolist(), b"")
        overrides[self._unknown] = model.decode([self._unknown]).encode()
        self._bytes = Ragged.from_bytes(
            [
                overrides.get(
                    piece_id,
                    text.removeprefix(prefix).replace(SPACE_MARK, " ").encode(),
                )
                for prefix in ("", SPACE_MARK)
                for piece_id, text in enumerate(model.id_to_piece(all_ids))
            ]
        )

    def decode(self, rows: Ragged) -> pa.Array:
        ids = np.where(
            (rows.values >= 0) & (rows.values < self._size), rows.values, self._unknown
        )
        is_control = self._is_control[ids]
        text_positions = Ragged(np.arange(len(ids)), rows.offsets).keep(~is_control)
        ids[
            text_positions.values[
                text_positions.offsets[:-1][text_positions.lengths > 0]
            ]
        ] += self._size

        # A multi-byte character cannot span a text boundary or a control id.
        segment_offsets = np.union1d(rows.offsets, np.flatnonzero(is_control))
        segments = _replace_invalid_utf8(self._bytes.take(ids).join(segment_offsets))
        return (
            segments.join(np.searchsorted(segment_offsets, rows.offsets))
            .to_binary()
            .view(pa.string())
        )


def _replace_invalid_utf8(texts: Ragged) -> Ragged:
    """Replace each byte that is not part of a valid UTF-8 sequence with U+FFFD."""
    raw = texts.to_binary()
    try:
        raw.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in raw.to_pylist())
        return Ragged.from_bytes([_ESCAPED_BYTE.sub("�", text) for text in escaped])
    return texts
