"""Encode documents as SentencePiece ids and decode them back to text, without a shuffle.

The sentencepiece library is only used to load the model and normalize text. `piece_lattice` handles segmentation.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from phaselens.llm.arrays import sizes_to_offsets
from phaselens.llm.batches import map_batches, values
from phaselens.llm.corpus import to_keyed_documents, select_and_cast
from phaselens.llm.piece_lattice import Segmenter
from phaselens.llm.piece_model import PieceModel

# Encoding uses roughly 40x the batch size in memory.
_BATCH_BYTES = 2 << 20
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row and return `doc_id`, piece `ids`, `n_tokens` and `lossless` (whether the text round-trips).

    No BOS or EOS tokens are added. Null and empty texts produce no pieces, and duplicate rows get identical results.
    Encoding is lossy if normalization changes the text or the model has no piece for part of it. U+2581 is always
    treated as a space. Exact ties between unigram paths go to the path with the longer last piece, whereas the
    sentencepiece library's choice depends on floating-point rounding.
    """
    segmenter = Segmenter(model)
    decoder = _Decoder(model)

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = segmenter.encode(values(batch["content"]))
        return [
            batch["doc_id"],
            ids,
            ids.value_lengths(),
            pc.equal(decoder.spell_out(ids), batch["content"]),
        ]

    texts = to_keyed_documents(documents).select("doc_id", "content")
    return map_batches(
        texts,
        encode_batch,
        "ids array<int>, n_tokens bigint, lossless boolean",
        ["doc_id"],
        _BATCH_BYTES,
    )


def decode_documents(encoded_docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the piece `ids` of each row and return `doc_id` and `text`.

    A null list is treated as empty. Null and out-of-vocabulary ids decode to the unknown piece, and control pieces
    are omitted. Each byte piece that is not part of a valid UTF-8 character is replaced with U+FFFD.
    """
    decoder = _Decoder(model)

    def decode_batch(batch: pa.RecordBatch) -> list:
        contents = values(decoder.spell_out(batch["ids"]))
        return [batch["doc_id"], [_decode_utf8(content) for content in contents]]

    return map_batches(
        select_and_cast(encoded_docs, doc_id="bigint", ids="array<bigint>"),
        decode_batch,
        "text string",
        ["doc_id"],
    )


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._unknown_id = model.unknown_id
        # Each piece has a second surface form for the start of a text, without the prefix space added by encoding.
        initial_surfaces = list(model.surfaces)
        if model.adds_prefix:
            for surface, piece_id in model.ids.items():
                initial_surfaces[piece_id] = surface.removeprefix(b" ")
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])

    def spell_out(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes."""
        vocab_size = len(self._is_visible)
        offsets = sizes_to_offsets(values(id_lists.value_lengths().fill_null(0)))
        ids = values(id_lists.flatten().fill_null(-1))
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        visible_positions = np.flatnonzero(self._is_visible[ids])
        first_indices = np.unique(np.searchsorted(visible_positions, offsets))
        ids[
            visible_positions[first_indices[first_indices < len(visible_positions)]]
        ] += vocab_size
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
