"""Word tokenization for the semantic operators: lowercases text and strips punctuation."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phaselens.llm.arrays import sizes_to_offsets
from phaselens.llm.batches import values

# Replace ASCII punctuation with a translation table first, so the regex has fewer matches to process.
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_IDEOGRAPH_OR_PUNCTUATION = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pM\pN ]+"


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. Text `i` is `codes[offsets[i]:offsets[i + 1]]`, as indices into `vocabulary`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.StringArray

    def coded_by(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Re-encode the tokens with another vocabulary. Out-of-vocabulary tokens map to `len(vocabulary)`."""
        return values(
            pc.index_in(self.vocabulary, vocabulary).fill_null(len(vocabulary))
        )[self.codes]

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each given position in `codes`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def tokenize_words(contents: Iterable[bytes]) -> TokenizedTexts:
    """Split UTF-8 texts into lowercase alphanumeric tokens. Each Chinese or Japanese character is its own token."""
    texts = pa.array(
        [
            text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace")
            for text in contents
        ],
        pa.string(),
    )
    tokens = pc.split_pattern(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _IDEOGRAPH_OR_PUNCTUATION, r" \1 "
        ),
        " ",
    )
    nonempty_indices = np.flatnonzero(values(pc.binary_length(tokens.values)))
    encoded = tokens.values.dictionary_encode()
    return TokenizedTexts(
        values(encoded.indices)[nonempty_indices],
        np.searchsorted(nonempty_indices, values(tokens.offsets)),
        encoded.dictionary,
    )


def concat_tokenized(batches: Sequence[TokenizedTexts]) -> TokenizedTexts:
    """Concatenate tokenized batches using a shared vocabulary. Tokenizing in batches uses far less memory."""
    vocabulary = pa.concat_arrays([batch.vocabulary for batch in batches]).unique()
    codes = np.concatenate([batch.coded_by(vocabulary) for batch in batches])
    return TokenizedTexts(
        codes,
        sizes_to_offsets(np.concatenate([np.diff(batch.offsets) for batch in batches])),
        vocabulary,
    )
