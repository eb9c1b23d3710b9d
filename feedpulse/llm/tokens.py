"""Batch-encode texts with a public tokenizer, encoding each distinct word only once.

Text is split into segments wherever ASCII whitespace follows a non-whitespace character. Tokenizers
with a pre-tokenization step never produce a pre-token that crosses such a boundary, so segments can
be encoded independently and their token ids concatenated.
"""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from feedpulse.llm.batches import split_by_weight
from feedpulse.llm.ragged import Ragged

# Larger batches deduplicate better, as a smaller fraction of their segments is distinct.
ENCODE_BATCH_BYTES = 32 << 20

_BYTES_PER_CALL = 1 << 13
# Contains a segment boundary, so it can never occur inside a segment.
_SEPARATOR = "| "
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARKS = ".,;:!?"
_PLAIN_SEGMENT = f"^(?P<word> ?{_LETTER}+)(?P<marks>[{_MARKS}]*)$"
_VALIDATION_TEXT = "It's 42 words,  isn't it?\n\n Naïve\tcafé!\r\nEnd. "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` file; a bare filename is resolved against ``TOKENIZER_DIR``.

    Raise ``ValueError`` if its tokens cross segment boundaries on the validation text.
    """
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encoder = BatchEncoder(tokenizer_json)
    expected_ids = encoder.tokenizer.encode(
        _VALIDATION_TEXT, add_special_tokens=False
    ).ids
    if encoder.encode(pa.array([_VALIDATION_TEXT])).values.tolist() != expected_ids:
        raise ValueError(
            f"{path} lets tokens reach from a word into the white space after it"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


def segment_offsets(texts: Ragged) -> np.ndarray:
    """Return each segment's start offset in the UTF-8 bytes of ``texts``, plus the end offset."""
    data = texts.values
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class BatchEncoder:
    """A tokenizer wrapper that encodes whole columns without adding special tokens.

    Normalisation and pre-tokenization dominate encoding time. For words of Latin letters they
    reduce to a per-character mapping, so such words are mapped in bulk and passed directly to the
    tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.id_type = (
            np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        )
        self._spellings, self._model = _spellings(self.tokenizer), Tokenizer(
            self.tokenizer.model
        )
        for tokenizer in (self.tokenizer, self._model):
            tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text; a null text gives an empty sequence."""
        text_bytes = Ragged.from_bytes(texts)
        offsets = segment_offsets(text_bytes)
        first_segments = np.searchsorted(offsets, text_bytes.offsets)
        segments = Ragged(text_bytes.values, offsets).to_binary().dictionary_encode()
        ids_by_segment = self._encode_segments(segments.dictionary.view(pa.string()))
        ids = Ragged.from_bytes(ids_by_segment.take(segments.indices), self.id_type)
        return Ragged(ids.values, ids.offsets[first_segments])

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        if self._spellings is None:
            return self._encode_each(self.tokenizer, segments)
        matches = pc.extract_regex(segments, _PLAIN_SEGMENT)
        words, punctuation = (
            pc.struct_field(matches, name) for name in ("word", "marks")
        )
        latin1_bytes = (
            Ragged.from_bytes(words).values.tobytes().decode().encode("latin-1")
        )
        mapped_chars = Ragged.from_bytes(
            self._spellings.take(np.frombuffer(latin1_bytes, np.uint8))
        )
        word_ends = np.cumsum(pc.utf8_length(words).fill_null(0).to_numpy())
        mapped_words = Ragged(
            mapped_chars.values, mapped_chars.offsets[np.append(0, word_ends)]
        ).to_binary()
        return pc.binary_join_element_wise(
            self._encode_each(self._model, mapped_words.view(pa.string())),
            self._encode_each(self.tokenizer, pc.coalesce(punctuation, segments)),
            b"",
        )

    def _encode_each(self, tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as bytes, batching hundreds per call with a separator token."""
        dict_array = texts.dictionary_encode()
        id_chunks = [np.empty(0, np.uint32)]
        delimited = Ragged.from_bytes(
            pc.binary_join_element_wise(dict_array.dictionary, _SEPARATOR, "")
        )
        for start, stop in split_by_weight(delimited.sizes, _BYTES_PER_CALL):
            text = (
                delimited.values[delimited.offsets[start] : delimited.offsets[stop]]
                .tobytes()
                .decode()
            )
            (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
        ids_by_text = Ragged(
            ids.astype(self.id_type), np.append(0, np.flatnonzero(is_separator) + 1)
        )
        return ids_by_text.where(~is_separator).to_binary().take(dict_array.indices)


def _spellings(tokenizer: Tokenizer) -> pa.Array | None:
    """Return the pre-tokenized form of each Latin letter and a leading space, by Latin-1 code.

    Return ``None`` if the tokenizer splits words of Latin letters, maps letters depending on their
    context, or has added tokens that could occur inside such a word.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = re.findall(_LETTER, bytes(range(256)).decode("latin-1"))
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(
        set(text) <= {" ", *letters, *_MARKS} for text in added_tokens
    ):
        return None
    char_map = {letter: "".join(pre_tokenize(letter)) for letter in letters}
    char_map[" "] = "".join(pre_tokenize(" a")).removesuffix(char_map["a"])
    probe = " " + "".join(letters * 2)
    if pre_tokenize(probe + _MARKS) != [
        "".join(map(char_map.get, probe)),
        *pre_tokenize(_MARKS),
    ]:
        return None
    return pa.array([char_map.get(chr(code), "") for code in range(256)])
