"""Token ids of whole texts, for the work inside one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from watchfloor.llm.arrays import lengths_to_bounds, chunk_slices, concat_ranges

TOKEN_DTYPE = np.dtype("<u4")

_SPACE_BYTE = 0x20
# The bytes that start white space beyond ASCII in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SEGMENTS_PER_CALL = 1000
_CHUNKS_PER_LOOKUP = 4
_MAX_CACHE_BYTES = 8 << 20


class Encoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A plain byte-level tokenizer never joins anything to a following space that starts a word. So
    texts are cut there into segments, and each distinct segment is encoded once and remembered.
    Any other tokenizer gets the whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added = tokenizer.get_added_tokens_decoder()
        splitter = tokenizer.pre_tokenizer
        self._cuts_at_spaces = (
            tokenizer.normalizer is None
            and isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added.values()
            )
        )

        self._starts_word = np.arange(256) > _SPACE_BYTE
        added_leads = (token.content.encode()[0] for token in added.values())
        self._starts_word[[*_UNICODE_SPACE_LEAD_BYTES, *added_leads]] = False
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added)] = [
            len(t.content.encode()) for t in added.values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield slices that cover the texts, none null, each with the ragged array of its ids."""
        slices = chunk_slices(texts)
        if not self._cuts_at_spaces:
            for rows in slices:
                ids, counts = self._encode_each(texts[rows].to_pylist())
                yield rows, ids, lengths_to_bounds(counts)
            return
        for first in range(0, len(slices), _CHUNKS_PER_LOOKUP):
            group = slices[first : first + _CHUNKS_PER_LOOKUP]
            segments, text_bounds = zip(
                *(self._segments(texts[rows]) for rows in group)
            )
            places = np.split(
                self._look_up(segments), np.cumsum(list(map(len, segments)))[:-1]
            )
            for rows, place, bounds in zip(group, places, text_bounds):
                starts = self._bounds[place]
                counts = self._bounds[place + 1] - starts
                yield rows, self._ids[concat_ranges(starts, counts)], lengths_to_bounds(
                    counts
                )[bounds]

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._bounds = np.empty(0, dtype=TOKEN_DTYPE), np.zeros(
            1, dtype=np.int64
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The segments of all texts, sharing their bytes, and the bounds of each text's."""
        texts = pa.concat_arrays([texts.cast(pa.string())])
        edges = lengths_to_bounds(pc.binary_length(texts).to_numpy())
        data = texts.buffers()[2]
        content = np.frombuffer(data, np.uint8, count=edges[-1])
        spaces = np.flatnonzero(content[:-1] == _SPACE_BYTE)
        is_cut = np.zeros(len(content) + 1, dtype=bool)
        is_cut[spaces] = self._starts_word[content[spaces + 1]]
        is_cut[edges - 1] = False
        is_cut[edges] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        segments = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)
        return segments, np.searchsorted(cuts, edges)

    def _look_up(self, segments: tuple[pa.Array, ...]) -> np.ndarray:
        """The place of each segment among the remembered ones, after learning the new ones."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        remembered = len(self._known)
        encoded = pa.concat_arrays([self._known, *segments]).dictionary_encode()
        new = encoded.dictionary[remembered:]

        # Segments that start a word can be encoded end to end; the first of a text may not.
        joins = np.asarray(pc.match_substring_regex(new, r"^ [\pL\pN]"))
        joined_ids, joined_counts = self._encode_joined(new.filter(joins))
        single_ids, single_counts = self._encode_each(new.filter(~joins).to_pylist())
        counts = np.concatenate([joined_counts, single_counts])
        order = np.argsort(np.argsort(~joins, kind="stable"))
        places = concat_ranges(lengths_to_bounds(counts)[order], counts[order])

        self._known = encoded.dictionary
        self._ids = np.append(
            self._ids, np.concatenate([joined_ids, single_ids])[places]
        )
        self._bounds = np.append(
            self._bounds, self._bounds[-1] + np.cumsum(counts[order])
        )
        return encoded.indices[remembered:].to_numpy()

    def _encode_joined(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many segments per call, and part the ids again by the bytes that they spell."""
        calls = np.append(
            np.arange(0, len(segments), _SEGMENTS_PER_CALL), len(segments)
        )
        lines = pc.binary_join(pa.LargeListArray.from_arrays(calls, segments), "")
        ids, _ = self._encode_each(lines.to_pylist())
        edges = lengths_to_bounds(pc.binary_length(segments).to_numpy())
        return ids, np.diff(
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), edges)
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # One text per call keeps the tokenizer on this task's core.
        encode = self._tokenizer.encode_batch_fast
        rows = [
            np.array(encode([text], add_special_tokens=False)[0].ids, TOKEN_DTYPE)
            for text in texts
        ]
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        return np.concatenate([np.empty(0, dtype=TOKEN_DTYPE), *rows]), counts
