"""Per-word tokenization cache for tokenizers whose tokens never cross word boundaries."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORD_BATCH_SIZE = 8192


def set_tokenizer_threads(num_threads: int) -> None:
    """Set the size of the `tokenizers` thread pool, which uses all cores by default.

    The pool size is fixed once the process first uses it.
    """
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()


class WordCache:
    """Cache word encodings up to `size` bytes, with no eviction as frequent words appear early."""

    def __init__(
        self,
        encode: Callable[[list[str]], pa.Array],
        result_type: pa.DataType,
        size: int = 64 << 20,
    ) -> None:
        self._encode, self._room = encode, size
        self._words = [pa.array([], pa.string())]
        self._results = [pa.array([], result_type)]

    def look_up(self, words: pa.StringArray) -> pa.Array:
        """Return each word's encoding. Every call scans the whole cache, so use large batches."""
        dict_array = words.dictionary_encode()
        match_indices = pc.index_in(
            pa.chunked_array(self._words), dict_array.dictionary
        )
        cached_results = pa.chunked_array(self._results).filter(
            match_indices.is_valid()
        )
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)

        results = [self._results[0], *cached_results.chunks]
        for start in range(0, len(miss_indices), _WORD_BATCH_SIZE):
            new_words = dict_array.dictionary.take(
                miss_indices[start : start + _WORD_BATCH_SIZE]
            )
            results.append(self._encode(new_words.to_pylist()))
            if (size := new_words.nbytes + results[-1].nbytes) <= self._room:
                self._room -= size
                self._words.append(new_words)
                self._results.append(results[-1])
        result_indices = np.argsort(np.concatenate([hit_indices, miss_indices])).astype(
            np.int32
        )
        return pa.concat_arrays(results).take(
            result_indices[dict_array.indices.to_numpy()]
        )


def split_into_words(
    data: np.ndarray, is_boundary: np.ndarray, offsets: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split the texts at `offsets` in `data`, returning the words and each text's word offset.

    `is_boundary` indicates, for every byte except the first, whether it starts a word.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1], is_start[offsets] = is_boundary, True
    boundaries = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets.astype(np.int32))


def concat_word_ids(ids: pa.ListArray, word_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-word token ids into one list per text, delimited by `word_offsets`."""
    return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)
