"""Normalization, pre-tokenization, merging and decoding for a word-level BPE tokenizer file."""

import heapq
import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from arenamart.llm.arrays import (
    lookup_sorted,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_list_array,
)

# The tokenizer settings that this module implements.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Latin, Cyrillic, common punctuation and Han are already in NFC and lowercase identically in every Unicode version.
_NEEDS_NORMALIZER = re.compile(r"[^\x00-˿Ѐ-џ‐-‧一-龥]")

_UNSEEN, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)

# Longer words are merged one at a time using a heap.
_SHORT_WORD_BYTES = 48


class BpeVocabulary:
    """A lowercasing, byte-level BPE vocabulary with an end-of-word suffix, loaded from `tokenizers` JSON."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = model["vocab"]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        byte_chars = _bytes_to_unicode()
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + model["end_of_word_suffix"]] for char in byte_chars], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._no_merge = len(merges)
        self._pairs, self._pair_ranks = np.sort(pairs), np.append(
            pairs.argsort(), self._no_merge
        ).astype(np.int32)
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._text_rules = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalized UTF-8 words of all texts and the word count per text. A special token is one word."""
        content, text_offsets, special_spans = self._normalize(texts)
        data = np.frombuffer(content, np.uint8)
        char_classes = self._byte_kinds(content)
        is_word_start = run_start_mask(char_classes) | (char_classes == _NUMBER) & (
            data & 0xC0 != 0x80
        )
        contraction_spans = [
            match.span()
            for match in _CONTRACTION.finditer(content)
            if is_word_start[match.start()]
        ]
        for start, end in contraction_spans + special_spans:
            is_word_start[start + 1 : end], is_word_start[end] = False, True
        (starts,) = is_word_start.nonzero()
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(data))),
            pa.py_buffer(content),
        ]
        is_word = char_classes.take(starts) != _SPACE
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).filter(
            is_word
        )
        return words, np.diff(np.searchsorted(starts[is_word], text_offsets))

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word's bytes to token ids by repeatedly merging the lowest-ranked pair, leftmost first."""
        data, offsets = get_string_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        for token, token_id in self._special_ids.items():
            is_token = pc.equal(words, pa.scalar(token.encode(), words.type)).to_numpy(
                zero_copy_only=False
            )
            symbols[starts[is_token]], lengths[is_token] = token_id, 1

        (long_word_indices,) = (lengths > _SHORT_WORD_BYTES).nonzero()
        lengths = self._merge_short(symbols, starts, lengths)
        for index in long_word_indices:
            merged = self._merge_long(
                symbols[offsets[index] : offsets[index + 1]].tolist()
            )
            symbols[starts[index] : starts[index] + len(merged)], lengths[index] = (
                merged,
                len(merged),
            )
        return to_list_array(symbols[concat_ranges(starts, lengths)], lengths)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        if tokens.null_count:
            lengths = np.diff(
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    lengths_to_offsets(lengths)
                ]
            )
        return pc.binary_join(to_list_array(tokens.drop_null(), lengths), " ")

    def _normalize(
        self, texts: pa.Array
    ) -> tuple[bytes, list[int], list[tuple[int, int]]]:
        """Return the normalized texts as one space-separated buffer, their offsets and the special token spans."""
        content = bytearray()
        text_offsets = [0]
        special_spans = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            for part in self._special_pattern.split(text.decode(errors="replace")):
                if part in self._special_ids:
                    special_spans.append(
                        (len(content), len(content) + len(part.encode()))
                    )
                elif part.isascii() or not _NEEDS_NORMALIZER.search(part):
                    part = part.lower()
                else:
                    part = self._rules.normalizer.normalize_str(part)
                content += part.encode() + b" "
            text_offsets.append(len(content))
        return bytes(content), text_offsets, special_spans

    def _byte_kinds(self, content: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(content.translate(self._kinds_of(np.arange(256)).tobytes())),
            np.uint8,
        )
        data = np.frombuffer(content, np.uint8)
        (non_ascii,) = (data >= 0x80).nonzero()
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify and cache code points using the tokenizer's own pattern, since Unicode versions can differ."""
        for code_point in set(
            code_points[self._kinds.take(code_points) == _UNSEEN].tolist()
        ):
            pieces = self._rules.pre_tokenizer.pre_tokenize_str(
                f"a{chr(code_point) * 2}a"
            )
            self._kinds[code_point] = {1: _LETTER, 2: _SPACE, 3: _OTHER, 4: _NUMBER}[
                len(pieces)
            ]
        return self._kinds.take(code_points)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to the short words in place and return the new lengths.

        Words with the same number of remaining symbols form a matrix, and each step applies one merge to every row.
        """
        max_width = int(lengths[lengths <= _SHORT_WORD_BYTES].max(initial=1))
        words, rows, ranks = (
            starts[:0],
            np.zeros((0, max_width), np.int32),
            np.zeros((0, max_width - 1), np.int32),
        )
        merged_lengths = lengths.copy()
        for width in range(max_width, 1, -1):
            (new_words,) = (lengths == width).nonzero()
            new_rows = symbols[starts[new_words, None] + np.arange(width)]
            words, rows = np.append(words, new_words), np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])])

            merge_pos = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(merge_pos)), merge_pos]
            done = rank == self._no_merge
            (
                symbols[starts[words[done], None] + np.arange(width)],
                merged_lengths[words[done]],
            ) = (rows[done], width)
            words, rows, ranks, merge_pos, rank = (
                array.compress(~done, axis=0)
                for array in (words, rows, ranks, merge_pos, rank)
            )

            is_before = np.arange(width - 1) < merge_pos[:, None]
            rows = np.where(is_before, rows[:, :-1], rows[:, 1:])
            ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows[np.arange(len(merge_pos)), merge_pos] = self._merged_ids[rank]
            for pair_pos in (merge_pos - 1, merge_pos):
                (row,) = ((pair_pos >= 0) & (pair_pos < width - 2)).nonzero()
                ranks[row, pair_pos[row]] = self._ranks(
                    rows[row, pair_pos[row]], rows[row, pair_pos[row] + 1]
                )
        symbols[starts[words]], merged_lengths[words] = rows[:, 0], 1
        return merged_lengths

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one word using a linked list. -1 marks removed symbols and the sentinel at either end."""
        symbols = [*symbols, -1]
        next_pos = [*range(1, len(symbols)), -1]
        prev_pos = list(range(-1, len(symbols) - 1))

        def rank_at(pos: int) -> int:
            return self._rank_of_pair.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], self._no_merge
            )

        heap = sorted((rank_at(pos), pos) for pos in range(len(symbols)))
        while heap[0][0] != self._no_merge:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = int(self._merged_ids[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return [symbol for symbol in symbols if symbol >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            lookup_sorted(self._pairs, left.astype(np.int64) << 32 | right)
        ]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(
            zip(self._pairs.tolist(), self._pair_ranks[:-1].tolist(), strict=True)
        )

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        tokens = sorted(self._special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, tokens)) or '(?!)'})")

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._text_rules)

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNSEEN, np.uint8)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and config["decoder"] is None
        and model.get("end_of_word_suffix")
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only lower-casing, byte-level BPE tokenizers with word ends and no decoder are supported."
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise a code point from U+0100 upward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]
