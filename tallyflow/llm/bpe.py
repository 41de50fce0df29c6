"""Speculative byte-pair encoding: tokenize by greedy longest match, verify, and fall back to exact merging on failure.

A token sequence is a word's BPE encoding if and only if each token encodes to itself and no merge across two
adjacent tokens takes priority over the merges that build them. Both checks are vectorized.
"""

from __future__ import annotations

import heapq
import json
import re
import string
from collections.abc import Sequence
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tallyflow.functions.columns import column
from tallyflow.llm.arrays import (
    PackedTexts,
    list_column,
    counts_to_offsets,
    concat_ranges,
)
from tallyflow.llm.tasks import with_text_columns

_NO_MERGE_RANK = 1 << 30
_LONG_WORD = 64
_CACHE_BYTES = 6 << 20
_SLICE_BYTES = 1 << 19
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

# Byte-level alphabet: printable Latin-1 bytes map to themselves, and the rest map to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE}
_CHAR_TO_BYTE |= {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

Ragged = tuple[np.ndarray, np.ndarray]


class MergeRules:
    """BPE merge rules, applied to a batch of words represented as (symbols, offsets)."""

    def __init__(self, rules: np.ndarray, size: int):
        self.size = size
        left, right, self.result = rules.T
        self.pairs = left * size + right
        self.rank = np.full(size, -1)
        self.rank[self.result[::-1]] = np.arange(len(rules))[::-1]
        self.left, self.right = left[self.rank], right[self.rank]
        self.edges, self.token_at = self._trie(self._self_encoding())

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _edge_index(self) -> pd.Index:
        return pd.Index(self.edges)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), range(len(self.pairs))))

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> Ragged:
        tokens, positions = self.propose(symbols, offsets)
        word_idx = np.searchsorted(offsets, positions, "right") - 1
        pair_starts = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_idx[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        # Store each token at the position of its first symbol to keep greedy and fallback results in order.
        output = np.full(len(symbols), -1)
        output[positions[~failed[word_idx]]] = tokens[~failed[word_idx]]
        lengths = np.diff(offsets)
        failed_short = failed & (lengths <= _LONG_WORD)
        self._merge_together(
            symbols, offsets[:-1][failed_short], lengths[failed_short], output
        )
        for long_idx in np.flatnonzero(failed & ~failed_short):
            span = slice(offsets[long_idx], offsets[long_idx + 1])
            output[span] = self._merge_by_heap(symbols[span].tolist())
        positions = np.flatnonzero(output >= 0)
        return output[positions], np.searchsorted(positions, offsets)

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens and their start positions."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        token = symbols.copy()
        end = np.arange(1, len(symbols) + 1)
        start = np.flatnonzero(end < word_end)
        node, pos = symbols[start], start + 1
        while len(start):
            edge = self._edge_index.get_indexer(node * self.size + symbols[pos])
            start = start[edge >= 0]
            pos = pos[edge >= 0] + 1
            node = edge[edge >= 0] + self.size
            is_token = self.token_at[node] >= 0
            token[start[is_token]], end[start[is_token]] = (
                self.token_at[node[is_token]],
                pos[is_token],
            )
            active = pos < word_end[start]
            start = start[active]
            pos = pos[active]
            node = node[active]

        selected = np.zeros(len(symbols), bool)
        pos = offsets[:-1][np.diff(offsets) > 0]
        while len(pos):
            selected[pos] = True
            pos = end[pos][end[pos] < word_end[pos]]
        return token[selected], np.flatnonzero(selected)

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below `rank_limit`.

        Each iteration undoes the most recent merge on either side. The pair at the boundary must not have
        a rule that applies before that merge. Rank ties are resolved leftmost first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.broadcast_to(rank_limit, len(left))
        while len(pair_idx):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            active = ~crosses_boundary & (
                (self.rank[left] >= 0) | (self.rank[right] >= 0)
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            undo_left = self.rank[left] > self.rank[right]
            rank_limit = np.where(undo_left, self.rank[left], self.rank[right] + 1)
            left, right = np.where(
                undo_left, [self.right[left], right], [left, self.left[right]]
            )
        return is_compatible

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pair_index.get_indexer(left * self.size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _self_encoding(self) -> np.ndarray:
        """Return the merged tokens that encode to themselves, sorted by merge rank."""
        tokens = np.flatnonzero(self.rank >= 0)
        tokens = tokens[
            np.maximum(self.rank[self.left[tokens]], self.rank[self.right[tokens]])
            < self.rank[tokens]
        ]
        is_valid = self.rank < 0
        while len(
            ready := tokens[is_valid[self.left[tokens]] & is_valid[self.right[tokens]]]
        ):
            is_valid[ready] = self.compatible(
                self.left[ready], self.right[ready], self.rank[ready]
            )
            tokens = np.setdiff1d(tokens, ready)
        tokens = np.flatnonzero(is_valid & (self.rank >= 0))
        return tokens[np.argsort(self.rank[tokens])]

    def _trie(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build a trie and return its edges, encoded as `node * size + symbol`, and the token at each node.

        Top-level nodes use their symbol's id. All other nodes use `size` plus the index of their incoming edge.
        """
        edges: dict[int, int] = {}
        token_symbols, token_nodes = {}, {}
        for token, left, right in zip(
            tokens.tolist(), self.left[tokens].tolist(), self.right[tokens].tolist()
        ):
            node = token_nodes.get(left, left)
            suffix = token_symbols.get(right, (right,))
            for symbol in suffix:
                node = edges.setdefault(
                    node * self.size + symbol, self.size + len(edges)
                )
            token_symbols[token], token_nodes[token] = (
                token_symbols.get(left, (left,)) + suffix,
                node,
            )
        node_tokens = np.full(self.size + len(edges), -1)
        node_tokens[list(token_nodes.values())] = list(token_nodes)
        return np.array(list(edges), np.int64), node_tokens

    def _merge_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        output: np.ndarray,
    ) -> None:
        """Run exact BPE on short words into `output`. Each pass applies every word's lowest-ranked merge, leftmost first."""
        positions = concat_ranges(starts, lengths)
        tokens = symbols[positions]
        while len(lengths):
            offsets = counts_to_offsets(lengths)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            rank, merge_idx = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1]),
                1 << 32,
            )
            has_merge = rank < _NO_MERGE_RANK
            active = np.repeat(has_merge, lengths)
            output[positions[~active]] = tokens[~active]
            tokens[merge_idx[has_merge]] = self.result[rank[has_merge]]
            active[merge_idx[has_merge] + 1] = False
            tokens = tokens[active]
            positions = positions[active]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Run exact BPE on one long word in O(n log n). Symbols merged into the preceding token are set to -1."""
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))

        def get_rank(pos: int) -> int | None:
            if pos >= 0 and tokens[pos] >= 0 and next_pos[pos] < len(tokens):
                return self._rank_of_pair.get(
                    tokens[pos] * self.size + tokens[next_pos[pos]]
                )
            return None

        heap = sorted(
            (rank, pos)
            for pos in range(len(tokens))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self.result[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return tokens


class BpeTokenizer:
    """Byte-level BPE tokenizer loaded from a `tokenizers` file. That library only normalizes and pre-tokenizes.

    Texts are split before a space that starts a word and between an ASCII letter and punctuation, and each
    distinct piece is encoded once per task. The file's pre-tokenizer must also split there, as the common ones do.
    Truncation, padding and post-processing are not applied. Added tokens in a text are recognized.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or decoder not in (None, "ByteLevel")
            or any(
                char + ending not in vocabulary
                for char in _CHAR_TO_BYTE
                for ending in ("", suffix)
            )
            or any(
                token[flag]
                for token in spec["added_tokens"]
                for flag in ("lstrip", "rstrip", "single_word")
            )
            or any(" " in token["content"] for token in spec["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.added.values()]) + 1
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.merges = MergeRules(
            np.array([[vocabulary[part] for part in (a, b, a + b)] for a, b in rules]),
            size,
        )
        # Symbol ids indexed by code point: row 0 for within a word, row 1 for the end of a word.
        self.symbols = np.zeros((2, ord(max(_CHAR_TO_BYTE)) + 1), np.int64)
        for char in _CHAR_TO_BYTE:
            self.symbols[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]

        token_bytes = [b""] * size
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token)) if decoder else token.encode()
            )
        for token, token_id in self.added.items():
            token_bytes[token_id] = token.encode()
        self.spellings = pa.array(token_bytes)
        self.joiner = b"" if decoder else b" "
        self.closing = np.zeros(256, bool)
        self.closing[
            [
                ord(char)
                for char in set(string.punctuation + "\n") - set("".join(self.added))
            ]
        ] = True
        splitter_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self.splitter = Tokenizer.from_str(json.dumps(splitter_spec))
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: PackedTexts) -> pa.Array:
        data, next_bytes = texts.data, texts.data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        next_is_visible = ((next_bytes > 32) & (next_bytes < 127)) | (
            (next_bytes > 0xC2) & (next_bytes < 0xE0)
        )
        is_boundary[: len(next_bytes)] = (data[:-1] == 32) & next_is_visible
        is_boundary[1 : len(data)] |= (
            (data[:-1] | 32) - np.uint8(97) < 26
        ) & self.closing[next_bytes]
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = PackedTexts(data, bounds).column().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()

        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        cache_misses = [piece for piece in distinct if piece not in self._cache]
        self._cache.update(zip(cache_misses, self._encode_pieces(cache_misses)))
        self._cached_bytes += sum(map(len, cache_misses)) + 10 * len(cache_misses)

        packed = PackedTexts.of(
            pa.array([self._cache[piece] for piece in distinct], pa.binary()).take(
                pieces.indices
            )
        )
        return list_column(
            packed.data.view(np.int32),
            packed.offsets[np.searchsorted(bounds, texts.offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        valid_idx = np.flatnonzero((ids >= 0) & (ids < len(self.spellings)))
        tokens = list_column(
            self.spellings.take(ids[valid_idx]), np.searchsorted(valid_idx, offsets)
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(tokens, self.joiner).to_pylist()
        ]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's token ids as packed 32-bit integers."""
        normalize = (
            self.splitter.normalizer.normalize_str if self.splitter.normalizer else str
        )
        pre_tokenize = self.splitter.pre_tokenizer.pre_tokenize_str
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})"
        )
        words, piece_offsets = [], [0]
        for piece in pieces:
            for part in added_pattern.split(piece.decode(errors="replace")):
                if part in self.added:
                    words.append(self.added[part])
                else:
                    words.extend(map(itemgetter(0), pre_tokenize(normalize(part))))
            piece_offsets.append(len(words))

        codes, distinct = pd.factorize(np.array(words, object))
        word_strings = ["!" if isinstance(word, int) else word for word in distinct]
        offsets = counts_to_offsets([len(word) for word in word_strings])
        code_points = np.frombuffer(
            "".join(word_strings).encode("utf-32-le"), np.uint32
        )
        symbols = self.symbols[0, code_points]
        symbols[offsets[1:] - 1] = self.symbols[1, code_points[offsets[1:] - 1]]
        added_idx = np.flatnonzero([isinstance(word, int) for word in distinct])
        symbols[offsets[added_idx]] = distinct[added_idx]

        tokens, offsets = self.merges.encode(symbols, offsets)
        sizes = np.diff(offsets)[codes]
        ids = tokens[concat_ranges(offsets[codes], sizes)].astype(np.int32)
        return (
            PackedTexts(ids.view(np.uint8), 4 * counts_to_offsets(sizes)[piece_offsets])
            .column()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def encode_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    decoded: bool = False,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text and return the `keep` columns (default: all) plus `token_ids`.

    Null or empty texts produce no tokens. If `decoded` is set, the ids are decoded into `decoded_text` in the
    same pass. Rows are processed independently, without a shuffle. Even a very long text is encoded in full
    by a single task.
    """

    def encode(texts: PackedTexts) -> list:
        ids = tokenizer.encode(texts)
        return (
            [ids, tokenizer.decode(ids.values.to_numpy(), ids.offsets.to_numpy())]
            if decoded
            else [ids]
        )

    schema = "token_ids array<int>" + ", decoded_text string" * decoded
    return with_text_columns(docs, column(text_col), encode, schema, keep, _SLICE_BYTES)


def decode_documents(
    docs: DataFrame, tokenizer: BpeTokenizer, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add `decoded_text`. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pa.array(
            tokenizer.decode(ids.flatten().fill_null(-1).to_numpy(), offsets),
            pa.string(),
        )

    return docs.withColumn("decoded_text", decode(column(ids_col)))
