"""Byte-level BPE encoding and decoding by merge replay.

Each task collects the distinct pieces of its texts and replays the merges
over all of them at once: an index from token pair to piece positions gives
the places of the next merge in rank order, and only the neighbours of a
merged place are updated. A piece that recurs is encoded once per task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from marketflow.llm.common import read_table

# Split pattern of the public 50k byte-level vocabulary. The words come first
# here, as the commonest case; no other alternative can start like them.
SPLIT_PATTERN = r""" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Texts are encoded in groups of about this many characters, and a task
# forgets its pieces when it holds so many.
GROUP_CHARS = 3_000_000
KNOWN_PIECES = 400_000
# Bits of a token id in the key of a pair.
ID_BITS = 20


def read_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def rank_file(spark: SparkSession, path: str) -> str:
    """Ship a rank file to every worker; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=2)
def shipped_ranks(name: str) -> dict[bytes, int]:
    with open(SparkFiles.get(name), "rb") as lines:
        return read_ranks(lines.read())


class MergeTable:
    """Which token two tokens make together, for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        merges = {
            ranks[token[:cut]] << ID_BITS | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        keys = np.fromiter(merges.keys(), np.int64, len(merges))
        made = np.fromiter(merges.values(), np.int64, len(merges))
        order = np.argsort(keys)
        self.keys, self.made = np.append(keys[order], np.iinfo(np.int64).max), np.append(made[order], -1)
        # Tokens that can go on to a token of lower rank; their merges are replayed one by one.
        left, right = keys >> ID_BITS, keys & (1 << ID_BITS) - 1
        self.opens_lower = set(left[made < left].tolist()) | set(right[made < right].tolist())
        self.single = np.array([ranks.get(bytes([c]), -1) for c in range(256)], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, -1 where there is none or a side is no token."""
        keys = left << ID_BITS | right
        at = np.searchsorted(self.keys, keys)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == keys), self.made[at], -1)


def replay_merges(pieces: list[bytes], table: MergeTable) -> list[bytes]:
    """Token ids of each piece, as packed 32-bit numbers: merges applied to all pieces together, in rank order.

    All bytes lie in one array of parts, with a -1 around every piece;
    ``after`` and ``before`` link the parts that are left. ``places`` maps
    each rank to the parts where its merge begins.
    """
    text = np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.concatenate([[0], np.cumsum(sizes + 1)])
    parts = table.single[text]
    parts[ends] = -1
    after, before = np.arange(1, len(parts) + 1), np.arange(-1, len(parts) - 1)
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def note(at: np.ndarray, ranks: np.ndarray) -> None:
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(at)], strict=True):
            rank = int(ranks[start])
            if rank not in places:
                places[rank] = []
                heappush(queue, rank)
            places[rank].append(at[start:end])

    note(np.arange(len(parts) - 1), table.ranks(parts[:-1], parts[1:]))
    while queue:
        rank = heappop(queue)
        found = places.pop(rank)
        i = np.sort(np.concatenate(found))
        i = i[np.diff(i, prepend=-1) > 0]
        i = i[parts[i] >= 0]
        i = i[table.ranks(parts[i], parts[after[i]]) == rank]
        if not len(i):
            continue
        if rank in table.opens_lower:
            piece = np.searchsorted(ends, i)
            first = np.diff(piece, prepend=-1) > 0
            later = i[~first]
            i = i[first]
        else:
            # Where places overlap, every other one of the run is merged.
            starts = np.concatenate([[True], after[i[:-1]] != i[1:]])
            number = np.arange(len(i))
            i = i[(number - np.maximum.accumulate(np.where(starts, number, 0))) % 2 == 0]
            later = i[:0]
        j = after[i]
        k = after[j]
        parts[i], parts[j] = rank, -2
        after[i], before[k] = k, i
        h = before[i]
        note(np.concatenate([h, i]), np.concatenate([
            table.ranks(parts[h], parts[i]), table.ranks(parts[i], parts[k])]))
        if len(later):
            note(later, np.full(len(later), rank))
    left = np.flatnonzero(parts >= 0)
    ids, cuts = parts[left].astype(np.int32).tobytes(), (4 * np.searchsorted(left, ends)).tolist()
    return [ids[start:end] for start, end in zip(cuts, cuts[1:], strict=False)]


def encode_texts(
    texts: list[str], pattern: regex.Pattern, ranks: dict[bytes, int], merges: MergeTable, known: dict[str, bytes]
) -> list[np.ndarray]:
    """Token ids of each text; ``known`` keeps the pieces encoded so far."""
    split = [pattern.findall(text) for text in texts]
    new = []
    for piece in [piece for piece in set().union(*split) if piece not in known]:
        data = piece.encode("utf-8", "replace")
        if data in ranks:
            known[piece] = np.int32(ranks[data]).tobytes()
        else:
            new.append((piece, data))
    if new:
        for (piece, _), ids in zip(new, replay_merges([data for _, data in new], merges), strict=True):
            known[piece] = ids
    return [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in split]


def token_bytes(ids: np.ndarray | None, tokens: dict[int, bytes]) -> bytes:
    return b"" if ids is None else b"".join(map(tokens.__getitem__, ids.tolist()))


def encode(df: DataFrame, path: str, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """``df`` with ``ids``, the token ids of ``text`` by the rank file at ``path``.

    With ``decoded``, the bytes that the ids stand for follow in a column of
    that name, made in the same pass, and ``text`` is left out.

    Special tokens are ordinary text. A null or empty text has no ids. An
    existing column ``ids`` is replaced; all others are kept.
    """
    name = rank_file(df.sparkSession, path)
    kept = df.drop("ids", "decoded") if decoded else df.drop("ids")
    # White space as Unicode has it; without this, some control characters count too.
    compiled = pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(
        r"\s", r"\p{White_Space}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, ranks, known = regex.compile(compiled), shipped_ranks(name), {}
        merges, tokens = MergeTable(ranks), {rank: token for token, rank in ranks.items()}
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            start, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size >= GROUP_CHARS or end == len(texts):
                    if len(known) > KNOWN_PIECES:
                        known.clear()
                    part = batch.iloc[start:end].copy()
                    part["ids"] = encode_texts(texts[start:end], split, ranks, merges, known)
                    if decoded:
                        part["decoded"] = [token_bytes(ids, tokens) for ids in part["ids"]]
                        del part["text"]
                    yield part
                    start, size = end, 0

    fields = [field for field in kept.schema if not (decoded and field.name == "text")]
    fields.append(StructField("ids", ArrayType(IntegerType())))
    return kept.mapInPandas(run, StructType(fields + [StructField("decoded", BinaryType())] * decoded))


def decode(df: DataFrame, path: str) -> DataFrame:
    """``df`` with ``decoded``, the bytes that ``ids`` stand for; null ids give no bytes."""
    name = rank_file(df.sparkSession, path)
    kept = df.drop("decoded")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = {rank: token for token, rank in shipped_ranks(name).items()}
        for batch in batches:
            batch["decoded"] = [token_bytes(ids, tokens) for ids in batch["ids"]]
            yield batch

    return kept.mapInPandas(run, StructType([*kept.schema, StructField("decoded", BinaryType())]))


def token_digests(docs: DataFrame, path: str, keep_ids: bool = False) -> DataFrame:
    """Per document: number of tokens, digest of its ids, and digest of the text decoded from them.

    With ``keep_ids`` the token ids are returned too.
    """
    coded = encode(docs.select("doc_id", "text"), path, decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *["ids"] * keep_ids,
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents by the vocabulary in the folder TOKENIZER_DIR."""
    return token_digests(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
