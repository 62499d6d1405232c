"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents of equal length are interchangeable, so packing needs only the number
of pieces of each length: at most ``capacity`` numbers, whatever the size of the
corpus.  The plan is made on those and then applied to the pieces by rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoder import encoder, groups_of_texts

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long, "
                "part int, rank_in_part long")


class Run(NamedTuple):
    """Pieces of one length, from ``first_rank`` on, put ``per_sequence`` to a sequence from ``offset`` on."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int
    per_sequence: int


class _Plan:
    def __init__(self, pieces: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = Counter({length: n for length, n in pieces.items() if n})
        self.ranks: Counter = Counter()
        self.sequences = 0
        self.runs: list[Run] = []

    def put(self, length: int, count: int, sequence: int, offset: int, per_sequence: int = 1) -> None:
        self.runs.append(Run(length, self.ranks[length], count, sequence, offset, per_sequence))
        self.ranks[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def fix(self, lengths: list[int]) -> int:
        """Give each of as many sequences as possible one piece of every length named; returns how many."""
        times = min(self.left[length] // n for length, n in Counter(lengths).items())
        offset = 0
        for length in lengths if times else []:
            self.put(length, times, self.sequences, offset)
            offset += length
        self.sequences += times
        return times


def _smallest(lengths: list[int], left: Counter, without: int, n: int) -> list[int]:
    """The n least lengths, by number of pieces, beside one piece of length ``without``."""
    found: list[int] = []
    for length in lengths:
        found += [length] * min(n - len(found), left[length] - (length == without))
        if len(found) == n:
            break
    return found


def _reduce(plan: _Plan) -> None:
    """Martello and Toth's reduction: fix sets that dominate every other set with the same largest piece.

    A set dominates another when the other's pieces can be grouped so that each
    group weighs no more than a piece of the first; swapping them never costs a
    sequence.  Sets of up to three pieces are tried.
    """
    capacity = plan.capacity
    for length in sorted(plan.left, reverse=True):
        if length < capacity - length:
            break
        plan.fix([length, capacity - length] if length < capacity else [length])
    for length in sorted(plan.left, reverse=True):
        while plan.left[length]:
            room, lengths = capacity - length, sorted(plan.left)
            least = _smallest(lengths, plan.left, length, 3)
            if not least or least[0] > room:
                plan.fix([length])
                continue
            fitting = [x for x in lengths[:bisect_left(lengths, room + 1)] if plan.left[x] > (x == length)]
            partner = fitting[-1]
            if partner == room or len(least) < 2 or sum(least[:2]) > room:
                if not plan.fix([length, partner]):
                    break
                continue
            if len(least) == 3 and sum(least) <= room:
                break  # four pieces fit together: no small set is known to dominate
            # Any set with this piece has at most two others, the lesser of which weighs at most this:
            lesser = max((x for i, x in enumerate(fitting) if x + (
                x if plan.left[x] - (x == length) > 1 else fitting[i + 1] if i + 1 < len(fitting) else capacity) <= room),
                default=0)
            third = max((x for x in fitting if x <= room - partner
                         and plan.left[x] > (x == length) + (x == partner)), default=0)
            if not third or third < lesser or not plan.fix([length, partner, third]):
                break


def _best_fit(plan: _Plan) -> None:
    """Put the rest, longest first, where the least room remains."""
    capacity = plan.capacity
    open_sequences: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: (first sequence, how many)
    rooms: list[int] = []

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if not open_sequences[room]:
                insort(rooms, room)
            open_sequences[room].append((first, count))

    for length in sorted(plan.left, reverse=True):
        while count := plan.left[length]:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, held = open_sequences[room].pop()
                if not open_sequences[room]:
                    del rooms[at]
            else:
                room, first = capacity, plan.sequences
                held = -(-count // (capacity // length))
                plan.sequences += held
            each = room // length
            whole = min(held, count // each)
            if whole:
                plan.put(length, whole * each, first, capacity - room, each)
                leave(room - each * length, first, whole)
            if whole < held and (rest := plan.left[length]):
                plan.put(length, rest, first + whole, capacity - room, rest)
                leave(room - rest * length, first + whole, 1)
                whole += 1
            leave(room, first + whole, held - whole)


def plan_sequences(pieces: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces go, given how many there are of each length from 1 to ``capacity``."""
    plan = _Plan(pieces, capacity)
    _reduce(plan)
    _best_fit(plan)
    return plan.runs


def write_pieces(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, capacity: int) -> None:
    """Encode whole texts, end each with ``end_id`` and cut only those over ``capacity`` tokens.

    NULL text counts as empty.  Repeated rows are packed as often as they occur.
    Columns beside ``doc_id`` and ``text`` are not read.
    """
    def cut(batches):
        import numpy as np
        import pyarrow as pa

        part, ranks = TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], dtype="<u4").tobytes()
        for keys, texts in groups_of_texts(batches):
            rows, data = [], []
            for key, tokens in zip(keys, encoder(tokenizer_file).encode_all(texts)):
                tokens += end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    data.append(tokens[at:at + 4 * capacity])
                    length = len(data[-1]) // 4
                    rows.append((key, piece, at // 4, length, zlib.crc32(data[-1]), part, ranks[length]))
                    ranks[length] += 1
            key, piece, start, length, crc, parts, rank = zip(*rows)
            ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32),
                                           np.frombuffer(b"".join(data), dtype="<i4"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), ids, pa.array(crc, pa.int64()),
                 pa.array(parts, pa.int32()), pa.array(rank, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids", "ids_crc32", "part", "rank_in_part"])

    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def place_pieces(spark: SparkSession, path: str, capacity: int) -> DataFrame:
    """Every written piece, without its ids, with ``sequence_id`` and the ``offset`` of its first token there."""
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path).drop("ids")
    counts = pieces.groupBy("part", "length").count()
    # At most one row per length comes to the driver.
    total = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = sorted(plan_sequences(total, capacity))

    def place(batches):
        import numpy as np
        import pyarrow as pa

        plan = np.array(runs, dtype=np.int64).reshape(-1, len(Run._fields)).T
        # Lengths fit in the upper bits, ranks in the lower 40.
        first = (plan[0] << 40) + plan[1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            at = np.searchsorted(first, (length << 40) + rank, side="right") - 1
            step, per = rank - plan[1][at], plan[5][at]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
            columns |= {"sequence_id": pa.array(plan[3][at] + step // per),
                        "offset": pa.array(plan[4][at] + step % per * length)}
            yield pa.RecordBatch.from_pydict(columns)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = (pieces.join(first_ranks, ["part", "length"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", "part", "rank_in_part",
                      (F.col("before") + F.col("rank_in_part")).alias("rank")))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "part int, rank_in_part long, sequence_id long, offset long")


def token_sequences(spark: SparkSession, path: str, placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed sequences themselves, each of ``capacity`` tokens at most."""
    ids = spark.read.schema(PIECE_SCHEMA).parquet(path).select("part", "length", "rank_in_part", "ids")
    return (placed.join(ids, ["part", "length", "rank_in_part"])
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
            .select("sequence_id", F.flatten(F.col("pieces.ids")).alias("ids")))
