"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Distinct fingerprints are joined through a hierarchical index in Gray order.
Its upper nodes are masked bit patterns: with up to ``d`` differing bits, one of
``d + 1`` blocks of bits agrees, so fingerprints meet under the value of each
block in turn.  Within such a node they are sorted by the Gray rank of the other
bits, which puts neighbours with long shared patterns together.  The search
descends pairs of patterns, adds up the bits in which they differ, and drops a
pair with all that lies under it once the sum exceeds ``d``.

A node is searched within one task.  Fingerprints under a node with too many for
that are linked through the values halfway between them instead.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.documents import keyed_texts
from tidemark.operators.components import connected_components
from tidemark.session import stored

BITS = 64
#: Bits that each level of the index adds to the shared pattern.
LEVEL = 8
#: Pairs of patterns held at once; more are searched one part after another.
HELD_PAIRS = 1 << 20
#: Fingerprints under one node that a task searches at most.
NODE_PRINTS = 100_000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text: a bit is set if it is in over half the XXH64 hashes (seed 42) of the text's shingles.

    Words are separated by ASCII white space and compared without regard to
    ASCII case.  Shorter texts have one shingle, and texts without words give 0.
    """
    import numpy as np
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(shingle), 42)
                          for shingle in zip(*(words[i:] for i in range(size)))), dtype="<u8")
    sums = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        sums += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(sums * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The documents with ``fingerprint``, a signed 64-bit integer, in place of their text; NULL text counts as empty."""
    others = docs.drop("text")

    def of(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            *kept, texts = batch.columns
            prints = np.array([fingerprint(x.as_py() or "", shingle_words) for x in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*kept, pa.array(prints.view(np.int64))],
                                             names=[*batch.schema.names[:-1], "fingerprint"])

    return docs.select(*others.columns, "text").mapInArrow(of, StructType([*others.schema, StructField("fingerprint", LongType())]))


def _signed(bits: int) -> int:
    """The signed 64-bit integer, as Spark holds them, with these bits."""
    return bits - (bits >> BITS - 1 << BITS)


def _gray_rank(values):
    """Place of each value in the Gray sequence, in which neighbours differ in one bit."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> ranks.dtype.type(shift)
    return ranks


def close_pairs(nodes, values, bits: int, max_distance: int):
    """Index arrays (i, j), i < j, of values under the same node that differ in ``max_distance`` bits at most.

    ``nodes`` is sorted, and ``values`` of ``bits`` bits by Gray rank within it.
    Yields a bounded number of pairs at a time.
    """
    import numpy as np

    # starts[level][k]: the first value under the k-th pattern of that level.
    n, starts = len(values), []
    borders = np.append(True, nodes[1:] != nodes[:-1])
    depth = -(-bits // LEVEL)
    for level in range(depth + 1):
        starts.append(np.append(np.flatnonzero(borders), n))
        shift = np.uint64(max(0, bits - LEVEL * (level + 1)))
        borders = borders | np.append(True, (values[1:] >> shift) != (values[:-1] >> shift))
    # Children of a pattern are the patterns of the next level between its borders.
    children = [np.searchsorted(starts[level + 1], starts[level]) for level in range(depth)]
    roots = np.arange(len(starts[0]) - 1)
    held = [(0, roots, roots)]
    while held:
        level, a, b = held.pop()
        if level == depth:
            i, j = starts[level][a], starts[level][b]
            yield i[i < j], j[i < j]
            continue
        first_a, first_b = children[level][a], children[level][b]
        wide = children[level][b + 1] - first_b
        made = (children[level][a + 1] - first_a) * wide
        if made.sum() > HELD_PAIRS and len(a) > 1:
            held += [(level, a[:len(a) // 2], b[:len(a) // 2]), (level, a[len(a) // 2:], b[len(a) // 2:])]
            continue
        which = np.repeat(np.arange(len(a)), made)
        step = np.arange(len(which)) - np.repeat(np.cumsum(made) - made, made)
        a, b = first_a[which] + step // wide[which], first_b[which] + step % wide[which]
        shift = np.uint64(max(0, bits - LEVEL * (level + 1)))
        apart = np.bitwise_count((values[starts[level + 1][a]] ^ values[starts[level + 1][b]]) >> shift)
        near = (apart <= max_distance) & (a <= b)
        held.append((level + 1, a[near], b[near]))


def _least_linked(n: int, pairs):
    """For each of n items the least item it is connected with through the pairs."""
    import numpy as np

    least = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = least[i], least[j]
            if (a == b).all():
                break
            np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
            while (least != least[least]).any():
                least = least[least]
    return least


def halfway_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``max_distance`` bits do.

    Every fingerprint is sent to all values within half that distance; those that
    meet are close, and any two close ones meet.  With an odd distance one bit is
    ignored in turn.  At 2 bits a value is sent 65 fingerprints at most, however
    many there are, so no group grows with the data.
    """
    def literals(masks: list[int]) -> str:
        return ", ".join(f"bigint('{_signed(mask)}')" for mask in masks)

    changes = [sum(1 << i for i in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(BITS), n)]
    ignored = [1 << i for i in range(BITS)] if max_distance % 2 else [0]
    return (distinct.selectExpr("fingerprint", f"explode(array({literals(ignored)})) AS ignored")
            .selectExpr("fingerprint", "ignored", f"explode(array({literals(changes)})) AS change")
            .groupBy("ignored", F.expr("(fingerprint ^ change) | ignored").alias("halfway"))
            .agg(F.collect_set("fingerprint").alias("close")).filter("size(close) > 1")
            .select(F.explode("close").alias("a"), F.array_min("close").alias("b")).filter("a != b").distinct())


def linked_fingerprints(distinct: DataFrame, max_distance: int, node_prints: int = NODE_PRINTS) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``max_distance`` bits do.

    Of the pairs found under a node each fingerprint keeps one link, to the least
    it is connected with there, so a large group of close ones yields no more
    links than members.  Nodes with over ``node_prints`` fingerprints are left to
    ``halfway_links``.
    """
    blocks = max_distance + 1
    borders = [BITS * i // blocks for i in range(blocks + 1)]

    def under_nodes(batches):
        import numpy as np
        import pyarrow as pa

        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        block, node, own = (table.column(i).to_numpy() for i in range(3))
        for k in range(blocks):
            mine = block == k
            prints, nodes = own[mine].view(np.uint64), node[mine]
            if not len(prints):
                continue
            low, width = np.uint64(borders[k]), borders[k + 1] - borders[k]
            below = prints & np.uint64((1 << borders[k]) - 1)
            above = (prints >> low >> np.uint64(width - 1) >> np.uint64(1)) << low
            rest = below | above  # the bits outside the block, moved together
            order = np.lexsort((_gray_rank(rest), nodes))
            prints, nodes, rest = prints[order], nodes[order], rest[order]
            least = _least_linked(len(prints), close_pairs(nodes, rest, BITS - width, max_distance))
            linked = least != np.arange(len(prints))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[linked].view(np.int64)), pa.array(prints[least[linked]].view(np.int64))], names=["a", "b"])

    node = [F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fingerprint", borders[k])
                     .bitwiseAND(_signed((1 << (borders[k + 1] - borders[k])) - 1)).alias("node")) for k in range(blocks)]
    dealt = distinct.select(F.explode(F.array(*node)).alias("n"), "fingerprint").select("n.*", "fingerprint")
    crowded = stored(dealt.groupBy("block", "node").count().filter(F.col("count") > node_prints)
                     .select("block", "node"), "crowded-nodes")
    links = (dealt.join(crowded, ["block", "node"], "left_anti").select("block", "node", "fingerprint")
             .repartition("block", "node").mapInArrow(under_nodes, "a long, b long"))
    if crowded.isEmpty():
        return links
    return links.union(halfway_links(
        dealt.join(crowded, ["block", "node"], "left_semi").select("fingerprint").distinct(), max_distance))


def _grouped(prints: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """``fingerprint, first, component`` of every distinct fingerprint.

    ``first`` is summed up over the rows with that fingerprint, and ``component``
    is the least fingerprint linked with it, its own included.
    """
    # Copies count once from here on, however many there are.
    distinct = stored(prints.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    components = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    return (distinct.join(components, distinct["fingerprint"] == components["node"], "left")
            .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the least ``doc_id`` reachable over fingerprints that
    differ in ``max_distance`` bits at most, the document's own included.  Empty
    and NULL texts have fingerprint zero and are linked like any other.  NULL
    ids are passed over unless a component has no other.  Repeated rows stay.
    """
    prints = stored(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words), "fingerprints")
    grouped = _grouped(prints, F.min("doc_id"), max_distance)
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = stored(grouped.join(least, "component").select("fingerprint", "component_id"), "components")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group of near duplicates: that with the least id; all its columns stay.

    Groups are told apart by their fingerprints, so each keeps a document even if
    ids are missing or repeated.  A NULL id comes last, and of rows with equal ids
    that with the least text key stays, once.
    """
    prints = stored(fingerprints(keyed_texts(docs), shingle_words), "fingerprints")
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    kept = (_grouped(prints, F.min(place), max_distance).groupBy("component").agg(F.min("first").alias("first"))
            .select("first.doc_id", "first.text_key"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("own_key"))
    found = rows.join(kept, F.expr("row.doc_id <=> doc_id AND own_key = text_key"), "left_semi")
    # Rows equal in id and text are told apart by their other columns.
    others = F.to_json(F.struct(*(F.col("row")[c].alias(c) for c in docs.columns if c != "text")))
    once = found.groupBy(F.col("row.doc_id").alias("id"), "own_key").agg(F.min_by("row", others).alias("row"))
    return once.select("row.*")
