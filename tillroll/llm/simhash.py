"""Near duplicates by SimHash, found in a grid of bit counts.

A fingerprint is cut into 32 segments of two bits, and each segment is replaced by
its number of set bits. One differing bit changes one count by one, so the
Manhattan distance of the counts never exceeds the number of differing bits:
fingerprints within ``k`` bits are points within Manhattan distance ``k``. With
the 32 counts dealt into ``k + m`` groups, such points agree on at least ``m``
whole groups. Every choice of ``m`` groups is therefore a grid. Points in one cell
of it that lie within Manhattan distance ``k`` are compared bit by bit, and no link
is missed. ``m`` follows the number of fingerprints: the more there are, the finer
the grids, so cells don't fill up as a corpus grows.

Cells with very many points are not compared pair by pair. Two fingerprints are
within four bits exactly if some value is within two bits of both, so their
points are joined on those values, at a fixed cost for each point.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.token_cache import text_slices
from tillroll.plans.workspace import materialize

LOW_BITS = 0x5555555555555555
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Points of a cell up to which comparing pairs costs less than joining on the values between them.
CROWDED = 4096
# Pairs of points compared in the time that placing one more point in a grid takes.
PAIRS_PER_POINT = 32


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) of every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; shingles of
    ``shingle`` words, repeats included, are joined by one blank. A shorter text is one shingle; a
    text without words, or a null one, has fingerprint 0. A bit is set if more than half of the
    shingles' hashes have it. Other columns may have any name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for rows in text_slices(batches):
            hashes, counts = [], np.zeros(rows.num_rows, np.int64)
            for row, text in enumerate(rows["text"].cast(pa.binary()).to_pylist()):
                words = (text or b"").translate(LOWER).split()
                if not words:
                    continue
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                stops = (ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]) - 1
                starts = np.concatenate([[0], ends])[: len(stops)]
                counts[row] = len(stops)
                hashes += [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), stops.tolist())]
            found = np.zeros(rows.num_rows, np.uint64)
            if hashes:
                full = counts > 0
                bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                first = (np.cumsum(counts) - counts)[full]
                sums = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
                found[full] = np.packbits(2 * sums > counts[full, None], axis=1, bitorder="little").view("<u8").ravel()
            yield pa.record_batch([rows["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bit_counts(fingerprint: Column) -> Column:
    """The set bits of each two-bit segment, in that segment."""
    low, high = fingerprint.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _whole_groups(points: int, distance: int) -> int:
    """The number of groups that make a cell, for the least work over ``points`` fingerprints.

    Two random segments have the same count with a chance of 3 in 8. Cells of a single group would save
    work only below some 34,000 fingerprints, where it takes seconds either way, so there are two or more.
    """

    def work(whole: int) -> float:
        neighbours = points * (3 / 8) ** (32 * whole / (distance + whole))
        return comb(distance + whole, whole) * (1 + neighbours / PAIRS_PER_POINT)

    return min(range(2, 9), key=work)


def _grids(distance: int, whole: int) -> list[int]:
    """For each grid, a mask of the segments whose counts make its cells."""
    groups = [sum(3 << 2 * s for s in part.tolist()) for part in np.array_split(np.arange(32), distance + whole)]
    return [_signed(sum(chosen)) for chosen in combinations(groups, whole)]


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of the segments' bit counts, for pairs of fingerprints."""
    low_bits = np.uint64(LOW_BITS)
    one, two = ((x & low_bits, x >> np.uint64(1) & low_bits) for x in (a, b))
    odd = one[0] ^ one[1] ^ two[0] ^ two[1]
    # Without an odd difference, counts are equal or 0 and 2.
    return np.bitwise_count(odd) + 2 * np.bitwise_count(((one[0] & one[1]) ^ (two[0] & two[1])) & ~odd)


def _compare_cells(distance: int):
    """Links between the points of each cell; cells arrive whole and sorted."""

    def spanning(cells: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
        """Enough of the links within the cells to connect whatever they connect."""
        cell, signed = (np.concatenate(parts) for parts in zip(*cells))
        point = signed.view(np.uint64)
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while (up := above.get(x, x)) != x:
                above[x] = x = above.get(up, up)
            return x

        left = np.arange(len(cell) - 1)
        step = 1
        while len(left := left[left + step < len(cell)]) and len(left := left[(cell[left] == cell[left + step]).all(axis=1)]):
            near = left[_apart(point[left], point[left + step]) <= distance]
            near = near[np.bitwise_count(point[near] ^ point[near + step]) <= distance]
            for a, b in zip(signed[near].tolist(), signed[near + step].tolist()):
                if (x := top(a)) != (y := top(b)):
                    above[max(x, y)] = min(x, y)
                    yield a, b
            step += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links() -> pa.RecordBatch:
            found = np.array(list(spanning(held)), np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cell = np.column_stack([batch["grid"].to_numpy(), batch["cell"].to_numpy()])
            point = batch["fingerprint"].to_numpy()
            # The last cell of a batch may go on in the next one.
            last = int(np.argmax((cell == cell[-1]).all(axis=1)))
            if last or (held and (held[-1][0][-1] != cell[0]).any()):
                held.append((cell[:last], point[:last]))
                yield links()
                held = []
            held.append((cell[last:], point[last:]))
        if held:
            yield links()

    return run


def near_links(points: DataFrame, distance: int = 4, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` between the distinct ``fingerprint`` values of ``points``.

    Every link joins values that differ in at most ``distance`` bits (4 at most), and the links connect
    all values that a chain of such pairs connects; they need not hold every pair.
    """
    if not 0 <= distance <= 4:
        raise ValueError(f"links are defined for 0 to 4 differing bits, not {distance}")
    counts = _bit_counts(F.col("fingerprint"))
    grids = _grids(distance, _whole_groups(points.count(), distance))
    cells = [F.struct(F.lit(n).alias("grid"), counts.bitwiseAND(F.lit(mask)).alias("cell")) for n, mask in enumerate(grids)]
    # Fingerprints are small and come in few partitions; every one makes many rows from here on.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = points.repartition(tasks, "fingerprint").select("fingerprint", F.inline(F.array(*cells)))
    full = materialize(placed.groupBy("grid", "cell").agg(F.count("*").alias("n")).filter(F.col("n") > crowded).drop("n"), "simhash_cells")
    compared = (
        placed.join(full, ["grid", "cell"], "left_anti")
        .repartition("grid", "cell")
        .sortWithinPartitions("grid", "cell", "fingerprint")
        .mapInArrow(_compare_cells(distance), "a long, b long")
    )
    near = sorted({sum(1 << bit for bit in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)})
    far = sorted({sum(1 << bit for bit in bits) for n in range((distance + 1) // 2 + 1) for bits in combinations(range(64), n)})
    return compared.unionByName(_links_between(placed.join(full, ["grid", "cell"], "left_semi"), near, far))


def _links_between(points: DataFrame, near: list[int], far: list[int]) -> DataFrame:
    """Links of points that share a value, changed by a mask of ``near`` for one and of ``far`` for the other."""
    masks = {name: F.from_json(F.lit(str([_signed(m) for m in values])), "array<long>") for name, values in (("near", near), ("far", far))}
    points = points.select("fingerprint").distinct()
    reach = {
        name: points.select("fingerprint", F.explode(mask).alias("mask")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("between")
        )
        for name, mask in masks.items()
    }
    hubs = reach["near"].groupBy("between").agg(F.min("fingerprint").alias("b"))
    return reach["far"].join(hubs, "between").filter("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def _join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns that ``groups`` has for their ``key``, without gathering a frequent key in one task.

    ``groups`` has one row per key, with its number of rows ``n`` among ``total``. Fewer than a thousand
    keys can hold over a thousandth of all rows; those are sent to the rows instead of the rows to them.
    """
    frequent = groups.filter(F.col("n") * 1000 > total)
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(groups, key)
    return rows.join(F.broadcast(frequent), key).unionByName(rest).drop("n")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; the component id is
    the smallest id that a chain of links reaches. Rows without an id take part in chains. An empty
    table gives an empty result. For the treatment of odd texts see :func:`fingerprints`.
    """
    marked = materialize(fingerprints(docs, shingle), "simhash")
    points = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")), "simhash_points")
    roots = components(near_links(points.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = materialize(points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "simhash_roots")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    found = _join_groups(rooted, least, "root", rooted.count()).select("fingerprint", "component_id", F.col("copies").alias("n"))
    return _join_groups(marked, materialize(found, "simhash_components"), "fingerprint", marked.count()).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
