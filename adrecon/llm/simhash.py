"""Near-duplicates by SimHash, found with the generalised pigeonhole principle.

Two fingerprints that differ in few bits must nearly agree in at least one part
of their bits.  Correlated bits share a part, and each part gets its own
allowance of differing bits: if the allowances add up to the whole distance
less the number of parts plus one, no pair is missed.  The split with the
lowest expected cost is chosen from statistics over all fingerprints.

Fingerprints that meet in a part are compared with each other and joined to
groups on the spot, so even thousands of near copies leave one link each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecon.llm.components import connected_components
from adrecon.llm.tables import drop_rows, keep_one_of_repeated, with_row_keys, written
from adrecon.session import materialize, ship_package

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

#: Fingerprints compared in one place; larger meetings are dealt out in pairs of blocks.
BLOCK_ROWS = 4096

#: What sending one probe costs, counted in comparisons.
PROBE_COST = 200


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit SimHash over word shingles, repeats included; 0 if it has no words.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    text with fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    span = min(shingle_words, len(words))
    hashes = np.fromiter(
        (xxh64_intdigest(line[s:e], 42) for s, e in zip(starts.tolist(), (ends[span - 1:] - 1).tolist(), strict=False)),
        np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fp``, the fingerprint as a signed long, per row of ``docs``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in rows.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


@dataclass(frozen=True)
class Part:
    """Some bits of the fingerprint, and in how many of them a pair may differ to meet here."""

    bits: tuple[int, ...]
    allowance: int

    def masks(self) -> list[int]:
        """Every change of at most ``allowance`` of the bits, as signed longs."""
        flips = [sum(1 << b for b in chosen) for n in range(self.allowance + 1) for chosen in combinations(self.bits, n)]
        return np.array(flips, np.uint64).view(np.int64).tolist()

    @property
    def mask(self) -> int:
        return int(np.array([sum(1 << b for b in self.bits)], np.uint64).view(np.int64)[0])


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how often each pair of bits is set together."""
    ship_package(fps.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for rows in batches:
            values = rows.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())],
                                         names=["cell", "n"])

    sums = fps.select("fp").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for cell, n in sums.collect():
        together[cell] = n
    return fps.count(), together.reshape(BITS, BITS)


def plan_parts(n: int, together: np.ndarray, distance: int = MAX_DISTANCE) -> list[Part]:
    """The parts and allowances with the lowest expected cost for ``n`` fingerprints."""
    n = max(n, 1)
    share = np.diag(together) / n
    covariance = together / n - np.outer(share, share)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(covariance / np.outer(spread, spread))
    differ = 2 * share * (1 - share)

    best_cost, best = np.inf, []
    for count in range(1, distance + 2):
        groups = _correlated_groups(correlation, count)
        # cheapest[b]: cost and allowances of the parts so far, which use up b; an allowance of -1 leaves a part out.
        cheapest = {0: (0.0, ())}
        for bits in groups:
            options = {}
            for used, (cost, chosen) in cheapest.items():
                for allowance in range(-1, distance + 1):
                    total = cost + _cost(n, differ[list(bits)], allowance)
                    key = used + allowance
                    if key not in options or total < options[key][0]:
                        options[key] = total, (*chosen, allowance)
            cheapest = options
        cost, allowances = cheapest[distance - count + 1]
        if cost < best_cost:
            best_cost = cost
            best = [Part(bits, a) for bits, a in zip(groups, allowances, strict=True) if a >= 0]
    return best


def _correlated_groups(correlation: np.ndarray, count: int) -> list[tuple[int, ...]]:
    left, groups = list(range(BITS)), []
    for g in range(count):
        group = [left.pop(0)]
        while len(group) < (BITS * (g + 1)) // count - (BITS * g) // count:
            group.append(left.pop(int(correlation[np.ix_(left, group)].mean(1).argmax())))
        groups.append(tuple(sorted(group)))
    return groups


def _cost(n: int, differ: np.ndarray, allowance: int) -> float:
    """Expected cost of one part: its probes, and the comparisons of pairs that meet."""
    if allowance < 0:
        return 0.0
    chance = np.array([1.0])
    for p in differ:
        chance = np.convolve(chance, [1 - p, p])
    probes = sum(comb(len(differ), k) for k in range(allowance + 1))
    return PROBE_COST * n * probes + n * n * float(chance[:allowance + 1].sum())


def near_links(fps: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` at most ``distance`` bits apart.

    Not every close pair is a row: those that meet in one place are linked to
    one of their group, which connects the same fingerprints.
    """
    spark = fps.sparkSession
    n, together = bit_statistics(fps)
    parts = plan_parts(n, together, distance)
    met = None
    for number, part in enumerate(parts):
        value = F.col("fp").bitwiseAND(F.lit(part.mask))
        here = fps.select(F.lit(number).alias("part"), "fp", value.alias("value"))
        if part.allowance:
            masks = F.array(*[F.lit(m) for m in part.masks()])
            here = here.select("part", "fp", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("value")))).alias("value"))
        met = here if met is None else met.union(here)

    crowded = met.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_ROWS) \
        .select(F.col("part").alias("in_part"), F.col("value").alias("at_value"),
                F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    crowded, _ = written(spark, crowded, "crowded-parts")
    met = met.join(crowded, (met["part"] == crowded["in_part"]) & (met["value"] == crowded["at_value"]), "left")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    met = met.select("part", "value", "fp", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    keys = ["part", "value", "low", "high"]
    met = met.select("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, values in _whole_groups(batches):
            a, b = [], []
            cuts = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]).any(1))).tolist() + [len(values)]
            for start, end in zip(cuts, cuts[1:]):
                if end - start > 1:
                    group = values[start:end]
                    root = _group_close(group, distance)
                    moved = root != np.arange(len(group))
                    a.append(group[moved])
                    b.append(group[root[moved]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)],
                                                 names=["a", "b"])

    ship_package(spark)
    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows as keys and fingerprints, cut only between groups."""
    codes, values = np.empty((0, 4), np.int64), np.empty(0, np.uint64)
    for rows in batches:
        columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in rows.columns]
        codes = np.concatenate([codes, np.stack(columns[:4], 1)])
        values = np.concatenate([values, columns[4].view(np.uint64)])
        if len(codes):
            last = int(np.argmax((codes == codes[-1]).all(1)))
            yield codes[:last], values[:last]
            codes, values = codes[last:], values[last:]
    yield codes, values


def _group_close(values: np.ndarray, distance: int) -> np.ndarray:
    """For each value the position of its group's first member; groups are connected by close pairs."""
    root = np.arange(len(values))
    if len(values) <= 64:
        close = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
        if close.sum() == len(values):
            return root
    rest = root.copy()
    while len(rest) > 1:
        seed, frontier, rest = rest[0], rest[:1], rest[1:]
        while len(frontier) and len(rest):
            near = (np.bitwise_count(values[frontier[:64], None] ^ values[None, rest]) <= distance).any(0)
            found, rest = rest[near], rest[~near]
            root[found] = seed
            frontier = np.concatenate([frontier[64:], found])
    return root


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links lead to, a document's
    own included.  Null texts have fingerprint 0 like texts without words, and
    are linked like any other.  A null id counts as no id.
    """
    spark = docs.sparkSession
    rows = materialize(spark, fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = materialize(spark, rows.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    members = materialize(spark, connected_components(near_links(distinct, distance)), "components")
    joined = distinct.join(members, distinct["fp"] == members["node"], "left") \
        .select("fp", "least", F.coalesce("component", "fp").alias("component"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    by_fp = joined.join(least, "component").select(F.col("fp").alias("of_fp"), "component_id")
    return rows.join(by_fp, rows["fp"] == by_fp["of_fp"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row, that of the smallest id, of each group of near-duplicates, all columns kept."""
    found = materialize(docs.sparkSession, near_duplicates(with_row_keys(docs, id_col, text_col), "row", "text", shingle_words, distance)
                        .select("row.id", "row.digest", (F.col("row") == F.col("component_id")).alias("kept")), "decided-near-copies")
    left = drop_rows(docs, found.where("not kept").select("id", "digest"), id_col, text_col)
    return keep_one_of_repeated(left, found.where("kept").select("id", "digest"), id_col, text_col)
