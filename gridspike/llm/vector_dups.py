"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and cut in half. Each half has a codebook of its own, fitted on a
bounded sample; the pairs of nearest code words form a grid of cells, in which every vector is filed.
To find the neighbours of a vector, cells are visited from the nearest outwards. How far a vector
lies from a cell bounds how similar anything in it can be. With a ``recall`` of 1, the visit ends when
the cells left can't hold any link. Below that, it ends when they would hold fewer links than the recall
allows if near copies differed evenly in all directions. As they may not, some vectors are first compared
with the whole table, and visits go further than any link found that way needs.
Candidates are then compared in double precision.

Equal vectors are one entry with a count. Links leave a task as counts and as the few that connect its
groups, never as all pairs. Cells with very many vectors are split over tasks.

Vectors of different widths are never compared. Each width has codebooks of its own; one too rare
for the sample has a single cell.

Defined cases: vectors that are null or zero, or that hold null or non-finite numbers, and vectors
without a label link with nothing; repeated rows are copies of each other; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from gridspike.llm.components import components
from gridspike.llm.staging import staged

#: Vectors the codebooks are fitted on, and code words for each half.
SAMPLE, CODE_WORDS = 10_000, 16
#: Share of links to find.
RECALL = 0.9999
#: Vectors of each width compared with the whole table, and how much further visits go than their links need.
PROBES, MARGIN = 256, 1.25
#: Vectors of one cell that a task compares with the cell's visitors.
BLOCK_VECTORS = 4000

_UNIT = "vec_id bigint, label string, vector binary, vector_hash bigint"


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, hashes = [], []
        for value in batch["embedding"]:
            numbers = np.array(value.as_py() or [0.0], dtype=np.float64)  # nulls become NaN
            length = np.sqrt((numbers / (top := np.abs(numbers).max() or 1.0)) @ (numbers / top)) * top if np.isfinite(numbers).all() else 0.0
            raw = (numbers / length + 0.0).tobytes() if length > 0 and np.isfinite(length) else None
            vectors.append(raw)
            hashes.append(None if raw is None else xxhash.xxh3_64_intdigest(raw) - 2**63)
        yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(vectors, pa.binary()), pa.array(hashes, pa.int64())],
                              names=["vec_id", "label", "vector", "vector_hash"])


def fit_codebook(points: np.ndarray, words: int, rounds: int = 15) -> np.ndarray:
    """k-means centres of ``points``."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(4).choice(len(points), min(words, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = ((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)).argmin(axis=1)
        for i in range(len(centres)):
            if (mine := nearest == i).any():
                centres[i] = points[mine].mean(axis=0)
    return centres


def _margins(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and the least squared distance to anything nearer to each other centre."""
    squares = (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
    nearest = squares.argmin(axis=1)
    apart = np.sqrt(((centres[nearest][:, None] - centres[None])**2).sum(2))
    gap = squares - squares[np.arange(len(points)), nearest][:, None]
    return nearest, (gap / np.maximum(2 * apart, 1e-12)) ** 2 * (apart > 0)


def visited_cells(first: np.ndarray, second: np.ndarray, most: float) -> list[tuple[int, int]]:
    """Cells in order of their distance, as far as it is at most ``most``: two sorted lists are merged."""
    import heapq

    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, out = [(first[rows[0]] + second[columns[0]], 0, 0)], []
    while heap and heap[0][0] <= most:
        _, i, j = heapq.heappop(heap)
        out.append((int(rows[i]), int(columns[j])))
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return out


def _even_reach(cosine: float, recall: float, width: int) -> float:
    """How far from a vector the cells may lie that it visits (squared distance).

    Two vectors at the least cosine are this far apart. Across two cell borders, an even
    difference in ``width`` directions stays within a chi-square quantile of its share.
    """
    share = 1.0 if recall >= 1 else min(1.0, -2 * np.log(1 - recall) / width)
    return float((2 - 2 * cosine) * share) + 1e-9


def _measured(probes, cosine: float):
    """Task function: how far the probes have to reach to the cells of their links, by width."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = dict.fromkeys(probes.value, 0.0)
        for batch in batches:
            raws = batch["vector"].to_pylist()
            for width, (first, second, queries, far_a, far_b) in probes.value.items():
                points = np.frombuffer(b"".join([raw for raw in raws if len(raw) == 8 * width]), dtype=np.float64).reshape(-1, width)
                close = points @ queries.T >= cosine
                hits, asked = np.nonzero(close)
                if len(hits):
                    own_a, _ = _margins(points[hits, :first.shape[1]], first)
                    own_b, _ = _margins(points[hits, first.shape[1]:], second)
                    needed[width] = max(needed[width], (far_a[asked, own_a] + far_b[asked, own_b]).max())
        yield pa.record_batch([pa.array(needed, pa.int32()), pa.array(needed.values(), pa.float64())], names=["width", "needed"])

    return rows


def _filed(books):
    """Task function: each vector's own cell and the cells it has to visit."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = batch["vector"].to_pylist()
            widths = np.array([len(raw) // 8 for raw in raws])
            cells, visits = np.zeros(len(raws), np.int32), [[0]] * len(raws)
            for width in set(widths.tolist()) & books.value.keys():
                first, second, most = books.value[width]
                mine = np.flatnonzero(widths == width)
                points = np.frombuffer(b"".join([raws[i] for i in mine]), dtype=np.float64).reshape(-1, width)
                own_a, far_a = _margins(points[:, :first.shape[1]], first)
                own_b, far_b = _margins(points[:, first.shape[1]:], second)
                cells[mine] = own_a * len(second) + own_b
                for i, x, y in zip(mine, far_a, far_b):
                    visits[i] = [a * len(second) + b for a, b in visited_cells(x, y, most)]
            yield pa.record_batch([*batch.columns, pa.array(cells), pa.array(visits, pa.list_(pa.int32()))],
                                  names=[*batch.schema.names, "cell", "visits"])

    return rows


def _compared(least: float):
    """Task function: rows sorted by unit, filed vectors first, to counts of links and connecting links."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, filed, visitors = None, [], []

        def solved() -> Iterator[pa.RecordBatch]:
            if not filed or not visitors:
                return
            ids, copies = np.array([f[0] for f in filed]), np.array([f[1] for f in filed])
            width = len(filed[0][2]) // 8
            matrix = np.frombuffer(b"".join([f[2] for f in filed]), dtype=np.float64).reshape(-1, width)
            queries = np.frombuffer(b"".join([v[2] for v in visitors]), dtype=np.float64).reshape(-1, width)
            groups, a, b, n = np.arange(len(ids)), [], [], []
            for at in range(0, len(visitors), 256):
                close = queries[at:at + 256] @ matrix.T >= least
                for visitor, found in zip(visitors[at:at + 256], close):
                    hits = np.flatnonzero(found)
                    if len(hits):
                        a.append(visitor[0]); b.append(int(ids[hits[0]])); n.append(int(copies[hits].sum()))
                        joined, places = np.unique(groups[hits], return_index=True)
                        for group, place in zip(joined[1:], places[1:]):
                            groups[groups == group] = joined[0]
                            a.append(visitor[0]); b.append(int(ids[hits[place]])); n.append(0)
            if a:
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], names=["a", "b", "n"])

        for batch in batches:
            units = zip(*(batch[c].to_pylist() for c in ("label", "cell", "part")))
            for now, visits, entry, copies, vector in zip(units, *(batch[c].to_pylist() for c in ("visits", "entry", "copies", "vector"))):
                if now != unit:
                    yield from solved()
                    unit, filed, visitors = now, [], []
                elif len(visitors) >= 4096:
                    yield from solved()
                    visitors = []
                (visitors if visits else filed).append((entry, copies, vector))
        yield from solved()

    return rows


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = RECALL, sample: int = SAMPLE,
                           code_words: int = CODE_WORDS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept.

    Vectors of one label are linked from a cosine of ``cosine``. ``recall`` sets how many cells are visited.
    """
    spark = vectors.sparkSession
    rows = staged(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                                 F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(_unit, _UNIT), "unit-vectors")
    rows = rows.withColumn("label", F.concat(F.octet_length("vector").cast("string"), F.lit(":"), F.col("label")))
    usable = rows.where("vector is not null and label is not null")
    entries = staged(usable.groupBy("label", "vector_hash").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.min("vector").alias("vector"))
        .withColumn("entry", F.xxhash64("label", "vector_hash")), "distinct-vectors")
    chosen = [r.vector for r in entries.select("vector").orderBy(F.xxhash64("vector")).limit(sample).collect()]
    if not chosen:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    books, probes = {}, {}
    for width in {len(raw) // 8 for raw in chosen} - {1}:
        points = np.frombuffer(b"".join([raw for raw in chosen if len(raw) == 8 * width]), dtype=np.float64).reshape(-1, width)
        half, queries = width // 2, points[:PROBES]
        first, second = fit_codebook(points[:, :half], code_words), fit_codebook(points[:, half:], code_words)
        books[width] = first, second, _even_reach(cosine, recall, width)
        probes[width] = first, second, queries, _margins(queries[:, :half], first)[1], _margins(queries[:, half:], second)[1]
    if recall < 1:
        measured = entries.select("vector").mapInArrow(_measured(spark.sparkContext.broadcast(probes), cosine), "width int, needed double")
        for width, needed in measured.groupBy("width").agg(F.max("needed")).collect():
            first, second, most = books[width]
            books[width] = first, second, min(max(most, MARGIN * needed), _even_reach(cosine, 1, width))
    books = spark.sparkContext.broadcast(books)
    filed = staged(entries.select("label", "entry", "copies", "vector")
                   .mapInArrow(_filed(books), "label string, entry bigint, copies bigint, vector binary, cell int, visits array<int>"), "filed-vectors")
    parts = filed.groupBy("label", "cell").agg(F.ceil(F.count("*") / block_vectors).cast("int").alias("parts"))
    kept = (filed.join(parts, ["label", "cell"])
            .select("label", "cell", F.pmod("entry", "parts").cast("int").alias("part"), F.lit(False).alias("visits"), "entry", "copies", "vector"))
    visitors = (filed.drop("cell").withColumn("cell", F.explode("visits")).join(parts, ["label", "cell"])
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .select("label", "cell", "part", F.lit(True).alias("visits"), "entry", "copies", "vector"))
    found = staged(kept.unionByName(visitors).repartition("label", "cell", "part").sortWithinPartitions("label", "cell", "part", "visits")
                   .mapInArrow(_compared(cosine), "a bigint, b bigint, n bigint"), "vector-links")

    counts = found.groupBy(F.col("a").alias("entry")).agg(F.sum("n").alias("n"))
    groups = components(found.select("a", "b")).withColumnRenamed("id", "entry")
    named = (entries.select("label", "vector_hash", "entry", "first_id", "copies").join(counts, "entry", "left").join(groups, "entry", "left")
             .withColumn("component", F.coalesce("component_id", "entry")))
    named = (named.join(named.groupBy("component").agg(F.min("first_id").alias("smallest")), "component")
             .select("label", "vector_hash", "smallest", (F.coalesce("n", "copies") - 1).alias("n_links")))
    return (rows.drop("vector").join(named, ["label", "vector_hash"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
