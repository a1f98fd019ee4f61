"""Shards along a Hilbert curve, so that one shard covers a small box of several columns at once.

Each column is cut into ranges with about equal row counts.  A row's cell in that grid has an
index on the Hilbert curve, whose neighbouring cells always touch.  Rows sorted by the index
and cut into runs give files whose minimum and maximum are narrow in every column, so a filter
on any of them skips most files.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioevidence.llm.tables import documents, stored, unused
from bioevidence.llm.text import n_bytes

BITS = 5
# At most 2**15 cells, and about as many parts of cells as PARTS more.
CELL_BITS = 15
PARTS = 1 << 13
CODE_BYTES = 7


def _steps(dims: int) -> list[int]:
    """The curve's rule as a table: for each orientation and half-space corner, what follows.

    An orientation is the corner where the curve enters a cube and the axis along which it
    leaves.  Entry ``orientation * 2**dims + corner`` holds ``next orientation * 2**dims + order
    of the corner on the curve``.
    """
    mask = (1 << dims) - 1
    left = lambda v, k: ((v << k % dims) | (v >> (dims - k % dims))) & mask
    gray = lambda v: v ^ (v >> 1)
    order_of = {gray(w): w for w in range(mask + 1)}
    ones_at_end = lambda v: (~v & (v + 1)).bit_length() - 1
    found = []
    for entry in range(mask + 1):
        for axis in range(dims):
            for corner in range(mask + 1):
                w = order_of[left(corner ^ entry, dims - (axis + 1) % dims)]
                turn = 0 if w == 0 else ones_at_end(w if w % 2 else w - 1) % dims
                enter = 0 if w == 0 else gray(2 * ((w - 1) // 2))
                nxt = (entry ^ left(enter, axis + 1)) * dims + (axis + turn + 1) % dims
                found.append(nxt << dims | w)
    return found


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Index (long) on the Hilbert curve of the cell whose coordinates, 0 to 2**bits - 1, are given."""
    dims = len(cells)
    table = F.array(*(F.lit(v) for v in _steps(dims)))
    corners = F.array(
        *(
            sum((F.shiftright(c.cast("int"), bit).bitwiseAND(1) * (1 << dims - 1 - i) for i, c in enumerate(cells)), F.lit(0))
            for bit in reversed(range(bits))
        )
    )

    def step(at: Column, corner: Column) -> Column:
        found = F.element_at(table, at["state"] * (1 << dims) + corner + 1)
        order = at["index"] * (1 << dims) + found.bitwiseAND(F.lit((1 << dims) - 1))
        return F.struct(F.shiftright(found, dims).alias("state"), order.cast("long").alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(corners, start, step)["index"]


def _codes(df: DataFrame, by: list[str]) -> list[Column]:
    """A number per column that sorts as the column does.

    Texts are told apart by the bytes that follow what all of them begin with.
    """
    texts = [c for c in by if isinstance(df.schema[c].dataType, T.StringType)]
    ends = df.agg(*(f(c) for c in texts for f in (F.min, F.max))).first() if texts else []
    shared = {c: len(commonprefix([ends[2 * i] or "", ends[2 * i + 1] or ""])) for i, c in enumerate(texts)}

    def code(c: str) -> Column:
        if c not in shared:
            return F.col(c).cast("double")
        after = F.encode(F.substring(c, shared[c] + 1, CODE_BYTES), "UTF-8")
        digits = F.rpad(F.substring(F.hex(after), 1, 2 * CODE_BYTES), 2 * CODE_BYTES, "0")
        return F.conv(digits, 16, 10).cast("double")

    return [code(c) for c in by]


def on_curve(df: DataFrame, by: list[str], bits: int = BITS) -> DataFrame:
    """``df`` with ``curve``, the Hilbert index of each row's cell over the columns ``by``.

    Each column is cut into 2**bits ranges of about equally many rows; a null is in the first.
    """
    names = [unused(df, f"range{i}") for i in range(len(by))]
    coded = df.withColumns(dict(zip(names, _codes(df, by))))
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = coded.agg(*(F.percentile_approx(c, cuts) for c in names)).first()
    ranges = {
        c: sum((F.coalesce(F.col(c) > b, F.lit(False)).cast("int") for b in at or []), F.lit(0)) for c, at in zip(names, bounds)
    }
    return coded.withColumns(ranges).withColumn("curve", hilbert_index([F.col(c) for c in names], bits)).drop(*names)


def hilbert_shards(df: DataFrame, by: list[str], n_shards: int, key: str) -> DataFrame:
    """``df`` with ``shard`` (0 to n_shards - 1), its gapless ``slot`` there, and the ``curve`` index.

    Rows are ordered by the Hilbert index over the columns ``by`` and cut into runs whose row
    counts differ by one at most.  Rows of one cell follow each other in an order that depends on
    ``key`` alone, repeated keys in any order.  Nulls sort first.  Columns of ``df`` named shard,
    slot or curve are replaced.

    A cell with many rows is cut into parts by a hash of the key.  The number of parts has a fixed
    bound, so their row counts are added up in one place and sent to all tasks.  The rows
    themselves are shuffled once.
    """
    # The caller's columns travel as one, so that theirs and those used here can have the same names.
    sides = [f"side{i}" for i in range(len(by))]
    rows = df.select(F.struct(*(c for c in df.columns if c.lower() not in ("shard", "slot", "curve"))).alias("row"), F.col(key).alias("key"), *map(F.col, by))
    rows = rows.toDF("row", "key", *sides)
    placed = on_curve(rows, sides, min(BITS, CELL_BITS // len(by))).select("row", "key", "curve")
    cells = stored(placed.groupBy("curve").agg(F.count("*").alias("n")), "curve_cells")
    all_rows = cells.agg(F.sum("n")).first()[0] or 1
    parts = cells.select(F.col("curve").alias("cell"), F.ceil(F.col("n") * PARTS / all_rows).alias("parts"))
    cut = placed.join(F.broadcast(parts), F.col("curve") == F.col("cell"), "left")
    cut = cut.withColumn("part", F.pmod(F.xxhash64("key"), "parts")).drop("cell", "parts")
    sizes = cut.groupBy(F.col("curve").alias("cell"), F.col("part").alias("of")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("cell", "of")) - F.col("n")
    offsets = stored(sizes.select("cell", "of", before.alias("before")), "curve_offsets")
    # Sorted ranges already keep each part together, so numbering its rows needs no other shuffle.
    within = F.row_number().over(Window.partitionBy("curve", "part").orderBy("key"))
    numbered = cut.repartitionByRange("curve", "part").withColumn("within", within)
    here = (F.col("curve") == F.col("cell")) & (F.col("part") == F.col("of"))
    ranked = numbered.join(F.broadcast(offsets), here, "left").withColumn("rank", F.col("before") + F.col("within") - 1)
    shard = F.expr(f"rank * {n_shards} div {all_rows}")
    first = F.expr(f"(shard * {all_rows}L + {n_shards - 1}) div {n_shards}")
    return ranked.withColumn("shard", shard.cast("int")).select("row.*", "curve", "shard", (F.col("rank") - first).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, clustered by language, source and size."""
    docs = documents(spark, folder)
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select("doc_id", "lang", "source", (n_bytes(F.col("text")) + 8).alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards(stored(facts, "document_facts"), ["lang", "source", "size"], n_shards=24, key="doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
