"""Run vectorised text functions over a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscope.config import new_work_dir

MAX_BATCH_CHARS = 1 << 19


def text_slices(batch: pa.RecordBatch, column: str, limit: int = MAX_BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes.

    A longer text stands alone, whole. This bounds the arrays that vectorised
    code builds from a batch, whatever the length of the texts.
    """
    start = size = 0
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    for i, n in enumerate(lengths):
        if i > start and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def append_columns(
    docs: DataFrame, added: str, compute: Callable[[pa.Array], list], text: str = "text"
) -> DataFrame:
    """Add the columns of the DDL string ``added``, computed from the text column.

    ``compute`` gets an Arrow array of texts without nulls (NULL counts as
    empty) and returns one sequence per added column. Columns of ``docs`` with
    the same names (in any case) are replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    positions = [i for i, f in enumerate(docs.schema) if f.name.lower() not in names]
    at = next(i for i, f in enumerate(docs.schema) if f.name.lower() == text.lower())
    out_names = [f.name for f in kept] + [f.name for f in new]

    def run(batches):
        for whole in batches:
            whole = whole.rename_columns([str(i) for i in range(whole.num_columns)])
            for batch in text_slices(whole, str(at)):
                made = compute(batch.column(at).fill_null(""))
                arrays = [batch.column(i) for i in positions] + [x if isinstance(x, pa.Array) else pa.array(x) for x in made]
                yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    # mapInArrow looks columns up by name, which fails for names with a dot.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return plain.mapInArrow(run, StructType([*kept, *new]))


def text_function(kind: str, compute: Callable[[pa.Array], pa.Array]) -> Callable[..., Column]:
    """A function from a text column to a column of type ``kind``.

    ``compute`` gets the texts as in ``append_columns``. Only they go to
    Python, so rows of any width can be tested or named at the cost of their
    text. Spark computes each value once, also where joins would infer filters.
    """

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.concat_arrays([compute(part.column(0).fill_null("")) for part in text_slices(batch, "text")] or [compute(texts)])

    return F.arrow_udf(run, kind).asNondeterministic()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The table cuts the lineage and outlives lost executors; everything that
    follows reads it instead of computing ``df`` again.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether crc32 of the id's decimal text falls in the fold; a NULL id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def broadcast_up_to(side: DataFrame, rows: int) -> DataFrame:
    """Mark a stored join side for broadcast if it has at most ``rows`` rows.

    Above that the join shuffles both sides, and adaptive execution splits
    skewed keys.
    """
    return F.broadcast(side) if side.count() <= rows else side


def most_frequent(counts: DataFrame, n: str, limit: int) -> DataFrame:
    """The rows of a stored table with the greatest counts ``n``, at most ``limit``.

    Rows of equal counts go or stay together, so no sort is needed: the number
    of rows of each count tells where to cut.
    """
    total, least = 0, None
    for row in counts.groupBy(n).agg(F.count("*").alias("rows")).orderBy(F.desc(n)).collect():
        total += row["rows"]
        if total > limit:
            break
        least = row[n]
    return counts.where(F.col(n) >= least) if least is not None else counts.limit(0)
