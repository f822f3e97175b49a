"""Steps on tables of documents that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfshift.llm.arrays import iter_weighted_slices

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]
BatchFilter = Callable[[Batches], Batches]

# The arrays made from this much text stay in a processor's cache.
CHUNK_BYTES = 1 << 18
_BITS_PER_ID, _MAX_BITMAP_WORDS = 16, 1 << 22


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``task`` on each partition. It yields columns as arrays or lists, in the order of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def typed(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    typed.__name__ = task.__name__
    return rows.mapInArrow(typed, schema)


def iter_text_chunks(
    batches: Batches, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of ``text``. A text is never divided."""
    for batch in batches:
        for start, stop in iter_weighted_slices(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), size
        ):
            yield batch[start:stop]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column can clash with an operator's own."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Mark one side of a join whose sides both grow with the corpus, so that neither is broadcast.

    Spark judges a side by its compressed files and takes no account of ``explode``, so it can mistake
    gigabytes of rows for a few megabytes.
    """
    return rows.hint("merge")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """The documents, for operators that tell them apart by ``doc_id``.

    A row without an id is no document. Rows that share an id are versions of one document, for
    which the row with the greatest text stands. Texts are shuffled only if there are such rows.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().where("count > 1").count():
        return docs
    packed = docs.select(F.struct("*").alias("row"))
    versions = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.xxhash64(F.col("row").cast("string"))
    )
    return (
        packed.withColumn("version", F.row_number().over(versions))
        .where("version = 1")
        .select("row.*")
    )


def filter_by_ids(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, BatchFilter]:
    """Documents, and a sieve for their batches, that leave those whose id the stored table ``wanted`` holds.

    If a bitmap of the ids' hashes fits into 32 MiB, it is broadcast as the sieve. That lets about 6% of the
    other documents through as well, but shuffles no text. For more ids, a join selects the documents.
    """
    words = wanted.count() * _BITS_PER_ID // 64 + 1
    if words > _MAX_BITMAP_WORDS:
        return docs.join(wanted, "doc_id", "left_semi"), iter
    bit = f"pmod(xxhash64(doc_id), {64 * words})"
    filled = wanted.groupBy(F.expr(f"{bit} div 64")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({bit} % 64)))")
    )
    bitmap = np.zeros(words, dtype=np.int64)
    bitmap.put(*(column.to_numpy() for column in filled.toArrow().columns))

    def sieve(batches: Batches) -> Batches:
        for batch in batches:
            bits = batch["bit"].to_numpy()
            yield batch.filter(bitmap[bits // 64] >> bits % 64 & 1 == 1)

    return docs.selectExpr("*", f"{bit} AS bit"), sieve


def get_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id`` and a ``label`` of 0 or 1. Other values are ignored, and 1 wins where rows disagree."""
    usable = labels.select(
        F.col("doc_id").cast("long"), F.col(column).cast("int").alias("label")
    )
    return (
        usable.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` for at most ``size`` of the ``known_labels``, chosen by hash."""
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return select_id_and_text(docs).join(F.broadcast(chosen), "doc_id")
