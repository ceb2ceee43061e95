"""What Python workers keep between tasks, and how they walk Arrow batches."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_HOLDER = "weathervane_worker_state"


def kept_in_worker(key: object, make: Callable[[], object]) -> object:
    """``make()``, called once per Python worker process for as long as ``key`` stays in use.

    Workers live for many tasks; loaded tokenizers and token caches are worth
    keeping.  A new key lets go of what an earlier job kept, so a worker holds
    one such thing at a time, and every cache kept here bounds its own size.
    """
    holder = _holder()
    holder.asked = True
    if key not in holder.state:
        holder.state.clear()
        holder.state[key] = make()
    return holder.state[key]


def _holder() -> types.ModuleType:
    holder = sys.modules.setdefault(_HOLDER, types.ModuleType(_HOLDER))
    holder.__dict__.setdefault("state", {})
    return holder


def starting(make: Callable[[], Callable]) -> Callable:
    """``make()`` at the start of a task; if it asks for nothing kept, the worker lets go of what earlier jobs left."""
    holder = _holder()
    holder.asked = False
    made = make()
    if not holder.asked:
        holder.state.clear()
    return made


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts at a time become Python objects.

    At the end the worker hands back the memory that Arrow holds in reserve.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
    pa.default_memory_pool().release_unused()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_texts(docs: DataFrame, schema: str, make_rows: Callable[[], Callable],
              columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Apply Python to each document, an Arrow batch at a time.

    ``make_rows`` runs once per task and returns a function from the values of
    ``columns`` to an iterable of result tuples in the order of ``schema``.
    Only ``columns`` leave the JVM, whatever else the table holds.
    """
    frame = docs.select(*columns)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = starting(make_rows)
        for batch in few_rows(batches):
            out: list[tuple] = []
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                out.extend(rows_of(*values))
                if len(out) >= 20_000:
                    yield as_batch(out, arrow_schema)
                    out = []
            if out:
                yield as_batch(out, arrow_schema)

    return frame.mapInArrow(run, schema)


def as_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def rewrite_texts(docs: DataFrame, make_rewrite: Callable[[], Callable[[str | None], str | None]]) -> DataFrame:
    """The table with each text replaced by what a function returns for it; rows with None are dropped.

    All columns stay; ``n_chars`` follows the new text where there is one.
    ``make_rewrite`` runs once per task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rewrite = starting(make_rewrite)
        for batch in few_rows(batches):
            names = batch.schema.names
            texts = [rewrite(text) for text in batch.column(names.index("text")).to_pylist()]
            columns = dict(enumerate(batch.filter(pa.array([t is not None for t in texts], pa.bool_())).columns))
            texts = [t for t in texts if t is not None]
            columns[names.index("text")] = pa.array(texts, batch.schema.field("text").type)
            if "n_chars" in names:
                columns[names.index("n_chars")] = pa.array(map(len, texts), batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays([columns[i] for i in range(len(names))], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
