"""Folds over each key's rows in order, without putting all rows of a key through one task.

A key's rows are cut into blocks of time.  Every block is first summed up as what it
does to whatever state comes in; these small summaries are chained per key, which
gives the state before each block; then all blocks are folded at the same time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def fold_in_blocks(
    rows: DataFrame, keys: list[str], block: Column, columns: list[str],
    summed: Callable, passed: Callable, folded: Callable, output: str,
) -> DataFrame:
    """``keys`` and what ``folded`` returns for each row it emits, typed by ``output``.

    ``columns`` are the values a fold reads, in the order that sorts the rows; ``block``
    must grow with it.  ``summed(*values)`` sums a block up from one list per column,
    ``passed(state, summary)`` is the state behind it, and ``folded(state, *values)``
    lists the tuples to emit.  The first state is None; states and summaries are
    anything that JSON can hold.
    """
    whole = rows.select(*keys, block.alias("block"), F.struct(*columns).alias("row"))
    blocks = whole.groupBy(*keys, "block").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    types = {c: blocks.schema[c].dataType.simpleString() for c in keys}
    keyed = ", ".join(f"`{c}` {t}" for c, t in types.items())

    def lists(column: pa.ListArray) -> Iterator[list[list]]:
        """Each row's values, one list per column."""
        flat = column.flatten()
        values = [flat.field(c).to_pylist() for c in columns]
        ends = column.value_lengths().to_pylist()
        at = 0
        for n in ends:
            yield [v[at : at + n] for v in values]
            at += n

    def summaries(batches):
        for batch in batches:
            found = [json.dumps(summed(*values)) for values in lists(batch.column("rows"))]
            yield pa.record_batch([*[batch.column(c) for c in [*keys, "block"]], pa.array(found, pa.string())], [*keys, "block", "summary"])

    def states(batches):
        for batch in batches:
            numbers, before, of = [], [], []
            for k, chain in enumerate(batch.column("chain").to_pylist()):
                state = None
                for link in chain:
                    numbers.append(link["block"])
                    before.append(json.dumps(state))
                    of.append(k)
                    state = passed(state, json.loads(link["summary"]))
            columns_ = [batch.column(c).take(pa.array(of, pa.int64())) for c in keys]
            yield pa.record_batch([*columns_, pa.array(numbers, pa.int64()), pa.array(before, pa.string())], [*keys, "block", "state"])

    out = to_arrow_schema(StructType.fromDDL(output))

    def emitted(batches):
        for batch in batches:
            found, of = [], []
            for k, (state, values) in enumerate(zip(batch.column("state").to_pylist(), lists(batch.column("rows")))):
                new = folded(json.loads(state), *values)
                found += new
                of += [k] * len(new)
            values = list(zip(*found)) or [()] * len(out)
            arrays = [batch.column(c).take(pa.array(of, pa.int64())) for c in keys]
            yield pa.record_batch([*arrays, *[pa.array(v, f.type) for v, f in zip(values, out)]], [*keys, *out.names])

    links = blocks.mapInArrow(summaries, f"{keyed}, block long, summary string")
    chains = links.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("block", "summary"))).alias("chain"))
    before = chains.mapInArrow(states, f"{keyed}, block long, state string")
    return blocks.join(before, [*keys, "block"]).select(*keys, "rows", "state").mapInArrow(emitted, f"{keyed}, {output}")

