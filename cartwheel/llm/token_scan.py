"""Documents and their token counts in flat token files that have no index.

The files are read in blocks, and each block is searched for the id that ends
a document. A document may begin many blocks before the one that holds its
end; a running maximum over the blocks' last ends, and a running sum of their
counts, join the blocks without reading anything twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.token_store import id_type, open_folder
from cartwheel.sources.tables import written


def scan_documents(files: DataFrame, folder: str, end_id: int, bytes_per_id: int = 2, block_ids: int = 1 << 22) -> DataFrame:
    """``file``, ``document`` (its number in the file, from 0), ``start`` and ``n_tokens`` (with the end id) of every document.

    ``files`` names the files in the column ``file``, relative to the shared ``folder``; null and repeated names count once.
    Ids after the last end are a document of their own. An empty file has none.
    """
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for frame in frames:
            for name in frame["file"]:
                n = system.get_file_info(f"{path}/{name}").size // bytes_per_id
                yield pd.DataFrame({"file": name, "begin": np.arange(0, n, block_ids), "n_ids": n})

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for frame in frames:
            for row in frame.itertuples(index=False):
                size = min(block_ids, row.n_ids - row.begin)
                with system.open_input_file(f"{path}/{row.file}") as file:
                    ids = np.frombuffer(file.read_at(size * bytes_per_id, row.begin * bytes_per_id), id_type(bytes_per_id))
                ends = np.flatnonzero(ids == end_id) + 1
                if row.begin + size == row.n_ids and ids[-1] != end_id:
                    ends = np.append(ends, size)
                sizes = np.diff(ends, prepend=0)
                yield pd.DataFrame([{"file": row.file, "begin": row.begin, "n": len(ends), "last": row.begin + ends[-1] if len(ends) else None,
                                     "found": [{"stop": int(row.begin + e), "size": int(s)} for e, s in zip(ends, sizes)]}])

    names = files.select("file").where("file IS NOT NULL").distinct()
    found = written(names.mapInPandas(blocks, "file string, begin long, n_ids long").repartition("file", "begin")
                    .mapInPandas(scan, "file string, begin long, n long, last long, found array<struct<stop: long, size: long>>"), "token-blocks")
    before = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    joined = found.select("file", "begin", F.coalesce(F.max("last").over(before), F.lit(0)).alias("open_since"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"))
    # Only the first document that ends in a block can have begun in an earlier one.
    carried = F.when(F.col("pos") == 0, F.col("begin") - F.col("open_since")).otherwise(0)
    return (found.select("file", "begin", "found").join(joined, ["file", "begin"])
            .select("file", "begin", "open_since", "documents_before", F.posexplode("found").alias("pos", "d"))
            .select("file", (F.col("documents_before") + F.col("pos")).alias("document"),
                    (F.col("d.stop") - F.col("d.size") - carried).alias("start"), (F.col("d.size") + carried).alias("n_tokens")))
