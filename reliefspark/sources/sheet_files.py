"""Publishing sheets: one named CSV file per county or city, written by the tasks that hold its rows."""

from __future__ import annotations

import csv
import io
import sys
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefspark.session import checkpointed

# The writer travels with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = ["Work Type", "Closed", "Claimed", "Open Unclaimed"]
VALUES = ["closed_commercial_value", "open_claimed_value", "open_unclaimed_value"]
#: Longest file name in UTF-8 bytes, without its ending.
LONGEST_NAME = 200


def _file_name() -> F.Column:
    """The asset name; for further sheets of the same name, and for very long names, with a mark of their own.

    Names that differ only in case count as the same, as some file systems take them so."""
    asset = F.col("asset_name")
    place = F.row_number().over(Window.partitionBy(F.lower(asset)).orderBy("location_id", "name"))
    mark = F.concat(F.lit("-"), F.md5(F.to_json(F.struct("location_id", "name"))))
    cut = F.octet_length(asset) > LONGEST_NAME
    return F.concat(F.when(cut, F.left(asset, F.lit(LONGEST_NAME // 4))).otherwise(asset),
                    F.when(cut | (place > 1), mark).otherwise(F.lit("")))


def _put(files: fs.FileSystem, path: str, text: bytes) -> None:
    """Write a file under another name and rename it, so that no one sees half of it. A file that
    already holds the same is left alone, as after a repeated task or run."""
    if files.get_file_info(path).type != fs.FileType.NotFound:
        with files.open_input_stream(path) as old:
            if old.read() == text:
                return
        raise FileExistsError(f"{path} holds something else; publish changed values to a new folder")
    staged = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(staged) as out:
        out.write(text)
    files.move(staged, path)


def publish_sheets(sheets: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``county_sheets`` as ``<folder>/<asset_name>.csv``, one file per county or city, and list them:
    location_id, name, asset_name, row_count and the sums closed, claimed and open_unclaimed."""
    line = F.struct("sort_order", F.initcap(F.translate("work_type_key", "_", " ")).alias("label"), *VALUES)
    grouped = sheets.groupBy("location_id", "name", "asset_name").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    named = grouped.select("location_id", "name", "asset_name", "lines", _file_name().alias("file"))
    target, path = fs.FileSystem.from_uri(folder)
    target.create_dir(path, recursive=True)

    def write(batches):
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            sums = []
            for lines, name in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                text = io.StringIO(newline="")
                own = csv.writer(text, lineterminator="\n")
                own.writerow(HEADER)
                own.writerows([r["label"], *(r[v] for v in VALUES)] for r in lines)
                _put(files, f"{path}/{name}.csv", text.getvalue().encode())
                sums.append([len(lines), *(sum(r[v] for r in lines) for v in VALUES)])
            counts, *totals = zip(*sums) if sums else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(counts, pa.int32()), *(pa.array(v, pa.float64()) for v in totals)],
                ["location_id", "name", "asset_name", "row_count", "closed", "claimed", "open_unclaimed"])

    return checkpointed(named.mapInArrow(
        write, "location_id long, name string, asset_name string, row_count int, closed double, claimed double, open_unclaimed double"))
