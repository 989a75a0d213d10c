"""Executor-side access to shared storage and the deletion lists stored there."""

import re
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI (not percent-encoded) to a PyArrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def lookup_membership(
    directory: str, num_shards: int, stretch_ids: pa.Array, codes: pa.Array
) -> pa.Array:
    """Check whether each (stretch, code) pair is listed. Empty shards have no directory."""
    filesystem, root = locate(directory)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"this executor cannot see {directory}")
    stretch_ids = stretch_ids.to_numpy()
    codes = codes.to_numpy()
    is_member = np.zeros(len(codes), bool)
    for stretch_id in np.unique(stretch_ids).tolist():
        shard_path = f"{root}/shard={stretch_id % num_shards}"
        row_mask = stretch_ids == stretch_id
        if filesystem.get_file_info(shard_path).type == fs.FileType.Directory:
            filters = [("stretch", "=", stretch_id)]
            entries = pq.read_table(
                shard_path, filesystem=filesystem, filters=filters, use_threads=False
            )
            is_member[row_mask] = np.isin(codes[row_mask], entries["code"])
    return pa.array(is_member)
